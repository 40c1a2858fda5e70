"""Run a streaming query with a configurable trigger policy."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class TriggerPolicy:
    """Trigger and rate-limit settings for a streaming job.

    Attributes:
        every_seconds: Processing-time trigger interval for a long-running job. By default a job
            processes the available data and returns; the next run resumes from its checkpoint.
        until_idle: Stop once there is no data to read and no pending work.
        batch_limit: Maximum number of files or Kafka records per micro-batch for order-independent
            jobs. The default scales with the number of cores.
        span_rows: Approximate number of records per step for jobs that process in arrival
            order. The default also scales with the number of cores.
        finish: Treat the input as complete and close any open batches and windows.
        disorder_seconds: Maximum delay between a record's arrival time and when it becomes readable.
    """

    every_seconds: float | None = None
    until_idle: bool = False
    batch_limit: int | None = None
    span_rows: int | None = None
    finish: bool = False
    disorder_seconds: float = 0.0

    def __post_init__(self):
        if self.every_seconds and self.finish:
            raise ValueError("a job that keeps running cannot also finish its input")


CATCH_UP = TriggerPolicy()
WHOLE_INPUT = TriggerPolicy(finish=True)


def run_stream(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    checkpoint: str,
    pace: TriggerPolicy,
    mode: str = "append",
    when_idle: Callable[[], bool] = lambda: False,
) -> None:
    """Pass each micro-batch and its id to ``write_batch``, which must be idempotent, until the query terminates.

    While a long-running job has no new data, ``when_idle`` is called and returns whether to keep waiting.
    """
    trigger = (
        {"processingTime": f"{pace.every_seconds} seconds"}
        if pace.every_seconds
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    query = writer.option("checkpointLocation", f"{checkpoint}/query").start()
    try:
        while pace.every_seconds and query.isActive:
            is_idle = query.lastProgress and not query.status["isDataAvailable"]
            if is_idle and not when_idle() and pace.until_idle:
                query.processAllAvailable()
                query.stop()
            time.sleep(pace.every_seconds)
        query.awaitTermination()
    finally:
        query.stop()
