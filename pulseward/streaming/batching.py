"""Batching service (stage 2): group each patient's events by arrival time into scoring requests."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.functions.fields import resolve_patient_id
from pulseward.functions.times import ISO_JSON_OPTIONS
from pulseward.operators.anchored import collect_batches
from pulseward.operators.closing import WINDOW_SECONDS, ClosingRule
from pulseward.operators.envelopes import (
    assign_patient_ids,
    event_struct,
    build_request_messages,
)
from pulseward.schemas import READING
from pulseward.sources.sinks import append_micro_batch
from pulseward.sources.tables import read_output, stream_files, table_path
from pulseward.sources.topics import publish, stream_messages
from pulseward.sources.workspace import cached, new_run_dir
from pulseward.streaming.arrival import Step, run_in_arrival_order
from pulseward.streaming.runner import CATCH_UP, WHOLE_INPUT, TriggerPolicy


@contextmanager
def closed_batches(
    events: DataFrame, step: Step, window_seconds: float
) -> Iterator[DataFrame]:
    """Yield the batches closed as of this step, then persist the events of open batches for the next step."""
    rule = ClosingRule.ticking(window_seconds)
    batches = collect_batches(
        step.with_held(events),
        "arrived_at",
        rule,
        at_most=step.new_rows + step.held_rows,
    )
    with cached(batches):
        is_closed = step.closes("closed_at")
        yield batches.filter(is_closed)
        open_batches = batches.filter(~is_closed).withColumnRenamed(
            "closed_at", "due_at"
        )
        step.hold(open_batches.select("patient_id", "due_at", F.inline("members")))


def run_batching(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    window_seconds: float = WINDOW_SECONDS,
    pace: TriggerPolicy = CATCH_UP,
) -> None:
    """Batch a directory of typed readings per patient and publish the batches as scoring requests.

    Null fields are omitted from the events because the scorer defaults a missing field to 0 but
    rejects an explicit null.
    """

    def process_step(readings: DataFrame, step: Step) -> None:
        patient_id = resolve_patient_id().alias("patient_id")
        events = readings.select(
            patient_id, "record_id", "arrived_at", event_struct().alias("event")
        )
        with closed_batches(events, step, window_seconds) as batches:
            publish(
                build_request_messages(
                    batches, F.to_json("members.event", ISO_JSON_OPTIONS)
                ),
                output,
                step.number,
            )

    run_in_arrival_order(
        stream_files(spark, source, READING, whole=True), process_step, checkpoint, pace
    )


def run_message_batching(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    window_seconds: float = WINDOW_SECONDS,
    pace: TriggerPolicy = CATCH_UP,
) -> None:
    """Batch JSON events from a topic, such as the validation service's output, leaving payloads unchanged."""

    def process_step(messages: DataFrame, step: Step) -> None:
        with cached(assign_patient_ids(messages)) as parsed_df:
            is_valid = F.col("reason").isNull()
            append_micro_batch(parsed_df.filter(~is_valid), quarantine, step.number)
            events = parsed_df.filter(is_valid).drop("msg_key", "reason")
            with closed_batches(events, step, window_seconds) as batches:
                events_json = F.concat(
                    F.lit("["), F.array_join("members.payload", ","), F.lit("]")
                )
                publish(
                    build_request_messages(batches, events_json), output, step.number
                )

    run_in_arrival_order(
        stream_messages(spark, source, whole=True), process_step, checkpoint, pace
    )


def batching_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batching service over all stored readings and return the published batches."""
    source = table_path(data_dir, "sensor_readings")
    run_dir = new_run_dir(spark, "batching")
    run_batching(
        spark, source, f"{run_dir}/requests", f"{run_dir}/checkpoint", pace=WHOLE_INPUT
    )
    schema = "record_id long, msg_key string, arrived_at timestamp, opened_at timestamp, record_ids array<long>"
    return read_output(spark, f"{run_dir}/requests", schema).select(
        F.col("record_id").alias("first_record_id"),
        F.col("msg_key").alias("patient_id"),
        "opened_at",
        F.col("arrived_at").alias("closed_at"),
        F.size("record_ids").alias("batch_size"),
        "record_ids",
    )
