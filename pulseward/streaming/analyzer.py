"""Analyzer service (stage four): archive every scored batch and raise alerts for critical ones."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.functions.predictions import CRITICAL_THRESHOLD, event_count, length
from pulseward.operators.alerts import (
    ARCHIVE_DATE,
    alert_messages,
    build_alerts,
    build_archive_records,
    storage_messages,
)
from pulseward.operators.envelopes import decode_results
from pulseward.schemas import ARCHIVE, MESSAGE, RESULT
from pulseward.sources.sinks import append_micro_batch
from pulseward.sources.tables import read_output, stream_files, table_path
from pulseward.sources.topics import is_kafka, publish, stream_messages
from pulseward.sources.workspace import cached, new_run_dir
from pulseward.streaming.redelivery import drop_redeliveries
from pulseward.streaming.runner import CATCH_UP, TriggerPolicy, run_stream


@dataclass(frozen=True)
class AnalyzerOutputs:
    """Output sinks for scored batches.

    Attributes:
        archive: Date-partitioned table of all batches.
        alerts: Table or Kafka topic for batches with a critical prediction.
        threshold: Minimum score at which a flagged prediction is critical.
        storage_topic: Optional topic that also receives every batch as JSON.
    """

    archive: str
    alerts: str
    threshold: float = CRITICAL_THRESHOLD
    storage_topic: str | None = None

    def write(self, records: DataFrame, batch_id: int) -> None:
        """Write a micro-batch of archive records to each sink, starting with the time-sensitive alerts.

        Each table write overwrites the micro-batch's own partitions, so a failure between writes is safe to retry.
        """
        alerts_df = build_alerts(records, self.threshold)
        if is_kafka(self.alerts):
            publish(alert_messages(alerts_df), self.alerts, batch_id)
        else:
            append_micro_batch(alerts_df, self.alerts, batch_id, by=[ARCHIVE_DATE])
        append_micro_batch(records, self.archive, batch_id, by=[ARCHIVE_DATE])
        if self.storage_topic:
            publish(
                storage_messages(records), self.storage_topic, batch_id, in_order=False
            )

    def write_unseen(self, results: DataFrame, batch_id: int) -> None:
        """Deduplicate results against the archive and `write` the new ones."""
        with cached(
            build_archive_records(
                drop_redeliveries(results, self.archive, ARCHIVE_DATE, batch_id)
            )
        ) as records:
            self.write(records, batch_id)


def run_analyzer(
    spark: SparkSession,
    source: str,
    archive: str,
    alerts: str,
    checkpoint: str,
    threshold: float = CRITICAL_THRESHOLD,
    storage_topic: str | None = None,
    pace: TriggerPolicy = CATCH_UP,
) -> None:
    """Stream typed scored batches from a directory, deduplicate and archive them by date, and raise alerts."""
    outputs = AnalyzerOutputs(archive, alerts, threshold, storage_topic)
    run_stream(
        stream_files(spark, source, RESULT, pace.batch_limit),
        outputs.write_unseen,
        checkpoint,
        pace,
    )


def run_message_analyzer(
    spark: SparkSession,
    source: str,
    archive: str,
    alerts: str,
    quarantine: str,
    checkpoint: str,
    threshold: float = CRITICAL_THRESHOLD,
    storage_topic: str | None = None,
    pace: TriggerPolicy = CATCH_UP,
) -> None:
    """Archive JSON results from a topic, such as the inference service's output, and raise alerts."""
    outputs = AnalyzerOutputs(archive, alerts, threshold, storage_topic)

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        with cached(
            decode_results(messages).select(*RESULT.names, "payload", "reason")
        ) as decoded:
            is_valid = F.col("reason").isNull()
            outputs.write_unseen(
                decoded.filter(is_valid).select(*RESULT.names), batch_id
            )
            append_micro_batch(
                decoded.filter(~is_valid).select(*MESSAGE.names, "reason"),
                quarantine,
                batch_id,
            )

    run_stream(
        stream_messages(spark, source, pace.batch_limit), write_batch, checkpoint, pace
    )


def with_alert_status(records: DataFrame, alerts: str) -> DataFrame:
    """Join the alerts table to add an ``alerted`` flag and ``anomaly_count`` to each record."""
    alerts_df = read_output(
        records.sparkSession, alerts, "record_id long, anomaly_count int"
    )
    return records.join(
        alerts_df.select("record_id", "anomaly_count"), "record_id", "left"
    ).withColumns(
        {
            "alerted": F.col("anomaly_count").isNotNull(),
            "anomaly_count": F.zeroifnull("anomaly_count"),
        }
    )


def analyzer_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analyzer on stored inference results and return each archived record's summary and alert status."""
    source = table_path(data_dir, "inference_result")
    run_dir = new_run_dir(spark, "analyzer")
    run_analyzer(
        spark,
        source,
        f"{run_dir}/archive",
        f"{run_dir}/alerts",
        f"{run_dir}/checkpoint",
    )
    archived = read_output(spark, f"{run_dir}/archive", ARCHIVE).select(
        "record_id",
        "patient_id",
        "batch_size",
        "batch_time",
        ARCHIVE_DATE,
        event_count().alias("event_count"),
        length("predictions.anomaly").alias("prediction_count"),
        "has_anomaly",
    )
    return with_alert_status(archived, f"{run_dir}/alerts")
