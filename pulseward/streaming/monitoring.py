"""End-to-end job combining all four services, from raw device messages to the archive and alerts.

The output matches running the services in sequence, but each message is parsed once and
only typed events are shuffled.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulseward.functions.predictions import CRITICAL_THRESHOLD, prediction
from pulseward.functions.times import ISO_JSON_OPTIONS
from pulseward.learning.dense import DenseNetwork
from pulseward.operators.alerts import ARCHIVE_DATE, build_archive_records
from pulseward.operators.closing import TICK_SECONDS, WINDOW_SECONDS
from pulseward.operators.enrichment import STANDARD_ENRICHERS, Enricher
from pulseward.operators.messages import (
    accepted_events,
    check_messages,
    event_feature,
    rejected_messages,
    with_archived_event,
)
from pulseward.operators.scoring import feature_vector, model_output
from pulseward.operators.validation import ValidationRule
from pulseward.schemas import ARCHIVE, INT
from pulseward.sources.model_store import load_model
from pulseward.sources.sinks import append_micro_batch
from pulseward.sources.tables import read_output, table_path
from pulseward.sources.topics import stream_messages
from pulseward.sources.workspace import new_run_dir
from pulseward.streaming.analyzer import AnalyzerOutputs, with_alert_status
from pulseward.streaming.arrival import Step, run_in_arrival_order
from pulseward.streaming.batching import closed_batches
from pulseward.streaming.redelivery import drop_redeliveries
from pulseward.streaming.runner import CATCH_UP, WHOLE_INPUT, TriggerPolicy


def run_monitoring(
    spark: SparkSession,
    source: str,
    archive: str,
    alerts: str,
    quarantine: str,
    checkpoint: str,
    model_store: str,
    model_name: str = "current",
    window_seconds: float = WINDOW_SECONDS,
    threshold: float = CRITICAL_THRESHOLD,
    storage_topic: str | None = None,
    rules: Sequence[ValidationRule] | None = None,
    enrichers: Sequence[Enricher] = STANDARD_ENRICHERS,
    pace: TriggerPolicy = CATCH_UP,
) -> None:
    """Validate, batch and score raw messages; archive every batch and alert on critical ones.

    Rejected messages and batches that cannot be scored share the quarantine table and are
    distinguished by the ``stage`` column.
    """
    model = load_model(spark, model_store, model_name)
    outputs = AnalyzerOutputs(archive, alerts, threshold, storage_topic)

    def process_step(validated_df: DataFrame, step: Step) -> None:
        events = _scored_events(accepted_events(validated_df, enrichers), model)
        with closed_batches(events, step, window_seconds) as batches:
            results = _batches_to_results(batches)
            records = build_archive_records(
                results.filter(F.isnull("feature_name")), model.name, F.col("opened_at")
            )
            if step.is_retry:
                # Deduplicate: compaction may have moved the failed attempt's output out of this step's partitions.
                records = drop_redeliveries(records, archive, ARCHIVE_DATE, step.number)
            outputs.write(records, step.number)
            append_micro_batch(
                _build_quarantine_rows(validated_df, results), quarantine, step.number
            )

    validate = partial(check_messages, rules=rules)
    run_in_arrival_order(
        stream_messages(spark, source, whole=True),
        process_step,
        checkpoint,
        pace,
        prepare=validate,
    )


def _scored_events(accepted_df: DataFrame, model: DenseNetwork) -> DataFrame:
    """Score events before batching to avoid shuffling their features. Scores do not depend on the batch."""
    bad_feature_exprs = [
        F.when(F.abs(event_feature(name)) >= math.inf, name) for name in model.inputs
    ]
    return with_archived_event(accepted_df).select(
        "patient_id",
        "record_id",
        "arrived_at",
        "event",
        model_output(model, feature_vector(model.inputs, event_feature)).alias("score"),
        F.coalesce(*bad_feature_exprs).alias("bad_feature"),
    )


def _batches_to_results(batches: DataFrame) -> DataFrame:
    """Convert batches to the analyzer's input format and locate the first invalid feature in each."""
    bad_feature = F.get(F.array_compact("members.bad_feature"), 0)
    return batches.withColumns(
        {
            "record_id": F.col("members")[0]["record_id"],
            "msg_key": F.col("patient_id"),
            "arrived_at": F.col("closed_at"),
            "batch_time": F.col("closed_at"),
            "batch_size": F.size("members"),
            "events": F.col("members.event"),
            "predictions": F.transform("members.score", prediction),
            "feature_name": bad_feature,
            "event_index": (
                F.array_position("members.bad_feature", bad_feature) - 1
            ).cast("int"),
        }
    )


def _build_quarantine_rows(validated_df: DataFrame, results: DataFrame) -> DataFrame:
    invalid_messages = rejected_messages(validated_df).withColumn(
        "stage", F.lit("validation")
    )
    invalid_batches = results.filter(F.isnotnull("feature_name")).select(
        "record_id",
        "msg_key",
        F.to_json(
            F.struct("patient_id", "events", "batch_size"), ISO_JSON_OPTIONS
        ).alias("payload"),
        "arrived_at",
        F.lit("inference").alias("stage"),
        F.lit("bad_feature").alias("reason"),
        "event_index",
        "feature_name",
        F.col("members.record_id").alias("record_ids"),
    )
    return invalid_messages.unionByName(invalid_batches, allowMissingColumns=True)


def _monitor_stored_feed(
    spark: SparkSession, data_dir: str, pace: TriggerPolicy
) -> str:
    run_dir = new_run_dir(spark, "monitoring")
    output_paths = [
        f"{run_dir}/{name}"
        for name in ("archive", "alerts", "quarantine", "checkpoint")
    ]
    run_monitoring(
        spark,
        table_path(data_dir, "sensor_raw"),
        *output_paths,
        table_path(data_dir, "model_store"),
        pace=pace,
    )
    return run_dir


def monitoring_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end job over the stored raw feed and return one row per archived batch."""
    run_dir = _monitor_stored_feed(spark, data_dir, WHOLE_INPUT)
    archive_df = read_output(spark, f"{run_dir}/archive", ARCHIVE).select(
        "record_id",
        "patient_id",
        "opened_at",
        "batch_size",
        F.array_max("predictions.score").alias("max_score"),
        "has_anomaly",
    )
    return with_alert_status(archive_df, f"{run_dir}/alerts").withColumnRenamed(
        "record_id", "first_record_id"
    )


def live_alert_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed with a half-second trigger until it is idle and return the alerts raised.

    The input is never marked complete, so wall-clock ticks flush the final batches.
    """
    run_dir = _monitor_stored_feed(
        spark, data_dir, TriggerPolicy(every_seconds=TICK_SECONDS, until_idle=True)
    )
    alert_schema = StructType(
        [
            ARCHIVE[name]
            for name in ("record_id", "patient_id", "batch_time", "emitted_at")
        ]
    )
    return read_output(
        spark, f"{run_dir}/alerts", alert_schema.add("anomaly_count", INT)
    ).select(*alert_schema.names)
