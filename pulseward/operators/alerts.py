"""Build archive records, alerts and alert episodes from scored batches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseward.functions.fields import resolve_patient_id
from pulseward.functions.predictions import (
    CRITICAL_THRESHOLD,
    critical_predictions,
    has_anomaly,
)
from pulseward.functions.times import (
    ISO_JSON_OPTIONS,
    floor_time,
    seconds_to_micros,
    shift_time,
    utc_date,
)

ARCHIVE_DATE = "archive_date"
EPISODE_GAP_SECONDS = 60

_ALERT_FIELDS = ("anomaly_count", "anomalies", "events", "predictions")
_STORAGE_FIELDS = ("events", "predictions", "has_anomaly")


def build_archive_records(
    scored_batches: DataFrame,
    model_name: str | None = None,
    opened_at: Column | None = None,
) -> DataFrame:
    """Convert scored batches to archive records, filling in missing values and adding the emission timestamp."""
    return scored_batches.select(
        "record_id",
        resolve_patient_id().alias("patient_id"),
        F.zeroifnull("batch_size").alias("batch_size"),
        F.lit(opened_at).cast("timestamp").alias("opened_at"),
        "batch_time",
        "arrived_at",
        F.current_timestamp().alias("emitted_at"),
        F.lit(model_name).cast("string").alias("model_name"),
        F.coalesce("events", F.array()).alias("events"),
        F.coalesce("predictions", F.array()).alias("predictions"),
        has_anomaly().alias("has_anomaly"),
        utc_date("arrived_at").alias(ARCHIVE_DATE),
    )


def build_alerts(
    records: DataFrame, threshold: float = CRITICAL_THRESHOLD
) -> DataFrame:
    """Return the records that have critical predictions, listing those predictions in ``anomalies``."""
    anomalous_records = records.filter("has_anomaly").withColumn(
        "anomalies", critical_predictions(threshold)
    )
    candidate_alerts = anomalous_records.withColumns(
        {"anomaly_count": F.size("anomalies"), "msg_key": F.col("patient_id")}
    )
    return candidate_alerts.filter(F.col("anomaly_count") > 0).drop("has_anomaly")


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Serialise alerts as JSON messages keyed by patient, for the consumer that pages the ward."""
    return _select_message_columns(
        alerts.withColumn("payload", _json_payload(_ALERT_FIELDS))
    )


def storage_messages(records: DataFrame) -> DataFrame:
    """Serialise archive records as JSON messages keyed by patient, for an external archive."""
    return _select_message_columns(
        records.withColumn("payload", _json_payload(_STORAGE_FIELDS))
    )


def topic_messages(
    records: DataFrame, threshold: float = CRITICAL_THRESHOLD
) -> DataFrame:
    """Build alert and storage messages in a single pass, tagging each with its ``topic``."""
    with_anomalies = records.withColumn("anomalies", critical_predictions(threshold))
    alert_payload = F.when(F.col("anomaly_count") > 0, _json_payload(_ALERT_FIELDS))
    payloads_by_topic = F.create_map(
        F.lit("alerts"), alert_payload, F.lit("storage"), _json_payload(_STORAGE_FIELDS)
    )
    messages = with_anomalies.withColumn("anomaly_count", F.size("anomalies"))
    messages = messages.select(
        "*", F.explode(payloads_by_topic).alias("topic", "payload")
    )
    return _select_message_columns(messages.filter(F.isnotnull("payload")), "topic")


def _json_payload(fields: tuple[str, ...]) -> Column:
    return F.to_json(
        F.struct(
            "patient_id", F.col("emitted_at").alias("timestamp"), "batch_size", *fields
        ),
        ISO_JSON_OPTIONS,
    )


def _select_message_columns(records: DataFrame, *extra_cols: str) -> DataFrame:
    return records.select(
        "record_id",
        F.col("patient_id").alias("msg_key"),
        "payload",
        "arrived_at",
        *extra_cols,
    )


def sessionise_alerts(
    alerts: DataFrame, gap_seconds: float = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Group each patient's alerts into episodes separated by more than ``gap_seconds`` of inactivity.

    Requires ``alert_time``, ``critical_count`` and ``max_score``. Alerts are pre-aggregated into
    ``gap_seconds``-wide time buckets, which cannot contain an episode boundary. The window function
    then processes one row per bucket, however often a patient's alerts fire.
    """
    gap_micros = seconds_to_micros(gap_seconds)
    aggregations = [
        F.sum("critical_count").alias("critical_count"),
        F.max("max_score").alias("max_score"),
    ]
    time_buckets = alerts.groupBy(
        "patient_id", floor_time("alert_time", gap_micros)
    ).agg(
        F.min("alert_time").alias("started_at"),
        F.max("alert_time").alias("ended_at"),
        F.count("*").alias("alert_count"),
        *aggregations,
    )
    patient_window = Window.partitionBy("patient_id").orderBy("started_at")
    is_new_episode = F.col("started_at") > shift_time(
        F.lag("ended_at").over(patient_window), gap_micros
    )
    return (
        time_buckets.withColumn("after_pause", is_new_episode)
        .withColumn("episode", F.count_if("after_pause").over(patient_window))
        .groupBy("patient_id", "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("alert_count").alias("alert_count"),
            *aggregations,
        )
        .drop("episode")
    )
