"""Streaming jobs over typed readings: deduplication, tumbling windows and roster-enriched scoring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.functions.clinical import VITAL_RANGES
from pulseward.functions.fields import null_if_empty
from pulseward.functions.predictions import CRITICAL_THRESHOLD
from pulseward.functions.times import seconds_to_micros, shift_time
from pulseward.operators.closing import WINDOW_SECONDS
from pulseward.operators.dedup import drop_recent_duplicates
from pulseward.operators.roster import BODY_FIELDS, join_roster
from pulseward.operators.scoring import feature_vector, model_output, scorable_readings
from pulseward.operators.validation import is_valid_reading
from pulseward.operators.windows import window_start
from pulseward.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    READING,
    ROSTER,
    STRING,
    TIMESTAMP,
    struct_of,
)
from pulseward.sources.model_store import load_model
from pulseward.sources.sinks import append_micro_batch, append_micro_batch_atomically
from pulseward.sources.tables import read_output, stream_files, table_path
from pulseward.sources.workspace import cached, new_run_dir
from pulseward.streaming.arrival import Step, run_in_arrival_order
from pulseward.streaming.runner import CATCH_UP, WHOLE_INPUT, TriggerPolicy, run_stream

DEDUP_WINDOW_SECONDS = 600.0
ALLOWED_LATENESS_SECONDS = 10.0

WINDOW_SUMMARY = struct_of(
    patient_id=STRING,
    window_start=TIMESTAMP,
    reading_count=BIGINT,
    mean_heart_rate=DOUBLE,
    min_oxygen_saturation=DOUBLE,
    max_temperature=DOUBLE,
)

SCORED_READING = struct_of(
    record_id=BIGINT,
    patient_id=STRING,
    on_roster=BOOLEAN,
    plain_score=DOUBLE,
    score=DOUBLE,
    is_critical=BOOLEAN,
)


def run_resend_filter(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    memory_seconds: float = DEDUP_WINDOW_SECONDS,
    pace: TriggerPolicy = CATCH_UP,
) -> None:
    """Deduplicate readings by message id with a TTL of ``memory_seconds`` and append them to a table.

    Unlike with ``dropDuplicatesWithinWatermark``, every duplicate resets the TTL of its id.
    """
    ttl_micros = seconds_to_micros(memory_seconds)

    def process_step(readings: DataFrame, step: Step) -> None:
        combined_df = step.with_held(readings)
        append_micro_batch_atomically(
            drop_recent_duplicates(combined_df, ttl_micros), output, step.number
        )
        expires_at = shift_time("arrived_at", ttl_micros + 1)
        unexpired_df = combined_df.filter(
            null_if_empty("message_id").isNotNull() & ~step.has_reached(expires_at)
        )
        last_seen_df = unexpired_df.groupBy("message_id").agg(
            F.max("arrived_at").alias("arrived_at")
        )
        step.hold(last_seen_df.withColumn("due_at", expires_at))

    run_in_arrival_order(
        stream_files(spark, source, READING, whole=True), process_step, checkpoint, pace
    )


def reading_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored readings through the resend filter and return the deduplicated readings."""
    run_dir = new_run_dir(spark, "resends")
    run_resend_filter(
        spark,
        table_path(data_dir, "sensor_readings"),
        f"{run_dir}/passed",
        f"{run_dir}/checkpoint",
    )
    deduped_df = read_output(spark, f"{run_dir}/passed", READING)
    return deduped_df.select(
        "record_id",
        "message_id",
        "patient_id",
        "event_time",
        "arrived_at",
        "heart_rate",
    )


def run_window_summaries(
    spark: SparkSession,
    source: str,
    output: str,
    late: str,
    checkpoint: str,
    window_seconds: float = WINDOW_SECONDS,
    lateness_seconds: float = ALLOWED_LATENESS_SECONDS,
    pace: TriggerPolicy = CATCH_UP,
) -> None:
    """Aggregate valid readings per patient and event-time window, emitting each window once.

    A window is finalized once the stream's arrival time passes its end plus the allowed lateness.
    An event-time watermark would let one device with a fast clock make all other readings late,
    and would drop them. Here, late readings go to the ``late`` table instead. So do on-time readings
    that are read after their window was written, with ``reason`` set to ``window_written``.
    """
    close_offset_micros = seconds_to_micros(window_seconds + lateness_seconds) + 1
    window_keys = ("patient_id", "window_start")

    def process_step(readings: DataFrame, step: Step) -> None:
        valid_df = readings.filter(is_valid_reading()).select(
            "*", window_start(window_seconds)
        )
        closes_at = shift_time("window_start", close_offset_micros)
        is_written = step.had_reached(closes_at)
        if step.held_rows:
            state_df = step.held(
                "patient_id string, window_start timestamp, written boolean"
            )
            valid_df = valid_df.join(
                state_df.filter("written"), list(window_keys), "left"
            )
            is_written = is_written | F.col("written")
        reason = F.when(F.col("arrived_at") >= closes_at, "late").when(
            is_written, "window_written"
        )
        classified_df = valid_df.withColumn("reason", reason).drop("written")
        append_micro_batch(
            classified_df.filter(F.isnotnull("reason")), late, step.number
        )

        partial_agg_cols = (
            F.lit(1).cast("long").alias("reading_count"),
            *VITAL_RANGES,
            F.lit(False).alias("written"),
        )
        on_time_df = classified_df.filter(F.isnull("reason")).select(
            *window_keys, *partial_agg_cols
        )
        # Open windows are stored as partial aggregates, with heart_rate holding a running sum.
        windows = (
            step.with_held(on_time_df)
            .groupBy(*window_keys)
            .agg(
                F.sum("reading_count").alias("reading_count"),
                F.sum("heart_rate").alias("heart_rate"),
                F.min("oxygen_saturation").alias("oxygen_saturation"),
                F.max("temperature").alias("temperature"),
                F.max("written").alias("written"),
            )
        )
        with cached(windows):
            closed_windows = windows.filter(
                step.closes(closes_at) & ~F.col("written")
            ).drop("written")
            summaries = closed_windows.withColumn(
                "heart_rate", F.col("heart_rate") / F.col("reading_count")
            )
            append_micro_batch(
                summaries.toDF(*WINDOW_SUMMARY.names), output, step.number
            )
            # Windows flushed early at the end of input stay in state so that a later run cannot reopen them.
            unexpired_windows = windows.filter(~step.has_reached(closes_at))
            step.hold(
                unexpired_windows.withColumns(
                    {"written": F.col("written") | step.is_last, "due_at": closes_at}
                )
            )

    run_in_arrival_order(
        stream_files(spark, source, READING, whole=True), process_step, checkpoint, pace
    )


def tumbling_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored readings and return the tumbling window summaries."""
    run_dir = new_run_dir(spark, "windows")
    source = table_path(data_dir, "sensor_readings")
    run_window_summaries(
        spark,
        source,
        f"{run_dir}/windows",
        f"{run_dir}/late",
        f"{run_dir}/checkpoint",
        pace=WHOLE_INPUT,
    )
    return read_output(spark, f"{run_dir}/windows", WINDOW_SUMMARY).select(
        *WINDOW_SUMMARY.names
    )


def run_roster_scoring(
    spark: SparkSession,
    source: str,
    roster: str,
    output: str,
    checkpoint: str,
    model_store: str,
    model_name: str = "current",
    pace: TriggerPolicy = CATCH_UP,
) -> None:
    """Score valid readings twice: with missing body fields imputed from the roster, and with them zero-filled.

    The roster is reloaded for each micro-batch, so new admissions take effect without a restart.
    """
    model = load_model(spark, model_store, model_name)

    def impute_feature(name: str) -> Column:
        return (
            F.coalesce(name, f"roster.{name}") if name in BODY_FIELDS else F.col(name)
        )

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        enriched_df = join_roster(
            readings, readings.sparkSession.read.schema(ROSTER).parquet(roster)
        )
        score_cols = {
            "plain_score": model_output(model),
            "score": model_output(model, feature_vector(model.inputs, impute_feature)),
        }
        scored_df = enriched_df.withColumns(score_cols).withColumn(
            "is_critical", F.col("score") >= CRITICAL_THRESHOLD
        )
        append_micro_batch(
            scored_df.select(*SCORED_READING.names, "event_time"), output, batch_id
        )

    readings = scorable_readings(stream_files(spark, source, READING, pace.batch_limit))
    run_stream(
        readings.select("record_id", "patient_id", "event_time", *model.inputs),
        process_batch,
        checkpoint,
        pace,
    )


def roster_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored readings through roster scoring and return their scores."""
    run_dir = new_run_dir(spark, "roster-scoring")
    source = table_path(data_dir, "sensor_readings")
    roster = table_path(data_dir, "patient_roster")
    run_roster_scoring(
        spark,
        source,
        roster,
        f"{run_dir}/scores",
        f"{run_dir}/checkpoint",
        table_path(data_dir, "model_store"),
    )
    return read_output(spark, f"{run_dir}/scores", SCORED_READING).select(
        *SCORED_READING.names
    )
