"""Replay stored readings into per-patient batches using different window closing rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.functions.fields import resolve_patient_id
from pulseward.functions.times import seconds_between
from pulseward.operators.anchored import (
    assign_batches,
    collect_batches,
    with_batch_details,
)
from pulseward.operators.closing import ClosingRule
from pulseward.operators.validation import is_valid_reading
from pulseward.operators.windows import tumbling_batches
from pulseward.sources.tables import read_table

WINDOW_SWEEP_SECONDS = (1, 3, 10, 60)


def _read_timeline(spark: SparkSession, data_dir: str, time: str) -> DataFrame:
    readings = read_table(spark, data_dir, "sensor_readings").filter(
        F.col(time).isNotNull()
    )
    return readings.select(resolve_patient_id().alias("patient_id"), time, "record_id")


def anchored_batches_event_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build batches that open on a reading and close on the first reading at least one window length later."""
    batches = collect_batches(
        _read_timeline(spark, data_dir, "event_time"),
        "event_time",
        ClosingRule.on_reading(),
    )
    return batches.select(
        "patient_id",
        "batch_no",
        "opened_at",
        F.col("last_time").alias("last_event_time"),
        F.size("members").alias("batch_size"),
        F.col("members.record_id").alias("record_ids"),
        F.col("closed_at").isNotNull().alias("is_closed"),
    )


def anchored_batches_timer_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's batch and index within it, closing batches exactly one window length after they open."""
    assigned = with_batch_details(
        _read_timeline(spark, data_dir, "event_time"),
        "event_time",
        ClosingRule.on_timer(),
    )
    return assigned.select(
        "record_id", "patient_id", "batch_no", "opened_at", "event_index", "batch_size"
    )


def tumbling_window_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each patient's valid readings, in order, into tumbling event-time windows."""
    valid_readings = read_table(spark, data_dir, "sensor_readings").filter(
        is_valid_reading()
    )
    return tumbling_batches(valid_readings, F.col("heart_rate")).withColumnRenamed(
        "events", "heart_rates"
    )


def window_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare batch sizes and wait times across window lengths."""
    rules = {
        str(seconds): ClosingRule.on_timer(seconds) for seconds in WINDOW_SWEEP_SECONDS
    }
    assigned = assign_batches(
        _read_timeline(spark, data_dir, "arrived_at"), "arrived_at", **rules
    )
    members = assigned.unpivot("arrived_at", list(rules), "rule", "batch").select(
        F.col("rule").cast("int").alias("window_seconds"), "arrived_at", "batch.*"
    )
    # Event indexes are enough to count batches: all have index 0, and only multi-reading batches have index 1.
    batch_count, multi_reading_count = (
        F.count_if(F.col("event_index") == index) for index in (0, 1)
    )
    return members.groupBy("window_seconds").agg(
        batch_count.alias("batch_count"),
        (batch_count - multi_reading_count).alias("single_count"),
        (F.count("*") / batch_count).alias("mean_batch_size"),
        (F.max("event_index").cast("long") + 1).alias("max_batch_size"),
        F.avg(
            F.col("window_seconds") - seconds_between("opened_at", "arrived_at")
        ).alias("mean_wait_seconds"),
    )
