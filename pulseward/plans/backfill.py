"""Backfill the date partitions of the archive and alerts tables from stored readings."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.functions.predictions import (
    CRITICAL_THRESHOLD,
    critical_count,
    has_anomaly,
)
from pulseward.functions.times import (
    EPOCH_DATE,
    MICROS_PER_HOUR,
    seconds_to_micros,
    utc_date,
)
from pulseward.operators.alerts import build_alerts
from pulseward.operators.chunks import CHUNK_COLUMN, Chunks
from pulseward.operators.closing import WINDOW_SECONDS
from pulseward.operators.dedup import deduplicate_by_message_id
from pulseward.operators.enrichment import enrich
from pulseward.operators.scoring import event_predictions
from pulseward.operators.validation import is_valid_reading, validate_readings
from pulseward.operators.windows import tumbling_batches, window_start
from pulseward.schemas import READING, READING_FIELDS
from pulseward.sources.archives import EVENT_DATE, list_date_partitions
from pulseward.sources.model_store import load_model
from pulseward.sources.sinks import (
    truncate_partition,
    partition_values,
    replace_partitions,
)
from pulseward.sources.tables import read_output, table_path
from pulseward.sources.workspace import cached, new_run_dir


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of UTC dates. A bound of ``None`` leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def holds(self, instant: Column, window_micros: int = 1) -> Column:
        """Check whether the tumbling window containing ``instant`` starts in range. Supports predicate pushdown."""

        def first_window_start(epoch_day: int) -> Column:
            midnight_micros = epoch_day * 24 * MICROS_PER_HOUR
            return F.timestamp_micros(
                F.lit(midnight_micros + -midnight_micros % window_micros)
            )

        condition = F.lit(True)
        if self.first:
            condition &= instant >= first_window_start((self.first - EPOCH_DATE).days)
        if self.last:
            condition &= instant < first_window_start((self.last - EPOCH_DATE).days + 1)
        return condition

    def replace(self, rows: DataFrame, table: str, rebalance: bool = True) -> None:
        """Overwrite the table's partitions in this range with ``rows``, truncating any that receive no rows."""
        existing_partitions = set(
            list_date_partitions(
                rows.sparkSession, table, EVENT_DATE, self.first, self.last
            )
        )
        if not existing_partitions:
            replace_partitions(rows, table, [EVENT_DATE], rebalance)
            return
        with cached(rows):
            replace_partitions(rows, table, [EVENT_DATE], rebalance)
            written_partitions = {
                f"{EVENT_DATE}={day}" for day in partition_values(rows, EVENT_DATE)
            }
        for partition in sorted(existing_partitions - written_partitions):
            truncate_partition(rows.drop(EVENT_DATE), f"{table}/{partition}")


def run_backfill(
    spark: SparkSession,
    source: str,
    output: str,
    model_store: str,
    first_date: date | None = None,
    last_date: date | None = None,
    model_name: str = "current",
    window_seconds: float = WINDOW_SECONDS,
    threshold: float = CRITICAL_THRESHOLD,
) -> DataFrame:
    """Rebuild the ``archive``, ``alerts`` and ``quarantine`` tables from stored readings.

    Readings are validated, deduplicated, enriched, windowed by event time and scored. Partitions in
    the inclusive date range are overwritten with the same rows a full backfill would produce;
    other partitions are left unchanged. Returns the archive.
    """
    network = load_model(spark, model_store, model_name)
    readings = spark.read.schema(READING).parquet(source)
    date_range = DateRange(first_date, last_date)

    partition_time = F.coalesce("event_time", "arrived_at")
    invalid = validate_readings(
        readings.filter(~is_valid_reading() & date_range.holds(partition_time))
    ).drop("is_valid")
    date_range.replace(
        invalid.withColumn(EVENT_DATE, utc_date(partition_time)), f"{output}/quarantine"
    )

    in_range = date_range.holds(F.col("event_time"), seconds_to_micros(window_seconds))
    batches = (
        _batches_in_time_order(
            readings.filter(is_valid_reading()), in_range, window_seconds
        )
        .withColumn("predictions", event_predictions(network))
        .withColumns({"has_anomaly": has_anomaly(), "model_name": F.lit(network.name)})
        .withColumn(EVENT_DATE, utc_date("window_start"))
    )
    date_range.replace(batches, f"{output}/archive", rebalance=False)

    archive = read_output(spark, f"{output}/archive", batches.schema)
    backfilled = archive.filter(
        F.col(EVENT_DATE).between(
            str(first_date or date.min), str(last_date or date.max)
        )
    )
    date_range.replace(build_alerts(backfilled, threshold), f"{output}/alerts")
    return archive


def _batches_in_time_order(
    valid_readings: DataFrame, in_range: Column, window_seconds: float
) -> DataFrame:
    """Build batches range-partitioned by time, so one shuffle both groups the readings and clusters them by date."""
    start_col = window_start(window_seconds)
    batch_keys = valid_readings.filter(in_range).select(start_col, "patient_id")
    chunks = Chunks.of(batch_keys, ["window_start"], ["patient_id"], always_cut=True)
    enriched = enrich(
        chunks.deal(
            _deduplicate_readings(valid_readings, in_range).select("*", start_col)
        )
    )
    return tumbling_batches(
        enriched,
        F.struct("message_id", "event_time", *READING_FIELDS),
        window_seconds,
        [CHUNK_COLUMN],
    )


def _deduplicate_readings(valid_readings: DataFrame, in_range: Column) -> DataFrame:
    """Return the in-range readings that are the first arrival of their message id across all dates."""
    candidates = valid_readings.filter(in_range)
    out_of_range = valid_readings.filter(~in_range).select(
        "message_id", "arrived_at", "record_id", "event_time"
    )
    duplicates = out_of_range.join(
        candidates.select("message_id").distinct(), "message_id", "left_semi"
    )
    return deduplicate_by_message_id(
        candidates.unionByName(duplicates, allowMissingColumns=True)
    ).filter(in_range)


def monitoring_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the archive and alerts from all stored readings and return one row per batch."""
    source = table_path(data_dir, "sensor_readings")
    model_store = table_path(data_dir, "model_store")
    batches = run_backfill(
        spark, source, new_run_dir(spark, "backfill"), model_store
    ).select(
        "patient_id",
        "window_start",
        "event_date",
        "batch_size",
        F.array_max("predictions.score").alias("max_score"),
        "has_anomaly",
        critical_count().alias("anomaly_count"),
    )
    return batches.withColumn("alerted", F.col("anomaly_count") > 0)
