"""Streaming aggregations that maintain small dashboard tables, independent of record order.

None of them uses a watermark, because late records must still be counted. State is one row per
hour, day or patient, and Spark aggregates map-side before updating it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulseward.functions.fields import null_if_empty
from pulseward.functions.predictions import (
    CRITICAL_THRESHOLD,
    critical_count,
    has_anomaly,
)
from pulseward.functions.times import MICROS_PER_HOUR, floor_time, utc_date
from pulseward.operators.dedup import first_row_per_group
from pulseward.operators.validation import is_valid_reading
from pulseward.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    READING,
    RESULT,
    STRING,
    TIMESTAMP,
    struct_of,
)
from pulseward.sources.payloads import BAD_JSON, NOT_OBJECT, decode_payloads
from pulseward.sources.sinks import (
    MICRO_BATCH,
    append_micro_batch,
    recover_pending_rewrites,
    merge_into,
    overwrite_table,
    rewrite_partitions,
    upsert,
)
from pulseward.sources.tables import read_output, stream_files, table_path
from pulseward.sources.topics import stream_messages
from pulseward.sources.workspace import cached, new_run_dir
from pulseward.streaming.redelivery import drop_redeliveries
from pulseward.streaming.runner import CATCH_UP, TriggerPolicy, run_stream

INGEST_HEALTH = struct_of(
    hour_start=TIMESTAMP,
    record_count=BIGINT,
    bad_json_count=BIGINT,
    not_object_count=BIGINT,
    object_count=BIGINT,
    payload_bytes=BIGINT,
    max_payload_bytes=BIGINT,
)
LATEST_VITALS = struct_of(
    patient_id=STRING,
    record_id=BIGINT,
    event_time=TIMESTAMP,
    heart_rate=DOUBLE,
    temperature=DOUBLE,
    oxygen_saturation=DOUBLE,
    reading_count=BIGINT,
)
ACTIVE_PATIENTS = struct_of(
    arrival_date=DATE, reading_count=BIGINT, patient_estimate=BIGINT
)
HOURLY_ALERTS = struct_of(
    hour_start=TIMESTAMP,
    batch_count=BIGINT,
    anomalous_count=BIGINT,
    alert_count=BIGINT,
    critical_count=BIGINT,
)

COMPACT_EVERY = 32

_PART = "part"

# 2**15 HyperLogLog registers give a standard error of 0.6%.
_SKETCH_BITS = 15


def _month_of(date: Column) -> Column:
    return F.trunc(date, "month")


def _run_upsert_stream(
    rows: DataFrame,
    key: str,
    part: Column,
    table: str,
    checkpoint: str,
    pace: TriggerPolicy,
) -> None:
    """Upsert the updated rows of a streaming aggregation into a table."""

    def process_batch(updates_df: DataFrame, _: int) -> None:
        # AQE is disabled for stateful streams, so repartition explicitly to colocate each output partition's rows.
        with cached(
            updates_df.withColumn(_PART, part).repartition(_PART)
        ) as partitioned_df:
            upsert(partitioned_df, table, [key], _PART)

    run_stream(rows, process_batch, checkpoint, pace, mode="update")


def _merge_hourly_totals(
    records: DataFrame, agg_exprs: Sequence[Column], table: str, batch_id: int
) -> None:
    """Merge a micro-batch into an hourly table. ``agg_exprs`` must work on both records and hourly aggregates."""
    metadata_cols = {
        MICRO_BATCH: F.lit(batch_id).cast("long"),
        _PART: _month_of(utc_date("hour_start")),
    }
    updates_df = (
        records.groupBy("hour_start").agg(*agg_exprs).withColumns(metadata_cols)
    )

    def merge(existing_df: DataFrame) -> DataFrame:
        # Keep retries idempotent: an hour tagged with this micro-batch's id has already been updated.
        combined_df = existing_df.unionByName(
            updates_df.join(existing_df, ["hour_start", MICRO_BATCH], "left_anti")
        )
        return combined_df.groupBy("hour_start", _PART).agg(
            *agg_exprs, F.max(MICRO_BATCH).alias(MICRO_BATCH)
        )

    with cached(updates_df):
        merge_into(updates_df, table, _PART, merge)


def run_ingest_health(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    pace: TriggerPolicy = CATCH_UP,
) -> None:
    """Maintain hourly volume and malformed-message metrics for a raw feed."""
    _, *sum_cols, max_col = INGEST_HEALTH.names
    agg_exprs = [
        *[F.sum(name).alias(name) for name in sum_cols],
        F.max(max_col).alias(max_col),
    ]

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        reason = F.col("reason")
        payload_bytes = F.zeroifnull(F.octet_length("payload")).cast("long")
        records = decode_payloads(messages, lambda _: {}).select(
            floor_time("arrived_at", MICROS_PER_HOUR).alias("hour_start"),
            F.lit(1).alias("record_count"),
            reason.eqNullSafe(BAD_JSON).cast("int").alias("bad_json_count"),
            reason.eqNullSafe(NOT_OBJECT).cast("int").alias("not_object_count"),
            reason.isNull().cast("int").alias("object_count"),
            payload_bytes.alias("payload_bytes"),
            payload_bytes.alias("max_payload_bytes"),
        )
        _merge_hourly_totals(records, agg_exprs, table, batch_id)

    run_stream(
        stream_messages(spark, source, pace.batch_limit),
        process_batch,
        checkpoint,
        pace,
    )


def run_latest_vitals(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    compact_every: int = COMPACT_EVERY,
    pace: TriggerPolicy = CATCH_UP,
) -> None:
    """Maintain each patient's latest valid reading by event time, so late data never overwrites newer data.

    The table is merge-on-read: each micro-batch writes only the updated patients, and
    `read_latest_vitals` merges the versions. Every ``compact_every`` micro-batches, all updates are
    compacted into the first partition and the other partitions are reused. ``compact_every`` must
    not change for an existing table.
    """

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        if batch_id % compact_every or not batch_id:
            overwrite_table(updates_df, f"{table}/{_PART}={batch_id % compact_every}")
            return
        recover_pending_rewrites(updates_df.sparkSession, table, [_PART])
        versions = (
            read_output(updates_df.sparkSession, table, LATEST_VITALS)
            .drop(_PART)
            .unionByName(updates_df)
        )
        rewrite_partitions(
            _latest_versions(versions).withColumn(_PART, F.lit(0)),
            table,
            [_PART],
            rebalance=False,
        )

    valid_df = stream_files(spark, source, READING, pace.batch_limit).filter(
        is_valid_reading()
    )
    latest_reading = F.max(
        F.struct(
            "event_time", "record_id", "heart_rate", "temperature", "oxygen_saturation"
        )
    )
    latest_df = valid_df.groupBy("patient_id").agg(
        latest_reading.alias("newest"), F.count("*").alias("reading_count")
    )
    run_stream(
        latest_df.select("patient_id", "newest.*", "reading_count"),
        process_batch,
        checkpoint,
        pace,
        mode="update",
    )


def read_latest_vitals(spark: SparkSession, table: str) -> DataFrame:
    """Read the table maintained by `run_latest_vitals` and return the latest row for each patient."""
    return _latest_versions(
        read_output(spark, table, LATEST_VITALS).select(*LATEST_VITALS.names)
    )


def _latest_versions(versions: DataFrame) -> DataFrame:
    return first_row_per_group(versions, ["patient_id"], [F.desc("reading_count")])


def run_active_patients(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    pace: TriggerPolicy = CATCH_UP,
) -> None:
    """Maintain daily reading counts and approximate distinct patient counts, using a fixed-size HLL sketch."""
    readings = stream_files(spark, source, READING, pace.batch_limit)
    sketch = F.hll_sketch_agg(null_if_empty("patient_id"), _SKETCH_BITS)
    daily_counts = readings.groupBy(utc_date("arrived_at").alias("arrival_date")).agg(
        F.count("*").alias("reading_count"),
        F.hll_sketch_estimate(sketch).alias("patient_estimate"),
    )
    _run_upsert_stream(
        daily_counts,
        "arrival_date",
        _month_of(F.col("arrival_date")),
        table,
        checkpoint,
        pace,
    )


def run_hourly_alerts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    threshold: float = CRITICAL_THRESHOLD,
    pace: TriggerPolicy = CATCH_UP,
) -> None:
    """Maintain hourly counts of batches, anomalies and alerts, deduplicating redelivered records."""
    agg_exprs = [F.sum(name).alias(name) for name in HOURLY_ALERTS.names[1:]]
    ledger_path = f"{checkpoint}/counted"

    def process_batch(records: DataFrame, batch_id: int) -> None:
        with cached(
            drop_redeliveries(records, ledger_path, "arrival_date", batch_id)
        ) as deduped_df:
            ledger_df = deduped_df.select(
                "record_id", "arrived_at", utc_date("arrived_at").alias("arrival_date")
            )
            append_micro_batch(ledger_df, ledger_path, batch_id, by=["arrival_date"])
            _merge_hourly_totals(deduped_df, agg_exprs, table, batch_id)

    results = stream_files(spark, source, RESULT, pace.batch_limit).select(
        "record_id",
        "arrived_at",
        floor_time(F.coalesce("batch_time", "arrived_at"), MICROS_PER_HOUR).alias(
            "hour_start"
        ),
        F.lit(1).alias("batch_count"),
        has_anomaly().cast("int").alias("anomalous_count"),
        critical_count(threshold).alias("critical_count"),
    )
    run_stream(
        results.withColumn("alert_count", F.least("critical_count", F.lit(1))),
        process_batch,
        checkpoint,
        pace,
    )


def _run_and_read_table(
    spark: SparkSession, job: Callable, source: str, schema: StructType
) -> DataFrame:
    run_dir = new_run_dir(spark, "dashboard")
    job(spark, source, f"{run_dir}/table", f"{run_dir}/checkpoint")
    return read_output(spark, f"{run_dir}/table", schema).select(*schema.names)


def ingest_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored raw feed and return the hourly ingestion metrics."""
    return _run_and_read_table(
        spark, run_ingest_health, table_path(data_dir, "sensor_raw"), INGEST_HEALTH
    )


def patient_latest_vitals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored readings and return each patient's latest vitals."""
    run_dir = new_run_dir(spark, "dashboard")
    run_latest_vitals(
        spark,
        table_path(data_dir, "sensor_readings"),
        f"{run_dir}/table",
        f"{run_dir}/checkpoint",
    )
    return read_latest_vitals(spark, f"{run_dir}/table")


def active_patients_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored readings and return the daily reading counts and active patient estimates."""
    return _run_and_read_table(
        spark,
        run_active_patients,
        table_path(data_dir, "sensor_readings"),
        ACTIVE_PATIENTS,
    )


def hourly_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored inference results and return the hourly alert counts."""
    return _run_and_read_table(
        spark,
        run_hourly_alerts,
        table_path(data_dir, "inference_result"),
        HOURLY_ALERTS,
    )
