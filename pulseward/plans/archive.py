"""Batch jobs for archive maintenance: rescoring and incremental merges."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulseward.functions.predictions import (
    CRITICAL_THRESHOLD,
    critical_count,
    event_count,
    has_anomaly,
)
from pulseward.functions.times import EPOCH_DATE, ISO_JSON_OPTIONS, utc_date
from pulseward.learning.dense import DenseNetwork
from pulseward.operators.alerts import build_alerts, build_archive_records
from pulseward.operators.dedup import first_row_per_group
from pulseward.operators.layout import broadcast_if_small
from pulseward.operators.scoring import event_predictions
from pulseward.schemas import (
    ARCHIVE,
    BIGINT,
    DATE,
    RESULT,
    STRING,
    TIMESTAMP,
    struct_of,
)
from pulseward.sources.archives import (
    BATCH_DATE,
    STREAMED,
    archive_layout,
    list_date_partitions,
)
from pulseward.sources.files import Location
from pulseward.sources.model_store import load_model
from pulseward.sources.sinks import (
    MICRO_BATCH,
    recover_pending_rewrites,
    merge_into,
    partition_values,
    replace_partitions,
    overwrite_table,
    rewrite_partitions,
)
from pulseward.sources.tables import (
    read_output,
    read_partitions,
    read_table,
    table_path,
)
from pulseward.sources.workspace import checkpoint_rows, new_run_dir

HISTORY_INCREMENTS = 3

_DELIVERY = struct_of(
    batch_key=STRING,
    record_id=BIGINT,
    arrived_at=TIMESTAMP,
    batch_date=DATE,
    key_date=DATE,
)


def rescore_records(records: DataFrame, network: DenseNetwork) -> DataFrame:
    """Rescore archive records, replacing their predictions, anomaly flag and model name."""
    scored = records.withColumn("predictions", event_predictions(network))
    return scored.withColumns(
        {"has_anomaly": has_anomaly(), "model_name": F.lit(network.name)}
    )


def run_rescore(
    spark: SparkSession,
    archive: str,
    alerts: str,
    model_store: str,
    model_name: str = "candidate",
    threshold: float = CRITICAL_THRESHOLD,
    first_date: date | None = None,
    last_date: date | None = None,
) -> None:
    """Rescore an archive in place and rebuild its alerts, one date partition at a time.

    Supports archives written by a stream, a backfill or a merge; any other layout is rejected before
    writing. Concurrent writes are not supported. Archive partitions whose records all have this
    model's name are not rewritten, so the job is resumable and idempotent.
    """
    network = load_model(spark, model_store, model_name)
    if Location(spark, f"{archive}/batches").exists():
        archive = f"{archive}/batches"
    layout = archive_layout(spark, archive)
    if layout is None:
        raise FileNotFoundError(f"there is no archive at {archive}")
    if archive_layout(spark, alerts) not in (None, layout):
        raise ValueError(f"{alerts} is not laid out like {archive}")
    recover_pending_rewrites(spark, archive, layout)

    for partition in list_date_partitions(
        spark, archive, layout[0], first_date, last_date
    ):
        records = spark.read.option("basePath", archive).parquet(
            f"{archive}/{partition}", mergeSchema=True
        )
        if not records.filter(~F.col("model_name").eqNullSafe(network.name)).isEmpty():
            rewrite_partitions(rescore_records(records, network), archive, layout)
        records = spark.read.parquet(f"{archive}/{partition}", mergeSchema=True)
        overwrite_table(
            build_alerts(records, threshold), f"{alerts}/{partition}", by=layout[1:]
        )


def archive_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the stored batches with the candidate model and report each batch's change in alert status."""
    run_dir = new_run_dir(spark, "rescore")
    network = load_model(spark, table_path(data_dir, "model_store"), "candidate")
    records = build_archive_records(
        read_table(spark, data_dir, "inference_result").dropDuplicates(["record_id"])
    )
    baseline = records.withColumns(
        {"old_critical_count": critical_count(), MICRO_BATCH: F.lit(0).cast("long")}
    )
    archived = rescore_records(baseline, network)
    replace_partitions(archived, f"{run_dir}/archive", STREAMED)
    archived = read_output(spark, f"{run_dir}/archive", archived.schema)
    replace_partitions(
        build_alerts(archived), f"{run_dir}/alerts", STREAMED, rebalance=False
    )
    had_alert = F.col("old_critical_count") > 0
    has_alert = F.col("new_critical_count") > 0
    change = (
        F.when(had_alert & has_alert, "kept")
        .when(had_alert, "withdrawn")
        .when(has_alert, "raised")
        .otherwise("none")
    )
    return archived.select(
        "record_id",
        "patient_id",
        "old_critical_count",
        F.col("predictions.score").alias("new_scores"),
        critical_count().alias("new_critical_count"),
    ).withColumn("alert_change", change)


def merge_results(results: DataFrame, output: str) -> None:
    """Upsert an increment of results into the ``batches`` table, which has one row per batch.

    Batches are keyed by patient, batch time and message ids, and the latest delivery is kept. Every
    delivery is logged in the ``deliveries`` table rather than in an array that could grow without
    bound. Both writes are idempotent, and increments can be applied in any order.

    Batches are partitioned by the date of their batch time or, if that is null, by their arrival date
    when first merged. An increment therefore rewrites only the partitions that contain its batches.
    """
    natural_key = F.struct("patient_id", "batch_time", "events.message_id")
    records = build_archive_records(results).select(
        *(
            "record_id",
            "patient_id",
            "batch_time",
            "arrived_at",
            "events",
            "predictions",
            "has_anomaly",
        ),
        "model_name",
        F.sha2(F.to_json(natural_key, ISO_JSON_OPTIONS), 256).alias("batch_key"),
        F.coalesce(utc_date("batch_time"), F.lit(EPOCH_DATE)).alias("key_date"),
    )
    dates = partition_values(records, "key_date")
    if not dates:
        return

    deliveries_path = f"{output}/deliveries"
    delivery_log = read_partitions(
        results.sparkSession, deliveries_path, _DELIVERY, "key_date", dates
    )
    date_lookup = checkpoint_rows(
        _resolve_partition_dates(records.filter(F.isnull("batch_time")), delivery_log)
    )
    date_counts = dict(date_lookup.groupBy(BATCH_DATE).count().collect())
    records = records.join(
        broadcast_if_small(date_lookup, sum(date_counts.values())), "batch_key", "left"
    )
    records = records.withColumn(BATCH_DATE, F.coalesce(BATCH_DATE, "key_date"))

    deliveries = records.select(*_DELIVERY.names).distinct()
    new_deliveries = (
        deliveries
        if delivery_log is None
        else deliveries.join(delivery_log, "record_id", "left_anti")
    )
    new_deliveries.hint("rebalance", "key_date").write.parquet(
        deliveries_path, "append", "key_date"
    )
    records = records.drop("key_date")

    def upsert(existing: DataFrame) -> DataFrame:
        return _latest_deliveries(existing.unionByName(records))

    merge_into(
        _latest_deliveries(records),
        f"{output}/batches",
        BATCH_DATE,
        upsert,
        sorted({*dates, *date_counts}),
    )


def _resolve_partition_dates(
    undated: DataFrame, delivery_log: DataFrame | None
) -> DataFrame:
    """Map each batch with a null batch time to its existing partition date, or else its earliest arrival date."""
    arrival_dates = undated.groupBy("batch_key").agg(
        utc_date(F.min("arrived_at")).alias(BATCH_DATE)
    )
    if delivery_log is None:
        return arrival_dates
    existing_dates = delivery_log.filter(F.col("key_date") == EPOCH_DATE).join(
        arrival_dates, "batch_key", "left_semi"
    )
    existing_dates = existing_dates.groupBy("batch_key").agg(
        F.min(BATCH_DATE).alias("home")
    )
    date_lookup = arrival_dates.join(existing_dates, "batch_key", "left")
    return date_lookup.select(
        "batch_key", F.coalesce("home", BATCH_DATE).alias(BATCH_DATE)
    )


def _latest_deliveries(deliveries: DataFrame) -> DataFrame:
    return first_row_per_group(
        deliveries, ["batch_key"], [F.desc("arrived_at"), F.desc("record_id")]
    )


def run_archive_merge(
    spark: SparkSession, source: str, output: str, increments: int = 1
) -> None:
    """Merge stored results into an archive, optionally splitting a large backlog into equal arrival-time ranges."""
    results = spark.read.schema(RESULT).parquet(source)
    first, last = results.agg(
        F.unix_micros(F.min("arrived_at")), F.unix_micros(F.max("arrived_at"))
    ).first()
    if first is None:
        return
    bounds = [
        F.timestamp_micros(F.lit(first + (last + 1 - first) * i // increments))
        for i in range(increments + 1)
    ]
    for start, end in pairwise(bounds):
        merge_results(
            results.filter(
                (F.col("arrived_at") >= start) & (F.col("arrived_at") < end)
            ),
            output,
        )


def read_merged_batches(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per batch of a merged archive, with its delivery count and first and last arrival times."""
    delivery_stats = (
        read_output(spark, f"{output}/deliveries", _DELIVERY)
        .groupBy("batch_key")
        .agg(
            F.count("*").alias("delivery_count"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )
    batches = read_output(
        spark, f"{output}/batches", StructType([*ARCHIVE, _DELIVERY["batch_key"]])
    ).select(
        "batch_key",
        "record_id",
        "patient_id",
        "batch_time",
        event_count().alias("event_count"),
        "has_anomaly",
    )
    return batches.join(delivery_stats, "batch_key").drop("batch_key")


def archive_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored results into an empty archive in several increments and return its batches."""
    run_dir = new_run_dir(spark, "merge")
    run_archive_merge(
        spark, table_path(data_dir, "inference_result"), run_dir, HISTORY_INCREMENTS
    )
    return read_merged_batches(spark, run_dir)
