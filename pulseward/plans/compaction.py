"""Compact the small files in a streaming archive into a few large files per date partition."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.operators.alerts import ARCHIVE_DATE
from pulseward.sources.archives import STREAMED, archive_layout, list_date_partitions
from pulseward.sources.files import Location, OwnFolder
from pulseward.sources.sinks import (
    MICRO_BATCH,
    recover_pending_rewrites,
    overwrite_table,
)

TARGET_FILE_BYTES = 128 << 20

# Compacted records use a micro-batch id lower than any real one, so streaming jobs can still find them.
_COMPACTED_PARTITION = f"{MICRO_BATCH}=-1"
_STAGING = "_compacting"
_READY = "_READY"
_SUPERSEDED = "_SUPERSEDED"


def run_compaction(
    spark: SparkSession,
    archive: str,
    target_bytes: int = TARGET_FILE_BYTES,
    first_date: date | None = None,
    last_date: date | None = None,
) -> None:
    """Compact a streaming archive. Partitions in the date range must have no concurrent writers.

    A partition is skipped if it has at most one file per half ``target_bytes`` of data, plus one. Each
    partition is fully staged before it is replaced, so an interrupted run can be retried without data loss.
    """
    staging = Location(spark, f"{archive}/{_STAGING}")
    layout = archive_layout(spark, archive)
    if layout not in (None, STREAMED):
        raise ValueError(
            f"{archive} was not written by a stream, and needs no compaction"
        )
    recover_pending_rewrites(spark, archive, STREAMED)
    listings = [
        list_date_partitions(spark, table, ARCHIVE_DATE, first_date, last_date)
        for table in (archive, staging.path)
    ]
    for partition in sorted(set().union(*listings)):
        partition_dir = Location(spark, f"{archive}/{partition}")
        # Small files are mostly overhead, so the first pass can overestimate the number of output files.
        while (pending := _pending_compactions(staging / partition)) or not _is_compact(
            partition_dir, target_bytes
        ):
            _compact(partition_dir, pending, staging / partition, target_bytes)


def _is_compact(partition_dir: Location, target_bytes: int) -> bool:
    file_sizes = partition_dir.file_sizes("*/part-*")
    return len(file_sizes) <= 1 + 2 * sum(file_sizes) / target_bytes


def _pending_compactions(staging: Location) -> list[Location]:
    attempts = (staging / name for name in staging.children())
    return [
        attempt
        for attempt in attempts
        if (attempt / _READY).exists() and not (attempt / _SUPERSEDED).exists()
    ]


def _compact(
    partition_dir: Location,
    pending: list[Location],
    staging: Location,
    target_bytes: int,
) -> None:
    """Compact one date partition, recovering records found only in the staged output of interrupted runs."""
    records: DataFrame | None = None
    size_bytes = 0
    for source in (partition_dir, *pending):
        if file_sizes := source.file_sizes("*/part-*"):
            df = partition_dir.spark.read.parquet(source.path, mergeSchema=True).drop(
                MICRO_BATCH
            )
            if records is not None:
                df = records.unionByName(
                    df.join(records, "record_id", "left_anti"), allowMissingColumns=True
                )
            records = df
            size_bytes = max(size_bytes, sum(file_sizes))

    attempt_dir = OwnFolder(partition_dir.spark, (staging / uuid.uuid4().hex).path)
    if records is not None:
        repartitioned = records.repartitionByRange(
            max(1, size_bytes // target_bytes), "arrived_at", "record_id"
        )
        repartitioned.sortWithinPartitions("arrived_at").write.parquet(
            (attempt_dir / _COMPACTED_PARTITION).path
        )
        (attempt_dir / _READY).write_text()
        overwrite_table(
            records.filter(F.lit(False)).withColumn(MICRO_BATCH, F.lit(0)),
            partition_dir.path,
            [MICRO_BATCH],
        )
        (attempt_dir / _COMPACTED_PARTITION).move_to(
            partition_dir / _COMPACTED_PARTITION
        )
    for pending_dir in pending:
        (pending_dir / _SUPERSEDED).write_text()
    attempt_dir.remove(first=_READY)
