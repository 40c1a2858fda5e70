"""Repartitioning and broadcast helpers that parallelize expensive row operations and avoid shuffling small tables."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.sources.files import Location

MAX_BROADCAST_ROWS = 1_000_000

_SMALL_BYTES_PER_CORE = 16 << 20
# Ratio of a micro-batch's largest task input to the per-core average above which a shuffle is worth its cost.
_MAX_SKEW_RATIO = 1.25


def repartition_to_cores(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a scan of a few files across all cores, unless it already has enough parallelism.

    Passing columns that identify a row avoids the sort Spark runs before round-robin partitioning.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or df.rdd.getNumPartitions() > 2 * cores
        or _has_enough_parallelism(df, cores)
    ):
        return df
    return df.repartition(cores, *key_cols)


def _has_enough_parallelism(df: DataFrame, cores: int) -> bool:
    """Return whether a scan can use all cores. Micro-batches list no input files, so their partitions are inspected."""
    if files := df.inputFiles():
        return len(files) >= cores
    total_bytes = max_partition_bytes = 0
    for partition in df.rdd._jrdd.partitions():
        while (
            partition_type := partition.getClass().getSimpleName()
        ) == "UnionPartition":
            partition = partition.parentPartition()
        if partition_type != "FilePartition":
            return False
        splits = list(partition.files())
        total_bytes += sum(split.length() for split in splits)
        # Use the full file size: a file with a single row group has all of its rows in one split.
        max_partition_bytes = max(
            max_partition_bytes, sum(split.fileSize() for split in splits)
        )
    return 0 < max_partition_bytes <= _MAX_SKEW_RATIO * total_bytes / cores


def repartition_file_scan(df: DataFrame, *key_cols: str) -> DataFrame:
    """Like `repartition_to_cores` for a plain file scan, using file count and size to avoid planning the query."""
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    file_sizes = (Location(spark, unquote(file)).size() for file in files)
    if len(files) >= cores or sum(file_sizes) > cores * _SMALL_BYTES_PER_CORE:
        return df
    return df.repartition(cores, *key_cols)


def is_small_scan(df: DataFrame) -> bool:
    """Return whether a scan's estimated size per core is small. False if the size is unknown, as for a Kafka topic."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= cores * _SMALL_BYTES_PER_CORE
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most `MAX_BROADCAST_ROWS`. Assumes narrow rows."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df
