"""Idempotent writes to plain Parquet tables, safe to retry after a failure.

Assumes one writer per table at a time, and partition columns that are non-null dates or integers.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.sources.files import Location, OwnFolder
from pulseward.sources.tables import read_partitions

MICRO_BATCH = "micro_batch"

_STAGING = "_staging"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"


def overwrite_table(df: DataFrame, table: str, by: Sequence[str] = ()) -> None:
    """Overwrite an entire table. Raises FileExistsError if its directory contains unrelated entries."""
    allowed_prefixes = ("part-", "_", ".", *[f"{column}=" for column in by])
    unexpected = [
        name
        for name in Location(df.sparkSession, table).children()
        if not name.startswith(allowed_prefixes)
    ]
    if unexpected:
        raise FileExistsError(
            f"{table} is not a table of this job: it holds {unexpected[0]}"
        )
    df.write.option("partitionOverwriteMode", "static").parquet(
        table, "overwrite", list(by)
    )


def replace_partitions(
    df: DataFrame, table: str, by: Sequence[str], rebalance: bool = True
) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite.

    Rebalancing avoids small files while still splitting large partitions. Disable it to skip the
    shuffle when the data is already distributed by the partition column.
    """
    output_df = df.hint("rebalance", by[0]) if rebalance else df
    output_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        table, "overwrite", list(by)
    )


def truncate_partition(template_df: DataFrame, partition_dir: str) -> None:
    """Overwrite a partition with zero rows, which dynamic partition overwrite cannot do."""
    overwrite_table(template_df.filter(F.lit(False)), partition_dir)


def append_micro_batch(
    df: DataFrame, table: str, batch_id: int, by: Sequence[str] = ()
) -> None:
    """Append a micro-batch to a table in its own partitions, so that retries are idempotent."""
    if by:
        replace_partitions(
            df.withColumn(MICRO_BATCH, F.lit(batch_id)), table, [*by, MICRO_BATCH]
        )
    else:
        overwrite_table(df, f"{table}/{MICRO_BATCH}={batch_id}")


def append_micro_batch_atomically(df: DataFrame, table: str, batch_id: int) -> None:
    """Atomically append a micro-batch to a table that a downstream stream reads.

    The files are committed with a single rename and never rewritten on retry. The reader would
    treat rewritten files as new records, and a partial commit as out-of-order records.
    """
    table_dir = Location(df.sparkSession, table)
    batch_dir = table_dir / f"{MICRO_BATCH}={batch_id}"
    pending_dir = table_dir / f"_pending-{batch_id}"
    if not batch_dir.exists():
        overwrite_table(df, pending_dir.path)
        pending_dir.move_to(batch_dir)
    elif pending_dir.exists():
        # Object stores rename one file at a time, so resume the interrupted rename.
        for name in sorted(set(pending_dir.children()) - set(batch_dir.children())):
            (pending_dir / name).move_to(batch_dir / name)


def rewrite_partitions(
    df: DataFrame, table: str, by: Sequence[str], rebalance: bool = True
) -> None:
    """Overwrite partitions with rows derived from those same partitions.

    The rows are fully staged before the table is modified, so `recover_pending_rewrites` can
    complete an interrupted overwrite.
    """
    if not Location(df.sparkSession, table).exists():
        replace_partitions(df, table, by, rebalance)
        return
    staging_dir = OwnFolder(df.sparkSession, f"{table}/{_STAGING}/{uuid.uuid4().hex}")
    df.write.parquet((staging_dir / "rows").path)
    (staging_dir / _READY).write_text()
    replace_partitions(
        df.sparkSession.read.schema(df.schema).parquet((staging_dir / "rows").path),
        table,
        by,
        rebalance,
    )
    staging_dir.remove(first=_READY)


def recover_pending_rewrites(
    spark: SparkSession, table: str, by: Sequence[str]
) -> None:
    """Complete any rewrites interrupted in an earlier run. Call this before reading the table to update it."""
    staging_root = Location(spark, f"{table}/{_STAGING}")
    for staging_dir in (staging_root / name for name in staging_root.children()):
        if (staging_dir / _READY).exists() and not (staging_dir / _PUBLISHED).exists():
            replace_partitions(
                spark.read.parquet((staging_dir / "rows").path), table, by
            )
            (staging_dir / _PUBLISHED).write_text()


def partition_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values (dates or buckets) of a partition column."""
    return [row[0] for row in df.select(column).distinct().collect()]


def merge_into(
    updates_df: DataFrame,
    table: str,
    partition_col: str,
    merge_fn: Callable[[DataFrame], DataFrame],
    affected_partitions: Sequence | None = None,
) -> None:
    """Merge updates into a table, reading and rewriting only the affected partitions.

    ``merge_fn`` maps the existing rows of those partitions to their new contents and must be
    idempotent. Passing ``affected_partitions`` avoids an extra scan of the updates.
    """
    spark = updates_df.sparkSession
    recover_pending_rewrites(spark, table, [partition_col])
    existing_df = None
    if Location(spark, table).exists():
        affected_partitions = (
            partition_values(updates_df, partition_col)
            if affected_partitions is None
            else affected_partitions
        )
        existing_df = read_partitions(
            spark, table, updates_df.schema, partition_col, affected_partitions
        )
    if existing_df is None:
        replace_partitions(updates_df, table, [partition_col])
    else:
        rewrite_partitions(merge_fn(existing_df), table, [partition_col])


def upsert(
    updates_df: DataFrame, table: str, keys: Sequence[str], partition_col: str
) -> None:
    """Insert new rows and replace those with matching keys. The keys must determine the partition value."""

    def merge(existing_df: DataFrame) -> DataFrame:
        return existing_df.join(updates_df, list(keys), "left_anti").unionByName(
            updates_df
        )

    merge_into(updates_df, table, partition_col, merge)
