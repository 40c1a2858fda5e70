"""Stage intermediate results as Parquet tables in the shared directory.

Writing a table truncates lineage and survives executor loss. It also gives Spark size statistics,
so Spark broadcasts the table only when it is small, and can split skewed join keys otherwise.
"""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.sources.files import OwnFolder
from pulseward.sources.workspace import new_run_dir, session_settings

_SUCCESS_MARKER = "rows/_SUCCESS"
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # A single row can hold an entire block, so check the page size sooner than the default of 100 rows.
    "parquet.page.size.row.check.min": "2",
    # Keep row groups small: readers load thousands of rows per batch, which for large rows is a whole row group.
    "parquet.block.size": str(8 << 20),
}

# Upstream shuffle files are no longer needed once a table is written.
_WRITE_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Prevent Spark from re-sorting already sorted buckets on every read.
BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MiB, unless the session already sets a limit.

    Each task keeps several off-heap copies of a batch, and Spark's default allows 64 MiB.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "8m")


def _write(df: DataFrame, path: str) -> DataFrame:
    encoding_options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in df.dtypes
        if dtype == "binary"
    }
    with session_settings(df.sparkSession, _WRITE_CONF):
        df.write.options(**_PARQUET_OPTIONS, **encoding_options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_buckets(
    df: DataFrame, path: str, bucket_col: str, n_buckets: int
) -> DataFrame:
    """Write a bucketed, sorted table and read it back.

    Bucketing requires a catalog table. Its entry is dropped immediately, which leaves the files
    and the returned DataFrame usable.
    """
    spark = df.sparkSession
    table_name = f"staged_{uuid.uuid4().hex}"
    encoding_options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in df.dtypes
        if dtype == "binary"
    }
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = (
        df.write.options(**_PARQUET_OPTIONS, **encoding_options, path=path)
        .bucketBy(n_buckets, bucket_col)
        .sortBy(bucket_col)
    )
    try:
        with session_settings(spark, _WRITE_CONF):
            writer.saveAsTable(table_name, "parquet")
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def bucket_keys(spark: SparkSession, n_buckets: int) -> list[int]:
    """Return a distinct long key for each bucket. Consecutive keys would hash unevenly and leave some buckets empty."""
    n_candidates = 32 * n_buckets
    min_keys_df = (
        spark.range(n_candidates)
        .groupBy(F.pmod(F.hash("id"), F.lit(n_buckets)))
        .agg(F.min("id").alias("key"))
    )
    keys = sorted(row.key for row in min_keys_df.collect())
    return [*keys, *range(n_candidates, n_candidates + n_buckets - len(keys))]


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. The files are retained so that an operator's result can read them."""
    return _write(df, new_run_dir(df.sparkSession, label))


class Staging:
    """Context manager for temporary tables that are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, OwnFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.discard(*self._folders)

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a staging table and read it back, so that it is computed only once."""
        folder = OwnFolder(self._spark, new_run_dir(self._spark, "staged"))
        try:
            staged_df = _write(df, f"{folder.path}/rows")
        except Exception:
            folder.remove(first=_SUCCESS_MARKER)
            raise
        self._folders[staged_df] = folder
        return staged_df

    def bucketed(self, df: DataFrame, bucket_col: str, n_buckets: int) -> DataFrame:
        """Stage ``df`` as a bucketed table that can be grouped or joined on ``bucket_col`` without a shuffle."""
        folder = OwnFolder(self._spark, new_run_dir(self._spark, "staged"))
        try:
            staged_df = _write_buckets(df, f"{folder.path}/rows", bucket_col, n_buckets)
        except Exception:
            folder.remove(first=_SUCCESS_MARKER)
            raise
        self._folders[staged_df] = folder
        return staged_df

    def discard(self, *dfs: DataFrame) -> None:
        """Delete staged tables early. DataFrames that this staging area did not write are ignored."""
        for df in dfs:
            if folder := self._folders.pop(df, None):
                folder.remove(first=_SUCCESS_MARKER)
