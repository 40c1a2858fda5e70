"""Batch and streaming readers for Parquet tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from pulseward.schemas import EXPORT_ROW, TABLES
from pulseward.sources.files import Location

# Default per-core size limit for a micro-batch when a stream processes a backlog.
_BATCH_BYTES_PER_CORE = 64 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in the data directory. The path may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in `TABLES` using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_export(spark: SparkSession, table: str) -> DataFrame:
    """Read a typed study export. A null ``row_no`` is an error because splits and message IDs depend on it."""
    row_no = F.coalesce("row_no", F.raise_error(f"{table} has rows without a row_no"))
    return spark.read.schema(EXPORT_ROW).parquet(table).withColumn("row_no", row_no)


def read_output(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """Read a job's output table, or return an empty DataFrame if it does not exist yet."""
    if not Location(spark, table).exists():
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(table)


def read_partitions(
    spark: SparkSession, table: str, schema: StructType, column: str, values: Iterable
) -> DataFrame | None:
    """Read the given partitions without listing files in the others. Returns None if none of them exist."""
    existing_names = set(Location(spark, table).children())
    partition_dirs = [
        f"{table}/{name}"
        for value in values
        if (name := f"{column}={value}") in existing_names
    ]
    if not partition_dirs:
        return None
    return spark.read.schema(schema).option("basePath", table).parquet(*partition_dirs)


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None, whole: bool = False
) -> DataStreamReader:
    """Build a stream reader that processes each file once, oldest first. ``whole`` disables the per-trigger limit."""
    # With the default maxFileAge, Spark would skip a file moved in a week after it was written.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if whole:
        return reader
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger",
        _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    whole: bool = False,
) -> DataFrame:
    """Stream all Parquet files at or under a path, recursively."""
    return (
        file_stream_reader(spark, files_per_batch, whole)
        .schema(schema)
        .parquet(path, recursiveFileLookup=True)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a local relation from a few driver-side rows, such as model coefficients."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
