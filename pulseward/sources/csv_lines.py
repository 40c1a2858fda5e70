"""Line-level CSV utilities: read and number lines, split them into fields, and extract headers.

Exports are read as plain text because Spark's CSV reader silently repairs malformed quoting,
supports only one null marker, drops empty lines without counting them and applies one header to
all files.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseward.operators.layout import broadcast_if_small
from pulseward.schemas import CSV_LINE
from pulseward.sources.payloads import SPECIAL_NAMES
from pulseward.sources.tables import file_stream_reader
from pulseward.sources.workspace import checkpoint_rows

NULL_MARKERS = ("", "NA", "N/A", "NaN", "null")

_CSV_FILE_GLOB = "*.{[cC][sS][vV],[cC][sS][vV].gz}"
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_MAX_BASE_LINE_ID = 2**63 - 2**32


def read_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's CSV files as text lines for `with_line_numbers`. Large files are split across tasks."""
    return _with_file_metadata(
        spark.read.text(input_dir, pathGlobFilter=_CSV_FILE_GLOB)
    )


def stream_text(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream CSV files as text lines as they arrive in a directory. A file never spans micro-batches."""
    return _with_file_metadata(
        file_stream_reader(spark, files_per_batch).text(
            input_dir, pathGlobFilter=_CSV_FILE_GLOB
        )
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    # The file name is URI-encoded, so a plus sign is literal and must not be decoded as a space.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return text_df.select(file_name, "_metadata.file_block_start", "value").toDF(
        "file_name", "split_start", "line_text"
    )


def with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add a per-file ``line_no`` and a ``line_id`` derived from the line number and file name.

    Both are independent of how files are split and of which other files are read. A file's IDs are
    consecutive, offset by a 64-bit hash of its name. Only one row per input split is shuffled.
    """
    lines = checkpoint_rows(
        text_df.withColumn("position", F.monotonically_increasing_id())
    )
    split_keys = ["file_name", "split_start"]
    split_stats = lines.groupBy(*split_keys).agg(
        F.max("position").alias("last"), F.count("*").alias("lines")
    )
    running_total = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = checkpoint_rows(
        split_stats.select(*split_keys, (running_total - F.col("last")).alias("shift"))
    )
    return (
        lines.join(broadcast_if_small(offsets, offsets.count()), split_keys)
        .withColumn("line_no", (F.col("position") + F.col("shift")).cast("int"))
        .withColumn(
            "line_id",
            F.least(F.xxhash64("file_name"), F.lit(_MAX_BASE_LINE_ID))
            + F.col("line_no"),
        )
        .select(*CSV_LINE.names)
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    unquoted_fields = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")),
        unquote,
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), unquoted_fields
    )


def field_values(line: Column) -> Column:
    """Split a line with `split_fields` and replace null markers with null."""
    return F.transform(
        split_fields(line), lambda field: F.when(~field.isin(*NULL_MARKERS), field)
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first non-empty line as ``header_text`` and its canonical column names as ``header``."""

    def canonicalize(name: Column) -> Column:
        special_names = F.create_map(
            *[F.lit(text) for pair in SPECIAL_NAMES.items() for text in pair]
        )
        return F.coalesce(special_names[name], F.translate(F.lower(name), " ()", "_"))

    first_line = F.min(F.struct("line_no", "line_id", "line_text"))["line_text"].alias(
        "header_text"
    )
    headers = (
        lines.filter(F.col("line_text") != "").groupBy("file_name").agg(first_line)
    )
    return headers.withColumn(
        "header", F.transform(split_fields(F.col("header_text")), canonicalize)
    )


def header_index(name: Column | str) -> Column:
    """Return the zero-based index of the last column with this canonical name, or null if absent."""
    return F.array_size("header") - F.nullifzero(
        F.array_position(F.reverse("header"), name)
    ).cast("int")
