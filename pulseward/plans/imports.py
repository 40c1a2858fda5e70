"""Import CSV exports as readings, allowing the columns and their order to vary between files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.functions.fields import stable_id
from pulseward.functions.numbers import DECIMAL_TEXT, finite_or_null
from pulseward.operators.layout import repartition_to_cores
from pulseward.operators.roster import VITAL_DEFAULTS
from pulseward.schemas import CSV_LINE, READING_FIELDS
from pulseward.sources.csv_lines import (
    field_values,
    file_headers,
    with_line_numbers,
    header_index,
    read_text,
)
from pulseward.sources.tables import read_output, read_table
from pulseward.sources.workspace import cached, new_run_dir

# Default value for each vital sign, used when a file has no column for it.
IMPORT_VITAL_DEFAULTS = {**VITAL_DEFAULTS, "respiratory_rate": 16}

_READING_COLUMNS = (
    "line_id",
    "file_name",
    "message_id",
    "patient_id",
    "recorded_at",
    *IMPORT_VITAL_DEFAULTS,
)
_KNOWN_HEADER_NAMES = ("patient_id", "timestamp", *IMPORT_VITAL_DEFAULTS)


def parse_readings(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into readings, skipping headers and empty lines. Invalid lines get a rejection ``reason``.

    Columns outside the reading schema are kept in the ``other_columns`` map, keyed by canonical name.
    """
    other_names = F.array_except("header", F.lit(list(_KNOWN_HEADER_NAMES)))
    headers = file_headers(lines).withColumns(
        {
            "places": F.struct(
                *[header_index(name).alias(name) for name in _KNOWN_HEADER_NAMES]
            ),
            "other_places": F.map_from_arrays(
                other_names, F.transform(other_names, lambda n: header_index(n))
            ),
        }
    )
    line = F.col("line_text")
    data_lines = (
        repartition_to_cores(lines, "line_id")
        .join(headers, "file_name")
        .filter((line != "") & (line != F.col("header_text")))
    )

    def get_field(name: str) -> Column:
        return F.get("fields", F.col("places")[name])

    def parse_vital(name: str) -> Column:
        parsed_value = F.when(
            get_field(name).rlike(rf"\A{DECIMAL_TEXT}\z"), get_field(name)
        ).cast("double")
        return F.when(
            F.col("places")[name].isNull(), IMPORT_VITAL_DEFAULTS[name]
        ).otherwise(parsed_value)

    reason = (
        F.when(F.isnull("header"), "broken_header")
        .when(F.isnull("places.patient_id"), "no_patient_column")
        .when(F.isnull("fields"), "broken_quoting")
        .when(F.size("fields") != F.size("header"), "wrong_field_count")
        .when(
            F.greatest(
                *[
                    F.isnull(name) & get_field(name).isNotNull()
                    for name in IMPORT_VITAL_DEFAULTS
                ]
            ),
            "unreadable_number",
        )
    )
    derived_columns = {
        "message_id": stable_id("file_name", "line_id"),
        "patient_id": get_field("patient_id"),
        "recorded_at": get_field("timestamp"),
        "other_columns": F.transform_values(
            "other_places", lambda _, index: F.get("fields", index)
        ),
        "reason": reason,
    }
    return (
        data_lines.withColumn("fields", field_values(line))
        .withColumns({name: parse_vital(name) for name in IMPORT_VITAL_DEFAULTS})
        .withColumns(
            {
                name: finite_or_null(name).try_cast(READING_FIELDS[name])
                for name in IMPORT_VITAL_DEFAULTS
            }
        )
        .withColumns(derived_columns)
        .select(
            *_READING_COLUMNS,
            "other_columns",
            "line_no",
            F.when(F.isnotnull("reason"), line).alias("line_text"),
            "reason",
        )
    )


def import_lines(lines: DataFrame, output: str) -> DataFrame:
    """Append lines not yet imported to the ``readings`` and ``quarantine`` tables, and return ``readings``."""
    spark = lines.sparkSession

    def append_new_rows(df: DataFrame, path: str) -> DataFrame:
        df.join(
            read_output(spark, path, "line_id long"), "line_id", "left_anti"
        ).write.parquet(path, "append")
        return read_output(spark, path, df.schema)

    with cached(parse_readings(lines)) as parsed:
        append_new_rows(
            parsed.filter(F.isnotnull("reason")).select(*CSV_LINE.names, "reason"),
            f"{output}/quarantine",
        )
        return append_new_rows(
            parsed.filter(F.isnull("reason")).select(
                *_READING_COLUMNS, "other_columns"
            ),
            f"{output}/readings",
        )


def run_readings_import(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Import a directory of CSV files as readings, matching columns by header name. Reruns are idempotent."""
    return import_lines(with_line_numbers(read_text(spark, source)), output)


def csv_readings_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the stored CSV exports and return the readings, each with a deterministic message ID."""
    return import_lines(
        read_table(spark, data_dir, "vitals_csv"), new_run_dir(spark, "import")
    ).select(*_READING_COLUMNS)
