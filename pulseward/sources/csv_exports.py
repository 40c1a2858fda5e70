"""Parse CSV study exports against the declared schema. Each line is skipped, rejected with a reason, or loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from pulseward.functions.numbers import DECIMAL_TEXT, INTEGER_TEXT
from pulseward.operators.layout import repartition_to_cores
from pulseward.schemas import EXPORT_FIELDS
from pulseward.sources.csv_lines import field_values, file_headers, header_index

HEADER_START = "Patient ID,"

SKIPPED, LOADED = "skipped", "loaded"

# Maps schema field names to canonical header names where the two differ.
_HEADER_NAMES = {
    "patient_no": "patient_id",
    "recorded_at": "timestamp",
    "derived_hrv": "hrv",
    "derived_pulse_pressure": "pulse_pressure",
    "derived_bmi": "bmi",
    "derived_map": "map",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines using the standard column order.

    Adds the typed columns and an ``outcome``: skipped, loaded, or the rejection reason. The raw
    text is retained only for rejected lines.
    """
    field_indexes = {name: F.lit(index) for index, name in enumerate(EXPORT_FIELDS)}
    return _parse(
        repartition_to_cores(lines),
        field_indexes,
        F.lit(len(field_indexes)),
        F.lit(False),
    )


def parse_by_header(lines: DataFrame) -> DataFrame:
    """Parse numbered lines like `parse_lines`, taking the column order from each file's header.

    Fields missing from the header are null. A file whose first line contains no known column name
    is treated as headerless and parsed in the standard order.
    """
    aliases = {name: _HEADER_NAMES.get(name, name) for name in EXPORT_FIELDS}
    header_indexes = {
        name: F.coalesce(header_index(aliases[name]), header_index(name))
        for name in EXPORT_FIELDS
    }
    headers = file_headers(lines).filter(
        F.coalesce(*header_indexes.values()).isNotNull()
    )
    headers = headers.select(
        "file_name", "header_text", F.size("header"), F.array(*header_indexes.values())
    )
    joined = repartition_to_cores(lines).join(
        headers.toDF("file_name", "header_text", "width", "places"), "file_name", "left"
    )
    field_indexes = {
        name: F.when(F.isnull("places"), index).otherwise(F.col("places")[index])
        for index, name in enumerate(header_indexes)
    }
    parsed = _parse(
        joined,
        field_indexes,
        F.coalesce("width", F.lit(len(field_indexes))),
        F.col("line_text") == F.col("header_text"),
    )
    return parsed.drop("header_text", "width", "places")


def _parse(
    lines: DataFrame,
    field_indexes: dict[str, Column],
    field_count: Column,
    is_header: Column,
) -> DataFrame:
    line = F.col("line_text")
    raw_cols = {name: F.get("fields", index) for name, index in field_indexes.items()}
    typed_cols = {
        name: raw_cols[name].try_cast(data_type)
        for name, data_type in EXPORT_FIELDS.items()
    }
    integer_fields = [
        name
        for name, data_type in EXPORT_FIELDS.items()
        if isinstance(data_type, IntegralType)
    ]
    numeric_fields = [
        name
        for name, data_type in EXPORT_FIELDS.items()
        if isinstance(data_type, NumericType)
    ]
    pattern = ",".join(
        f"(?:{INTEGER_TEXT if name in integer_fields else DECIMAL_TEXT})?"
        for name in numeric_fields
    )
    is_parseable = F.array_join(
        F.array(*[raw_cols[name] for name in numeric_fields]), ",", ""
    ).rlike(rf"\A{pattern}\z")
    has_overflow = F.greatest(
        *[F.isnull(name) & raw_cols[name].isNotNull() for name in integer_fields]
    )
    outcome = (
        F.when((line == "") | line.startswith(HEADER_START) | is_header, SKIPPED)
        .when(F.col("fields").isNull(), "broken_quoting")
        .when(F.size("fields") != field_count, "wrong_field_count")
        .when(~is_parseable | has_overflow, "unreadable_number")
        .otherwise(LOADED)
    )
    parsed = (
        lines.withColumn("fields", field_values(line))
        .withColumns(typed_cols)
        .withColumn("outcome", outcome)
    )
    return parsed.withColumn(
        "line_text", F.when(~F.col("outcome").isin(SKIPPED, LOADED), line)
    ).drop("fields")


def loaded_rows(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed rows, with ``line_id`` renamed to ``row_no``."""
    loaded = parsed.filter(F.col("outcome") == LOADED).drop("line_text", "outcome")
    return loaded.withColumnRenamed("line_id", "row_no")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with the rejection reason."""
    rejected = parsed.filter(~F.col("outcome").isin(SKIPPED, LOADED))
    return rejected.drop(*EXPORT_FIELDS).withColumnRenamed("outcome", "reason")


def build_load_ledger(parsed: DataFrame) -> DataFrame:
    """Count the skipped, rejected and loaded lines and the distinct patients loaded for each file."""
    outcome = F.col("outcome")
    return parsed.groupBy("file_name").agg(
        F.count_if(outcome == SKIPPED).alias("skipped_count"),
        F.count_if(~outcome.isin(SKIPPED, LOADED)).alias("rejected_count"),
        F.count_if(outcome == LOADED).alias("loaded_count"),
        F.count_distinct(F.when(outcome == LOADED, F.col("patient_no"))).alias(
            "patient_count"
        ),
    )
