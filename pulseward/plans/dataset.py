"""Ingestion, profiling and exploratory analysis of a study export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.functions.clinical import (
    body_mass_index,
    mean_arterial_pressure,
    pulse_pressure,
)
from pulseward.functions.numbers import all_finite, finite_or_null
from pulseward.operators.charts import binned_scatter, box_plot, uniform_sample
from pulseward.operators.dedup import deduplicate_rows
from pulseward.operators.features import STUDY_INPUTS, TARGET, one_hot, clean_study_rows
from pulseward.operators.profiling import (
    category_shares,
    correlations,
    describe,
    missing_columns,
    missing_flags,
)
from pulseward.operators.roster import coverage, device_messages, sensor_events
from pulseward.operators.splitting import SEED
from pulseward.schemas import LOADED_LINE, MESSAGE, ROSTER
from pulseward.sources.csv_exports import (
    loaded_rows,
    parse_by_header,
    parse_lines,
    rejected_lines,
)
from pulseward.sources.csv_lines import with_line_numbers, read_text
from pulseward.sources.sinks import overwrite_table
from pulseward.sources.tables import read_export, read_output, read_table, table_path
from pulseward.sources.topics import publish
from pulseward.sources.workspace import cached, new_run_dir

PREVIEW_ROWS = 10
SCATTER_POINTS = 1000
DERIVED_TOLERANCE = 0.01

# The features that the study plots against its target.
KEY_FEATURES = ("heart_rate", "age", "derived_bmi", "oxygen_saturation")


def _read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vitals_dataset")


def load_lines(parsed: DataFrame, output: str) -> DataFrame:
    """Overwrite ``rows`` with the valid lines and ``quarantine`` with the malformed ones; return the loaded rows."""
    with cached(parsed):
        overwrite_table(loaded_rows(parsed), f"{output}/rows")
        overwrite_table(rejected_lines(parsed), f"{output}/quarantine")
    return read_output(parsed.sparkSession, f"{output}/rows", LOADED_LINE)


def run_export_load(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load a directory of CSV exports into a typed table, mapping columns by header and quarantining malformed lines.

    The ``rows`` table can be used as the source for a replay or any training job.
    """
    return load_lines(
        parse_by_header(with_line_numbers(read_text(spark, source))), output
    )


def csv_dataset_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored CSV exports and return the typed rows."""
    return load_lines(
        parse_lines(read_table(spark, data_dir, "vitals_csv")),
        new_run_dir(spark, "export"),
    )


def dataset_to_sensor_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the export rows of roster patients to sensor events for the monitoring jobs."""
    return sensor_events(
        _read_export(spark, data_dir), read_table(spark, data_dir, "patient_roster")
    )


def run_export_replay(
    spark: SparkSession, source: str, roster: str, output: str, replay_no: int = 0
) -> None:
    """Publish the export rows of roster patients to a raw topic as simulated device messages.

    Writes to a file-based topic are idempotent per ``replay_no``, so a rerun produces no duplicates.
    """
    export = read_export(spark, source)
    patients = spark.read.schema(ROSTER).parquet(roster)
    publish(
        device_messages(sensor_events(export, patients)),
        output,
        replay_no,
        in_order=False,
    )


def export_replay_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored export and return the published raw messages."""
    topic = new_run_dir(spark, "replay")
    run_export_replay(
        spark,
        table_path(data_dir, "vitals_dataset"),
        table_path(data_dir, "patient_roster"),
        topic,
    )
    return read_output(spark, topic, MESSAGE).select(*MESSAGE.names)


def dataset_patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and first and last row numbers per patient, including patients not on the roster."""
    by_patient = _read_export(spark, data_dir).groupBy("patient_no")
    return by_patient.agg(
        F.count("*").alias("row_count"),
        F.min("row_no").alias("first_row_no"),
        F.max("row_no").alias("last_row_no"),
    )


def roster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count export rows per roster patient, flagging patients with no data or an invalid code."""
    return coverage(
        read_table(spark, data_dir, "patient_roster"), _read_export(spark, data_dir)
    )


def dataset_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of the export, in file order."""
    return _read_export(spark, data_dir).orderBy("row_no").limit(PREVIEW_ROWS)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column: data type, missing and distinct counts, and exact summary statistics."""
    return describe(_read_export(spark, data_dir).drop("row_no"))


def dataset_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with missing values, listing the affected columns for each."""
    export = _read_export(spark, data_dir)
    return (
        export.filter(F.greatest(*missing_flags(export).values()))
        .select(
            "row_no", "patient_no", missing_columns(export).alias("missing_columns")
        )
        .withColumn("target_missing", F.array_contains("missing_columns", TARGET))
    )


def dataset_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and frequency rank of each risk category and gender value."""
    return category_shares(_read_export(spark, data_dir), ["risk_category", "gender"])


def dataset_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate rows from the export and add each remaining row's occurrence count."""
    return deduplicate_rows(_read_export(spark, data_dir))


def dataset_gender_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode gender for each distinct row, dropping Female as the reference level."""
    df = deduplicate_rows(_read_export(spark, data_dir)).select(
        "row_no", F.col("gender").alias("as_written"), "gender"
    )
    return one_hot(df, "gender", ["Female", "Male"]).withColumnRenamed(
        "gender_Male", "gender_male"
    )


def derived_feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the export's derived features with values recomputed from their source columns."""
    recomputed = {
        "derived_pulse_pressure": pulse_pressure(),
        "derived_bmi": body_mass_index(
            finite_or_null("weight_kg"), finite_or_null("height_m")
        ),
        "derived_map": mean_arterial_pressure(),
    }
    differences = clean_study_rows(_read_export(spark, data_dir)).select(
        *[
            F.abs(finite_or_null(name) - value).alias(name)
            for name, value in recomputed.items()
        ]
    )

    def summarize(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("feature_name"),
            F.count(name).alias("compared_count"),
            F.count_if(F.col(name).isNull()).alias("skipped_count"),
            F.count_if(F.col(name) > DERIVED_TOLERANCE).alias("mismatch_count"),
            F.avg(name).alias("mean_abs_difference"),
            F.max(name).alias("max_abs_difference"),
        )

    return differences.agg(F.array(*map(summarize, recomputed)).alias("audits")).select(
        F.inline("audits")
    )


def respiratory_boxplot_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of respiratory rate for male patients and for all others."""
    return box_plot(
        clean_study_rows(_read_export(spark, data_dir)), ["gender_male"], TARGET
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations across the study's input features and target."""
    return correlations(
        clean_study_rows(_read_export(spark, data_dir)), [TARGET, *STUDY_INPUTS]
    )


def feature_target_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binned means for scatter plots of respiratory rate against the key features."""
    return binned_scatter(
        clean_study_rows(_read_export(spark, data_dir)), KEY_FEATURES, TARGET
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small, reproducible uniform sample for plotting respiratory rate against the key features."""
    points = clean_study_rows(_read_export(spark, data_dir)).select(
        "row_no", *KEY_FEATURES, TARGET
    )
    return uniform_sample(
        points.filter(all_finite(*KEY_FEATURES, TARGET)), "row_no", SCATTER_POINTS, SEED
    )
