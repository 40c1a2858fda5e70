"""Reports on typed readings: validation, enrichment, deduplication, lateness and daily vitals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseward.functions.clinical import (
    VITAL_RANGES,
    activity_band,
    body_mass_index,
    mean_arterial_pressure,
    pulse_pressure,
)
from pulseward.functions.fields import null_if_empty, resolve_patient_id
from pulseward.functions.numbers import is_finite, positive_or_null
from pulseward.functions.times import seconds_between, utc_date
from pulseward.operators.closing import WINDOW_SECONDS
from pulseward.operators.dedup import summarize_duplicates
from pulseward.operators.enrichment import enrich, fill_activity_level
from pulseward.operators.envelopes import reading_payload
from pulseward.operators.ordering import with_row_number, running_max
from pulseward.operators.profiling import unpivot
from pulseward.operators.quantiles import QUARTILES, quantile, ranked_values
from pulseward.operators.roster import join_roster
from pulseward.operators.validation import (
    error_codes,
    is_valid_reading,
    reading_rules,
    validate_readings,
)
from pulseward.schemas import READING
from pulseward.sources.sinks import overwrite_table
from pulseward.sources.tables import read_output, read_table, table_path
from pulseward.sources.workspace import checkpoint_rows, new_run_dir

TOPIC_PARTITIONS = 4

CHARTED_VITALS = (
    "heart_rate",
    "temperature",
    "oxygen_saturation",
    "blood_pressure_systolic",
    "blood_pressure_diastolic",
    "respiratory_rate",
)

# The rank error of an approximate quartile is at most value_count / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 5000


def _read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def reading_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each reading against the required-field and clinical range rules and return its errors."""
    return validate_readings(_read_readings(spark, data_dir)).select(
        "record_id", "is_valid", "errors"
    )


def validation_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and patients that fail each rule per day; valid readings are counted under ``none``."""
    exploded_errors = _read_readings(spark, data_dir).select(
        utc_date("arrived_at").alias("arrival_date"),
        null_if_empty("patient_id").alias("patient_id"),
        F.posexplode_outer(error_codes(reading_rules())).alias("place", "code"),
    )
    error_counts = exploded_errors.groupBy(
        "arrival_date", F.coalesce("code", F.lit("none")).alias("error_code")
    ).agg(
        F.count("*").alias("reading_count"),
        F.count_distinct("patient_id").alias("patient_count"),
        F.count_if(F.zeroifnull("place") == 0).alias("as_first_code"),
    )
    day_total = F.sum("as_first_code").over(Window.partitionBy("arrival_date"))
    return error_counts.withColumn(
        "day_share", F.col("reading_count") / day_total
    ).drop("as_first_code")


def reading_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's heart rate variability, body mass index and activity level, filling in missing values."""
    return enrich(_read_readings(spark, data_dir)).select(
        "record_id", "hrv", "bmi", "activity_level"
    )


def reading_derived_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pulse pressure, mean arterial pressure and BMI, falling back to the roster for weight and height."""
    joined = join_roster(
        _read_readings(spark, data_dir), read_table(spark, data_dir, "patient_roster")
    )
    body_measurements = {
        name: F.coalesce(positive_or_null(name), positive_or_null(f"roster.{name}"))
        for name in ("weight_kg", "height_m")
    }
    return joined.withColumns(body_measurements).select(
        "record_id",
        "on_roster",
        *body_measurements,
        body_mass_index().alias("bmi"),
        pulse_pressure().alias("pulse_pressure"),
        mean_arterial_pressure().alias("mean_arterial_pressure"),
    )


def activity_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare device-reported activity levels with the activity band derived from heart rate."""
    in_range_readings = _read_readings(spark, data_dir).filter(
        F.col("heart_rate").between(*VITAL_RANGES["heart_rate"])
    )
    banded = fill_activity_level(in_range_readings).withColumn("band", activity_band())
    grouped = banded.groupBy("band", F.col("activity_level").alias("reported_level"))
    level_stats = checkpoint_rows(
        grouped.agg(
            F.count("*").alias("reading_count"),
            F.avg("heart_rate").alias("mean_heart_rate"),
        )
    )
    # Levels are free text, so a window partition per band could be arbitrarily large. Broadcast the four totals instead.
    band_totals = level_stats.groupBy("band").agg(
        F.sum("reading_count").alias("band_total")
    )
    return level_stats.join(F.broadcast(band_totals), "band").select(
        "band",
        "reported_level",
        "reading_count",
        (F.col("reading_count") / F.col("band_total")).alias("band_share"),
        "mean_heart_rate",
    )


def reading_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by message ID, keeping the first reading with its copy count and a flag for conflicting vitals."""
    value_conflicts = [F.min(name) != F.max(name) for name in VITAL_RANGES]
    null_conflicts = [
        F.count(name).between(1, F.count("*") - 1) for name in VITAL_RANGES
    ]
    aggregations = {
        "copy_count": F.count("*"),
        "last_arrived_at": F.max("arrived_at"),
        "conflicting": F.greatest(*value_conflicts, *null_conflicts),
    }
    deduplicated = summarize_duplicates(
        _read_readings(spark, data_dir), ["patient_id"], **aggregations
    )
    return deduplicated.select(
        "record_id", "message_id", "patient_id", "arrived_at", *aggregations
    )


def late_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late and out-of-order readings per patient, to help choose a stream's allowed lateness."""
    timestamped = (
        _read_readings(spark, data_dir)
        .filter(F.col("event_time").isNotNull())
        .select(
            resolve_patient_id().alias("patient_id"),
            "arrived_at",
            "record_id",
            "event_time",
        )
    )
    with_running_max = running_max(
        timestamped, ["patient_id"], ["arrived_at", "record_id"], F.col("event_time")
    )
    delay = seconds_between("event_time", "arrived_at")
    return with_running_max.groupBy("patient_id").agg(
        F.count("*").alias("reading_count"),
        F.count_if(delay > WINDOW_SECONDS).alias("late_count"),
        F.count_if(delay < 0).alias("early_count"),
        F.count_if(F.col("event_time") < F.col("preceding")).alias(
            "out_of_order_count"
        ),
        F.min(delay).alias("min_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
    )


def patient_vital_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics for each patient's validated vital signs, with exact medians."""
    valid_readings = (
        _read_readings(spark, data_dir)
        .filter(is_valid_reading())
        .withColumn("event_date", utc_date("event_time"))
    )
    values = unpivot(
        valid_readings, ["patient_id", "event_date"], CHARTED_VITALS, "vital", "double"
    )
    group_keys = ["patient_id", "event_date", "vital"]
    return (
        ranked_values(values, group_keys, F.col("value"))
        .groupBy(*group_keys)
        .agg(
            F.sum("copies").alias("value_count"),
            (F.sum(F.col("value") * F.col("copies")) / F.sum("copies")).alias("mean"),
            F.min("value").alias("min_value"),
            quantile(0.5).alias("median"),
            F.max("value").alias("max_value"),
        )
    )


def vital_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quartiles of the range-checked vital signs over the whole feed, using mergeable sketches."""
    readings = _read_readings(spark, data_dir).withColumn(
        "arrival_date", utc_date("arrived_at")
    )
    values = unpivot(
        readings, ["arrival_date"], list(VITAL_RANGES), "vital", "double"
    ).filter(is_finite("value"))
    approx_quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), QUARTILE_ACCURACY
    )
    return values.groupBy("arrival_date", "vital").agg(
        F.count("*").alias("value_count"),
        F.min("value").alias("min_value"),
        *[approx_quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
        F.max("value").alias("max_value"),
    )


def run_publish(
    spark: SparkSession, source: str, output: str, partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Write typed readings to the ``messages`` table as keyed JSON, with one directory per topic partition.

    A directory holds multiple files. Reading them in file name order yields each patient's messages
    contiguously and in arrival order. A rerun overwrites the table.
    """
    keyed = (
        spark.read.schema(READING)
        .parquet(source)
        .withColumn("key", resolve_patient_id())
    )
    sequenced = with_row_number(
        keyed, ["key"], ["arrived_at", "record_id"], "key_sequence", in_total_order=True
    )
    messages = (
        sequenced.withColumn(
            "topic_partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")
        )
        .sortWithinPartitions("topic_partition", "key", "key_sequence")
        .select(
            "record_id",
            "key",
            "key_sequence",
            reading_payload().alias("value"),
            "topic_partition",
        )
    )
    overwrite_table(messages, f"{output}/messages", by=["topic_partition"])
    return read_output(spark, f"{output}/messages", messages.schema)


def reading_message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored readings as keyed JSON messages and return the written rows."""
    messages = run_publish(
        spark, table_path(data_dir, "sensor_readings"), new_run_dir(spark, "publish")
    )
    renamed = messages.withColumnsRenamed({"key": "message_key", "value": "payload"})
    return renamed.select(
        "record_id", "message_key", "topic_partition", "key_sequence", "payload"
    )
