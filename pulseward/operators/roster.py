"""Join readings and export rows with the roster of monitored patients.

The roster grows with the number of patients, so these joins use no broadcast hint. Spark broadcasts
it while its measured size is under the session's broadcast threshold; above that it uses a shuffle
join, and adaptive query execution splits partitions skewed by high-volume patients.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.functions.clinical import activity_band, resolve_respiratory_rate
from pulseward.functions.fields import parse_patient_number, stable_id
from pulseward.functions.times import ISO_JSON_OPTIONS, parse_timestamp

BODY_FIELDS = ("age", "weight_kg", "height_m")

# Healthy resting values used to impute vital signs missing from an export row.
VITAL_DEFAULTS = {
    "heart_rate": 75.0,
    "blood_pressure_systolic": 120,
    "blood_pressure_diastolic": 80,
    "temperature": 37.0,
    "oxygen_saturation": 98.0,
}


def join_roster(df: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Left join the roster, adding the patient's details as a ``roster`` struct and an ``on_roster`` flag."""
    detail_cols = [name for name in roster_df.columns if name != "patient_id"]
    lookup_df = roster_df.select("patient_id", F.struct(*detail_cols).alias("roster"))
    return df.join(lookup_df, "patient_id", "left").withColumn(
        "on_roster", F.col("roster").isNotNull()
    )


def coverage(roster_df: DataFrame, export_df: DataFrame) -> DataFrame:
    """Return each roster patient's export row count, with a status that explains a count of zero."""
    counts_df = export_df.groupBy("patient_no").agg(F.count("*").alias("row_count"))
    patients_df = roster_df.select(
        "patient_id", parse_patient_number("patient_id").alias("patient_no")
    )
    status = (
        F.when(F.col("patient_no").isNull(), "bad_code")
        .when(F.col("row_count").isNull(), "no_data")
        .otherwise("matched")
    )
    return patients_df.join(counts_df, "patient_no", "left").select(
        "patient_id",
        "patient_no",
        F.zeroifnull("row_count").alias("row_count"),
        status.alias("coverage"),
    )


def sensor_events(export_df: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Convert the export rows of roster patients to simulated device events."""
    patients_df = roster_df.select(
        "patient_id",
        parse_patient_number("patient_id").alias("patient_no"),
        *BODY_FIELDS,
    )
    vitals_df = export_df.drop(*BODY_FIELDS).withColumns(
        {
            name: F.coalesce(name, F.lit(default))
            for name, default in VITAL_DEFAULTS.items()
        }
    )
    return vitals_df.join(patients_df, "patient_no").select(
        "patient_id",
        "row_no",
        stable_id("patient_id", "row_no").alias("message_id"),
        parse_timestamp(F.col("recorded_at")).alias("event_time"),
        *VITAL_DEFAULTS,
        resolve_respiratory_rate("respiratory_rate", "heart_rate").alias(
            "respiratory_rate"
        ),
        activity_band().alias("activity_level"),
        *BODY_FIELDS,
    )


def device_messages(events_df: DataFrame) -> DataFrame:
    """Serialize `sensor_events` as raw messages, using the event time as the arrival time.

    An event with no timestamp gets the Unix epoch as its arrival time and is later rejected by validation.
    """
    payload_cols = [
        name for name in events_df.columns if name not in ("row_no", "event_time")
    ]
    return events_df.select(
        F.xxhash64("patient_id", "row_no").alias("record_id"),
        F.col("patient_id").alias("msg_key"),
        F.to_json(
            F.struct(*payload_cols, F.col("event_time").alias("timestamp")),
            ISO_JSON_OPTIONS,
        ).alias("payload"),
        F.coalesce("event_time", F.timestamp_micros(F.lit(0))).alias("arrived_at"),
    )
