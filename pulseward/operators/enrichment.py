"""Enrich readings by filling missing fields, without overwriting device-reported values."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.functions.clinical import body_mass_index, estimated_hrv
from pulseward.functions.fields import null_if_empty
from pulseward.functions.numbers import finite_or_null, positive_or_null

Enricher = Callable[[DataFrame], DataFrame]


def fill_hrv(readings: DataFrame) -> DataFrame:
    """Fill missing heart rate variability with an estimate from the heart rate."""
    return readings.withColumn("hrv", F.coalesce("hrv", estimated_hrv()))


def fill_bmi(readings: DataFrame) -> DataFrame:
    """Fill missing body mass index, rounded to two decimals, where weight and height are valid."""
    computed_bmi = body_mass_index(
        finite_or_null("weight_kg"), positive_or_null("height_m")
    )
    return readings.withColumn("bmi", F.coalesce("bmi", F.round(computed_bmi, 2)))


def fill_activity_level(readings: DataFrame) -> DataFrame:
    """Default a null or empty activity level to ``unknown``."""
    return readings.withColumn(
        "activity_level", F.coalesce(null_if_empty("activity_level"), F.lit("unknown"))
    )


def stamp_processed_at(readings: DataFrame) -> DataFrame:
    """Set ``processed_at`` to the current time in epoch milliseconds, overwriting any existing value."""
    return readings.withColumn("processed_at", F.unix_millis(F.current_timestamp()))


STANDARD_ENRICHERS = (fill_hrv, fill_bmi, fill_activity_level, stamp_processed_at)


def enrich(
    readings: DataFrame, enrichers: Sequence[Enricher] = STANDARD_ENRICHERS
) -> DataFrame:
    """Apply enrichers in order, passing each one's output to the next."""
    for enricher in enrichers:
        readings = readings.transform(enricher)
    return readings
