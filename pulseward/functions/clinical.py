"""Clinical thresholds and metrics derived from a reading."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseward.functions.numbers import as_column, finite_or_null

# Inclusive plausible range of each validated vital sign, in reporting order.
VITAL_RANGES = {
    "heart_rate": (30.0, 250.0),
    "oxygen_saturation": (70.0, 100.0),
    "temperature": (35.0, 42.0),
}

# Heart rate variability (HRV) estimates are clamped to this range, in milliseconds.
HRV_RANGE = (20.0, 200.0)

# Exclusive upper heart rate bound of each activity band; anything higher is vigorous.
ACTIVITY_BANDS = {"resting": 60, "light": 100, "moderate": 140}

BEATS_PER_BREATH = 4.5


def estimated_hrv(heart_rate: Column | str = "heart_rate") -> Column:
    """Estimate HRV as a tenth of the beat interval in ms, clamped; null without a finite, non-zero heart rate."""
    low, high = HRV_RANGE
    estimate = F.try_divide(F.lit(6000.0), finite_or_null(heart_rate))
    return F.when(estimate < low, low).when(estimate > high, high).otherwise(estimate)


def body_mass_index(
    weight_kg: Column | str = "weight_kg", height_m: Column | str = "height_m"
) -> Column:
    """Return weight divided by height squared, unrounded; null if the height is 0."""
    height_m = as_column(height_m)
    return F.try_divide(weight_kg, height_m * height_m)


def pulse_pressure() -> Column:
    """Return systolic minus diastolic pressure."""
    return F.col("blood_pressure_systolic").cast("long") - F.col(
        "blood_pressure_diastolic"
    )


def mean_arterial_pressure() -> Column:
    """Average systolic and diastolic pressure, weighted 1:2 by their share of the cardiac cycle."""
    return (
        F.col("blood_pressure_systolic") + 2.0 * F.col("blood_pressure_diastolic")
    ) / 3


def activity_band(heart_rate: Column | str = "heart_rate") -> Column:
    """Map a heart rate to its activity band. NaN compares greater than every bound."""
    heart_rate = as_column(heart_rate)
    bands = [F.when(heart_rate < limit, band) for band, limit in ACTIVITY_BANDS.items()]
    return F.coalesce(*bands, F.when(heart_rate.isNotNull(), "vigorous"))


def resolve_respiratory_rate(
    measured_rate: Column | str, heart_rate: Column | str
) -> Column:
    """Return breaths per minute, truncated: the measured rate if finite, else an estimate from heart rate."""
    estimate = as_column(heart_rate) / BEATS_PER_BREATH
    return F.coalesce(finite_or_null(measured_rate), finite_or_null(estimate)).try_cast(
        "int"
    )
