"""Epoch-aligned event-time windows. The window is part of the grouping key, so no patient becomes a hot key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.functions.times import floor_time, seconds_to_micros, shift_time
from pulseward.operators.closing import WINDOW_SECONDS


def window_start(window_seconds: float = WINDOW_SECONDS) -> Column:
    """Return the inclusive start of the window containing a reading's event time."""
    return floor_time("event_time", seconds_to_micros(window_seconds)).alias(
        "window_start"
    )


def tumbling_batches(
    readings_df: DataFrame,
    event: Column,
    window_seconds: float = WINDOW_SECONDS,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per patient and window, with ``record_ids`` and ``events`` in event-time order.

    Input already partitioned by ``partition_cols``, which must be constant within a batch, is not shuffled again.
    """
    sorted_readings = F.sort_array(
        F.collect_list(F.struct("event_time", "record_id", event.alias("event")))
    )
    return (
        readings_df.groupBy(window_start(window_seconds), "patient_id", *partition_cols)
        .agg(sorted_readings.alias("members"))
        .select(
            "patient_id",
            "window_start",
            shift_time("window_start", seconds_to_micros(window_seconds)).alias(
                "window_end"
            ),
            F.size("members").alias("batch_size"),
            F.col("members.record_id").alias("record_ids"),
            F.col("members.event").alias("events"),
        )
    )
