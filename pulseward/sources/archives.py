"""Detect an archive's partition layout and list its date partitions from directory names alone."""

from datetime import date

from pyspark.sql import SparkSession

from pulseward.operators.alerts import ARCHIVE_DATE
from pulseward.sources.files import Location
from pulseward.sources.sinks import MICRO_BATCH

EVENT_DATE = "event_date"
BATCH_DATE = "batch_date"

# Partition columns written by the streaming, backfill and merge jobs. The date column comes first.
STREAMED = (ARCHIVE_DATE, MICRO_BATCH)
BACKFILLED = (EVENT_DATE,)
MERGED = (BATCH_DATE,)


def archive_layout(spark: SparkSession, table: str) -> tuple[str, ...] | None:
    """Return the partition columns of an archive or alerts table, or None if it is missing or empty.

    Raises ValueError if the layout is not recognized.
    """
    names = [
        name
        for name in Location(spark, table).children()
        if not name.startswith(("_", "."))
    ]
    if not names:
        return None
    for layout in (STREAMED, BACKFILLED, MERGED):
        if all(name.startswith(f"{layout[0]}=") for name in names):
            return layout
    raise ValueError(
        f"{table} is not laid out as an archive: it holds {', '.join(names[:3])}"
    )


def list_date_partitions(
    spark: SparkSession, table: str, column: str, start: date | None, end: date | None
) -> list[str]:
    """List the partition directory names in an inclusive date range. A bound of None is open-ended."""
    lower_bound = f"{column}={start or ''}"
    upper_bound = f"{column}={end or date.max}"
    return [
        name
        for name in Location(spark, table).children()
        if lower_bound <= name <= upper_bound
    ]
