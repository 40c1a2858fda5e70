"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
EPOCH_DATE = date(1970, 1, 1)

# `to_json` options for ISO 8601 timestamps in UTC with microsecond precision.
ISO_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}

_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-5][0-9](?:\.[0-9]{1,6})?"
_NAIVE_TIMESTAMP_PATTERN = rf"\A(?!0000){_DATE_PATTERN}[T ]{_TIME_PATTERN}\z"
_ZONED_TIMESTAMP_PATTERN = (
    rf"\A(?!0000){_DATE_PATTERN}T{_TIME_PATTERN}(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})\z"
)

# The first and last millisecond of the years 1 to 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def seconds_to_micros(seconds: float) -> int:
    """Convert seconds to the nearest whole number of microseconds."""
    return round(seconds * MICROS_PER_SECOND)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def floor_time(timestamp: Column | str, interval_micros: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(interval_micros))
    )


def shift_time(timestamp: Column | str, offset_micros: int) -> Column:
    """Add an offset in microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + offset_micros)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from start to end with microsecond precision; negative if end is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.ffffff][Z|+HH:MM|-HH:MM]``, or the space-separated form without a zone.

    Naive timestamps are read as UTC. Other formats, invalid dates and years outside 1 to 9999 return null.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    naive_as_utc = F.timestamp_micros(
        F.timestamp_diff("MICROSECOND", epoch, text.try_cast("timestamp_ntz"))
    )
    zoned = text.try_cast("timestamp")
    # A zone offset can only push a timestamp out of range in the years 0001 and 9999.
    in_range = ~(text.startswith("0001") | text.startswith("9999")) | F.unix_millis(
        zoned
    ).between(*_EPOCH_MILLIS_RANGE)
    return F.when(text.rlike(_NAIVE_TIMESTAMP_PATTERN), naive_as_utc).when(
        text.rlike(_ZONED_TIMESTAMP_PATTERN) & in_range, zoned
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC. ``date_format`` would use the session time zone."""
    return F.when(
        F.isnotnull(timestamp),
        F.btrim(F.to_json(F.array(timestamp), ISO_JSON_OPTIONS), F.lit('["]')),
    )


def from_epoch_millis(number: Column, text: Column) -> Column:
    """Convert epoch milliseconds, given as a number or a string of digits, to a timestamp.

    Fractional milliseconds are truncated. Years outside 1 to 9999 return null.
    """
    millis = F.coalesce(number, F.when(text.rlike(r"\A[0-9]++\z"), text).cast("double"))
    min_millis, max_millis = _EPOCH_MILLIS_RANGE
    in_range = (millis > min_millis - 1) & (millis < max_millis + 1)
    return F.timestamp_millis(F.when(in_range, millis).cast("long"))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a microsecond-precision timestamp; null outside the years 1 to 9999."""
    in_range = (seconds * 1000).between(*_EPOCH_MILLIS_RANGE)
    return F.timestamp_micros(
        F.rint(F.when(in_range, seconds) * MICROS_PER_SECOND).cast("long")
    )


def to_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch seconds as an exact decimal."""
    return F.unix_micros(timestamp).cast("decimal(19,0)") * F.lit(
        Decimal(1) / MICROS_PER_SECOND
    )
