"""Numeric expressions that safely handle null, NaN and infinite input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex patterns for numeric strings, allowing a sign and surrounding spaces.
INTEGER_TEXT = r" *+[+-]?+[0-9]++ *+"
DECIMAL_TEXT = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that the value is not null, NaN or infinite. Never null; supports Parquet predicate pushdown."""
    value = as_column(value)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def all_finite(*values: Column | str) -> Column:
    """Check that all values are finite."""
    condition = is_finite(values[0])
    for value in values[1:]:
        condition &= is_finite(value)
    return condition


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    value = as_column(value)
    return F.when(F.abs(value.cast("double")) < math.inf, value)


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    value = as_column(value)
    return F.when((value > 0) & (value < math.inf), value)


def equal_width_bin(
    value: Column, low: Column | float, high: Column | float, num_bins: int
) -> Column:
    """Return the zero-based bin of a value in [low, high]. The last bin is closed; a zero-width range gives 0."""
    fraction = F.zeroifnull(F.try_divide(value - low, F.lit(high) - low))
    return F.least(F.floor(fraction * num_bins), F.lit(num_bins - 1)).cast("int")


def shuffle_key(id_col: Column | str, seed: int) -> Column:
    """Return a pseudo-random sort key that depends only on the seed and the row id."""
    return F.xxhash64(F.lit(seed).cast("long"), as_column(id_col))
