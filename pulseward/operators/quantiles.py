"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module instead
counts the values, ranks them across tasks and selects only those at the target positions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.operators.ordering import running_sum
from pulseward.sources.workspace import checkpoint_rows

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def ranked_values(df: DataFrame, by: Sequence[str], value: Column) -> DataFrame:
    """Return one row per group and distinct non-null ``value``, with cumulative counts.

    ``copies`` is the value's frequency, ``preceding`` is the number of smaller values in the group
    and ``overall`` is the group's total count.
    """
    values_df = df.select(*by, value.alias("value")).filter(F.col("value").isNotNull())
    counts_df = values_df.groupBy(*by, "value").agg(F.count("*").alias("copies"))
    return running_sum(checkpoint_rows(counts_df), by, ["value"], F.col("copies"))


def quantile(probability: float) -> Column:
    """Aggregate `ranked_values` to the value at position ``probability * (n - 1)``, with linear interpolation."""
    position = probability * (F.col("overall") - 1)
    lower = F.max(F.when(F.col("preceding") <= F.floor(position), F.col("value")))
    upper = F.max(F.when(F.col("preceding") <= F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def quartiles() -> list[Column]:
    """Return the ``q1``, ``median`` and ``q3`` aggregate expressions over `ranked_values`."""
    return [
        quantile(probability).alias(name) for name, probability in QUARTILES.items()
    ]
