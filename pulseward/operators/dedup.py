"""Skew-tolerant deduplication that scales even when a third of all rows are duplicates of one row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseward.functions.fields import null_if_empty
from pulseward.functions.times import shift_time
from pulseward.operators.ordering import running_max

_ARRIVAL_ORDER = ("arrived_at", "record_id")


def deduplicate_rows(df: DataFrame, position_col: str = "row_no") -> DataFrame:
    """Deduplicate on all columns except ``position_col``, keeping the first row and adding ``copy_count``."""
    key_cols = [name for name in df.columns if name != position_col]
    deduped_df = df.groupBy(*key_cols).agg(
        F.min(position_col).alias(position_col), F.count("*").alias("copy_count")
    )
    return deduped_df.select(*df.columns, "copy_count")


def first_row_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_cols: Sequence[Column | str],
) -> DataFrame:
    """Return the first row of each group. Spark pushes the rank limit into each task before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def deduplicate_by_message_id(readings: DataFrame) -> DataFrame:
    """Keep the first reading to arrive for each message id."""
    return first_row_per_group(
        readings, ["message_id", _null_message_id_key()], _ARRIVAL_ORDER
    )


def summarize_duplicates(
    readings: DataFrame, first_row_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate by message id, keeping the first reading's arrival time, record id and ``first_row_cols``."""
    first_row = F.min(F.struct(*_ARRIVAL_ORDER, *first_row_cols)).alias("_first")
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        readings.groupBy("message_id", _null_message_id_key())
        .agg(first_row, *agg_exprs)
        .select("message_id", "_first.*", *aggregates)
    )


def drop_recent_duplicates(readings: DataFrame, ttl_micros: int) -> DataFrame:
    """Drop readings whose message id was last seen within ``ttl_micros``. Dropped readings also refresh the TTL.

    Rows with a null ``record_id`` represent previously processed arrivals. They are never returned,
    and only suppress readings that arrived at the same time or later.
    """
    flagged_df = readings.withColumn("_is_new", F.col("record_id").isNotNull())
    last_seen_df = running_max(
        flagged_df,
        ["message_id"],
        ["arrived_at", "_is_new", "record_id"],
        F.col("arrived_at"),
    )
    is_duplicate = (F.col("message_id") != "") & (
        F.col("arrived_at") <= shift_time("preceding", ttl_micros)
    )
    return last_seen_df.filter(
        F.col("_is_new") & ~is_duplicate.eqNullSafe(True)
    ).select(*readings.columns)


def _null_message_id_key() -> Column:
    """Return a key that keeps readings without a message id distinct, as they cannot be identified as duplicates."""
    return F.when(null_if_empty("message_id").isNull(), F.col("record_id"))
