"""Ranks and running aggregates over groups that may be too large for one task.

A window function processes each group in a single task. These operators partition the window by
`Chunks` instead, then adjust groups that span chunks using the other chunks' partial aggregates.
The input is read more than once, so it should be a scan or be materialized.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pulseward.operators.chunks import CHUNK_COLUMN, Chunks


def running_sum(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    """Add ``preceding``, the sum over a group's earlier rows, and ``overall``, the group total."""
    return _prefix_scan(rows, Chunks.of(rows, by, order), F.sum, value, _null_safe_add)


def running_max(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    """Add ``preceding``, the maximum over a group's earlier rows (null if none), and ``overall``, the group maximum."""
    return _prefix_scan(rows, Chunks.of(rows, by, order), F.max, value, F.greatest)


def with_row_number(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    output_col: str,
    in_total_order: bool = False,
) -> DataFrame:
    """Add a 1-based row number per group. With ``in_total_order``, partitions are sorted by group and order."""
    counted_df = _prefix_scan(
        rows,
        Chunks.of(rows, by, order, always_cut=in_total_order),
        F.sum,
        F.lit(1),
        _null_safe_add,
    )
    return counted_df.withColumn(output_col, F.col("preceding") + 1).drop(
        "preceding", "overall"
    )


def _null_safe_add(a: Column, b: Column) -> Column:
    return F.zeroifnull(a) + F.zeroifnull(b)


def _prefix_scan(
    rows: DataFrame,
    chunks: Chunks,
    agg_func: Callable[[Column], Column],
    value: Column,
    merge_func: Callable[[Column, Column], Column],
) -> DataFrame:
    by, order = chunks.by, chunks.order
    group_window = Window.partitionBy(*by)
    if not chunks.cuts:
        windowed_df = rows.withColumns(
            _preceding_and_overall(agg_func(value), group_window.orderBy(*order))
        )
        return windowed_df.withColumn(
            "preceding", merge_func(F.col("preceding"), F.lit(None))
        )

    # Safe to broadcast: at most two rows per chunk, regardless of input size.
    chunk_offsets_df = (
        chunks.label(rows.filter(chunks.in_cut_group()))
        .groupBy(*by, CHUNK_COLUMN)
        .agg(agg_func(value).alias("part"))
        .withColumns(
            _preceding_and_overall(
                agg_func(F.col("part")), group_window.orderBy(CHUNK_COLUMN)
            )
        )
        .select(F.struct(*by, CHUNK_COLUMN, "preceding", "overall").alias("_seam"))
    )
    chunk_window = Window.partitionBy(*by, CHUNK_COLUMN).orderBy(*order)
    partial_df = chunks.deal(rows).withColumns(
        _preceding_and_overall(agg_func(value), chunk_window)
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col("_seam")[name]) for name in (*by, CHUNK_COLUMN)
    ]
    adjusted_cols = {
        "preceding": merge_func(F.col("preceding"), F.col("_seam.preceding")),
        "overall": F.coalesce("_seam.overall", "overall"),
    }
    return (
        partial_df.join(F.broadcast(chunk_offsets_df), join_condition, "left")
        .withColumns(adjusted_cols)
        .drop("_seam", CHUNK_COLUMN)
    )


def _preceding_and_overall(agg_expr: Column, window: WindowSpec) -> dict[str, Column]:
    return {
        "preceding": agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1)),
        "overall": agg_expr.over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    }
