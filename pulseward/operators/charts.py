"""Small summary tables for a study's plots, computed over the full dataset."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.functions.numbers import (
    all_finite,
    equal_width_bin,
    finite_or_null,
    shuffle_key,
)
from pulseward.operators.profiling import unpivot
from pulseward.operators.quantiles import QUARTILES, quartiles, ranked_values
from pulseward.sources.tables import create_local_dataframe
from pulseward.sources.workspace import checkpoint_rows

BINS = 30
DENSITY_POINTS = 200
WHISKER_IQR_MULTIPLIER = 1.5

_CELLS_PER_BANDWIDTH = 256
_TOLERANCE = 1e-6


def box_plot(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of each group's finite values."""
    ranked_df = ranked_values(df, group_cols, finite_or_null(value_col))
    stats_df = (
        ranked_df.groupBy(*group_cols)
        .agg(*quartiles())
        .select(F.struct(*group_cols).alias("group"), *QUARTILES)
    )
    fence_offset = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = F.col("value").between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    return (
        ranked_df.withColumn("group", F.struct(*group_cols))
        .join(stats_df, "group")
        .groupBy(*group_cols)
        .agg(
            F.sum("copies").alias("value_count"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("copies"))).alias(
                "outlier_count"
            ),
        )
    )


def binned_scatter(
    df: DataFrame, features: Sequence[str], target: str, bins: int = BINS
) -> DataFrame:
    """Aggregate the target over equal-width bins of each feature."""
    projected_df = checkpoint_rows(df.select(F.col(target).alias("target"), *features))
    long_df = unpivot(
        projected_df, ["target"], features, "feature_name", "double"
    ).filter(all_finite("value", "target"))
    # One row per feature, so this is small enough to broadcast.
    ranges_df = long_df.groupBy("feature_name").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    bin_no = equal_width_bin(F.col("value"), F.col("low"), F.col("high"), bins)
    return (
        long_df.join(F.broadcast(ranges_df), "feature_name")
        .groupBy("feature_name", bin_no.alias("bin_no"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg("value").alias("mean_feature"),
            F.avg("target").alias("mean_target"),
            F.min("target").alias("min_target"),
            F.max("target").alias("max_target"),
        )
    )


def histogram(df: DataFrame, value: Column, bins: int = BINS) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins."""
    values_df = checkpoint_rows(df.select(value.alias("value")))
    low, high = values_df.agg(F.min("value"), F.max("value")).first()
    schema = "bin_no int, bin_low double, bin_high double, row_count bigint"
    if low is None:
        return create_local_dataframe(df.sparkSession, [], schema)
    if low == high:
        low, high = low - 0.5, high + 0.5
    counts = dict(
        values_df.groupBy(equal_width_bin(F.col("value"), low, high, bins))
        .count()
        .collect()
    )
    edges = _linspace(low, high, bins + 1)
    return create_local_dataframe(
        df.sparkSession,
        [(n, *edges[n : n + 2], counts.get(n, 0)) for n in range(bins)],
        schema,
    )


def kernel_density(
    df: DataFrame, value: Column, num_points: int = DENSITY_POINTS
) -> DataFrame:
    """Estimate the Gaussian kernel density, using Scott's bandwidth, on a grid from the minimum to the maximum.

    Values are pre-aggregated into cells much narrower than the kernel, and each cell contributes only
    to grid points within a cutoff radius. The combined error is less than 0.02% of the peak density.
    """
    values_df = checkpoint_rows(df.select(value.alias("value")))
    count, low, high, std = values_df.agg(
        F.count("value"), F.min("value"), F.max("value"), F.stddev("value")
    ).first()
    schema = "point_no int, value double, density double"
    if low == high:
        return create_local_dataframe(df.sparkSession, [], schema)
    bandwidth = std * count ** (-1 / 5)
    step = (high - low) / (num_points - 1)
    # Beyond this distance, all values combined are negligible compared with a single value on the grid point.
    cutoff = bandwidth * math.sqrt(2 * math.log(count / _TOLERANCE))

    offset = F.col("value") - low
    cells_df = values_df.groupBy(
        F.floor(offset / bandwidth * _CELLS_PER_BANDWIDTH)
    ).agg(F.avg(offset).alias("centre"), F.count("*").alias("weight"))
    first_point = F.greatest(F.floor((F.col("centre") - cutoff) / step), F.lit(0))
    last_point = F.least(
        F.ceil((F.col("centre") + cutoff) / step), F.lit(num_points - 1)
    )
    distance = (F.col("point_no") * step - F.col("centre")) / bandwidth
    kernel_sums = dict(
        cells_df.withColumn("point_no", F.explode(F.sequence(first_point, last_point)))
        .groupBy("point_no")
        .agg(F.sum(F.col("weight") * F.exp(-0.5 * distance * distance)))
        .collect()
    )
    normalizer = count * bandwidth * math.sqrt(2 * math.pi)
    curve = [
        (n, x, kernel_sums.get(n, 0.0) / normalizer)
        for n, x in enumerate(_linspace(low, high, num_points))
    ]
    return create_local_dataframe(df.sparkSession, curve, schema)


def uniform_sample(df: DataFrame, id_col: str, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows, or all if there are fewer, independent of input order and partitioning."""
    return df.orderBy(shuffle_key(id_col, seed), id_col).limit(size)


def _linspace(low: float, high: float, count: int) -> list[float]:
    return [low + n * (high - low) / (count - 1) for n in range(count - 1)] + [high]
