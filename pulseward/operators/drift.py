"""Exact per-group distribution drift from a baseline, without replicating the baseline for each group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.operators.ordering import running_sum
from pulseward.sources.workspace import checkpoint_rows


def distribution_drift(
    live_df: DataFrame, baseline_df: DataFrame, group_col: str
) -> DataFrame:
    """Compute ``mean_shift`` and Kolmogorov-Smirnov ``ks_distance`` for each group and ``feature_name`` with values.

    Both inputs are materialized value counts: ``feature_name``, a finite ``value`` and its ``copies``. A group's
    empirical CDF only steps at its own values, so the largest gap lies at or just below one of them. The
    baseline CDF at those points comes from a single running sum over the distinct values of both inputs.
    """
    join_keys = ["feature_name", "value"]
    counts_df = live_df.select(*join_keys, F.lit(0).alias("copies")).unionByName(
        baseline_df
    )
    counts_df = checkpoint_rows(
        counts_df.groupBy(*join_keys).agg(F.sum("copies").alias("copies"))
    )
    cdf_below = F.try_divide("preceding", "overall")
    cdf_at = F.try_divide(F.col("preceding") + F.col("copies"), "overall")
    cdf_df = running_sum(counts_df, ["feature_name"], ["value"], F.col("copies"))
    cdf_df = cdf_df.select(
        *join_keys, cdf_below.alias("baseline_below"), cdf_at.alias("baseline_up_to")
    )

    mean = F.sum(F.col("value") * F.col("copies")) / F.sum("copies")
    cdf_gap = F.greatest(
        F.abs(cdf_below - F.col("baseline_below")),
        F.abs(cdf_at - F.col("baseline_up_to")),
    )
    return (
        running_sum(live_df, [group_col, "feature_name"], ["value"], F.col("copies"))
        .join(cdf_df, join_keys)
        .groupBy(group_col, "feature_name")
        .agg(mean.alias("mean"), F.max(cdf_gap).alias("ks_distance"))
        .join(
            baseline_df.groupBy("feature_name").agg(mean.alias("baseline_mean")),
            "feature_name",
            "left",
        )
        .select(
            group_col,
            "feature_name",
            (F.col("mean") - F.col("baseline_mean")).alias("mean_shift"),
            "ks_distance",
        )
    )
