"""Train/test splitting of study rows, keyed by ``row_no``."""

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.functions.numbers import shuffle_key
from pulseward.operators.ordering import with_row_number

SEED = 42
TEST_SHARE = 0.2

_MIN_KEY = -(2**63)
_BUCKET_BITS = 16


def with_fixed_split(df: DataFrame) -> DataFrame:
    """Hold out every fifth row number, so split assignments stay stable as the export grows."""
    return _with_split_name(df, F.col("row_no") % 5 == 0)


def with_random_split(
    df: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Hold out exactly ``ceil(test_fraction * n)`` rows, choosing those with the lowest random keys.

    The input is read several times but never shuffled, so it should be a scan or be materialized.
    """
    if not 0 <= test_fraction < 1:
        raise ValueError(f"the test share must be in [0, 1), got {test_fraction}")
    key = shuffle_key("row_no", seed)
    threshold = _find_key_threshold(
        df.select(key.alias("key")), Fraction(str(test_fraction))
    )
    return _with_split_name(df, F.lit(False) if threshold is None else key <= threshold)


def with_shuffle_no(split_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Number the rows of each split from 1, in a random order."""
    keyed_df = split_df.withColumn("_key", shuffle_key("row_no", seed))
    return with_row_number(keyed_df, ["split_name"], ["_key"], "shuffle_no").drop(
        "_key"
    )


def train_split(df: DataFrame) -> DataFrame:
    """Return the training split. Models must be fitted on these rows only."""
    return df.filter(F.col("split_name") == "train")


def _with_split_name(df: DataFrame, is_test: Column) -> DataFrame:
    return df.withColumn("split_name", F.when(is_test, "test").otherwise("train"))


def _find_key_threshold(keys_df: DataFrame, fraction: Fraction) -> int | None:
    """Return an inclusive upper bound that selects exactly ``ceil(fraction * n)`` of the n distinct 64-bit keys.

    Each pass builds a histogram of at most 65,536 buckets, then narrows to the bucket containing the target rank.
    """
    lower_bound, target_rank = _MIN_KEY, None
    for shift in range(64 - _BUCKET_BITS, -1, -_BUCKET_BITS):
        candidates_df = keys_df.filter(
            F.col("key").between(
                lower_bound, lower_bound + 2 ** (shift + _BUCKET_BITS) - 1
            )
        )
        buckets = (
            candidates_df.groupBy(F.shiftright("key", shift).alias("bucket"))
            .count()
            .toArrow()
            .sort_by("bucket")
        )
        cumulative_counts = np.append(0, np.cumsum(buckets["count"].to_numpy()))
        if target_rank is None:
            target_rank = math.ceil(fraction * int(cumulative_counts[-1]))
        if not target_rank:
            return None
        bucket_index = int(np.searchsorted(cumulative_counts, target_rank)) - 1
        lower_bound = buckets["bucket"][bucket_index].as_py() << shift
        if cumulative_counts[bucket_index + 1] == target_rank:
            break
        target_rank -= cumulative_counts[bucket_index]
    return lower_bound + 2**shift - 1
