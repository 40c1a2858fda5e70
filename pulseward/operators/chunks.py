"""Range-partition ordered groups into balanced chunks, so that skewed groups are spread across tasks.

This is salting for order-dependent work: the salt is the sort key range that a row falls in.
``repartitionByRange`` would resample its boundaries for every query. Here they are sampled once, so
a pass over a few columns can summarize each chunk and the full rows are shuffled only once.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

CHUNK_COLUMN = "_chunk"

# Session config key for the input row count above which groups may be split.
SPLIT_SETTING = "spark.pulseward.splitAboveRows"
SPLIT_ABOVE_ROWS = 100_000

MAX_CHUNKS = 20_000
_ROWS_PER_CHUNK = 2_000_000
_CHUNKS_AT_SPLIT = 8
_KEYS_PER_CHUNK, _MAX_KEYS = 1000, 1_000_000

# Hash partitioning is balanced enough as long as no group exceeds this fraction of a chunk.
_SMALL_GROUP_SHARE = 0.5


@dataclass(frozen=True)
class Chunks:
    """A plan for partitioning rows across ``count`` tasks. Boundary placement does not affect results.

    Attributes:
        by: The grouping columns.
        order: The sort columns within each group.
        cuts: The ``by`` and ``order`` values at the lower boundary of each chunk but the first, with
            timestamps as epoch microseconds. If empty, whole groups are hash-partitioned.
    """

    by: Sequence[str]
    order: Sequence[str]
    count: int
    cuts: Sequence[tuple] = ()
    cut_group_hashes: Sequence[int] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        always_cut: bool = False,
        at_most: float = math.inf,
    ) -> "Chunks":
        """Plan balanced chunks from a bounded sample of the input's keys.

        Range boundaries are used only if a group is too large for hash partitioning or ``always_cut`` is set.
        ``at_most`` is a known upper bound on the row count, which lets small inputs skip the count.
        """
        spark = df.sparkSession
        split_threshold = int(spark.conf.get(SPLIT_SETTING, str(SPLIT_ABOVE_ROWS)))
        row_count = (
            at_most if at_most <= split_threshold and not always_cut else df.count()
        )
        cores = spark.sparkContext.defaultParallelism
        target_tasks = cores * math.ceil(row_count / (cores * _ROWS_PER_CHUNK))
        num_chunks = max(
            2,
            min(
                MAX_CHUNKS,
                target_tasks,
                math.ceil(_CHUNKS_AT_SPLIT * row_count / split_threshold),
            ),
        )
        if row_count <= (0 if always_cut else split_threshold):
            return cls(group_cols, order_cols, num_chunks)

        key_cols = [*group_cols, *order_cols]
        fraction = min(_KEYS_PER_CHUNK * num_chunks, _MAX_KEYS, row_count) / row_count
        key_sample = (
            df.select(F.xxhash64(*group_cols), *_sortable_keys(df, key_cols))
            .sample(fraction, seed=0)
            .toArrow()
        )
        max_group_size = np.unique_counts(key_sample[0].to_numpy()).counts.max()
        if (
            max_group_size <= _SMALL_GROUP_SHARE * len(key_sample) / num_chunks
            and not always_cut
        ):
            return cls(group_cols, order_cols, num_chunks)

        sorted_keys = key_sample.sort_by(
            [(name, "ascending") for name in key_cols], null_placement="at_start"
        )
        boundary_keys = sorted_keys.take(
            [chunk * len(key_sample) // num_chunks for chunk in range(1, num_chunks)]
        )
        hashes, *columns = boundary_keys.to_pydict().values()
        boundaries = list(dict.fromkeys(zip(*columns, strict=True)))
        return cls(
            group_cols, order_cols, len(boundaries) + 1, boundaries, sorted(set(hashes))
        )

    def in_cut_group(self) -> Column:
        """Return a predicate matching all rows of groups that may span multiple chunks."""
        return F.xxhash64(*self.by).isin(list(self.cut_group_hashes))

    def label(self, df: DataFrame) -> DataFrame:
        """Add `CHUNK_COLUMN` by binary search over the boundaries, or by hash if there are none."""
        if not self.cuts:
            return df.withColumn(
                CHUNK_COLUMN, F.pmod(F.hash(*self.by), F.lit(self.count))
            )
        key_cols = [*self.by, *self.order]
        keyed_df = df.withColumns(
            {
                "_sort_key": F.struct(*_sortable_keys(df, key_cols)),
                CHUNK_COLUMN: F.lit(0),
            }
        )
        boundaries = [
            dict(zip(key_cols, boundary, strict=True)) for boundary in self.cuts
        ]
        boundaries_type = ArrayType(keyed_df.schema["_sort_key"].dataType)
        # Each iteration determines one bit of the chunk number from the midpoints of the remaining ranges.
        for bit in reversed(range(len(boundaries).bit_length())):
            midpoints = F.from_json(
                F.lit(json.dumps(boundaries[2**bit - 1 :: 2 ** (bit + 1)])),
                boundaries_type,
            )
            in_upper_half = F.get(midpoints, CHUNK_COLUMN) <= F.col("_sort_key")
            keyed_df = keyed_df.withColumn(
                CHUNK_COLUMN,
                2 * F.col(CHUNK_COLUMN) + F.when(in_upper_half, 1).otherwise(0),
            )
        return keyed_df.drop("_sort_key")

    def deal(self, df: DataFrame) -> DataFrame:
        """Apply `label` and repartition, using the chunk number as the partition id."""
        return self.label(df).repartitionById(self.count, CHUNK_COLUMN)

    def deal_sorted(self, df: DataFrame) -> DataFrame:
        """Repartition with `deal` and sort each partition by the grouping and sort columns."""
        return self.deal(df).sortWithinPartitions(*self.by, *self.order)


def _sortable_keys(df: DataFrame, key_cols: Sequence[str]) -> list[Column]:
    """Return the key columns, converting dates and timestamps to order-preserving integers."""
    dtypes = dict(df.dtypes)
    converters = {"timestamp": F.unix_micros, "date": F.unix_date}
    return [converters.get(dtypes[name], F.col)(name).alias(name) for name in key_cols]
