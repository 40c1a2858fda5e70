"""Process rows as NumPy matrices on the executors and aggregate them into fixed-size summaries."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.functions.numbers import as_column, shuffle_key
from pulseward.sources.workspace import checkpoint_rows

MergeFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

SHARD_ROWS = 20_000
_SHARDS_PER_TASK = 64
_DIRECT_MERGE_LIMIT = 32


def summarise_rows(
    df: DataFrame,
    columns: Sequence[Column | str],
    summarise: Callable[[np.ndarray], np.ndarray],
    merge: MergeFunction,
) -> np.ndarray | None:
    """Summarise each Arrow batch as a fixed-length vector and merge the results; None for empty input."""
    return _merged(
        df.select(_cast_to_doubles(columns)),
        lambda batch: [summarise(_to_matrix(batch.columns))],
        merge,
    )


@dataclass(frozen=True)
class Shards:
    """Rows randomly partitioned into matrices of bounded size and checkpointed for reuse.

    Shard assignment depends only on the seed and the row ids, not on the cluster or file layout.
    """

    frame: DataFrame
    width: int
    row_count: int

    @classmethod
    def deal(
        cls,
        df: DataFrame,
        columns: Sequence[Column | str],
        row_count: int,
        seed: int,
        shard_rows: int = SHARD_ROWS,
    ) -> "Shards":
        """Shard the given columns by a seeded hash of the row id, ``row_no``."""
        num_shards = max(1, math.ceil(row_count / shard_rows))
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(
            num_shards, max(parallelism, num_shards // _SHARDS_PER_TASK)
        )

        def serialise_shard(shard: pa.Table) -> pa.Table:
            matrix = _to_matrix(shard.sort_by("row_no").columns[2:])
            return pa.table({"shard": shard["shard"][:1], "matrix": [matrix.tobytes()]})

        shard_id = (
            F.pmod(shuffle_key("row_no", seed), F.lit(num_shards))
            .cast("int")
            .alias("shard")
        )
        partitioned_df = df.select(
            shard_id, "row_no", *_cast_to_doubles(columns)
        ).repartitionById(num_partitions, "shard")
        shards_df = partitioned_df.groupBy("shard").applyInArrow(
            serialise_shard, "shard int, matrix binary"
        )
        return cls(checkpoint_rows(shards_df), len(columns), row_count)

    def total(self, summarise: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum ``summarise(shard_id, matrix)`` over all shards."""
        num_cols = self.width

        def summarise_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for shard_id, matrix in zip(batch["shard"], batch["matrix"], strict=True):
                yield summarise(
                    shard_id.as_py(),
                    np.frombuffer(matrix.as_py()).reshape(-1, num_cols),
                )

        return _merged(self.frame, summarise_batch, np.add)


def _cast_to_doubles(columns: Sequence[Column | str]) -> list[Column]:
    return [
        as_column(column).cast("double").alias(f"x{index}")
        for index, column in enumerate(columns)
    ]


def _to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


def _merged(
    df: DataFrame, summarise_batch: Callable, merge: MergeFunction
) -> np.ndarray | None:
    """Merge per-partition summaries on the driver, or with ``treeAggregate`` if there are many partitions."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = (
            summary
            for batch in batches
            if batch.num_rows
            for summary in summarise_batch(batch)
        )
        first = next(summaries, None)
        if first is not None:
            yield pa.record_batch(
                {"summary": [reduce(merge, summaries, first).astype(float).tobytes()]}
            )

    def merge_optional(a: np.ndarray | None, b: np.ndarray | None) -> np.ndarray | None:
        return b if a is None else a if b is None else merge(a, b)

    def merge_row(acc: np.ndarray | None, row) -> np.ndarray:
        return merge_optional(acc, np.frombuffer(row.summary))

    summaries_rdd = df.mapInArrow(merge_partition, "summary binary").rdd
    if summaries_rdd.getNumPartitions() <= _DIRECT_MERGE_LIMIT:
        return reduce(merge_row, summaries_rdd.collect(), None)
    return summaries_rdd.treeAggregate(None, merge_row, merge_optional, depth=4)
