"""Table-count sampling for the highest-order n-grams, which make up most of a Pitman-Yor model.

In Chinese restaurant process terms, an n-gram is a dish and its context is a restaurant.

N-grams are partitioned into blocks by the hash of the whole n-gram, so even a very large context is
spread across all blocks. The distinct lower-order n-grams that a block references as parents or
contexts are computed once, and a sweep shuffles only a few values for each. Blocks are immutable and
stored one per bucket, so those values are joined to them without shuffling the blocks.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.llm import packed
from pulseward.llm.arrays import mix64
from pulseward.llm.ngrams import (
    sum_by_ngram,
    count_ngrams_by_block,
    compute_ngram_keys,
    ngrams_per_row,
    word_columns,
)
from pulseward.llm.packed import (
    LOOKUP_REQUEST_SCHEMA,
    KEY_RANGE_SCHEMA,
    Columns,
    DistinctKeys,
    pack_by_range,
    pack_by_shard,
    packed_schema_fields,
    pack_in_parts,
    unpack,
)
from pulseward.llm.seating import TableCountSampler
from pulseward.llm.staging import Staging, bucket_keys

# Larger batches pre-aggregate more n-grams per task, so fewer partial sums are shuffled.
_BATCH_BYTES = 16 << 20
_SUMS_PER_SHARD = 1_500_000

_SINGLETON_SUM_COLUMNS = ("lone_children", "lone_dishes")
_COUNT_SUM_COLUMNS = ("sum_count", "sum_seated")
_TABLE_SUM_COLUMNS = ("sum_customers", "sum_opened")


class TopLevel:
    """The highest-order n-grams, split into singletons and repeated n-grams, as only the latter are resampled."""

    def __init__(
        self, docs: DataFrame, order: int, sampler: TableCountSampler, staging: Staging
    ):
        self._seating, self._staging = sampler, staging
        self._words = word_columns(order)
        self._below = word_columns(order - 1)
        self._kept: dict[str, DataFrame] = {}

        partial_counts, num_count_shards = count_ngrams_by_block(docs, order)
        self._counted = staging.table(self._count(partial_counts, num_count_shards))
        sizes = dict(self._counted.groupBy("kind").sum("size").collect())
        num_repeated = sizes.get("shared", 1)
        self._blocks = math.ceil(num_repeated * 8 * (order + 1) / _BATCH_BYTES)
        self._shards = min(
            num_count_shards,
            math.ceil((num_repeated + sizes.get("sums", 0)) / _SUMS_PER_SHARD),
        )
        self._linked = staging.bucketed(
            self._link(num_count_shards), "block", self._blocks
        )

    def first_level_below(self) -> DataFrame:
        """Return each lower-order n-gram's initial totals and the constant contribution of singletons.

        Table counts are initialised from a power law.
        """
        singleton_sums = _select_kind(
            self._counted, "sums", "shard", *self._below, *_SINGLETON_SUM_COLUMNS
        )
        repeated_sums = _select_kind(
            self._linked,
            "sums",
            "shard",
            *self._below,
            *_COUNT_SUM_COLUMNS,
            *_TABLE_SUM_COLUMNS,
        )
        totals = [
            (F.col(sum_col) + F.col(singleton_col)).alias(sum_col.removeprefix("sum_"))
            for sum_col, singleton_col in zip(
                _COUNT_SUM_COLUMNS + _TABLE_SUM_COLUMNS,
                _SINGLETON_SUM_COLUMNS * 2,
                strict=True,
            )
        ]
        sums = self._add_up(
            singleton_sums.unionByName(repeated_sums, allowMissingColumns=True)
        )
        return sums.select(*self._below, *totals, *_SINGLETON_SUM_COLUMNS)

    def reseat(self, lower_level: DataFrame, seed: int, keep_sample: bool) -> DataFrame:
        """Resample table counts and return their contribution to the lower level's ``customers`` and ``opened``.

        ``lower_level`` must have each lower-order n-gram's ``key``, its ``probability``, and the
        number of tables ``opened`` with it as the context.
        """
        lower_cols = self._below
        sampler = self._seating
        num_shards = self._shards
        salt = mix64(np.array([seed % 2**64], np.uint64))

        def sample_block(block_id: int, block: Columns) -> Iterator[dict]:
            keys = compute_ngram_keys([block[name] for name in lower_cols])
            seeds = _dish_keys(block, keys) + salt, keys - salt
            # A lower-order n-gram with no tables is not a context, so the value sampled for it is unused.
            context_tables = np.maximum(block["opened"], 1)
            parent_probs = block["probability"].take(block["parent"])
            table_counts = sampler.reseat(
                block["count"],
                context_tables,
                parent_probs,
                *seeds,
                block["restaurant"],
            )
            yield pack_by_shard(
                keys,
                num_shards,
                _sum_by_parent_and_context(
                    block, lower_cols, _TABLE_SUM_COLUMNS, table_counts
                ),
            ) | {"kind": "sums"}
            # Sampling does not depend on an n-gram's own previous table count, so store only retained samples.
            if keep_sample:
                yield pack_in_parts({"tables": table_counts}) | {
                    "kind": "tables",
                    "block": block_id,
                }

        lookup_requests = _select_kind(
            self._linked, "questions", "block", "shard", "key"
        )
        lookup_results = packed.lookup_join(
            lookup_requests,
            packed.shard_lookup_rows(lower_level, num_shards),
            num_shards,
        )
        schema = f"kind string, block long, part int, shard int, {packed_schema_fields([*lower_cols, *_TABLE_SUM_COLUMNS, 'tables'])}"
        sampled = self._map_blocks([lookup_results], sample_block, schema)
        if keep_sample:
            sampled = self._staging.table(sampled)
            sample_col = f"sample_{len(self._kept)}_tables"
            self._kept[sample_col] = _select_kind(
                sampled, "tables", "block", "part", "tables"
            ).withColumnRenamed("tables", sample_col)
        return self._add_up(
            _select_kind(sampled, "sums", "shard", *lower_cols, *_TABLE_SUM_COLUMNS)
        ).toDF(*lower_cols, "customers", "opened")

    def weights(self) -> DataFrame:
        """Return packed ``key, weight`` for every n-gram: its count minus the discount times its mean table count."""
        lower_cols = self._below
        discount = self._seating.discount
        sample_cols = list(self._kept)
        per_row = ngrams_per_row()

        def compute_weights(_: int, block: Columns) -> Iterator[dict]:
            keys = _dish_keys(
                block, compute_ngram_keys([block[name] for name in lower_cols])
            )
            weights = block["count"] - discount * sum(
                block[name] for name in sample_cols
            ) / len(sample_cols)
            yield pack_by_range(keys, per_row, {"key": keys, "weight": weights})

        repeated_weights = self._map_blocks(
            list(self._kept.values()),
            compute_weights,
            f"{KEY_RANGE_SCHEMA}, {packed_schema_fields(['key', 'weight'])}",
        )
        return repeated_weights.union(
            _select_kind(self._counted, "lone", *repeated_weights.columns)
        )

    def _count(self, partial_counts: DataFrame, num_shards: int) -> DataFrame:
        """Compute repeated n-gram counts ("shared"), singleton weights ("lone") and singleton totals ("sums")."""
        word_cols = self._words
        lower_cols = self._below
        discount = self._seating.discount
        per_row = ngrams_per_row()

        def aggregate_shard(rows: pa.Table) -> Iterator[dict]:
            keys, ngrams = sum_by_ngram(rows, word_cols)
            ngrams["count"] = ngrams.pop("seen")
            repeated_indices = np.flatnonzero(ngrams["count"] > 1)
            singleton_indices = np.flatnonzero(ngrams["count"] == 1)
            counts = {name: values[repeated_indices] for name, values in ngrams.items()}
            yield pack_by_range(keys[repeated_indices], per_row, counts) | {
                "kind": "shared"
            }
            weights = {
                "key": keys[singleton_indices],
                "weight": np.full(len(singleton_indices), 1 - discount),
            }
            yield pack_by_range(weights["key"], per_row, weights) | {"kind": "lone"}
            keys, block = _lower_order_ngrams(
                [ngrams.pop(name)[singleton_indices] for name in word_cols]
            )
            yield pack_by_shard(
                keys,
                num_shards,
                _sum_by_parent_and_context(block, lower_cols, _SINGLETON_SUM_COLUMNS),
            ) | {"kind": "sums"}

        schema = f"kind string, shard int, {KEY_RANGE_SCHEMA}, {packed_schema_fields([*word_cols, 'count', 'key', 'weight', *_SINGLETON_SUM_COLUMNS])}"
        return packed.map_groups(
            partial_counts, "shard", num_shards, aggregate_shard, schema
        )

    def _link(self, num_count_shards: int) -> DataFrame:
        """Partition repeated n-grams into blocks and link them to their lower-order n-grams.

        Each block emits its n-grams ("dishes"), lookup requests ("questions") and initial totals ("sums").
        """
        word_cols = self._words
        lower_cols = self._below
        discount = self._seating.discount
        num_shards = self._shards
        block_ids = bucket_keys(self._counted.sparkSession, self._blocks)

        def link_block(rows: pa.Table) -> Iterator[dict]:
            block_id = block_ids[rows["block"][0].as_py()]
            ngrams = unpack(rows.sort_by("low"))
            keys, block = _lower_order_ngrams([ngrams[name] for name in word_cols])
            counts = ngrams["count"]
            yield pack_in_parts(block | {"count": counts}) | {
                "kind": "dishes",
                "block": block_id,
            }
            yield pack_by_shard(keys, num_shards, {"key": keys}) | {
                "kind": "questions",
                "block": block_id,
            }
            sums = _sum_by_parent_and_context(
                block, lower_cols, _COUNT_SUM_COLUMNS, counts
            ) | _sum_by_parent_and_context(
                block, lower_cols, _TABLE_SUM_COLUMNS, np.rint(counts**discount)
            )
            yield pack_by_shard(keys, num_count_shards, sums) | {
                "kind": "sums",
                "block": block_id,
            }

        repeated_ngrams = _select_kind(
            self._counted, "shared", "low", *word_cols, "count"
        )
        repeated_ngrams = repeated_ngrams.withColumn(
            "block", packed.shard_column("low", self._blocks)
        )
        packed_cols = [
            *lower_cols,
            "parent",
            "restaurant",
            "count",
            *_COUNT_SUM_COLUMNS,
            *_TABLE_SUM_COLUMNS,
        ]
        schema = f"kind string, part int, {LOOKUP_REQUEST_SCHEMA}, {packed_schema_fields(packed_cols)}"
        return packed.map_groups(
            repeated_ngrams, "block", self._blocks, link_block, schema
        )

    def _map_blocks(
        self,
        side_inputs: list[DataFrame],
        block_fn: Callable[[int, Columns], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block of repeated n-grams with its arrays from ``side_inputs`` and apply ``block_fn``."""

        def process_block(ngram_rows: pa.Table, side_rows: pa.Table) -> Iterator[dict]:
            return block_fn(
                ngram_rows["block"][0].as_py(),
                unpack(ngram_rows.sort_by("part")) | unpack(side_rows.sort_by("part")),
            )

        block_parts = _select_kind(
            self._linked,
            "dishes",
            "block",
            "part",
            *self._below,
            "parent",
            "restaurant",
            "count",
        )
        combined_inputs = side_inputs[0]
        for side_input in side_inputs[1:]:
            combined_inputs = combined_inputs.unionByName(
                side_input, allowMissingColumns=True
            )
        return packed.map_cogroups(
            block_parts, combined_inputs, "block", process_block, schema
        )

    def _add_up(self, partial_sums: DataFrame) -> DataFrame:
        """Aggregate packed partial sums into one unpacked row per lower-order n-gram."""
        lower_cols = self._below

        def aggregate_shard(rows: pa.Table) -> Iterator[dict]:
            yield {
                name: values.view(np.int64)
                for name, values in sum_by_ngram(rows, lower_cols)[1].items()
            }

        schema = ", ".join(
            f"{name} long" for name in partial_sums.drop("shard").columns
        )
        return packed.map_groups(
            partial_sums, "shard", self._shards, aggregate_shard, schema
        )


def _select_kind(df: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Select one output of a multi-output pass by its ``kind`` tag."""
    return df.filter(F.col("kind") == kind).select(*columns)


def _lower_order_ngrams(words: list[np.ndarray]) -> tuple[np.ndarray, Columns]:
    """Return the sorted keys of the distinct lower-order n-grams, and a block of columns.

    The block holds their words and each input n-gram's ``parent`` and ``restaurant`` (context) index into them.
    """
    lower_words = [
        np.concatenate(pair) for pair in zip(words[:-1], words[1:], strict=True)
    ]
    distinct = DistinctKeys(compute_ngram_keys(lower_words))
    unique_indices, (parent_indices, context_indices) = distinct.examples(), np.split(
        distinct.places(), 2
    )
    block = {
        f"w{offset}": word.take(unique_indices)
        for offset, word in enumerate(lower_words)
    }
    return distinct.keys, block | {
        "parent": parent_indices,
        "restaurant": context_indices,
    }


def _dish_keys(block: Columns, lower_keys: np.ndarray) -> np.ndarray:
    """Compute each n-gram's key from its parent's last word and its context's key."""
    return compute_ngram_keys(
        [block["w0"].take(block["parent"]), lower_keys.take(block["restaurant"])]
    )


def _sum_by_parent_and_context(
    block: Columns,
    word_cols: list[str],
    sum_cols: tuple[str, str],
    values: np.ndarray | None = None,
) -> Columns:
    """Return the lower-order words with ``values`` summed by parent and by context, or n-gram counts if omitted."""
    sums = (
        np.bincount(block[group_col], values, len(block["w0"]))
        for group_col in ("parent", "restaurant")
    )
    return {name: block[name] for name in word_cols} | dict(
        zip(sum_cols, sums, strict=True)
    )
