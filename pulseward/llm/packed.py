"""Packed tables, which store numeric arrays in binary columns, and a lookup join between them.

A corpus has nearly as many distinct n-grams as words, so one row per n-gram would be larger than the text
and per-row overhead would dominate the computation. Instead, each row holds a bounded block, with each
column serialised as raw array bytes. Spark stores and shuffles the blocks, and tasks process them with NumPy.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulseward.llm import arrays

Columns = dict[str, np.ndarray]

# The upper 32 bits of a row's minimum and maximum keys, and its key count.
KEY_RANGE_SCHEMA = "low long, high long, size long"
LOOKUP_REQUEST_SCHEMA = "block long, shard int, key binary"

# Maps column name patterns to dtypes. The first match applies.
_COLUMN_DTYPES = {
    r"key|hashes|w\d+": np.uint64,
    "codes|parent|restaurant|seen|lone_.*": np.int32,
    "count|lengths|.*tables|sum_.*": np.int64,
    ".*": np.float32,
}
_LOOKUP_ENTRY_BATCH_BYTES = 16 << 20
_PART_BYTES = 256 << 10
_OUTPUT_BATCH_BYTES = 2 << 20


class DistinctKeys:
    """The sorted, distinct ``keys`` of a hash array, similar to ``np.unique``."""

    def __init__(self, hashes: np.ndarray):
        # Replacing each hash's low bits with its index and sorting is several times faster than argsort.
        index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        order = hashes & ~index_mask
        order |= np.arange(len(hashes), dtype=np.uint64)
        order.sort()
        order &= index_mask
        self._order = order.view(np.int64)
        sorted_hashes = hashes.take(self._order)
        if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
            exact_order = np.argsort(sorted_hashes, kind="stable")
            self._order = self._order.take(exact_order)
            sorted_hashes = sorted_hashes.take(exact_order)
        self._starts = _run_starts(sorted_hashes)
        self.keys = sorted_hashes.take(self._starts)

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each key."""
        return np.diff(self._starts, append=len(self._order))

    def examples(self) -> np.ndarray:
        """Return the input index of one occurrence of each key."""
        return self._order.take(self._starts)

    def places(self) -> np.ndarray:
        """Return the inverse indices: the position of each input hash in ``keys``."""
        increments = np.zeros(len(self._order), np.int32)
        inverse_indices = np.empty(len(self._order), np.int32)
        increments[self._starts[1:]] = 1
        inverse_indices[self._order] = np.cumsum(increments, out=increments)
        return inverse_indices


def packed_schema_fields(names: Iterable[str]) -> str:
    """Return a DDL schema fragment declaring the given columns as binary."""
    return ", ".join(f"{name} binary" for name in names)


def pack(columns: Columns, offsets: np.ndarray | None = None) -> dict[str, pa.Array]:
    """Serialise arrays into a single row, or into one row per pair of consecutive offsets."""
    typed_columns = {
        name: np.ascontiguousarray(values, _column_dtype(name))
        for name, values in columns.items()
    }
    return {
        name: arrays.to_binary_array(
            values, np.array([0, len(values)]) if offsets is None else offsets
        ).cast(pa.binary())
        for name, values in typed_columns.items()
    }


def unpack(rows: pa.Table | pa.RecordBatch) -> Columns:
    """Deserialise each packed column into one array, concatenating its non-null rows."""
    table = pa.table(rows)
    return {
        name: np.require(
            arrays.flatten_string_array(column.combine_chunks())[0].view(
                _column_dtype(name)
            ),
            requirements="A",
        )
        for name, column in zip(table.column_names, table.columns, strict=True)
        if column.type in (pa.binary(), pa.large_binary())
    }


def to_bounded_batches(columns: dict) -> list[pa.RecordBatch]:
    """Split rows into batches that fit the JVM's pooled buffers, since a large batch needs its own allocation."""
    batch = pa.record_batch(columns)
    rows_per_batch = max(1, len(batch) * _OUTPUT_BATCH_BYTES // max(1, batch.nbytes))
    return [
        batch[start : start + rows_per_batch]
        for start in range(0, max(1, len(batch)), rows_per_batch)
    ]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_bytes``. The last table may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def pack_by_shard(sorted_keys: np.ndarray, num_shards: int, columns: Columns) -> dict:
    """Pack arrays aligned with ``sorted_keys`` into one row per non-empty ``shard``, with its ``size``."""
    starts = np.searchsorted(
        sorted_keys,
        _shard_start(np.arange(num_shards), num_shards).astype(np.uint64) << 32,
    )
    sizes = np.diff(starts, append=len(sorted_keys))
    non_empty_shards = np.flatnonzero(sizes)
    return {"shard": non_empty_shards, "size": sizes[non_empty_shards]} | pack(
        columns, arrays.offsets(sizes[non_empty_shards])
    )


def pack_by_range(keys: np.ndarray, keys_per_row: int, columns: Columns) -> dict:
    """Pack arrays aligned with ``keys`` into rows with `KEY_RANGE_SCHEMA` fields. Sorted keys give narrow ranges."""
    offsets = np.append(np.arange(0, len(keys), keys_per_row), len(keys))
    prefixes = keys >> 32
    low = np.minimum.reduceat(prefixes, offsets[:-1])
    high = np.maximum.reduceat(prefixes, offsets[:-1])
    return {"low": low, "high": high, "size": np.diff(offsets)} | pack(columns, offsets)


def pack_in_parts(columns: Columns) -> dict:
    """Pack arrays of any length into rows numbered by ``part``, kept small because Spark copies rows many times."""
    num_parts = 1 + sum(values.nbytes for values in columns.values()) // _PART_BYTES
    packed_columns = {"part": np.arange(num_parts)}
    for name, values in columns.items():
        packed_columns |= pack(
            {name: values}, np.arange(num_parts + 1) * len(values) // num_parts
        )
    return packed_columns


def map_tasks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Map each partition's batches to dicts of output columns. Scalars are repeated and missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _as_batches(func(batches), arrow_schema)

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    key_col: str,
    num_partitions: int,
    func: Callable[[pa.Table], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Repartition by ``key_col`` modulo ``num_partitions`` and pass each non-empty partition to ``func`` as a table."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        all_batches = list(batches)
        return func(pa.Table.from_batches(all_batches)) if all_batches else ()

    return map_tasks(
        df.repartitionById(num_partitions, F.col(key_col).cast("int")), apply, schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key_col: str,
    func: Callable[[pa.Table, pa.Table], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``key_col`` and apply ``func`` to each group. A bucketed table is not shuffled."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _as_batches(func(left_rows, right_rows), arrow_schema), arrow_schema
        )

    return (
        left.groupBy(key_col)
        .cogroup(right.groupBy(key_col))
        .applyInArrow(apply, schema)
    )


def shard_column(prefix_col: str, num_shards: int) -> Column:
    """Compute the shard id from a key's upper 32 bits, splitting the key space into equal ranges."""
    return F.shiftright(F.col(prefix_col) * num_shards, 32).cast("int")


def build_lookup_requests(
    blocks: DataFrame,
    extract_keys: Callable[[Columns], np.ndarray],
    num_shards: int,
    shard_range: range,
) -> DataFrame:
    """Build a `LOOKUP_REQUEST_SCHEMA` row per block and shard in ``shard_range``, deduplicating each block's keys."""
    min_key = _shard_start(shard_range.start, num_shards) << 32
    max_key = (_shard_start(shard_range.stop, num_shards) << 32) - 1

    def generate_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row_idx, block_id in enumerate(batch["block"].to_pylist()):
                keys = extract_keys(unpack(batch[row_idx : row_idx + 1]))
                keys = keys.compress((keys >= min_key) & (keys <= max_key))
                keys.sort()
                keys = keys.take(_run_starts(keys))
                yield pack_by_shard(keys, num_shards, {"key": keys}) | {
                    "block": block_id
                }

    return map_tasks(blocks, generate_requests, LOOKUP_REQUEST_SCHEMA)


def shard_lookup_rows(lookup_df: DataFrame, num_shards: int) -> DataFrame:
    """Pack a table of scalar numeric columns by the ``shard`` of its ``key``."""
    names = lookup_df.columns

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for table in coalesce_batches(batches, _LOOKUP_ENTRY_BATCH_BYTES):
            columns = {
                name: table[name].to_numpy().astype(_column_dtype(name))
                for name in names
            }
            distinct = DistinctKeys(columns["key"])
            unique_indices = distinct.examples()
            yield pack_by_shard(
                distinct.keys,
                num_shards,
                {name: values.take(unique_indices) for name, values in columns.items()},
            )

    return map_tasks(
        lookup_df, pack_entries, f"shard int, {packed_schema_fields(names)}"
    )


def shard_lookup_ranges(
    lookup_df: DataFrame, num_shards: int, shard_range: range
) -> DataFrame:
    """Replicate each `pack_by_range` row to every ``shard`` in ``shard_range`` that its key range overlaps."""
    start = _shard_start(shard_range.start, num_shards)
    stop = _shard_start(shard_range.stop, num_shards)
    return (
        lookup_df.where((F.col("high") >= start) & (F.col("low") < stop))
        .withColumn(
            "shard",
            F.explode(
                F.sequence(
                    shard_column("low", num_shards), shard_column("high", num_shards)
                )
            ),
        )
        .where(F.col("shard").between(shard_range.start, shard_range.stop - 1))
        .drop("low", "high", "size")
    )


def lookup_join(
    requests: DataFrame, lookup_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Hash join requests to a lookup table. Each task holds its lookup entries in memory and streams the requests.

    Returns ``block, part`` and the packed lookup values, with 0 for missing keys. When sorted by ``part``,
    the values align with the block's `DistinctKeys`, so the keys do not need to be shuffled back.
    """
    value_cols = lookup_df.drop("shard", "key").columns

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        entry_batches = []
        for batch in batches:
            entry_batches.append(batch[: batch["block"].null_count])
            if len(first_requests := batch[len(entry_batches[-1]) :]):
                break
        else:
            return
        entries = unpack(pa.Table.from_batches(entry_batches))
        entry_batches.clear()
        index = pd.Index(entries["key"])
        unique_rows = slice(None) if index.is_unique else ~index.duplicated()
        index = index.unique()
        values = {
            name: np.pad(entries.pop(name)[unique_rows], (0, 1)) for name in value_cols
        }
        for request_batch in chain([first_requests], batches):
            match_indices = index.get_indexer(
                unpack(request_batch.select(["key"]))["key"]
            )
            offsets = arrays.offsets(
                pc.binary_length(request_batch["key"]).to_numpy() // 8
            )
            id_columns = {
                "block": request_batch["block"],
                "part": request_batch["shard"],
            }
            yield id_columns | pack(
                {name: column.take(match_indices) for name, column in values.items()},
                offsets,
            )

    combined = lookup_df.unionByName(
        requests, allowMissingColumns=True
    ).repartitionById(num_partitions, "shard")
    entries_first = combined.sortWithinPartitions(F.asc_nulls_first("block"))
    return map_tasks(
        entries_first,
        join_partition,
        f"block long, part int, {packed_schema_fields(value_cols)}",
    )


def _as_batches(results: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for columns in results:
        batch = pa.record_batch(
            {
                name: values
                for name, values in columns.items()
                if not np.isscalar(values)
            }
        )
        output_columns = {
            field.name: (
                batch[field.name].cast(field.type)
                if field.name in batch.column_names
                else pa.repeat(
                    pa.scalar(columns.get(field.name), field.type), len(batch)
                )
            )
            for field in schema
        }
        if len(batch):
            yield from to_bounded_batches(output_columns)


def _column_dtype(name: str) -> type:
    return next(
        dtype
        for pattern, dtype in _COLUMN_DTYPES.items()
        if re.fullmatch(pattern, name)
    )


def _shard_start(shard, num_shards: int):
    """Return the smallest key prefix that `shard_column` maps to ``shard``, which may be a scalar or an array."""
    return ((shard << 32) + num_shards - 1) // num_shards


def _run_starts(sorted_keys: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_keys), bool)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)
