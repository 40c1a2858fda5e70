"""Corpus tokenisation and n-gram counting using packed tables.

Words are stored as 64-bit hashes. In an n-gram, ``w0`` is the current word, ``w1`` the previous one, and so on.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.llm import arrays
from pulseward.llm.packed import (
    Columns,
    DistinctKeys,
    pack_by_shard,
    packed_schema_fields,
    coalesce_batches,
    map_tasks,
    pack,
    unpack,
)

# Start-of-text padding and the end-of-text token. Both contain whitespace, so they cannot collide with a word.
_BOUNDARY_TOKENS = ["<before text>", "<end of text>"]
# Slightly above the 8 MiB Arrow batch size, to avoid splitting a batch into a block and a small remainder.
_BLOCK_BYTES = 9 << 20
_TEXT_BYTES_PER_SHARD = 12 << 20
_NGRAMS_PER_BLOCK = 1 << 14


def word_columns(order: int) -> list[str]:
    """Return the word column names for an n-gram of the given order."""
    return [f"w{lag}" for lag in range(order)]


def ngrams_per_row() -> int:
    """Return the number of sorted n-grams per packed row, kept small because Spark copies each row many times."""
    return _NGRAMS_PER_BLOCK


def ngram_key_column(order: int) -> Column:
    """Build the n-gram key by rotating each word's hash left by its lag and XORing the results."""
    key = F.col("w0")
    for lag in range(1, order):
        key = key.bitwiseXOR(
            F.shiftleft(f"w{lag}", lag).bitwiseOR(
                F.shiftrightunsigned(f"w{lag}", 64 - lag)
            )
        )
    return key


def compute_ngram_keys(words: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the same keys as `ngram_key_column` from NumPy arrays of unsigned hashes."""
    keys = words[0].copy()
    for lag in range(1, len(words)):
        keys ^= words[lag] << lag | words[lag] >> (64 - lag)
    return keys


def tokenise(texts: pa.Array) -> Columns:
    """Tokenise texts into vocabulary ``hashes``, per-token vocabulary indices (``codes``) and text ``lengths``."""
    vocabulary, codes, lengths = arrays.split_words(pc.ascii_lower(texts))
    return {
        "hashes": np.concatenate(
            [
                arrays.hash_strings(pa.array(_BOUNDARY_TOKENS)),
                arrays.hash_strings(vocabulary),
            ]
        ),
        "codes": np.insert(
            codes + len(_BOUNDARY_TOKENS), arrays.offsets(lengths)[1:], 1
        ),
        "lengths": lengths + 1,
    }


def extract_ngrams(tokens: Columns, order: int) -> list[np.ndarray]:
    """Return the word hash arrays ``w0, w1, ...`` for the n-gram ending at each token."""
    words = [tokens["hashes"].take(tokens["codes"])]
    for _ in range(1, order):
        words.append(np.roll(words[-1], 1))
        words[-1][arrays.offsets(tokens["lengths"])[:-1]] = tokens["hashes"][0]
    return words


def count_ngrams_by_block(docs: DataFrame, order: int) -> tuple[DataFrame, int]:
    """Return per-block n-gram counts (``seen``) packed by ``shard``, and the number of shards.

    This map-side aggregation emits one entry per block for an n-gram, however frequent it is.
    """
    word_cols = word_columns(order)
    text_bytes = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    num_shards = math.ceil(text_bytes / _TEXT_BYTES_PER_SHARD)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for block in _text_blocks(batches):
            words = extract_ngrams(tokenise(block["text"]), order)
            distinct = DistinctKeys(compute_ngram_keys(words))
            unique_indices = distinct.examples()
            ngrams = {
                name: word.take(unique_indices)
                for name, word in zip(word_cols, words, strict=True)
            }
            yield pack_by_shard(
                distinct.keys, num_shards, ngrams | {"seen": distinct.counts()}
            )

    return (
        map_tasks(
            docs,
            count_ngrams,
            f"shard int, {packed_schema_fields([*word_cols, 'seen'])}",
        ),
        num_shards,
    )


def sum_by_ngram(
    rows: pa.Table, word_cols: Sequence[str]
) -> tuple[np.ndarray, Columns]:
    """Group by n-gram and return the sorted keys, with the word columns and sums of all other packed columns."""
    columns = unpack(rows)
    sizes = pc.binary_length(rows["w0"]).to_numpy() // 8
    distinct = DistinctKeys(
        compute_ngram_keys([columns[word_col] for word_col in word_cols])
    )
    unique_indices = distinct.examples()
    inverse_indices = distinct.places()
    aggregated = {
        word_col: columns.pop(word_col).take(unique_indices) for word_col in word_cols
    }
    for name, values in columns.items():
        non_null = (
            np.repeat(rows[name].is_valid().to_numpy(), sizes)
            if rows[name].null_count
            else slice(None)
        )
        aggregated[name] = np.bincount(
            inverse_indices[non_null], values, len(unique_indices)
        ).astype(np.int64)
    return distinct.keys, aggregated


def token_blocks(docs: DataFrame) -> DataFrame:
    """Tokenise texts into one row per block. Block ids are non-deterministic, so materialise the result before use."""

    def tokenise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _text_blocks(batches):
            tokens = tokenise(block["text"])
            doc_ids = arrays.to_list_array(block["doc_id"], np.array([len(block)]))
            yield pa.record_batch(
                {"doc_ids": doc_ids, "tokens": [len(tokens["codes"])]} | pack(tokens)
            )

    schema = f"doc_ids array<long>, tokens long, {packed_schema_fields(['hashes', 'codes', 'lengths'])}"
    return docs.mapInArrow(tokenise_blocks, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield size-bounded text blocks. Each block emits a row per shard, so small batches are coalesced first."""
    for table in coalesce_batches(batches, _BLOCK_BYTES * 2 // 3):
        yield from arrays.iter_text_blocks(
            table.combine_chunks().to_batches(), _BLOCK_BYTES
        )
