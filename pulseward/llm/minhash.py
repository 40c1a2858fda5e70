"""Sets of word shingles, their b-bit MinHash signatures, and the Hamming distance between those."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.llm import arrays

_NUM_HASHES = 128
_MISS_PROBABILITY = 1e-6
# Small enough to stay in the processor's cache over all hash functions.
_SHINGLES_PER_SLICE = 1 << 15


@dataclass(frozen=True)
class SignatureLayout:
    """A signature is ``chunks`` integers, each of ``symbols`` minimum hashes cut to a few bits.

    The distance of two signatures is the number of symbols in which they differ. By pigeonhole, two
    within ``max_distance`` have a chunk that differs in at most one symbol.
    """

    chunks: int
    symbols: int

    @classmethod
    def for_similarity(cls, threshold: float) -> "SignatureLayout":
        """The longest, so most selective, chunks at which a pair on the threshold is all but sure to be in range."""
        for symbols in range(8, 1, -1):
            layout = cls(_NUM_HASHES // symbols, symbols)
            if (
                0 < threshold <= 1
                and layout.miss_probability(threshold) <= _MISS_PROBABILITY
            ):
                return layout
        raise ValueError("the similarity threshold must be between about 0.11 and 1")

    @property
    def bits(self) -> int:
        """The b of b-bit MinHash."""
        return 62 // self.symbols

    @property
    def max_distance(self) -> int:
        """The largest distance at which the multi-index is sure to bring two signatures together."""
        return 2 * self.chunks - 1

    def miss_probability(self, similarity: float) -> float:
        """The chance that sets of this Jaccard similarity get signatures beyond ``max_distance``."""
        size = self.chunks * self.symbols
        misses = range(self.max_distance + 1, size + 1)
        return sum(
            math.comb(size, n) * (1 - similarity) ** n * similarity ** (size - n)
            for n in misses
        )

    def sign(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """A row of chunks for each of consecutive sets; zeros for an empty set."""
        seeds = (
            arrays.mix64(np.arange(2 * self.chunks * self.symbols, dtype=np.uint64))
            .astype(np.uint32)
            .reshape(-1, 2)
        )
        filled = sizes[sizes > 0]
        bounds = arrays.offsets(filled)
        values = shingles.astype(np.uint32)
        minima = np.empty((len(seeds), len(filled)), np.uint32)
        for part in arrays.slice_by_budget(filled, _SHINGLES_PER_SLICE):
            own = values[bounds[part.start] : bounds[part.stop]]
            starts = bounds[part] - bounds[part.start]
            for row, (factor, shift) in zip(minima, seeds | 1, strict=True):
                row[part] = np.minimum.reduceat(own * factor + shift, starts)
        symbols = (arrays.mix64(minima.T.astype(np.uint64)) >> (64 - self.bits)).astype(
            np.int64
        )
        signatures = np.zeros((len(sizes), self.chunks), np.int64)
        shifts = self.bits * np.arange(self.symbols)
        signatures[sizes > 0] = (
            symbols.reshape(-1, self.chunks, self.symbols) << shifts
        ).sum(axis=2)
        return signatures

    def postings(self, signed: DataFrame) -> DataFrame:
        """``bucket, doc_id``: each chunk with each one of its symbols blanked, which covers every allowed error."""
        blanks = [
            ~((1 << self.bits) - 1 << self.bits * place)
            for place in range(self.symbols)
        ]
        bucket = F.xxhash64(
            "chunk_no", "blank", F.col("chunk").bitwiseAND(F.col("blank"))
        )
        return (
            signed.select(
                "doc_id", F.posexplode("signature").alias("chunk_no", "chunk")
            )
            .withColumn("blank", F.explode(F.lit(blanks).cast("array<long>")))
            .select(bucket.alias("bucket"), "doc_id")
        )

    def in_range(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether signatures, along the last axis, are within ``max_distance``."""
        top, rest = self._masks()
        differing = left ^ right
        differing |= (differing & rest) + rest
        return (
            np.bitwise_count(differing & top).sum(axis=-1, dtype=np.uint8)
            <= self.max_distance
        )

    def columns_in_range(self, left: str, right: str) -> Column:
        """``in_range`` for two columns of signatures."""
        top, rest = self._masks()

        def errors(a: Column, b: Column) -> Column:
            differing = a.bitwiseXOR(b)
            return F.bit_count(
                differing.bitwiseOR(differing.bitwiseAND(rest) + rest).bitwiseAND(top)
            )

        return (
            F.aggregate(F.zip_with(left, right, errors), F.lit(0), lambda a, b: a + b)
            <= self.max_distance
        )

    def _masks(self) -> tuple[int, int]:
        """Each symbol's top bit, and its other bits. Adding the latter carries any difference to the top."""
        lowest = sum(1 << self.bits * place for place in range(self.symbols))
        return lowest << self.bits - 1, (lowest << self.bits - 1) - lowest


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of each text's distinct word shingles, and how many each text has.

    A text of fewer than ``width`` words is one shingle, and one without words has none.
    """
    distinct, codes, lengths = arrays.split_words(pc.ascii_lower(texts))
    # Zeros after each text keep its shingles from reaching into the next.
    gaps = np.repeat(arrays.offsets(lengths)[1:], width)
    padded = np.insert(arrays.hash_strings(distinct)[codes], gaps, 0)
    hashes = np.zeros(len(padded), np.uint64)
    for step in range(width):
        hashes = (hashes ^ hashes >> 29) * np.uint64(0x9E3779B97F4A7C15)
        hashes[: len(padded) - step] += padded[step:]

    counts = np.maximum(lengths - width + 1, lengths > 0)
    text = arrays.segment_ids(counts)
    shingles = arrays.mix64(
        hashes[arrays.offsets(lengths + width)[text] + arrays.places(counts)]
    )
    is_new = ~pd.Index(shingles + text.astype(np.uint64)).duplicated()
    return shingles[is_new], np.bincount(text[is_new], minlength=len(texts))


def compute_signatures(
    docs: DataFrame, layout: SignatureLayout, width: int
) -> DataFrame:
    """``doc_id, n_shingles, set_digest, signature``; the 128-bit digest is equal for equal sets."""

    def sign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_text_blocks(batches):
            shingles, sizes = shingle_sets(block["text"], width)
            sums = np.column_stack(
                [
                    arrays.segment_sums(shingles, sizes),
                    arrays.segment_sums(arrays.mix64(shingles), sizes),
                ]
            )
            signatures = layout.sign(shingles, sizes)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_shingles": sizes,
                    "set_digest": arrays.to_binary_array(
                        sums.ravel(), 2 * np.arange(len(block) + 1)
                    ).cast(pa.binary()),
                    "signature": arrays.to_list_array(
                        signatures.ravel(), np.full(len(block), layout.chunks)
                    ),
                }
            )

    return docs.mapInArrow(
        sign_blocks,
        "doc_id long, n_shingles long, set_digest binary, signature array<long>",
    )


def with_shingles(docs: DataFrame, width: int) -> DataFrame:
    """The same rows with the whole set of ``shingles`` in place of the ``text``."""

    def shingle_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_text_blocks(batches):
            shingles, sizes = shingle_sets(block["text"], width)
            yield block.drop_columns("text").append_column(
                "shingles", arrays.to_list_array(shingles.view(np.int64), sizes)
            )

    schema = (
        docs.drop("text").withColumn("shingles", F.lit(None).cast("array<long>")).schema
    )
    return docs.mapInArrow(shingle_blocks, schema)
