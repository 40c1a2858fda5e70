"""Results must not depend on how packed tables are split into rows and batches."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from pulseward.llm import packed
from pulseward.llm.packed import pack, to_bounded_batches, unpack
from pulseward.llm.seating import TableCountSampler


@pytest.mark.parametrize(
    "rows, keys_per_row, batches",
    [(0, 1, 1), (3, 0, 1), (2, 1 << 19, 2), (64, 1 << 14, 5)],
)
def test_bounded_batches_preserve_rows_and_order(rows, keys_per_row, batches):
    keys = np.arange(rows * keys_per_row, dtype=np.uint64)
    actual = to_bounded_batches(pack({"key": keys}, np.arange(rows + 1) * keys_per_row))
    assert (len(actual), sum(map(len, actual))) == (batches, rows)
    assert np.array_equal(unpack(pa.Table.from_batches(actual))["key"], keys)


@pytest.mark.parametrize("size", [0, 1, 1000])
@pytest.mark.parametrize("bound", [50, 2**64])
def test_distinct_keys_match_numpy_even_when_only_low_bits_differ(size, bound):
    hashes = np.random.default_rng(8).integers(bound, size=size, dtype=np.uint64)
    actual = packed.DistinctKeys(hashes)
    expected = np.unique(
        hashes, return_index=True, return_inverse=True, return_counts=True
    )
    assert all(
        map(
            np.array_equal,
            (actual.keys, actual.examples(), actual.places(), actual.counts()),
            expected,
        )
    )


def test_sampling_many_frequent_words_uses_bounded_memory():
    sampler = TableCountSampler(0.8, 1.0)
    num_words = 30_000
    tracemalloc.start()
    try:
        sampler.draw(
            np.full(num_words, 200),
            np.ones(num_words),
            np.arange(num_words, dtype=np.uint64),
        )
        assert tracemalloc.get_traced_memory()[1] < 16 << 20
    finally:
        tracemalloc.stop()
