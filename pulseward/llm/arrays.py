"""NumPy and Arrow helpers for vectorised processing of text blocks within a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``budget``. An oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + budget, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of bounded text size, so that working memory is independent of the batch size."""
    for batch in batches:
        for row_slice in slice_by_budget(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def places(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(lengths), values.dtype)
    sums[lengths > 0] = np.add.reduceat(values, offsets(lengths)[:-1][lengths > 0])
    return sums


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and list lengths of a list array, which must not contain nulls."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def flatten_string_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, bounds, data = strings.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets that delimit them."""
    joined = flatten_string_array(texts)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), offsets(
        pc.utf8_length(texts).to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned 64-bit XXH3 hash of each string."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words of a block: the distinct words, indices into them, and the word count per text."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> TokenizedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty string.
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    lengths = segment_sums(
        is_word.astype(np.int64), pc.list_value_length(parts).to_numpy()
    )
    return TokenizedWords(encoded.dictionary, codes[is_word], lengths)
