"""Pre-tokenization for byte-level BPE: split texts into the words within which merges apply.

A word is an English contraction suffix; a run of letters, digits or other symbols with an optional
leading space; or a run of whitespace, excluding its last character when more text follows.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers import pre_tokenizers

from pulseward.llm.arrays import to_binary_array, code_points, flatten_string_array

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNSEEN, _LETTER, _DIGIT, _SIGN, _BLANK = range(5)


class PreTokenizer:
    """Splits blocks of texts into words, keeping each special token as a single word."""

    def __init__(self, special_tokens: Sequence[str]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile("|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        self._classes = np.full(0x110000, _UNSEEN, np.uint8)

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts as byte strings, and the word count of each text."""
        codepoints, offsets = code_points(texts)
        special_spans = self._find_specials(texts, offsets)
        # Rules never cross a text or special-token boundary. Pad by three so contractions need no bounds check.
        is_boundary = np.zeros(len(codepoints) + 3, bool)
        is_boundary[offsets] = is_boundary[special_spans.ravel()] = True
        is_start = _word_starts(codepoints, self._classify(codepoints), is_boundary)
        for start, end in special_spans:
            is_start[start + 1 : end] = False

        starts = np.flatnonzero(is_start)
        data = flatten_string_array(texts)[0]
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        return to_binary_array(data, byte_offsets[starts]), np.diff(
            np.searchsorted(starts, offsets)
        )

    def _find_specials(self, texts: pa.Array, offsets: np.ndarray) -> np.ndarray:
        spans = [
            (offset + match.start(), offset + match.end())
            for offset, text in zip(
                offsets.tolist(),
                texts.to_pylist() if self._special else [],
                strict=False,
            )
            for match in self._special.finditer(text)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _classify(self, codepoints: np.ndarray) -> np.ndarray:
        """Classify and cache code points using ``tokenizers``, since other libraries use other Unicode versions."""
        classes = self._classes.take(codepoints)
        is_uncached = classes == _UNSEEN
        splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        for codepoint in np.unique(codepoints[is_uncached]).tolist():
            self._classes[codepoint] = _BLANK
            for char_class, sample in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!")):
                if len(splitter.pre_tokenize_str(sample + chr(codepoint))) == 1:
                    self._classes[codepoint] = char_class
        classes[is_uncached] = self._classes[codepoints[is_uncached]]
        return classes


def _word_starts(
    codepoints: np.ndarray, classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of word start positions. The end of the block counts as a start."""
    size = len(codepoints)
    is_start = is_boundary.copy()
    if size < 2:
        return is_start
    is_whitespace = classes == _BLANK
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:size]
    is_start[1:size] |= (classes[1:] != classes[:-1]) & (codepoints[:-1] != ord(" "))
    is_start[: size - 1] |= is_last_whitespace

    apostrophes = np.flatnonzero((codepoints == ord("'")) & is_start[:size])
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~is_boundary[positions + offset]]
            positions = positions[codepoints[positions + offset] == ord(letter)]
        is_start[positions + 1] = False
        is_start[positions + 1 + len(suffix)] = True
    return is_start
