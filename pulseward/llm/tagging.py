"""A conditional random field (CRF) token tagger using word, prefix and adjacent-word features."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pulseward.llm import arrays
from pulseward.llm.chain import Posterior, forward_backward
from pulseward.llm.fitting import minimise_lbfgs

_STEM_LENGTHS = (3, 4, 5, 6, 7, 9)
# Feature columns that contribute to the score of the current, next and previous token.
OWN, _ON_NEXT, _ON_PREVIOUS = slice(0, -2), -2, -1
NO_FEATURE = 0
_BREAK_TOKEN = 0


def _build_case_fold_table() -> np.ndarray:
    """Map each Basic Multilingual Plane code point to lower case, or to 0 if it is not alphanumeric."""
    code_points = np.arange(0x10000, dtype=np.uint32)
    code_points[0xD800:0xE000] = code_points[0] = ord(" ")
    characters = pa.array(code_points.view("U1"))
    lowered = arrays.code_points(pc.utf8_lower(characters))[0]
    return np.where(pc.utf8_is_alnum(characters), lowered, 0).astype(np.uint16)


_CASE_FOLD_TABLE = _build_case_fold_table()


class Tokens:
    """The alphanumeric tokens of a block of texts, with an empty separator token before each text.

    For each token, ``word`` is the id of its case-folded word, ``text`` is the index of its text,
    and ``start`` and ``end`` are its code point offsets in that text. ``features`` has one row of
    hashed feature keys per distinct word.
    """

    def __init__(self, texts: pa.Array):
        characters, starts, ends, text_offsets = _find_token_spans(texts)
        token_offsets = np.searchsorted(starts, text_offsets)
        self.per_text = np.diff(token_offsets)
        self.text = arrays.segment_ids(self.per_text + 1)
        self.start = (
            np.insert(starts, token_offsets[:-1], text_offsets[:-1])
            - text_offsets[self.text]
        )
        self.end = (
            np.insert(ends, token_offsets[:-1], text_offsets[:-1])
            - text_offsets[self.text]
        )
        encoded_words = arrays.to_binary_array(
            characters, arrays.offsets(self.end - self.start)
        ).dictionary_encode()
        self.word = encoded_words.indices.to_numpy().astype(np.intp)
        self.features = _word_features(encoded_words.dictionary)


def _find_token_spans(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the case-folded alphanumeric code points, token starts, token ends and text offsets."""
    folded, text_offsets = arrays.code_points(texts)
    folded = _CASE_FOLD_TABLE[np.minimum(folded, len(_CASE_FOLD_TABLE) - 1)]
    is_alnum = folded > 0
    continues_token = np.zeros(len(folded) + 1, bool)
    continues_token[1:-1] = is_alnum[:-1] & is_alnum[1:]
    continues_token[text_offsets] = False
    starts, inclusive_ends = (
        np.flatnonzero(is_alnum & ~mask).astype(np.int32)
        for mask in (continues_token[:-1], continues_token[1:])
    )
    return folded[is_alnum], starts, inclusive_ends + 1, text_offsets.astype(np.int32)


def _word_features(vocabulary: pa.Array) -> np.ndarray:
    """Compute hashed prefix and whole-word feature keys for each word.

    A prefix key is a sum of (position, character) hashes, so one cumulative sum gives all of them.
    """
    data, byte_offsets = arrays.flatten_string_array(vocabulary)
    starts = byte_offsets[:-1] // 2
    lengths = np.diff(byte_offsets) // 2
    positional_chars = (arrays.places(lengths) << 16 | data.view(np.uint16)).astype(
        np.uint64
    )
    hash_sums = np.concatenate(
        (np.zeros(1, np.uint64), np.cumsum(arrays.mix64(positional_chars)))
    )
    word_hashes = hash_sums[starts + lengths] - hash_sums[starts]
    prefix_hashes = [
        (hash_sums.take(starts + size, mode="clip") - hash_sums[starts])
        * (lengths >= size)
        for size in _STEM_LENGTHS
    ]
    return np.column_stack(
        [*prefix_hashes, *(arrays.mix64(word_hashes + salt) for salt in range(3))]
    )


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF with one weight per feature key, followed by the bias and the log transition potential."""

    keys: pd.Index
    weights: np.ndarray

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return each token's marginal probability of a positive label, given its whole text."""
        return _posterior(
            self.weights, _feature_indices(self.keys, tokens), tokens.word
        ).marginals


def fit_tagger(
    tokens: Tokens, labels: np.ndarray, penalty: float = 1.0, min_count: int = 3
) -> Tagger:
    """Fit a tagger by L2-penalised maximum likelihood, using features seen at least ``min_count`` times."""
    keys, counts = _frequent_features(tokens, min_count)
    feature_indices = _feature_indices(keys, tokens)
    observed = _feature_totals(
        labels.astype(float),
        (labels[:-1] & labels[1:]).sum(),
        feature_indices,
        tokens.word,
        len(keys),
    )

    positive_rate = (labels.sum() + 0.01) / (len(labels) + 1)
    prior = np.append(np.zeros(len(keys)), [np.log(positive_rate), 0])

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        posterior = _posterior(weights, feature_indices, tokens.word)
        expected = _feature_totals(
            posterior.marginals,
            posterior.bonds,
            feature_indices,
            tokens.word,
            len(keys),
        )
        deviation = weights - prior
        loss = (
            posterior.log_partition
            - weights @ observed
            + penalty / 2 * (deviation @ deviation)
        )
        return loss, expected - observed + penalty * deviation

    curvature = (
        penalty + (np.append(counts, [len(labels), 0]) * positive_rate + observed) / 50
    )
    return Tagger(
        keys, minimise_lbfgs(objective, prior, curvature, max_steps=60, tolerance=2e-3)
    )


def _frequent_features(tokens: Tokens, min_count: int) -> tuple[pd.Index, np.ndarray]:
    codes, keys = pd.factorize(tokens.features.ravel())
    counts = np.bincount(
        codes, np.repeat(np.bincount(tokens.word), tokens.features.shape[1])
    )
    is_frequent = (counts >= min_count) & (keys != NO_FEATURE)
    return pd.Index(keys[is_frequent]), counts[is_frequent]


def _feature_indices(keys: pd.Index, tokens: Tokens) -> np.ndarray:
    """Return the 1-based index in ``keys`` of each word feature, or 0 for unknown features."""
    return keys.get_indexer(tokens.features.ravel()).reshape(tokens.features.shape) + 1


def _posterior(
    weights: np.ndarray, feature_indices: np.ndarray, word_ids: np.ndarray
) -> Posterior:
    feature_weights = np.append(0.0, weights)[feature_indices]
    scores = (feature_weights[:, OWN].sum(axis=1) + weights[-2])[word_ids]
    scores[1:] += feature_weights[:, _ON_NEXT].copy()[word_ids[:-1]]
    scores[:-1] += feature_weights[:, _ON_PREVIOUS].copy()[word_ids[1:]]
    odds = np.exp(scores.clip(max=100), out=scores)
    odds[word_ids == _BREAK_TOKEN] = 0
    return forward_backward(odds, np.exp(weights[-1].clip(-30, 30)))


def _feature_totals(
    label_probs: np.ndarray,
    transition_count: float,
    feature_indices: np.ndarray,
    word_ids: np.ndarray,
    num_features: int,
) -> np.ndarray:
    """Return the expected feature count for each weight, given per-token label probabilities."""
    feature_counts = np.empty(feature_indices.shape)
    feature_counts[:, OWN] = np.bincount(word_ids, label_probs, len(feature_indices))[
        :, None
    ]
    feature_counts[:, _ON_NEXT] = np.bincount(
        word_ids[:-1], label_probs[1:], len(feature_indices)
    )
    feature_counts[:, _ON_PREVIOUS] = np.bincount(
        word_ids[1:], label_probs[:-1], len(feature_indices)
    )
    return np.append(
        np.bincount(feature_indices.ravel(), feature_counts.ravel(), num_features + 1)[
            1:
        ],
        [label_probs.sum(), transition_count],
    )
