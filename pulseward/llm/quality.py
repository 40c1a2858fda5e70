"""Document quality scoring using ordinal regression with a cumulative logit link.

A single weight vector over hashed text features gives each document a latent score, and ordered
thresholds map that score to grades: P(grade >= g) = sigmoid(latent score - threshold of g). The tail
probabilities are therefore monotonic, and every rating informs the weights shared by all grades.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.llm import arrays
from pulseward.llm.columns import select_texts
from pulseward.llm.fitting import SampleLimits, labelled_sample, minimise_lbfgs, sigmoid

_SLOT_BITS = 18
_STEM_LETTERS = 5
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class _SparseFeatures(NamedTuple):
    """A row-major sparse matrix: feature indices, values and the number of entries per text."""

    slots: np.ndarray
    values: np.ndarray
    per_text: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(weights[self.slots] * self.values, self.per_text)


@dataclass(frozen=True)
class QualityModel:
    """Model parameters: ascending grades, a threshold for each grade after the first, and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade >= g) for each text and each grade g."""
        return sigmoid(
            _extract_features(texts).times(self.weights)[:, None]
            - np.append(-np.inf, self.thresholds)
        )


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    penalty: float = 0.01,
    limits: SampleLimits = SampleLimits(text_bytes=12 << 20),
) -> QualityModel:
    """Fit the model on a sample, capped by ``limits``, of documents with an integer ``grade`` in ``ratings``.

    Null grades are ignored. With a single distinct grade the model always predicts that grade, and
    with no grades it always predicts 0.
    """
    sample = labelled_sample(
        docs,
        ratings.select("doc_id", F.col("grade").cast("int").alias("label")),
        limits,
    )
    grades, grade_idx = np.unique(sample["label"].to_numpy(), return_inverse=True)
    weights = np.zeros(1 << _SLOT_BITS)
    if len(grades) < 2:
        return QualityModel(np.append(grades, 0)[:1], np.zeros(0), weights)

    blocks = [
        _extract_features(block["text"])
        for block in arrays.iter_text_blocks(sample.combine_chunks().to_batches())
    ]
    features = _SparseFeatures(*map(np.concatenate, zip(*blocks, strict=True)))
    slots, active_slots = pd.factorize(features.slots)
    features = features._replace(slots=slots)
    sample_weights = sample["weight"].to_numpy() / pc.mean(sample["weight"]).as_py()
    n_thresholds = len(grades) - 1

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs = params[n_thresholds:]
        increments = _threshold_increments(params[:n_thresholds])
        losses, grad_lower, grad_upper = _interval_loss(
            features.times(coefs), grade_idx, np.cumsum(increments)
        )
        grad_lower = sample_weights * grad_lower
        grad_upper = sample_weights * grad_upper
        grad_thresholds = (
            np.bincount(grade_idx, grad_lower)[1:]
            + np.bincount(grade_idx, grad_upper)[:-1]
        )
        grad_increments = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, increments[1:]
        )
        grad_coefs = np.bincount(
            slots,
            features.values * np.repeat(-grad_lower - grad_upper, features.per_text),
        )
        return sample_weights @ losses + penalty / 2 * (coefs @ coefs), np.append(
            grad_increments, grad_coefs + penalty * coefs
        )

    curvature = (
        penalty
        + np.append(
            np.full(n_thresholds, len(grade_idx)),
            np.bincount(slots, features.values**2),
        )
        / 500
    )
    params = minimise_lbfgs(
        objective, np.zeros(n_thresholds + len(active_slots)), curvature, tolerance=1e-4
    )
    weights[active_slots] = params[n_thresholds:]
    return QualityModel(
        grades, np.cumsum(_threshold_increments(params[:n_thresholds])), weights
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Score the full text of each document in a single pass, without a shuffle.

    Returns ``doc_id``; ``expected_grade``; ``tails``, P(grade >= g) for each grade g; ``score``,
    P(grade >= ``min_grade``); and ``selected``, whether the score is at least ``min_probability``.
    Null and empty texts have no features, so their scores depend only on the thresholds. Rows are
    scored independently: duplicates and null ids pass through, and empty input gives empty output.
    """
    min_grade_idx = np.searchsorted(model.grades, min_grade)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_text_blocks(batches):
            tail_probs = model.tails(block["text"])
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "expected_grade": tail_probs @ np.diff(model.grades, prepend=0),
                    "tails": arrays.to_list_array(
                        tail_probs.ravel(), np.full(len(block), len(model.grades))
                    ),
                    "score": (
                        tail_probs[:, min_grade_idx]
                        if min_grade_idx < len(model.grades)
                        else np.zeros(len(block))
                    ),
                }
            )

    scored_df = select_texts(docs).mapInArrow(
        score_batches,
        "doc_id long, expected_grade double, tails array<double>, score double",
    )
    return scored_df.withColumn("selected", F.col("score") >= min_probability)


def _threshold_increments(params: np.ndarray) -> np.ndarray:
    """Return the first threshold followed by strictly positive increments, which keeps the thresholds ordered."""
    return np.append(params[0], np.exp(params[1:].clip(-20, 20)))


def _interval_loss(
    latent_scores: np.ndarray, grade_idx: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each label's negative log-likelihood and its gradients with respect to the lower and upper thresholds."""
    edges = np.concatenate(([-np.inf], thresholds, [np.inf]))
    lower = edges[grade_idx] - latent_scores
    upper = edges[grade_idx + 1] - latent_scores
    width_factor = -np.expm1(lower - upper)
    losses = np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(width_factor)
    grad_width = 1 / width_factor - 1
    return losses, sigmoid(lower) + grad_width, -sigmoid(-upper) - grad_width


def _extract_features(texts: pa.Array) -> _SparseFeatures:
    """Return square-root frequencies of each text's hashed words, stems and word shapes, and of repeated bigrams."""
    vocab, word_ids, lengths = arrays.split_words(texts)
    normalised = pc.utf8_lower(pc.ascii_trim(vocab, _PUNCTUATION))
    feature_hashes = (
        arrays.hash_strings(normalised),
        arrays.mix64(
            arrays.hash_strings(pc.utf8_slice_codeunits(normalised, 0, _STEM_LETTERS))
        ),
        arrays.mix64(_word_shapes(vocab)),
    )
    text_ids = arrays.segment_ids(lengths)
    bigram_keys = (text_ids[1:] * len(vocab) + word_ids[:-1]) * len(vocab) + word_ids[
        1:
    ]
    is_same_text = text_ids[1:] == text_ids[:-1]
    repeat_text_ids = text_ids[1:][is_same_text][
        pd.Index(bigram_keys[is_same_text]).duplicated()
    ]
    entries = [
        text_ids << _SLOT_BITS
        | (hashes >> (64 - _SLOT_BITS)).astype(np.int64)[word_ids]
        for hashes in feature_hashes
    ]
    entries, counts = np.unique(
        np.concatenate([*entries, repeat_text_ids << _SLOT_BITS]), return_counts=True
    )
    text_ids, slots = np.divmod(entries, 1 << _SLOT_BITS)
    return _SparseFeatures(
        slots,
        np.sqrt(counts / lengths[text_ids]),
        np.bincount(text_ids, minlength=len(texts)),
    )


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's log2 length bucket and the classes of its first and last bytes.

    Lowercase letters, uppercase letters, digits and non-ASCII bytes each form one class.
    """
    byte_class = np.arange(256)
    (
        byte_class[ord("a") : ord("z") + 1],
        byte_class[ord("A") : ord("Z") + 1],
        byte_class[ord("0") : ord("9") + 1],
    ) = map(ord, "aA0")
    byte_class[128:] = 128
    data, offsets = arrays.flatten_string_array(words)
    data = np.append(data, 0)
    length_bucket = np.frexp(np.diff(offsets))[1]
    return (
        length_bucket << 16
        | byte_class[data[offsets[:-1]]] << 8
        | byte_class[data[offsets[1:] - 1]]
    ).astype(np.uint64)
