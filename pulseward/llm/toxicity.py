"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is fitted on labelled tokens. If only document labels are available, weak token labels are
derived first: a token in a toxic document is labelled toxic if its word or one of its prefixes is
significantly overrepresented in toxic documents. The forward-backward marginals give the span
offsets, and a logistic regression over their maximum, sum and density gives the document score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.llm import arrays
from pulseward.llm.columns import select_texts
from pulseward.llm.fitting import SampleLimits, labelled_sample, minimise_lbfgs, sigmoid
from pulseward.llm.staging import limit_arrow_batch_size
from pulseward.llm.tagging import NO_FEATURE, OWN, Tagger, Tokens, fit_tagger

_SCORE_SCHEMA = (
    "score double, toxic_tokens double, spans array<struct<start: int, end: int>>"
)
# Minimum toxic-to-clean frequency ratio for a word or prefix to label a token as toxic.
_CUE_RATIO = 15


@dataclass(frozen=True)
class ToxicityModel:
    """A token tagger and the weights that aggregate its marginals into a document score."""

    tagger: Tagger
    aggregation: np.ndarray

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the score, expected number of toxic tokens and toxic spans for each text."""
        tokens = Tokens(texts)
        marginals = self.tagger.marginals(tokens)
        is_toxic = np.concatenate(([False], marginals >= 0.5, [False]))
        first_tokens = np.flatnonzero(is_toxic[1:] > is_toxic[:-1])
        last_tokens = np.flatnonzero(is_toxic[1:] < is_toxic[:-1]) - 1
        spans = pa.StructArray.from_arrays(
            [tokens.start[first_tokens], tokens.end[last_tokens]], ["start", "end"]
        )
        columns = [
            sigmoid(_document_features(tokens, marginals) @ self.aggregation),
            arrays.segment_sums(marginals, tokens.per_text + 1),
            arrays.to_list_array(
                spans, np.bincount(tokens.text[first_tokens], minlength=len(texts))
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "toxic_tokens", "spans"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    spans_col: str | None = None,
    limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Fit a toxicity model on a sample of the labelled documents, capped by ``limits``.

    ``labels`` must have a 0/1 ``toxic`` column. ``spans_col`` optionally names a column of ``labels``
    with annotated ``start, end`` code point offsets; tokens overlapping them are labelled toxic. Null
    labels are ignored. With no toxic examples, the model scores every text below 0.5.
    """
    label = (F.col("toxic").cast("int") != 0).cast("int").alias("label")
    annotation_cols = [F.col(spans_col).alias("spans")] if spans_col else []
    sample = labelled_sample(
        docs, labels.select("doc_id", label, *annotation_cols), limits
    )
    tokens = Tokens(sample["text"].combine_chunks())
    is_toxic = sample["label"].to_numpy() == 1
    token_labels = (
        _annotated_tokens(tokens, sample["spans"].to_pylist())
        if spans_col
        else _cue_tokens(tokens, is_toxic)
    )
    tagger = fit_tagger(tokens, token_labels)
    features = _document_features(tokens, tagger.marginals(tokens))
    return ToxicityModel(
        tagger, _fit_aggregation(features, is_toxic, sample["weight"].to_numpy())
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score, toxic_tokens, spans`` for each full text, in one pass without a shuffle.

    A span covers consecutive tokens with a toxicity probability of at least 0.5, as zero-based,
    end-exclusive code point offsets. Null and empty texts get no spans and the baseline score. Rows are
    scored independently: duplicates and null ids are preserved, and empty input gives an empty result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return (
        select_texts(docs)
        .select("doc_id", _make_scoring_udf(model)("text").alias("judged"))
        .select("doc_id", "judged.*")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.where(
        _make_scoring_udf(model)(F.col("text").cast("string"))["score"] < threshold
    )


def _make_scoring_udf(model: ToxicityModel):
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            blocks = arrays.iter_text_blocks(
                [pa.record_batch({"text": texts.fill_null("")})]
            )
            yield pa.concat_arrays([model.judge(block["text"]) for block in blocks])

    return F.arrow_udf(score_batches, _SCORE_SCHEMA)


def _document_features(tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
    """Return an intercept and summary statistics of each text's marginals, which are 0 if nothing is toxic."""
    sum_squares = arrays.segment_sums(marginals**2, tokens.per_text + 1)
    max_marginal = np.maximum.reduceat(
        marginals, arrays.offsets(tokens.per_text + 1)[:-1]
    )
    density = 100 * sum_squares / (tokens.per_text + 100)
    return np.column_stack(
        [
            np.ones(len(sum_squares)),
            max_marginal,
            np.log1p(sum_squares),
            np.sqrt(density),
        ]
    )


def _fit_aggregation(
    features: np.ndarray, is_toxic: np.ndarray, sample_weight: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression, weighting samples to restore the class balance of the full label set."""
    sample_weight = sample_weight * len(sample_weight) / max(1.0, sample_weight.sum())
    prior = np.array([-2.0, 1.0, 1.0, 1.0])
    penalty = 0.1

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        deviation = weights - prior
        loss = sample_weight @ (
            np.logaddexp(0, logits) - logits * is_toxic
        ) + penalty / 2 * (deviation @ deviation)
        return (
            loss,
            (sample_weight * (sigmoid(logits) - is_toxic)) @ features
            + penalty * deviation,
        )

    return minimise_lbfgs(objective, prior)


def _annotated_tokens(tokens: Tokens, spans: list) -> np.ndarray:
    token_labels = np.zeros(len(tokens.word), bool)
    token_offsets = arrays.offsets(tokens.per_text + 1)
    for text_id, text_spans in enumerate(spans):
        token_slice = slice(token_offsets[text_id] + 1, token_offsets[text_id + 1])
        for span in text_spans or ():
            if span and None not in (span["start"], span["end"]):
                token_labels[token_slice] |= (
                    tokens.start[token_slice] < span["end"]
                ) & (tokens.end[token_slice] > span["start"])
    return token_labels


def _cue_tokens(tokens: Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Flag the tokens in toxic texts that have a feature passing a likelihood-ratio test.

    The test is corrected for multiple comparisons. Each distinct word is counted once per text.
    """
    text_ids, word_ids = np.divmod(
        pd.unique(tokens.text * len(tokens.features) + tokens.word),
        max(1, len(tokens.features)),
    )
    weights = _inverse_duplication_weights(tokens)[text_ids]
    word_features = tokens.features[:, OWN]
    codes, keys = pd.factorize(word_features.ravel())
    toxic_counts, clean_counts = (
        np.bincount(
            codes,
            np.repeat(
                np.bincount(
                    word_ids, weights * class_mask[text_ids], len(word_features)
                ),
                word_features.shape[1],
            ),
        )
        for class_mask in (is_toxic, ~is_toxic)
    )
    toxic_rate = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + clean_counts.sum() + 2
    )

    def compute_llr_term(observed: np.ndarray, expected_rate: float) -> np.ndarray:
        return observed * np.log(
            np.maximum(observed, 1e-300)
            / ((toxic_counts + clean_counts) * expected_rate)
        )

    is_cue = (keys != NO_FEATURE) & (
        toxic_counts / toxic_rate >= _CUE_RATIO * clean_counts / (1 - toxic_rate)
    )
    is_cue &= compute_llr_term(toxic_counts, toxic_rate) + compute_llr_term(
        clean_counts, 1 - toxic_rate
    ) >= np.log(2 + (toxic_counts + clean_counts >= 3).sum())
    has_cue = is_cue[codes].reshape(word_features.shape).any(axis=1)
    return has_cue[tokens.word] & is_toxic[tokens.text] & (tokens.end > tokens.start)


def _inverse_duplication_weights(tokens: Tokens) -> np.ndarray:
    """Weight each text by the inverse of its median word-trigram frequency, so duplicates count once in total."""
    word_ids = tokens.word.astype(np.uint64)
    codes, _ = pd.factorize(
        arrays.mix64(arrays.mix64(word_ids) + np.roll(word_ids, 1))
        + np.roll(word_ids, -1)
    )
    return (
        1
        / pd.Series(np.bincount(codes)[codes]).groupby(tokens.text).median().to_numpy()
    )
