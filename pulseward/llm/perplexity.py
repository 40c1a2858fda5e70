"""Perplexity scoring with a hierarchical Pitman-Yor model that is too large to broadcast."""

import math
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pulseward.llm import arrays
from pulseward.llm.columns import select_texts
from pulseward.llm.ngrams import extract_ngrams, compute_ngram_keys, token_blocks
from pulseward.llm.packed import (
    Columns,
    DistinctKeys,
    build_lookup_requests,
    lookup_join,
    shard_lookup_ranges,
    shard_lookup_rows,
    unpack,
)
from pulseward.llm.pitman_yor import (
    LanguageModel,
    LanguageModelSettings,
    predictive_probability,
)
from pulseward.llm.staging import Staging, limit_arrow_batch_size, materialise

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_MIN_SHARDS_PER_WAVE = 4
# Costs relative to one top-order n-gram: memory per lower-order entry, then top- and lower-order lookups per token.
_LOWER_ENTRY = 4
_TOP_QUESTION = 1 / 4
_LOWER_QUESTION = 1 / 16
_TOKENS_PER_SLICE = 1 << 13


def score_language(
    docs: DataFrame,
    model: LanguageModel,
    ngrams_per_shard: int = 1_000_000,
    max_waves: int = 3,
) -> DataFrame:
    """Score each full text after lower-casing it, splitting on ASCII whitespace and appending an end token.

    Returns ``doc_id``; ``n_tokens``; ``n_known``, the number of in-vocabulary tokens; ``base_score``, the
    log10 probability under a unigram model with add-0.5 smoothing; ``score``, the log10 probability under
    ``model``, with each token's predictive probability averaged over the samples; and ``perplexity``.

    Each block of documents looks up each distinct n-gram once. The two largest shuffles are split
    into up to ``max_waves`` sequential passes to reduce peak disk usage. ``ngrams_per_shard`` sets
    how much of the model each task holds in memory. Neither setting affects the scores.

    A null or empty text is scored as just the end token. Rows are scored independently: duplicate rows
    and null ids are preserved, and empty input returns an empty result.
    """
    settings, roots = model.settings, model.roots

    def extract_top_keys(tokens: Columns) -> np.ndarray:
        return compute_ngram_keys(extract_ngrams(tokens, settings.order))

    def extract_lower_keys(tokens: Columns) -> np.ndarray:
        return _lower_order_keys(tokens, settings.order)

    def score_block(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        return _score_block(
            block, unpack(lookup_results.sort_by("part")), settings, roots
        )

    limit_arrow_batch_size(docs.sparkSession)
    with Staging(docs.sparkSession) as staging:
        blocks = staging.table(token_blocks(select_texts(docs)))
        num_tokens = blocks.agg(F.sum("tokens")).first()[0] or 1
        num_ngrams = model.top.agg(F.sum("size")).first()[0] or 0
        num_shards = math.ceil(
            max(num_ngrams, num_tokens * _TOP_QUESTION) / ngrams_per_shard
        )
        num_waves = max(1, min(max_waves, num_shards // _MIN_SHARDS_PER_WAVE))
        top_weights = []
        for start, stop in pairwise(
            num_shards * wave // num_waves for wave in range(num_waves + 1)
        ):
            shard_range = range(start, stop)
            wave_weights = lookup_join(
                build_lookup_requests(
                    blocks, extract_top_keys, num_shards, shard_range
                ),
                shard_lookup_ranges(model.top, num_shards, shard_range),
                len(shard_range),
            )
            top_weights.append(staging.table(wave_weights))

        num_shards = math.ceil(
            max(model.lower.count() * _LOWER_ENTRY, num_tokens * _LOWER_QUESTION)
            / ngrams_per_shard
        )
        lower_lookup, block_bounds = shard_lookup_rows(model.lower, num_shards), []
        if num_waves > 1:
            lower_lookup = staging.table(lower_lookup)
            quantiles = [wave / num_waves for wave in range(1, num_waves)]
            block_bounds = (
                blocks.agg(F.percentile_approx("block", quantiles)).first()[0] or []
            )
        request_blocks = (
            blocks.select("block", "hashes") if settings.order == 2 else blocks
        )
        wave_scores = []
        # Split by block id range so that each wave reads only its own part of the staged tables.
        for prev_end, end in pairwise([-1, *sorted(set(block_bounds)), 2**63 - 1]):
            in_wave = F.col("block").between(prev_end + 1, end)
            lookup_results = lookup_join(
                build_lookup_requests(
                    request_blocks.filter(in_wave),
                    extract_lower_keys,
                    num_shards,
                    range(num_shards),
                ),
                lower_lookup,
                num_shards,
            )
            lookup_results = lookup_results.unionByName(
                reduce(DataFrame.union, top_weights).filter(in_wave),
                allowMissingColumns=True,
            )
            cogrouped = (
                blocks.filter(in_wave)
                .groupBy("block")
                .cogroup(lookup_results.groupBy("block"))
            )
            wave_scores.append(
                materialise(
                    cogrouped.applyInArrow(score_block, _SCORES_SCHEMA), "perplexity"
                )
            )
    return reduce(DataFrame.union, wave_scores).withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _lower_order_keys(tokens: Columns, order: int) -> np.ndarray:
    """Return the vocabulary hashes, then the start-of-text context key and n-gram keys of each intermediate order."""
    keys = [tokens["hashes"]]
    for level in range(2, order):
        keys += [
            compute_ngram_keys([tokens["hashes"][:1]] * level),
            compute_ngram_keys(extract_ngrams(tokens, level)),
        ]
    return np.concatenate(keys)


def _score_block(
    block: pa.Table,
    lookup_results: Columns,
    settings: LanguageModelSettings,
    roots: tuple[Row, ...],
) -> pa.Table:
    tokens = unpack(block)
    codes = tokens["codes"].astype(np.intp)
    lengths = tokens["lengths"]
    top_weight = lookup_results["weight"].take(
        DistinctKeys(
            compute_ngram_keys(extract_ngrams(tokens, settings.order))
        ).places()
    )
    inverse_indices = DistinctKeys(_lower_order_keys(tokens, settings.order)).places()
    level_offsets = range(len(tokens["hashes"]), len(inverse_indices), len(codes) + 1)
    ngram_indices = [
        codes,
        *(start + 1 + np.arange(len(codes)) for start in level_offsets),
    ]
    # A token's context is the n-gram ending at the previous token, except at the start of a text.
    context_indices = [np.roll(indices, 1) for indices in ngram_indices]
    for indices, start in zip(context_indices, [0, *level_offsets], strict=True):
        indices[arrays.offsets(lengths)[:-1]] = start

    def gather_by_ngram(sample_values: np.ndarray) -> np.ndarray:
        return sample_values.T.take(inverse_indices, axis=0)

    weight, customer_counts, table_counts = (
        np.array([lookup_results[f"{name}_{i}"] for i in range(len(roots))], float)
        for name in ("weight", "seated", "opened")
    )
    root_counts = np.array([(root.seated, root.opened) for root in roots]).T[:, :, None]
    unigram_prob = gather_by_ngram(
        predictive_probability(
            weight, *root_counts, 1 / (roots[0].vocabulary + 1), settings
        )
    )
    # The predictive probability is linear in the n-gram weight and the parent probability, with these coefficients.
    normaliser = 1 / (settings.strength + customer_counts)
    backoff = gather_by_ngram(
        predictive_probability(0, customer_counts, table_counts, 1, settings)
    )
    prob_sum = top_weight * normaliser.sum(axis=0).take(inverse_indices).take(
        context_indices[-1]
    )
    if settings.order > 2:
        weight = gather_by_ngram(weight)
        normaliser = gather_by_ngram(normaliser)
    for start in range(0, len(codes), _TOKENS_PER_SLICE):
        chunk = slice(start, start + _TOKENS_PER_SLICE)
        parent_prob = unigram_prob.take(codes[chunk], axis=0)
        for ngram_idx, context_idx in zip(
            ngram_indices[1:], context_indices[:-1], strict=True
        ):
            parent_prob = (
                weight[ngram_idx[chunk]] * normaliser[context_idx[chunk]]
                + backoff[context_idx[chunk]] * parent_prob
            )
        prob_sum[chunk] += (
            backoff.take(context_indices[-1][chunk], axis=0) * parent_prob
        ) @ np.ones(len(roots))

    counts = lookup_results["count"].take(inverse_indices)
    base_log_prob = np.log10(
        (counts + 0.5) / (roots[0].tokens + 0.5 * (roots[0].vocabulary + 1))
    )
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "n_tokens": lengths,
            "n_known": arrays.segment_sums(np.minimum(counts, 1).take(codes), lengths),
            "base_score": arrays.segment_sums(base_log_prob.take(codes), lengths),
            "score": arrays.segment_sums(np.log10(prob_sum / len(roots)), lengths),
        }
    )
