import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pulseward.llm.seating import TableCountSampler, log_stirling


def test_gibbs_sampler_converges_to_exact_table_count_posterior():
    discount, strength, num_chains = 0.6, 0.7, 40_000
    customers = np.array([4, 3])
    parent_probs = np.array([0.5, 0.1])
    weights = Counter({((), ()): 1.0})
    for word in np.repeat([0, 1], customers):
        previous_weights, weights = weights, Counter()
        for state, weight in previous_weights.items():
            table_sizes, tables = state[word], sum(map(len, state))
            transitions = [
                ((*table_sizes, 1), (strength + discount * tables) * parent_probs[word])
            ]
            transitions += [
                ((*table_sizes[:i], size + 1, *table_sizes[i + 1 :]), size - discount)
                for i, size in enumerate(table_sizes)
            ]
            for new_sizes, factor in transitions:
                weights[
                    (new_sizes, state[1]) if word == 0 else (state[0], new_sizes)
                ] += (weight * factor)
    exact_posterior = np.zeros((5, 4))
    for state, weight in weights.items():
        exact_posterior[tuple(map(len, state))] += weight / weights.total()

    sampler = TableCountSampler(discount, strength)
    rng = np.random.default_rng(12)
    tables = np.ones((num_chains, 2), np.int64)
    for _ in range(15):
        seeds = rng.integers(2**62, size=2 * num_chains), rng.integers(
            2**62, size=num_chains
        ).repeat(2)
        total_tables = tables.sum(axis=1).repeat(2)
        tables = sampler.reseat(
            np.tile(customers, num_chains),
            total_tables,
            np.tile(parent_probs, num_chains),
            *seeds,
        ).reshape(-1, 2)
    assert np.histogram2d(*tables.T, bins=(range(6), range(5)))[
        0
    ] / num_chains == pytest.approx(exact_posterior, abs=0.01)


@pytest.mark.parametrize("rate", [1e-4, 0.5, 20, 400, 1e5])
@pytest.mark.parametrize("customers", [257, 900])
def test_samples_match_exact_distribution_for_large_counts(customers, rate):
    log_weights = log_stirling(customers, 0.8)[customers] + np.log(rate) * np.arange(
        customers + 1
    )
    exact_probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    samples = TableCountSampler(0.8, 1.0).draw(
        np.full(4000, customers), np.full(4000, rate), np.arange(4000, dtype=np.uint64)
    )
    assert np.bincount(
        samples, minlength=customers + 1
    ).cumsum() / 4000 == pytest.approx(exact_probs.cumsum(), abs=0.04)
