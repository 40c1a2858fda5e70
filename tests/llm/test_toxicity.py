"""Toxicity tests. All insults and annotations are synthetic test data."""

import itertools
import random
import zlib

import numpy as np
import pytest
from pulseward.llm.chain import forward_backward

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(("size", "bond"), [(1, 2.0), (2, 0.3), (11, 40.0), (12, 0.01)])
def test_forward_backward_matches_brute_force_enumeration(size, bond):
    odds = np.exp(np.random.default_rng(size).normal(0, 3, size))
    odds[5:6] = 0
    tag_sequences = np.array(list(itertools.product((0, 1), repeat=size)))
    positive_pair_counts = (tag_sequences[:, 1:] & tag_sequences[:, :-1]).sum(axis=1)
    weights = (odds**tag_sequences).prod(axis=1) * bond**positive_pair_counts
    posterior = forward_backward(odds, bond)
    assert posterior.marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert posterior[1:] == pytest.approx(
        (weights @ positive_pair_counts / weights.sum(), np.log(weights.sum()))
    )
