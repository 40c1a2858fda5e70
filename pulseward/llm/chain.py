"""Forward-backward inference on a linear chain with binary tags, negative and positive.

The chain is bounded by negative tokens, so three of the four transition scores can be absorbed into
the unary scores. The weight of a tag sequence is then the product of ``odds`` over its positive tokens,
times ``coupling`` for each adjacent positive pair. A token with odds 0 is always negative and splits
the chain into independent parts, so all documents in a block can be processed as one chain.
"""

import math
from typing import NamedTuple

import numpy as np


class Posterior(NamedTuple):
    """Per-token positive probabilities, the expected count of adjacent positive pairs, and the log partition function."""

    marginals: np.ndarray
    bonds: float
    log_partition: float


def forward_backward(odds: np.ndarray, coupling: float) -> Posterior:
    """Compute the exact posterior. The backward pass is a forward pass over the reversed chain."""
    forward = _forward_pass(odds, coupling)
    backward = np.append(_forward_pass(odds[::-1], coupling)[::-1], 0.0)[1:]
    normaliser = 1 + forward + backward * (1 + coupling * forward)
    expected_pairs = coupling * (forward / normaliser) @ backward
    return Posterior(
        (1 + coupling * backward) * forward / normaliser,
        float(expected_pairs),
        float(np.log1p(forward).sum()),
    )


def _forward_pass(odds: np.ndarray, coupling: float) -> np.ndarray:
    """Return the odds that each token is positive, given only the tokens up to and including it.

    The recurrence is sequential, so it is vectorised across chunks of the chain. The first pass computes
    each chunk's 2x2 transfer matrix to obtain the initial odds; the second runs the recurrence from them.
    """
    chunk_size = math.isqrt(len(odds) // 8) + 1
    chunks = np.pad(odds, (0, -len(odds) % chunk_size)).reshape(-1, chunk_size).T.copy()
    positive, negative = np.zeros((2, 2, chunks.shape[1]))
    positive[0] = negative[1] = 1
    for row in chunks:
        positive, negative = row * (coupling * positive + negative), positive + negative
        scale = 1 / (negative[0] + negative[1])
        positive *= scale
        negative *= scale

    initial_odds = [0.0]
    for a, b, c, d in zip(*positive.tolist(), *negative.tolist(), strict=True):
        initial_odds.append((a * initial_odds[-1] + b) / (c * initial_odds[-1] + d))
    previous = np.array(initial_odds[:-1])
    for row in chunks:
        row *= (coupling * previous + 1) / (previous + 1)
        previous = row
    return chunks.T.ravel()[: len(odds)]
