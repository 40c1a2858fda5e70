"""Gibbs sampling of table counts in a Pitman-Yor Chinese restaurant process.

Each context is a restaurant and each n-gram is a dish. With discount d and strength s, a seating
arrangement with T tables has the factor s (s + d) ... (s + (T - 1) d), which couples the n-grams of
a context. They are conditionally independent given an auxiliary variable x ~ Gamma(s / d + T): an
n-gram with c customers has t tables with probability proportional to S(c, t) (d x p) ** t, where p
is its probability under the parent context and S is the generalised Stirling number, which sums
over all arrangements with t tables. All n-grams can therefore be resampled in parallel, regardless
of partitioning or context size.

Random draws are derived by hashing the given seeds, so task retries produce the same samples.
"""

import numpy as np

from pulseward.llm.arrays import mix64

# Stirling numbers are precomputed up to this customer count. Larger counts use a saddle-point approximation.
_STIRLING_TABLE_SIZE = 256
_WEIGHTS_PER_SLICE = 1 << 15


class TableCountSampler:
    """Samples table counts for a fixed discount and strength."""

    def __init__(self, discount: float, strength: float):
        if not (0 < discount < 1 and strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength be positive"
            )
        self.discount, self.strength = discount, strength
        self._by_tables = log_stirling(_STIRLING_TABLE_SIZE, discount).T[1:].copy()

    def reseat(
        self,
        customer_counts: np.ndarray,
        context_tables: np.ndarray,
        parent_prob: np.ndarray,
        ngram_seeds: np.ndarray,
        context_seeds: np.ndarray,
        context_idx: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Resample each n-gram's table count. N-grams that share a context must use the same context seed.

        Pass ``context_tables`` and ``context_seeds`` either per n-gram, or per context with
        ``context_idx`` mapping each n-gram to its context.
        """
        auxiliary = _sample_gamma(
            self.strength / self.discount + context_tables.astype(float), context_seeds
        )
        rate = self.discount * auxiliary[context_idx] * parent_prob
        return self.draw(customer_counts, rate, ngram_seeds.view(np.uint64))

    def draw(
        self, customer_counts: np.ndarray, rate: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Sample table counts t with probability proportional to S(customer_counts, t) * rate ** t."""
        table_counts = np.ones(len(customer_counts), np.int64)
        widths = 1 << np.frexp(np.maximum(customer_counts - 1, 0))[1].astype(np.int64)
        for width in 1 << np.arange(1, _STIRLING_TABLE_SIZE.bit_length()):
            bucket_rows = np.flatnonzero(widths == width)
            for rows in np.array_split(
                bucket_rows, 1 + len(bucket_rows) * width // _WEIGHTS_PER_SLICE
            ):
                log_weights = self._by_tables[:width].take(
                    customer_counts[rows], axis=1
                )
                log_weights += np.log(rate[rows]) * np.arange(width)[:, None]
                cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(
                    axis=0
                )
                table_counts[rows] += (
                    cum_weights < cum_weights[-1] * _sample_uniform(seeds[rows])
                ).sum(axis=0)
        rows = np.flatnonzero(widths > _STIRLING_TABLE_SIZE)
        if len(rows):
            table_counts[rows] = self._draw_for_crowds(
                customer_counts[rows], rate[rows], seeds[rows]
            )
        return table_counts

    def _draw_for_crowds(
        self, customer_counts: np.ndarray, rate: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Sample approximate table counts for large customer counts.

        The number of tables beyond the first is binomial, with the saddle-point mean and variance.
        The weights have the generating function (1 - z) ** (d - 1) exp(rate (1 - (1 - z) ** d) / d).
        """
        d = self.discount
        low = np.full(len(rate), -60.0)
        high = np.zeros(len(rate))
        for _ in range(50):
            mid = (low + high) / 2
            one_minus_z, z = np.exp(mid), -np.expm1(mid)
            exceeds_target = (
                z * (1 - d + rate * one_minus_z**d) / one_minus_z > customer_counts - 1
            )
            low = np.where(exceeds_target, mid, low)
            high = np.where(exceeds_target, high, mid)
        # Cumulants of the customer count, with terms for the first table and the remaining tables.
        odds = z / one_minus_z
        growth = 1 + (1 - d) * z / one_minus_z
        first_var = (1 - d) * odds / one_minus_z
        others_mean = rate * z * one_minus_z ** (d - 1)
        variance = first_var + others_mean * growth
        third_cumulant = first_var * (1 + 2 * odds) + others_mean * (
            growth**2 + first_var
        )
        mean = rate * (1 - one_minus_z**d) / d + others_mean * (
            third_cumulant / variance - growth
        ) / (2 * variance)
        trials = np.rint(
            np.clip(variance * (mean / others_mean) ** 2, 1, 2**53)
        ).astype(np.int64)
        binomial_params = zip(
            seeds.tolist(), trials, np.minimum(mean / trials, 1), strict=True
        )
        extra_tables = [
            np.random.default_rng(seed).binomial(n, p) for seed, n, p in binomial_params
        ]
        return np.minimum(1 + np.array(extra_tables), customer_counts)


def log_stirling(size: int, discount: float) -> np.ndarray:
    """Compute log S(c, t) for up to ``size`` customers.

    In the recurrence, the last customer either starts a new table or joins one of the t existing tables.
    """
    log_s = np.full((size + 1, size + 1), -np.inf)
    log_s[1, 1] = 0
    for c in range(1, size):
        existing_table_term = log_s[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_s[c + 1, 1 : c + 2] = np.logaddexp(
            log_s[c, : c + 1], np.append(existing_table_term, -np.inf)
        )
    return log_s


def _sample_uniform(seeds: np.ndarray) -> np.ndarray:
    return ((mix64(seeds) >> 12) + 0.5) / 2**52


def _sample_gamma(shape: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sample gamma variates with shape >= 1 using the Marsaglia-Tsang rejection method."""
    samples = np.empty(len(shape))
    pending = np.arange(len(shape))
    seeds = seeds.view(np.uint64)
    while len(pending):
        seeds = mix64(seeds)
        scale = shape[pending] - 1 / 3
        normal = np.sqrt(-2 * np.log(_sample_uniform(seeds + 1))) * np.cos(
            2 * np.pi * _sample_uniform(seeds + 2)
        )
        cube = np.maximum(1 + normal / np.sqrt(9 * scale), 1e-100) ** 3
        samples[pending] = scale * cube
        rejected = np.log(_sample_uniform(seeds + 3)) >= normal**2 / 2 + scale * (
            1 - cube + np.log(cube)
        )
        pending = pending[rejected]
        seeds = seeds[rejected]
    return samples
