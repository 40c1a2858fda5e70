"""Data-parallel training with Adam. Rows stay on the executors; only parameters and aggregates are sent.

Every update uses the exact full-batch gradient, so sharding only affects floating-point
rounding. The last column of each shard is the target.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.learning.blocks import Shards
from pulseward.learning.dense import DenseNetwork

EPOCHS = 10
LEARNING_RATE = 0.001

_DECAY, _SQUARE_DECAY, _EPSILON = 0.9, 0.999, 1e-8


class Scaling(NamedTuple):
    """Standardisation statistics: per-column mean and standard deviation, and the row count."""

    names: tuple[str, ...]
    centre: np.ndarray
    scale: np.ndarray
    row_count: int

    @classmethod
    def of(cls, df: DataFrame, column_names: Sequence[str]) -> "Scaling":
        """Compute the statistics for the given columns in a single pass."""
        mean_expr = F.array(*[F.zeroifnull(F.avg(name)) for name in column_names])
        stddev_expr = F.array(
            *[F.zeroifnull(F.stddev_pop(name)) for name in column_names]
        )
        mean, stddev, row_count = df.agg(mean_expr, stddev_expr, F.count("*")).first()
        # Round to single precision to mask Spark's non-deterministic summation order.
        mean = np.float32(mean).astype(float)
        stddev = np.float32(stddev).astype(float)
        return cls(
            tuple(column_names),
            mean,
            np.where(stddev > 1e-6 * np.abs(mean), stddev, 1.0),
            row_count,
        )

    def columns(self) -> list[Column]:
        """Return the columns standardised to zero mean and unit variance. Constant columns are only centred."""
        column_stats = zip(
            self.names, self.centre.tolist(), self.scale.tolist(), strict=True
        )
        return [(F.col(name) - centre) / scale for name, centre, scale in column_stats]


class Adam(NamedTuple):
    """Adam optimiser state: parameters and their gradient moment estimates (Kingma and Ba, 2015)."""

    parameters: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    steps: float

    @classmethod
    def start(cls, parameters: np.ndarray) -> "Adam":
        """Return the initial optimiser state."""
        return cls(parameters, np.zeros_like(parameters), np.zeros_like(parameters), 0)

    def step(self, gradient: np.ndarray, learning_rate: float) -> "Adam":
        """Return the optimiser state after one update."""
        steps = self.steps + 1
        first_moment = _DECAY * self.mean + (1 - _DECAY) * gradient
        second_moment = (
            _SQUARE_DECAY * self.square + (1 - _SQUARE_DECAY) * gradient * gradient
        )
        update = (
            first_moment
            / (1 - _DECAY**steps)
            / (np.sqrt(second_moment / (1 - _SQUARE_DECAY**steps)) + _EPSILON)
        )
        return self._make(
            (
                self.parameters - learning_rate * update,
                first_moment,
                second_moment,
                steps,
            )
        )


def train_full_batch(
    model: DenseNetwork,
    shards: Shards,
    epochs: int = EPOCHS,
    learning_rate: float = LEARNING_RATE,
    weight_decay: float = 0.0,
) -> tuple[DenseNetwork, list[float]]:
    """Train with one full-batch update per epoch and an L2 penalty scaled by ``weight_decay``.

    Returns the trained model and the mean loss before training and after every update.
    """

    def compute_loss_and_gradient(network: DenseNetwork) -> np.ndarray:
        sums = shards.total(
            lambda _, shard: np.append(
                *network.loss_and_gradient(shard[:, :-1], shard[:, -1])
            )
        )
        return sums / shards.row_count

    optimiser = Adam.start(model.parameters)
    loss_and_gradient = compute_loss_and_gradient(model)
    losses = [float(loss_and_gradient[0])]
    for _ in range(epochs):
        optimiser = optimiser.step(
            loss_and_gradient[1:] + weight_decay * optimiser.parameters, learning_rate
        )
        model = model.with_parameters(optimiser.parameters)
        loss_and_gradient = compute_loss_and_gradient(model)
        losses.append(float(loss_and_gradient[0]))
    return model, losses
