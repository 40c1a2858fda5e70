"""Fully connected networks for the model store, with task-local forward and backward passes over a batch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Protocol

import numpy as np

_ACTIVATIONS = {
    "relu": lambda z: np.maximum(z, 0.0),
    "sigmoid": lambda z: 1.0 / (1.0 + np.exp(-np.maximum(z, -709.0))),
    "none": lambda z: z,
}

# Derivative of each activation, expressed in terms of its output.
_ACTIVATION_DERIVATIVES = {
    "relu": lambda y: y > 0,
    "sigmoid": lambda y: y * (1.0 - y),
    "none": lambda y: 1.0,
}

_TILE_ROWS = 384


class ModelError(ValueError):
    """Raised when a saved model is missing or invalid."""


class Predictor(Protocol):
    """A model that maps named input features to a single output."""

    inputs: tuple[str, ...]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return one prediction per row of the feature matrix."""


class Layer(NamedTuple):
    """A dense layer computing ``activation(bias + weights @ x)``, with one row of weights per output."""

    activation: str
    weights: np.ndarray
    bias: np.ndarray


def apply_in_padded_tiles(
    predict: Callable[[np.ndarray], np.ndarray], matrix: np.ndarray, tile_rows: int
) -> np.ndarray:
    """Apply a row-wise function to zero-padded tiles of a fixed shape.

    BLAS summation order depends on matrix shape, so a fixed shape keeps each row's result
    bit-identical regardless of its position. A tile also fits in the CPU cache.
    """
    padded = np.pad(matrix, ((0, -len(matrix) % tile_rows), (0, 0)))
    tiles = padded.reshape(-1, tile_rows, matrix.shape[1])
    return np.array([predict(tile) for tile in tiles], float).ravel()[: len(matrix)]


@dataclass(frozen=True)
class DenseNetwork:
    """A feed-forward network that maps named, unscaled features to a single output."""

    name: str
    inputs: tuple[str, ...]
    layers: tuple[Layer, ...]

    @classmethod
    def initial(
        cls,
        name: str,
        inputs: Sequence[str],
        layer_specs: Sequence[tuple[int, str]],
        seed: int,
    ) -> "DenseNetwork":
        """Create a randomly initialised network from one (width, activation) pair per layer."""
        rng = np.random.default_rng(seed)
        fan_ins = [len(inputs), *[width for width, _ in layer_specs[:-1]]]
        layers = [
            Layer(
                activation,
                rng.normal(0, fan_in**-0.5, (width, fan_in)),
                np.zeros(width),
            )
            for fan_in, (width, activation) in zip(fan_ins, layer_specs, strict=True)
        ]
        return cls(name, tuple(inputs), tuple(layers))

    def checked(self) -> "DenseNetwork":
        """Validate and return the network: known activations, matching shapes, finite parameters, one output."""
        if not self.inputs or not all(self.inputs) or not self.layers:
            raise ModelError(f"model {self.name!r} lacks inputs or layers")
        width = len(self.inputs)
        for layer_no, (activation, weights, bias) in enumerate(self.layers, 1):
            if activation not in _ACTIVATIONS:
                raise ModelError(
                    f"layer {layer_no} of {self.name!r} has activation {activation!r}"
                )
            if bias.ndim != 1 or weights.shape != (len(bias), width):
                raise ModelError(
                    f"layer {layer_no} of {self.name!r} does not fit its {width} inputs"
                )
            if not (np.isfinite(weights).all() and np.isfinite(bias).all()):
                raise ModelError(
                    f"layer {layer_no} of {self.name!r} holds numbers that are not finite"
                )
            width = len(bias)
        if width != 1:
            raise ModelError(f"model {self.name!r} gives {width} values, not one")
        return self

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return one prediction per row of the feature matrix."""
        return apply_in_padded_tiles(
            lambda tile: self._signals(tile)[-1], features, _TILE_ROWS
        )

    @property
    def parameters(self) -> np.ndarray:
        """All weights and biases flattened into one vector."""
        return np.concatenate(
            [param.ravel() for layer in self.layers for param in layer[1:]]
        )

    def with_parameters(self, parameters: np.ndarray) -> "DenseNetwork":
        """Return a copy of the network with weights and biases taken from a flat parameter vector."""
        offsets = np.cumsum(
            [param.size for layer in self.layers for param in layer[1:]]
        )
        chunks = iter(np.split(parameters, offsets))
        layers = [
            Layer(
                layer.activation,
                next(chunks).reshape(layer.weights.shape),
                next(chunks),
            )
            for layer in self.layers
        ]
        return replace(self, layers=tuple(layers))

    def loss_and_gradient(
        self, features: np.ndarray, targets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the loss and gradient summed over rows: cross-entropy for a sigmoid output, else squared error."""
        activations = self._signals(features)
        outputs = activations[-1][:, 0]
        output_activation = self.layers[-1].activation
        if output_activation == "sigmoid":
            loss = -np.log(
                np.maximum(np.where(targets > 0.5, outputs, 1.0 - outputs), 1e-300)
            ).sum()
            delta = (outputs - targets)[:, None]
        else:
            loss = np.square(outputs - targets).sum()
            delta = (
                2.0
                * (outputs - targets)
                * _ACTIVATION_DERIVATIVES[output_activation](outputs)
            )[:, None]
        gradients = []
        for i in reversed(range(len(self.layers))):
            gradients += [delta.sum(axis=0), (delta.T @ activations[i]).ravel()]
            if i:
                delta = (
                    delta
                    @ self.layers[i].weights
                    * _ACTIVATION_DERIVATIVES[self.layers[i - 1].activation](
                        activations[i]
                    )
                )
        return loss, np.concatenate(gradients[::-1])

    def absorbing(self, centre: np.ndarray, scale: np.ndarray) -> "DenseNetwork":
        """Return a copy with the standardisation ``(x - centre) / scale`` folded into the first layer."""
        first = self.layers[0]
        weights = first.weights / scale
        return replace(
            self,
            layers=(
                Layer(first.activation, weights, first.bias - weights @ centre),
                *self.layers[1:],
            ),
        )

    def _signals(self, features: np.ndarray) -> list[np.ndarray]:
        activations = [features]
        for activation, weights, bias in self.layers:
            activations.append(
                _ACTIVATIONS[activation](activations[-1] @ weights.T + bias)
            )
        return activations
