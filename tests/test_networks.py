"""Unit tests for the NumPy network kernels, including finite-difference gradient checks."""

import numpy as np
import pytest

from pulseward.learning.dense import DenseNetwork

INPUTS = ("a", "b", "c")

MODELS = {
    "regressor": DenseNetwork.initial(
        "m", INPUTS, [(5, "relu"), (4, "sigmoid"), (1, "none")], 1
    ),
    "classifier": DenseNetwork.initial("m", INPUTS, [(5, "relu"), (1, "sigmoid")], 1),
}


@pytest.mark.parametrize("name", MODELS)
def test_gradient_matches_finite_differences(name):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6, 3))
    targets = np.array([0.0, 1, 1, 0, 1, 0])
    base_params = rng.normal(0, 0.5, len(MODELS[name].parameters))

    def evaluate(parameters):
        return (
            MODELS[name]
            .with_parameters(parameters)
            .loss_and_gradient(features, targets)
        )

    numerical_gradient = [
        (evaluate(base_params + step)[0] - evaluate(base_params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(len(base_params))
    ]
    np.testing.assert_allclose(
        evaluate(base_params)[1], numerical_gradient, rtol=1e-4, atol=1e-5
    )


def test_predictions_are_independent_of_batch_size_and_row_position():
    network = DenseNetwork.initial(
        "m", list("abcdefghi"), [(64, "relu"), (32, "relu"), (1, "sigmoid")], 1
    )
    features = np.random.default_rng(0).normal(size=(1500, 9))
    expected = network.predict(features)
    for start, stop in [(0, 1), (1, 8), (7, 1000), (383, 1500), (5, 5)]:
        assert np.array_equal(
            network.predict(features[start:stop]), expected[start:stop]
        )


def test_scaling_folds_into_the_first_layer():
    network = MODELS["classifier"]
    features = np.random.default_rng(0).normal(50, 10, size=(4, 3))
    centre = np.array([50.0, 40, 60])
    scale = np.array([10.0, 5, 1])
    expected = network.predict((features - centre) / scale)
    np.testing.assert_allclose(
        network.absorbing(centre, scale).predict(features), expected
    )
