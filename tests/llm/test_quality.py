import random

import numpy as np
import pytest
from pulseward.llm.fitting import minimise_lbfgs

RATINGS_SCHEMA = "doc_id long, grade int"


def test_lbfgs_solves_least_squares():
    matrix = np.random.default_rng(7).normal(size=(50, 8))
    target = np.arange(50.0)
    solution = minimise_lbfgs(
        lambda x: (
            ((matrix @ x - target) ** 2).sum() / 2,
            (matrix @ x - target) @ matrix,
        ),
        np.zeros(8),
    )
    assert solution == pytest.approx(np.linalg.lstsq(matrix, target)[0], abs=0.05)
