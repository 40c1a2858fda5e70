"""Single-pass ordinary least squares that merges the QR factors of row blocks (TSQR).

The study's derived features are nearly collinear with the others. Unlike the normal equations, QR
does not square the condition number, and it still gives a best fit when features are exactly
collinear (Demmel et al., "Communication-optimal parallel and sequential QR and LU factorizations").
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.learning.blocks import summarise_rows

_NOISE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A fitted model with its residual (``error_sum``) and total (``deviation_sum``) sums of squares."""

    inputs: tuple[str, ...]
    coefficients: np.ndarray
    intercept: float
    row_count: int
    error_sum: float
    deviation_sum: float

    @property
    def r2(self) -> float | None:
        """The fraction of target variance explained by the fit; None if the target is constant."""
        return 1.0 - self.error_sum / self.deviation_sum if self.deviation_sum else None

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return one prediction per row of the feature matrix."""
        return features @ self.coefficients + self.intercept

    def column(self) -> Column:
        """Return the prediction as a native column expression."""
        terms = zip(self.inputs, self.coefficients.tolist(), strict=True)
        return sum(
            (F.col(name) * coefficient for name, coefficient in terms),
            F.lit(self.intercept),
        )


def fit_linear(df: DataFrame, inputs: Sequence[str], target: str) -> LinearModel | None:
    """Fit a linear regression with an intercept; None for empty input. All values must be finite."""
    num_cols = len(inputs) + 2

    def compute_r_factor(matrix: np.ndarray) -> np.ndarray:
        return np.linalg.qr(
            np.vstack([matrix, np.zeros((num_cols, num_cols))]), mode="r"
        ).ravel()

    def merge_r_factors(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return compute_r_factor(np.concatenate([a, b]).reshape(-1, num_cols))

    summary = summarise_rows(
        df, [F.lit(1), *inputs, target], compute_r_factor, merge_r_factors
    )
    if summary is None:
        return None

    # With a leading column of ones, the first row of R gives the means and the rest is centred.
    r_factor = summary.reshape(num_cols, num_cols)
    means = r_factor[0, 1:] / r_factor[0, 0]
    centred = r_factor[1:, 1:]
    centred_norms = np.linalg.norm(centred, axis=0)
    has_variance = centred_norms > _NOISE_TOLERANCE * np.linalg.norm(
        r_factor[:, 1:], axis=0
    )
    scale = np.where(has_variance, centred_norms, np.inf)[:-1]
    centred_target = centred[:, -1] * has_variance[-1]
    coefficients = (
        np.linalg.lstsq(
            centred[:, :-1] / scale, centred_target, rcond=100 * _NOISE_TOLERANCE
        )[0]
        / scale
    )
    return LinearModel(
        inputs=tuple(inputs),
        coefficients=coefficients,
        intercept=float(means[-1] - means[:-1] @ coefficients),
        row_count=int(np.rint(r_factor[0, 0] ** 2)),
        error_sum=float(
            np.square(centred[:, :-1] @ coefficients - centred_target).sum()
        ),
        deviation_sum=float(np.square(centred_target).sum()),
    )
