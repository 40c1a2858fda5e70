"""Model inference on columns. Arrow record batches span patients and event batches, so scoring never shuffles."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.functions.predictions import prediction
from pulseward.learning.dense import DenseNetwork, Predictor
from pulseward.operators.enrichment import fill_hrv
from pulseward.operators.validation import is_valid_reading


def feature_vector(
    feature_names: Sequence[str], get_column: Callable[[str], Column] = F.col
) -> Column:
    """Assemble the named features into an array of doubles, replacing nulls with 0."""
    return F.array(
        *[
            F.coalesce(get_column(name).cast("double"), F.lit(0.0))
            for name in feature_names
        ]
    )


def scorable_readings(readings_df: DataFrame) -> DataFrame:
    """Return the valid readings, imputing the heart rate variability (HRV) that the scorer expects."""
    return fill_hrv(readings_df.filter(is_valid_reading()))


def model_output(model: Predictor, features: Column | None = None) -> Column:
    """Apply a model to a feature vector, built by default from the columns named in ``model.inputs``.

    A row with a NaN or infinite feature gets 0 and does not affect other rows.
    """

    @F.arrow_udf("double")
    def apply_model(vectors: pa.Array) -> pa.Array:
        return pa.array(_predict(model, vectors))

    return apply_model(feature_vector(model.inputs) if features is None else features)


def batch_scores(network: DenseNetwork, features: Column) -> Column:
    """Score an array of feature vectors, preserving order. A null array yields an empty array."""

    @F.arrow_udf("array<double>")
    def score_batches(batches: pa.Array) -> pa.Array:
        sizes = batches.value_lengths().fill_null(0).to_numpy()
        offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        return pa.ListArray.from_arrays(offsets, _predict(network, batches.flatten()))

    return score_batches(features)


def batch_predictions(network: DenseNetwork, features: Column) -> Column:
    """Return one prediction for each feature vector in an array."""
    return F.transform(batch_scores(network, features), prediction)


def event_predictions(network: DenseNetwork, events: Column | str = "events") -> Column:
    """Return one prediction for each typed event in an array."""
    features = F.transform(
        events, lambda event: feature_vector(network.inputs, event.getField)
    )
    return batch_predictions(network, features)


def _predict(model: Predictor, vectors: pa.Array) -> np.ndarray:
    matrix = (
        vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(model.inputs))
    )
    with np.errstate(all="ignore"):
        outputs = model.predict(matrix)
    return np.where(np.isfinite(matrix).all(axis=1) & ~np.isnan(outputs), outputs, 0.0)
