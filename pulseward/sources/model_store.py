"""Save and load networks as table rows. Weights are stored as plain data, so loading executes no code."""

import numpy as np
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from pulseward.learning.dense import DenseNetwork, Layer, ModelError
from pulseward.schemas import MODEL
from pulseward.sources.sinks import overwrite_table
from pulseward.sources.tables import create_local_dataframe


def load_models(
    spark: SparkSession, store_path: str, *names: str
) -> list[DenseNetwork]:
    """Load networks by name. Raises `ModelError` if any is missing, duplicated or malformed."""
    rows = (
        spark.read.schema(MODEL)
        .parquet(store_path)
        .filter(F.col("model_name").isin(*names))
        .collect()
    )
    networks = []
    for name in names:
        matches = [row for row in rows if row.model_name == name]
        if len(matches) != 1:
            raise ModelError(
                f"{store_path} holds {len(matches)} models named {name!r}, not one"
            )
        networks.append(_network_from_row(matches[0]))
    return networks


def load_model(spark: SparkSession, store_path: str, name: str) -> DenseNetwork:
    """Load a single network by name."""
    return load_models(spark, store_path, name)[0]


def save_model(spark: SparkSession, network: DenseNetwork, store_path: str) -> None:
    """Overwrite the model store so that it contains only this network."""
    layers = [
        {
            "activation": layer.activation,
            "weights": layer.weights.tolist(),
            "bias": layer.bias.tolist(),
        }
        for layer in network.layers
    ]
    overwrite_table(
        create_local_dataframe(
            spark, [(network.name, list(network.inputs), layers)], MODEL
        ),
        store_path,
    )


def _network_from_row(row: Row) -> DenseNetwork:
    try:
        inputs = tuple(row.input_names)
        layers = tuple(
            Layer(
                layer.activation,
                np.array(layer.weights, float),
                np.array(layer.bias, float),
            )
            for layer in row.layers
        )
    except (AttributeError, TypeError, ValueError) as error:
        raise ModelError(
            f"model {row.model_name!r} has null or ragged parts"
        ) from error
    return DenseNetwork(row.model_name, inputs, layers).checked()
