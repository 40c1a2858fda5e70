"""Regressors available to a study. Each is fitted only on the training rows passed to it."""

from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.learning.linear import fit_linear
from pulseward.sources.workspace import get_checkpoint_dir

# A fitted regressor adds a ``predicted`` column. Fitting returns None if the training set is empty.
FitFunction = Callable[[DataFrame], DataFrame]


def linear(
    train: DataFrame, inputs: Sequence[str], target: str, seed: int
) -> FitFunction | None:
    """Fit ordinary least squares in a single pass."""
    model = fit_linear(train, inputs, target)
    if model is None:
        return None
    return lambda df: df.withColumn("predicted", model.column())


def boosted(
    train: DataFrame, inputs: Sequence[str], target: str, seed: int, trees: int = 20
) -> FitFunction | None:
    """Fit Spark ML gradient-boosted trees to a linear model's residuals, since trees fit linear trends poorly."""
    linear_model = fit_linear(train, inputs, target)
    if linear_model is None:
        return None
    get_checkpoint_dir(train.sparkSession)
    stages = [
        VectorAssembler(inputCols=list(inputs), outputCol="features"),
        GBTRegressor(
            labelCol="left_over",
            predictionCol="predicted",
            maxIter=trees,
            maxDepth=4,
            seed=seed,
        ),
    ]
    residual_model = Pipeline(stages=stages).fit(
        train.withColumn("left_over", F.col(target) - linear_model.column())
    )
    predicted = F.col("predicted") + linear_model.column()
    return (
        lambda df: residual_model.transform(df)
        .withColumn("predicted", predicted)
        .drop("features")
    )


REGRESSORS = {"linear": linear, "boosted": boosted}
