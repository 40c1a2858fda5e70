"""How well a model does, by aggregation over all its predictions."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.functions.numbers import equal_width_bin
from pulseward.learning.blocks import Shards
from pulseward.learning.dense import Predictor
from pulseward.operators.charts import BINS
from pulseward.operators.ordering import running_sum
from pulseward.sources.tables import create_local_dataframe
from pulseward.sources.workspace import checkpoint_rows

BATCH_ROWS = 32
PERMUTATION_REPEATS = 10


def residual() -> Column:
    """Positive when the model guesses high."""
    return F.col("predicted") - F.col("actual")


def regression_scores(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``row_count``, ``mse``, ``mae`` and ``r2`` of each group's ``predicted`` against ``actual``."""
    mse = F.avg(residual() * residual())
    r2 = F.when(
        F.min("actual") < F.max("actual"), 1 - F.try_divide(mse, F.var_pop("actual"))
    )
    return predictions.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        mse.alias("mse"),
        F.avg(F.abs(residual())).alias("mae"),
        r2.alias("r2"),
    )


def residual_bins(predictions: DataFrame, bins: int = BINS) -> DataFrame:
    """The residuals of stored predictions in equal-width bins of the predicted value, empty bins left out."""
    low, high = predictions.agg(
        F.zeroifnull(F.min("predicted")), F.zeroifnull(F.max("predicted"))
    ).first()
    return predictions.groupBy(
        equal_width_bin(F.col("predicted"), low, high, bins).alias("bin_no")
    ).agg(
        F.count("*").alias("row_count"),
        F.avg("predicted").alias("mean_predicted"),
        F.avg("actual").alias("mean_actual"),
        F.avg(residual()).alias("mean_residual"),
        F.sqrt(F.avg(residual() * residual())).alias("rmse"),
    )


def metrics_with_batch_loss(
    predictions: DataFrame, order: str, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """`regression_scores` beside the loss that a training loop logs: the plain mean over its batches.

    All batches but the last have one size, so only the rows of the last need to be told from the rest.
    """
    stored = checkpoint_rows(predictions.select(order, "actual", "predicted"))
    scores = regression_scores(stored).first()
    batch_count = math.ceil(scores.row_count / batch_rows)
    mean_loss = None
    if batch_count:
        last_rows = scores.row_count - (batch_count - 1) * batch_rows
        last_loss = (
            regression_scores(stored.orderBy(F.desc(order)).limit(last_rows))
            .first()
            .mse
        )
        other_losses = (
            scores.mse * scores.row_count - last_loss * last_rows
        ) / batch_rows
        mean_loss = (other_losses + last_loss) / batch_count
    schema = "row_count long, mse double, mae double, r2 double, batch_count long, mean_batch_loss double"
    return create_local_dataframe(
        predictions.sparkSession, [(*scores, batch_count, mean_loss)], schema
    )


def classification_metrics(
    scored: DataFrame, by: str, groups: Sequence[str], cut_offs: Mapping[str, Column]
) -> DataFrame:
    """Confusion counts, precision, recall and exact ROC area for each of the groups and cut-offs.

    Rows have a ``score`` and a ``label`` of 0 or 1; a cut-off is a condition on the score. The area
    is the rank-sum statistic, so no pairs of rows are formed.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    counts = scored.groupBy(by, "score").agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    # A row without counts keeps a group in the result when it has no scores.
    placeholders = scored.sparkSession.range(1).select(
        F.explode(F.lit(list(groups))).alias(by)
    )
    ranked = running_sum(checkpoint_rows(counts), [by], ["score"], negatives)
    ranked = ranked.unionByName(placeholders, allowMissingColumns=True)

    def confusion(name: str, flagged: Column) -> Column:
        cells = {
            "true_positives": F.when(flagged, positives),
            "false_positives": F.when(flagged, negatives),
            "false_negatives": F.when(~flagged, positives),
            "true_negatives": F.when(~flagged, negatives),
        }
        return F.struct(
            F.lit(name).alias("cut_off"),
            *[F.zeroifnull(F.sum(c)).alias(n) for n, c in cells.items()]
        )

    wins = F.sum(positives * (F.col("preceding") + negatives / 2))
    summary = ranked.groupBy(by).agg(
        F.array(
            *[confusion(name, flagged) for name, flagged in cut_offs.items()]
        ).alias("confusions"),
        F.try_divide(wins, F.sum(positives).cast("double") * F.sum(negatives)).alias(
            "roc_auc"
        ),
    )
    hits = F.col("confusion.true_positives")
    return summary.select(
        by, F.explode("confusions").alias("confusion"), "roc_auc"
    ).select(
        by,
        "confusion.*",
        F.try_divide(hits, hits + F.col("confusion.false_positives")).alias(
            "precision_score"
        ),
        F.try_divide(hits, hits + F.col("confusion.false_negatives")).alias(
            "recall_score"
        ),
        "roc_auc",
    )


def permutation_losses(
    model: Predictor, shards: Shards, seed: int, shuffles: int = PERMUTATION_REPEATS
) -> np.ndarray:
    """For each input, how much the sum of squared errors rises on average when it is shuffled.

    Shards are a random deal of the rows, so shuffling within them gives each row the value of a
    random other one, and a single exchange of rows serves all inputs and repeats.
    """

    def rises(number: int, rows: np.ndarray) -> np.ndarray:
        random = np.random.default_rng([seed, number])
        matrix = rows[:, :-1].copy(order="F")
        targets = rows[:, -1]
        baseline = np.square(model.predict(matrix) - targets).sum()
        rise = np.zeros(matrix.shape[1])
        for column in range(matrix.shape[1]):
            for _ in range(shuffles):
                random.shuffle(matrix[:, column])
                rise[column] += (
                    np.square(model.predict(matrix) - targets).sum() - baseline
                )
            matrix[:, column] = rows[:, column]
        return rise / shuffles

    return shards.total(rises)
