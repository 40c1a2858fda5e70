"""Classify prediction scores against the anomaly and critical thresholds."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseward.functions.numbers import as_column

ANOMALY_THRESHOLD = 0.5
CRITICAL_THRESHOLD = 0.7


def risk_level(is_anomaly: Column) -> Column:
    """Map an anomaly flag to ``high`` or ``low`` risk."""
    return F.when(is_anomaly, "high").otherwise("low")


def prediction(score: Column) -> Column:
    """Build a struct of ``anomaly``, ``score`` and ``risk_level`` from a score."""
    is_anomaly = score > ANOMALY_THRESHOLD
    return F.struct(
        is_anomaly.alias("anomaly"),
        score.alias("score"),
        risk_level(is_anomaly).alias("risk_level"),
    )


def score_level(score: Column) -> Column:
    """Classify a score as ``critical``, ``anomaly`` or ``normal``."""
    return (
        F.when(score >= CRITICAL_THRESHOLD, "critical")
        .when(score > ANOMALY_THRESHOLD, "anomaly")
        .otherwise("normal")
    )


def is_critical(pred: Column, threshold: Column | float = CRITICAL_THRESHOLD) -> Column:
    """Check whether a prediction is an anomaly scoring at or above the threshold. False for null and NaN."""
    meets_threshold = (pred["score"] >= threshold) & ~F.isnan(pred["score"])
    return F.coalesce(pred["anomaly"] & meets_threshold, F.lit(False))


def length(array_col: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.zeroifnull(F.array_size(array_col))


def count_where(
    array_col: Column | str, predicate: Callable[[Column], Column]
) -> Column:
    """Count the array elements that satisfy the predicate."""
    return length(F.filter(array_col, lambda item: predicate(item)))


def event_count() -> Column:
    """Return the size of ``events``, reading a single leaf field to allow nested column pruning."""
    return length(F.col("events.age"))


def has_anomaly(predictions: Column | str = "predictions") -> Column:
    """Check whether any prediction is flagged as an anomaly, regardless of score."""
    return F.coalesce(
        F.array_contains(as_column(predictions)["anomaly"], True), F.lit(False)
    )


def critical_count(threshold: Column | float = CRITICAL_THRESHOLD) -> Column:
    """Count the critical elements of ``predictions``."""
    return count_where("predictions", lambda pred: is_critical(pred, threshold))


def critical_predictions(threshold: float = CRITICAL_THRESHOLD) -> Column:
    """Return the critical elements of ``predictions`` in order, each with its ``event_index``."""
    indexed = F.transform(
        "predictions", lambda pred, index: pred.withField("event_index", index)
    )
    return F.filter(indexed, lambda pred: is_critical(pred, threshold))
