"""Training utilities for small classifiers: bounded stratified sampling and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.llm.columns import select_texts_with_id
from pulseward.llm.staging import Staging
from pulseward.sources.tables import create_local_dataframe

MAX_CLASSES = 32


@dataclass(frozen=True)
class SampleLimits:
    """Maximum rows and text bytes in a training sample, split equally across classes."""

    rows: int = 8000
    text_bytes: int = 8 << 20


def labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> pa.Table:
    """Collect a stratified sample of full texts joined to ``labels``, which has ``doc_id`` and an integer ``label``.

    Each class is sampled in order of id hash, skipping documents that exceed its remaining byte budget,
    so the sample is independent of partitioning and row order. ``weight`` is the number of labelled
    documents a row represents. Null labels are ignored; if a document has several, the largest is used.
    """
    docs, spark = select_texts_with_id(docs), docs.sparkSession
    extra_columns = [name for name in labels.columns if name not in ("doc_id", "label")]
    labels = labels.filter(F.col("label").isNotNull()).join(docs, "doc_id", "left_semi")
    labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.struct("label", *extra_columns)).alias("row"))
        .select("doc_id", "row.*")
    )
    sort_key = F.xxhash64("doc_id")
    with Staging(spark) as staging:
        labels = staging.table(labels)
        class_counts = dict(
            labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
        )
        if len(class_counts) > MAX_CLASSES:
            raise ValueError(f"labels must have at most {MAX_CLASSES} distinct values")
        num_classes = max(1, len(class_counts))
        samples = [
            labels.filter(F.col("label") == label)
            .orderBy(sort_key)
            .limit(limits.rows // num_classes)
            for label in class_counts
        ]
        candidates = staging.table(
            docs.join(
                F.broadcast(reduce(DataFrame.union, samples, labels.limit(0))), "doc_id"
            )
        )

        bytes_left = dict.fromkeys(class_counts, limits.text_bytes // num_classes)
        selected_ids = {label: [] for label in class_counts}
        lengths = candidates.select(
            sort_key, "doc_id", "label", F.octet_length("text")
        ).distinct()
        for _, doc_id, label, length in sorted(lengths.collect()):
            if length <= bytes_left[label]:
                bytes_left[label] -= length
                selected_ids[label].append(doc_id)
        weights = [
            (doc_id, class_counts[label] / len(ids))
            for label, ids in selected_ids.items()
            for doc_id in ids
        ]
        weights_df = F.broadcast(
            create_local_dataframe(spark, weights, "doc_id long, weight double")
        )
        return (
            candidates.join(weights_df, "doc_id")
            .dropDuplicates(["doc_id"])
            .toArrow()
            .sort_by("doc_id")
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    hessian_diag: np.ndarray | float = 1.0,
    max_steps: int = 200,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise ``objective``, which returns its loss and gradient, until an L-BFGS step improves by less than ``tolerance``.

    ``hessian_diag`` approximates the Hessian diagonal and is a preconditioner that balances rare and common features.
    """
    params, history = initial_params, deque(maxlen=6)
    loss, gradient = objective(params)
    for _ in range(max_steps):
        direction = _search_direction(gradient, history, hessian_diag)
        for step_size in 0.5 ** np.arange(40):
            new_loss, new_gradient = objective(params + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
        else:
            break
        step = step_size * direction
        grad_diff = new_gradient - gradient
        improvement = loss - new_loss
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if step @ grad_diff > 0:
            history.append((step, grad_diff, step @ grad_diff))
        if improvement <= tolerance * max(1.0, abs(loss)) and len(history) != 1:
            break
    return params


def _search_direction(
    gradient: np.ndarray, history: deque, hessian_diag: np.ndarray | float
) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * grad_diff
    direction /= hessian_diag
    if not history:
        return direction / max(1.0, np.abs(direction).max(initial=0))
    _, grad_diff, curvature = history[-1]
    direction *= curvature / (grad_diff @ (grad_diff / hessian_diag))
    for (step, grad_diff, curvature), alpha in zip(
        history, reversed(alphas), strict=True
    ):
        direction += (alpha - grad_diff @ direction / curvature) * step
    return direction
