"""Shared training utilities for the classifiers: bounded sampling of labelled texts and an L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.text import null_to_empty
from airshed.scratch import materialize

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class Sample:
    """Size limits for a classifier's training sample. They don't affect which documents are scored.

    Whole documents are sampled in seeded hash order, up to ``max_rows`` documents and ``max_bytes`` of text.
    A tagger trains on every passage that contains an informative word, plus a weighted sample of about
    ``max_plain_passages`` of the remaining passages (all of them if None).
    """

    max_rows: int = 10_000
    max_bytes: int = 16 * 2**20
    seed: int = 0
    max_plain_passages: int | None = 8000

    def collect(
        self, documents: DataFrame, labels: DataFrame
    ) -> tuple[pa.Array, pa.Array]:
        """Collect sampled texts and their ``labels`` (``doc_id``, ``label``) in an order independent of partitioning.

        Null labels and labels with no matching document are skipped, and duplicate rows count once.
        """
        valid_labels = (
            labels.select("doc_id", "label")
            .dropna()
            .distinct()
            .join(documents, "doc_id", "left_semi")
        )
        sort_key = F.xxhash64(F.lit(self.seed), "doc_id", "label")
        sampled = materialize(
            valid_labels.withColumn("draw", sort_key)
            .orderBy("draw")
            .limit(self.max_rows),
            "drawn-labels",
        )
        texts = documents.select(
            "doc_id", F.make_valid_utf8(null_to_empty(F.col("text"))).alias("text")
        )
        labelled_texts = texts.join(F.broadcast(sampled), "doc_id").withColumn(
            "draw", F.xxhash64("draw", "text")
        )
        labelled_texts = materialize(labelled_texts, "labelled-texts")
        selected_keys = []
        remaining_bytes = self.max_bytes
        sizes = labelled_texts.select("draw", F.octet_length("text")).distinct()
        for key, size in sizes.orderBy("draw").limit(self.max_rows).collect():
            if size <= remaining_bytes:
                selected_keys.append(key)
                remaining_bytes -= size
        keys_df = documents.sparkSession.createDataFrame(
            pa.table({"draw": pa.array(selected_keys, pa.int64())})
        )
        table = (
            labelled_texts.join(F.broadcast(keys_df), "draw")
            .distinct()
            .toArrow()
            .sort_by("draw")
        )
        return table["text"].combine_chunks(), table["label"].combine_chunks()


def minimize(
    objective: Objective,
    initial_point: np.ndarray,
    max_steps: int = 60,
    history_size: int = 8,
) -> np.ndarray:
    """Minimize a smooth objective that returns its value and gradient, using L-BFGS with backtracking line search."""
    point, (value, gradient), history = (
        initial_point,
        objective(initial_point),
        deque(maxlen=history_size),
    )
    for _ in range(max_steps):
        direction = -_apply_inverse_hessian(history, gradient)
        for step_size in 0.5 ** np.arange(30):
            new_value, new_gradient = objective(point + step_size * direction)
            if new_value <= value + 1e-4 * step_size * _dot(gradient, direction):
                break
        if not new_value < value - 1e-7 * abs(value):
            break
        step = step_size * direction
        grad_delta = new_gradient - gradient
        if (curvature := _dot(step, grad_delta)) > 0:
            history.append((step, grad_delta, curvature))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _apply_inverse_hessian(history: deque, gradient: np.ndarray) -> np.ndarray:
    if not history:
        return gradient / max(_dot(gradient, gradient) ** 0.5, 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(_dot(step, result) / curvature)
        result -= alphas[-1] * grad_delta
    _, latest_grad_delta, latest_curvature = history[-1]
    result *= latest_curvature / _dot(latest_grad_delta, latest_grad_delta)
    for step, grad_delta, curvature in history:
        result += (alphas.pop() - _dot(grad_delta, result) / curvature) * step
    return result


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product whose summation order, unlike in BLAS, doesn't depend on the number of cores."""
    return float(np.einsum("i,i", left, right))
