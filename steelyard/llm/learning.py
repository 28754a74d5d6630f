"""Shared classifier utilities: bounded sampling of labelled texts and logistic regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for a hash-based sample of up to `sample_rows` documents.

    `labels` has `doc_id` and a `label` of 0 or 1; rows missing either are ignored. Rows are
    deduplicated by ID, keeping the maximum label and text. Only the sampled IDs are broadcast and
    only their texts are shuffled.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with matrix-vector product and transpose."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transpose(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    labels: np.ndarray,
    sample_weight: np.ndarray | int = 1,
    lasso: float = 0.0,
    ridge: float = 0.0,
    steps: int = 300,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression and return its weights and intercept.

    Minimises the summed log loss plus `lasso * |w| + ridge * w**2 / 2` by accelerated proximal
    gradient descent (FISTA; Beck and Teboulle, 2009) with backtracking line search. Each row counts
    as `sample_weight` examples. With no examples, all parameters are zero and the model scores 0.5.
    """

    def compute_logits(params: np.ndarray) -> np.ndarray:
        return features @ params[:-1] + params[-1]

    def compute_loss(logits: np.ndarray) -> float:
        return np.sum(sample_weight * (np.logaddexp(0, logits) - labels * logits))

    def apply_proximal_operator(params: np.ndarray, step_size: float) -> np.ndarray:
        magnitude = np.maximum(np.abs(params[:-1]) - step_size * lasso, 0) / (
            1 + step_size * ridge
        )
        return np.append(np.sign(params[:-1]) * magnitude, params[-1])

    current = lookahead = np.zeros(features.shape[1] + 1)
    current_logits = lookahead_logits = compute_logits(current)
    step_size = 1.0
    for step in range(steps):
        errors = sample_weight * (sigmoid(lookahead_logits) - labels)
        gradient = np.append(features.transpose() @ errors, errors.sum())
        loss_bound = compute_loss(lookahead_logits) + 1e-9
        while True:
            candidate = apply_proximal_operator(
                lookahead - step_size * gradient, step_size
            )
            candidate_logits = compute_logits(candidate)
            delta = candidate - lookahead
            if compute_loss(
                candidate_logits
            ) <= loss_bound + gradient @ delta + delta @ delta / (2 * step_size):
                break
            step_size /= 2
        momentum = step / (step + 3)
        lookahead = candidate + momentum * (candidate - current)
        lookahead_logits = candidate_logits + momentum * (
            candidate_logits - current_logits
        )
        current, current_logits, step_size = (
            candidate,
            candidate_logits,
            min(step_size * 1.1, 1.0),
        )
    return current[:-1], float(current[-1])
