"""Bounded sampling of training data and a small logistic regression, shared by both classifiers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

_MAX_EPOCHS = 200
_CONVERGENCE_TOLERANCE = 1e-3


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` rows, deduplicated by ``doc_id``, and add their ``label``.

    ``labels`` has ``doc_id`` and the column named by ``label_col``. Null ids, labels other than 0 or
    1, and ids with conflicting labels are excluded. Sampling is by id hash, so it is deterministic.
    """
    label = col(label_col).cast("int")
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(col("label") == col("highest"))
        .select("doc_id", "label")
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    joined = df.join(broadcast(sampled_labels), "doc_id")
    min_row = F.min(struct(*joined.columns)).alias("row")
    return joined.groupBy("doc_id").agg(min_row).select("row.*")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    columns: Sequence[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    l2_penalty: float,
    sample_weights: np.ndarray | None = None,
    offsets: np.ndarray | None = None,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression by coordinate descent with an L2 penalty; return weights and intercept.

    ``columns`` holds sparse features as ``(row_indices, values)`` pairs, and ``targets`` range from
    0 to 1. Weights are constrained to be non-negative: features indicate defects, and padding a text
    with other content must not mask them. ``sample_weights`` defaults to 1 per row. ``offsets`` are
    per-row log-odds from a base model that this one adds to; if given, the intercept is zero.
    """
    sample_weights = np.ones(len(targets)) if sample_weights is None else sample_weights
    weights = np.zeros(len(columns))
    # A pseudo-count of 0.5 per class keeps the intercept finite if a class is missing from the sample.
    positive_count = (sample_weights * targets).sum() + 0.5
    total_count = sample_weights.sum() + 1
    intercept = (
        np.log(positive_count / (total_count - positive_count))
        if offsets is None
        else 0.0
    )
    log_odds = np.full(len(targets), intercept) if offsets is None else offsets.copy()
    weighted_values = [values * sample_weights[rows] for rows, values in columns]
    for _ in range(_MAX_EPOCHS):
        previous_probs = sigmoid(log_odds)
        for feature, (rows, values) in enumerate(columns):
            probs = sigmoid(log_odds[rows])
            gradient = (
                weighted_values[feature] @ (targets[rows] - probs)
                - l2_penalty * weights[feature]
            )
            curvature = (weighted_values[feature] * values) @ (
                probs * (1 - probs)
            ) + l2_penalty
            step = max(min(gradient / curvature, 1), -1, -weights[feature])
            weights[feature] += step
            log_odds[rows] += step * values
        if offsets is None:
            probs = sigmoid(np.append(log_odds, intercept))
            expected = np.append(sample_weights, 1) * probs
            step = np.clip(
                (positive_count - expected.sum()) / (expected * (1 - probs)).sum(),
                -1,
                1,
            )
            intercept = intercept + step
            log_odds = log_odds + step
        if (
            np.abs(sigmoid(log_odds) - previous_probs).max(initial=0)
            < _CONVERGENCE_TOLERANCE
        ):
            break
    return weights, float(intercept)
