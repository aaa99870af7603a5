"""Shared classifier utilities: bounded label sampling and logistic regression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, xxhash64

from portcullis.operators.lookups import Lookup

_MAX_STEPS = 50
_TOLERANCE = 1e-3
_INTERCEPT_PENALTY = 1e-2


def sample_labels(
    labels: DataFrame, label_col: str, documents: DataFrame, limit: int
) -> Lookup:
    """Return a deterministic sample of at most ``limit`` document ids, each with its ``label``.

    Null labels are ignored. Conflicting labels are resolved by majority vote; ties are positive.
    """
    return Lookup(
        labels.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg((avg(col(label_col).cast("int")) >= 0.5).alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit),
        ["doc_id"],
    )


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model."""

    weights: np.ndarray
    intercept: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each row of features."""
        return features @ self.weights + self.intercept

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each row of features."""
        return sigmoid(self.log_odds(features))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> LogisticModel:
    """Fit L2-regularised logistic regression by Newton's method. With no rows, it predicts 0.5."""
    design = np.column_stack([features, np.ones(len(features))])
    penalties = np.append(np.full(features.shape[1], penalty), _INTERCEPT_PENALTY)

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            np.logaddexp(0, log_odds).sum()
            - log_odds @ targets
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(design @ weights)
        gradient = (predicted - targets) @ design + penalties * weights
        stddevs = np.sqrt(predicted * (1 - predicted))
        scaled = np.multiply(design, stddevs[:, None], dtype=np.float32)
        step = np.linalg.solve(scaled.T @ scaled + np.diag(penalties), gradient)
        if step @ gradient < _TOLERANCE:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return LogisticModel(weights[:-1], float(weights[-1]))


def calibrate(scores: np.ndarray, labels: np.ndarray) -> LogisticModel:
    """Fit Platt scaling (Platt, 1999) to map a model's held-out scores to probabilities.

    Targets are smoothed away from 0 and 1, more strongly when there are fewer examples.
    """
    n_positive = np.count_nonzero(labels)
    n_negative = np.count_nonzero(~labels)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    return fit_logistic(scores, targets, _INTERCEPT_PENALTY)
