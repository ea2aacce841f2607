"""Small models that are fitted on a bounded sample and then applied by Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, spread evenly by a hash of ``key``; the same on every run."""
    order = F.xxhash64(F.col(key).cast("string"))
    return rows.orderBy(order, key).limit(size)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton's method.

    Without rows the weights are zero, so every probability is one half.
    """
    weights = np.zeros(x.shape[1] + 1)
    for _ in range(30):
        weights, step = newton_step(weights, *slopes(x, y, weights), penalty)
        if step < 1e-6:
            break
    return weights


def slopes(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of the logistic loss; those of parts of the rows add up."""
    x = np.column_stack([x, np.ones(len(x))])
    p = probability(x @ weights)
    return x.T @ (p - y), (x * (p * (1 - p))[:, None]).T @ x


def newton_step(
    weights: np.ndarray, slope: np.ndarray, curve: np.ndarray, penalty: float = 1.0
) -> tuple[np.ndarray, float]:
    """The next weights under a ridge penalty, and the largest change asked for."""
    ridge = np.full(len(weights), penalty)
    ridge[-1] = 1e-3
    step = np.linalg.solve(curve + np.diag(ridge), slope + ridge * weights)
    # A long step is shortened, which keeps separable data from oscillating.
    largest = np.abs(step).max()
    return weights - step * min(1.0, 10.0 / max(largest, 1e-12)), largest


def logit(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


def probability(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))
