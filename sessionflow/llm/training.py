"""Labelled samples and small numpy models shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most labelled rows a classifier is fitted on; more rows are sampled by a hash of their id.
TRAINING_ROWS = 10_000


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, where: Column | None = None, key: str = "doc_id", text: str = "text", rows: int = TRAINING_ROWS
) -> DataFrame:
    """``key``, ``text`` and ``label`` of up to ``rows`` labelled documents.

    The sample of labels has at most ``rows`` rows, so it is broadcast and the
    texts stay where they are.  Rows without a label or text are left out."""
    usable = labels.select(key, F.col(label).cast("int").alias(label)).dropna()
    if where is not None:
        usable = usable.where(where)
    sample = usable.orderBy(F.xxhash64(key), key, label).limit(rows)
    return docs.select(key, text).dropna().join(F.broadcast(sample), key)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a ridge logistic regression, the intercept last (Newton steps)."""
    w = np.zeros(x.shape[1] + 1)
    if not len(x) or y.min() == y.max():
        w[-1] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
        return w
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (p - y) + ridge * w
        curve = (x.T * (p * (1 - p) + 1e-6).astype(x.dtype)) @ x
        move = np.linalg.solve(curve + np.diag(ridge), slope)
        w -= move
        if np.abs(move).max() < 1e-4:
            break
    return w
