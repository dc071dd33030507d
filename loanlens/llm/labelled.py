"""Bounded samples of labelled texts, and the calibration of a raw score to a probability."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import learning_row

MAX_LEARNING_TEXTS = 20_000


def learning_texts(
    docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, max_texts: int = MAX_LEARNING_TEXTS
) -> DataFrame:
    """`doc_id`, `text` and `label` (0 or 1) of at most `max_texts` labelled documents outside the held-out fold.

    Documents are picked by a hash of their id.  Rows with a null or other label are left out; where a
    document has several labels, the largest counts, and of several texts the last in code point order.
    """
    picked = (
        labels.where(F.col(label).isin(0, 1) & learning_row(F.col("doc_id"), folds, held_out))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_texts)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights (intercept first) of a logistic regression, by damped Newton steps on at most a few features.

    With no rows the weights are 0; with one class only, the ridge keeps them finite.
    """
    x = np.column_stack([np.ones(len(labels)), features])
    w = np.zeros(x.shape[1])

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.sum(np.logaddexp(0, z) - labels * z) + ridge / 2 * w @ w)

    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        gradient = x.T @ (p - labels) + ridge * w
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, gradient)
        scale = 1.0
        while scale > 1e-6 and loss(w - scale * step) > loss(w):
            scale /= 2
        w = w - scale * step
        if np.abs(scale * step).max() < 1e-9:
            break
    return w


def probability(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    z = weights[0] + np.column_stack([features]) @ weights[1:]
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))
