"""PCA, logistic regression and boosted trees against NumPy solutions."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from loanlens.operators import models
from loanlens.operators.ranking import with_row_index


def test_pca_centres_and_signs(spark):
    df = spark.createDataFrame([(Vectors.dense([11.0, 1.0]),), (Vectors.dense([12.0, 2.0]),), (Vectors.dense([13.0, 3.0]),)], ["features"])
    fit = models.fit_pca(df, k=1)
    got = sorted(r["pc1"] for r in fit.project(df).collect())
    assert got == pytest.approx([-1.414214, 0.0, 1.414214], abs=1e-6)
    assert fit.axes[np.argmax(np.abs(fit.axes[:, 0])), 0] > 0
    assert fit.variances[0] == pytest.approx(2.0)


def test_pca_matches_numpy_eigenvectors(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, 4)) @ np.array([[3, 0, 0, 0], [1, 2, 0, 0], [0, 1, 1, 0], [0, 0, 0.5, 0.2]])
    df = spark.createDataFrame([(Vectors.dense(r.tolist()),) for r in x], ["features"])
    fit = models.fit_pca(df, k=2)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1][:2]
    for j, i in enumerate(order):
        v = vecs[:, i] * np.sign(vecs[np.argmax(np.abs(vecs[:, i])), i])
        assert fit.axes[:, j] == pytest.approx(v, abs=1e-6)
        assert fit.variances[j] == pytest.approx(vals[i], rel=1e-6)


def _newton_logistic(x, y, c):
    """Minimise 0.5*|w|^2 + c*sum(log(1+exp(-s*(xw+b)))) by Newton's method."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[d, d] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ theta))
        grad = reg @ theta + c * xa.T @ (p - y)
        hess = reg + c * (xa.T * (p * (1 - p))) @ xa
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return theta


def test_logistic_matches_newton_solution(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.uniform(0, 1, 400), rng.integers(1, 60, 400), rng.choice([180, 360], 400)]).astype(float)
    logit = -4 + 3 * (x[:, 0] < 0.2) + 0.02 * x[:, 1]
    y = (rng.uniform(size=400) < 1 / (1 + np.exp(-logit))).astype(float)
    df = spark.createDataFrame([(Vectors.dense(r.tolist()), float(t)) for r, t in zip(x, y)], ["features", "label"])
    model = models.fit_logistic(df, c=10.0)
    want = _newton_logistic(x, y, 10.0)
    got = np.append(model.coefficients, model.intercept)
    assert got == pytest.approx(want, rel=1e-6, abs=1e-9)


def test_boosted_trees_probabilities(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(size=(300, 2))
    y = ((x[:, 0] > 0.7) & (x[:, 1] > 0.5)).astype(float)
    df = spark.createDataFrame([(Vectors.dense(r.tolist()), float(t)) for r, t in zip(x, y)], ["features", "label"])
    model = models.fit_boosted_trees(df, trees=10)
    preds = models.predict(model, df, ["label"]).collect()
    assert all(0.0 <= r["probability"] <= 1.0 for r in preds)
    tp = sum(1 for r in preds if r["label"] == 1 and r["prediction"] == 1)
    assert tp > 0


def test_boosted_trees_use_one_task_per_core(spark, monkeypatch):
    used = []
    monkeypatch.setattr(models.GBTClassifier, "fit", lambda self, rows: used.append((rows.rdd.getNumPartitions(), rows.count())))
    rows = spark.range(0, 1000, 1, 50).selectExpr("id AS features", "0.0 AS label")
    models.fit_boosted_trees(rows)
    monkeypatch.setattr(models, "BOOSTING_ROWS_PER_TASK", 100)
    models.fit_boosted_trees(rows)
    assert used == [(spark.sparkContext.defaultParallelism, 1000), (10, 1000)]


def test_row_index_is_a_global_order(spark):
    rows = [(float(i % 7), f"k{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "p double, k string").repartition(5)
    got = sorted((r["row_index"], r["p"], r["k"]) for r in with_row_index(df, ["p", "k"], partitions=4).collect())
    want = sorted(rows)
    assert [g[0] for g in got] == list(range(500))
    assert [(g[1], g[2]) for g in got] == want


def test_logistic_on_separable_rows_still_fits(spark):
    rows = [(Vectors.dense([float(i), 1.0]), 1.0 if i >= 5 else 0.0) for i in range(10)]
    df = spark.createDataFrame(rows, ["features", "label"])
    fit = models.fit_logistic(df, c=1e6)
    preds = models.predict(fit, df, ["label"]).collect()
    assert all(np.isfinite(r["probability"]) and 0.0 <= r["probability"] <= 1.0 for r in preds)
    assert sum(r["prediction"] == r["label"] for r in preds) == len(rows)


def test_score_separation_counts_every_prediction(spark):
    from loanlens.plans.modeling import score_separation

    rows = [(0, 0.0), (0, 0.005), (0, 0.5), (1, 0.999), (1, 1.0)]
    got = score_separation(spark.createDataFrame(rows, "label int, probability double")).collect()
    filled = {(r["label"], r["bin"]): (r["loans"], r["share"]) for r in got if r["loans"]}
    assert len(got) == 200
    assert filled == {(0, 0): (2, 2 / 3), (0, 50): (1, 1 / 3), (1, 99): (2, 1.0)}
