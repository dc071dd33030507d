"""Accuracy, F1, confusion matrices, AUC and the metrics report on built predictions."""

import pytest

from loanlens.operators import metrics


def _preds(spark, tp=0, fn=0, fp=0, tn=0, split="test"):
    rows = [(1, 1)] * tp + [(1, 0)] * fn + [(0, 1)] * fp + [(0, 0)] * tn
    return spark.createDataFrame([(split, "m", label, p) for label, p in rows], "split string, model string, label int, prediction int")


def _cells(df):
    return {(r["label"], r["prediction"]): (r["n"], round(r["rate"], 6)) for r in metrics.confusion_matrix(df).collect()}


def test_mixed_counts(spark):
    df = _preds(spark, tp=2, fn=3, fp=1, tn=14)
    acc = metrics.accuracy_by_split(df).first()
    assert acc["accuracy"] == pytest.approx(0.8)
    assert metrics.f1_table(df).first()["f1"] == pytest.approx(0.5)
    assert _cells(df) == {(0, 0): (14, 0.933333), (0, 1): (1, 0.066667), (1, 0): (3, 0.6), (1, 1): (2, 0.4)}


def test_no_true_positive(spark):
    df = _preds(spark, fn=1, tn=39)
    assert metrics.accuracy_by_split(df).first()["accuracy"] == pytest.approx(0.975)
    assert metrics.f1_table(df).first()["f1"] == 0.0
    assert len(_cells(df)) == 4


def test_single_class(spark):
    df = _preds(spark, tn=10)
    assert metrics.accuracy_by_split(df).first()["accuracy"] == 1.0
    assert metrics.f1_table(df).first()["f1"] == 0.0
    cells = _cells(df)
    assert cells[(1, 0)] == (0, 0.0) and cells[(1, 1)] == (0, 0.0)


def test_metrics_report_rows(spark):
    df = _preds(spark, tp=2, fn=3, fp=1, tn=14).unionByName(_preds(spark, tn=5, fp=5, split="train"))
    got = {(r["metric"]): r["value"] for r in metrics.metrics_report(df).collect()}
    assert got == pytest.approx({"train_score": 0.5, "test_score": 0.8, "f1": 0.5})
    text = metrics.report_text(metrics.metrics_report(df)).first()["value"]
    assert text.splitlines() == ["m", "train_score: 0.5", "test_score: 0.8", "f1: 0.5"]


def test_roc_auc_matches_pair_count(spark):
    scores = [(0.9, 1), (0.8, 0), (0.8, 1), (0.3, 0), (0.1, 1), (0.1, 0)]
    df = spark.createDataFrame([("m", p, y) for p, y in scores], "model string, probability double, label int")
    pos = [p for p, y in scores if y == 1]
    neg = [p for p, y in scores if y == 0]
    want = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert metrics.roc_auc(df, ["model"]).first()["auc"] == pytest.approx(want)
    one_class = df.where("label = 1")
    assert metrics.roc_auc(one_class, ["model"]).first()["auc"] is None


def test_roc_auc_per_group_across_many_ranges(spark):
    import random

    rnd = random.Random(11)
    rows = [(m, round(rnd.random(), 2), rnd.randint(0, 1)) for m in ("a", "b") for _ in range(400)]
    df = spark.createDataFrame(rows, "model string, probability double, label int").repartition(6)
    got = {r["model"]: r["auc"] for r in metrics.roc_auc(df, ["model"]).collect()}
    for m in ("a", "b"):
        pos = [p for g, p, y in rows if g == m and y == 1]
        neg = [p for g, p, y in rows if g == m and y == 0]
        want = sum((x > z) + 0.5 * (x == z) for x in pos for z in neg) / (len(pos) * len(neg))
        assert got[m] == pytest.approx(want)
