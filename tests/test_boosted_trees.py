"""Second-order boosted trees: every node against sums and splits worked out with NumPy."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from loanlens.operators import boosted_trees
from loanlens.plans import modeling
from loanlens.sources import workspace


def strength(g, h):
    return g * g / (h + 1)


def best_gain(x, g, h):
    """The greatest gain of any split that leaves a curvature of 1 on both sides."""
    best = 0.0
    for column in x.T:
        for threshold in np.unique(column)[1:]:
            low = column < threshold
            if min(h[low].sum(), h[~low].sum()) >= 1:
                best = max(best, strength(g[low].sum(), h[low].sum()) + strength(g[~low].sum(), h[~low].sum()) - strength(g.sum(), h.sum()))
    return best


def check(nodes, names, x, y, depth=6):
    """Walk all rows through the trees and check each node; returns the final scores."""
    scores = np.zeros(len(y))
    for number in sorted({n[0] for n in nodes}):
        tree = {n[1]: n[2:] for n in nodes if n[0] == number}
        p = 1 / (1 + np.exp(-scores))
        g, h = p - y, p * (1 - p)
        waiting, seen = [(1, np.arange(len(y)))], 0
        while waiting:
            node, rows = waiting.pop()
            feature, threshold, gain, value, count = tree[node]
            seen += 1
            assert count == len(rows)
            best = best_gain(x[rows], g[rows], h[rows]) if node < 1 << depth else 0.0
            if feature is None:
                assert best <= 1e-6 * 1.001 and (threshold, gain) == (None, None)
                assert value == pytest.approx(-0.3 * g[rows].sum() / (h[rows].sum() + 1), abs=1e-9)
                scores[rows] += value
            else:
                assert value is None and gain == pytest.approx(best, rel=1e-6)
                low = x[rows, names.index(feature)] < threshold
                waiting += [(2 * node, rows[low]), (2 * node + 1, rows[~low])]
        assert seen == len(tree)
    return scores


@pytest.fixture
def small_blocks(spark):
    """Blocks of at most 60 rows, so that sums of several blocks are merged."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 60)
    yield
    spark.conf.set(setting, before)


@pytest.mark.parametrize("finish_rows", [0, 150, 1000])
def test_every_node_is_the_best_split_or_a_leaf(spark, small_blocks, monkeypatch, finish_rows):
    """Made-up rows with ties, a constant and a continuous predictor; scores are stored between the trees."""
    monkeypatch.setattr(boosted_trees, "STORE_EVERY", 2)
    monkeypatch.setattr(boosted_trees, "MERGE_BLOCKS", 2)
    monkeypatch.setattr(boosted_trees, "FINISH_ROWS", finish_rows)
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.integers(0, 6, 400), np.full(400, 7), rng.normal(size=400), rng.integers(0, 2, 400)]).astype(float)
    y = (rng.uniform(size=400) < 0.1 + 0.5 * (x[:, 0] > 3) * (x[:, 2] > 0)).astype(float)
    names = ["ties", "constant", "continuous", "flag"]
    rows = spark.createDataFrame([(Vectors.dense(r.tolist()), float(t), *r.tolist()) for r, t in zip(x, y)], ["features", "label", *names])
    fitted = boosted_trees.fit_trees(rows, names, trees=3, depth=3)
    scores = check(fitted.nodes, names, x, y, depth=3)

    path = workspace.new_run_dir(spark, "test-trees")
    fitted.save(spark, path)
    loaded = boosted_trees.BoostedTrees.load(spark, path)
    assert loaded.nodes == fitted.nodes
    got = [r[0] for r in rows.select(loaded.probability()).collect()]
    assert got == pytest.approx(1 / (1 + np.exp(-scores)), abs=1e-9)
    lacking = rows.limit(1).withColumn("continuous", F.lit(None).cast("double"))
    assert lacking.select(loaded.probability()).first()[0] is None


def test_small_nodes_of_a_tree_are_finished_in_one_pass(spark, monkeypatch):
    passes = []
    finished = boosted_trees._finished
    monkeypatch.setattr(boosted_trees, "_finished", lambda *args: passes.append(args[-1]) or finished(*args))
    monkeypatch.setattr(boosted_trees, "FINISH_ROWS", 150)
    rng = np.random.default_rng(7)
    x, y = rng.uniform(size=1000), rng.uniform(size=1000) < 0.5
    rows = spark.createDataFrame([(Vectors.dense([float(a)]), float(b)) for a, b in zip(x, y)], ["features", "label"])
    fitted = boosted_trees.fit_trees(rows, ["x"], trees=1)
    assert len(passes) == 1 and len({n.bit_length() for n in passes[0]}) > 1  # nodes of several levels
    check(fitted.nodes, ["x"], x[:, None], y.astype(float))


def test_loan_model_is_fitted_on_the_training_rows(spark, sf_mid):
    rows = modeling.design_matrix(spark, sf_mid).where("split = 'train'").collect()
    x, y = np.array([r["features"] for r in rows]), np.array([r["label"] for r in rows])
    nodes = [tuple(r) for r in modeling.second_order_boosted_trees(spark, sf_mid, trees=3).collect()]
    names = modeling.features.predictor_columns(modeling.common.training_table(spark, sf_mid))
    assert {n[0] for n in nodes} == {1, 2, 3}
    check(nodes, names, x, y)


def test_without_rows_every_tree_is_one_leaf(spark):
    rows = spark.createDataFrame([(Vectors.dense([1.0]), 1.0)], ["features", "label"])
    fitted = boosted_trees.fit_trees(rows.limit(0), ["x"], trees=2)
    assert fitted.nodes == [(t, 1, None, None, None, 0.0, 0) for t in (1, 2)]
    assert rows.select(fitted.probability()).first()[0] == 0.5
