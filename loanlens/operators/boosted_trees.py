"""Second-order boosted trees for a 0/1 label, with exact splits.

Each tree corrects the scores of those before it.  With p the probability so far, a row's gradient is
p - label and its curvature p * (1 - p).  Sums of both over a node give its value and the gain of any split.

Training rows are packed into blocks once.  A block numbers the distinct values of each predictor, so a pass
over it is a handful of array operations.  One pass per tree level adds up gradients by node, predictor and
distinct value; Spark merges these sums, accumulates them in value order and keeps the best split.  What is
shuffled thus follows the number of distinct values, and the driver gets one row per node and predictor.
Nodes that have become small are finished in one task each, all of a tree in one last pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.models import DEFAULT_DEPTH, DEFAULT_LEARNING_RATE, DEFAULT_TREES, FEATURES, LABEL
from loanlens.sources import parquet, workspace

L2 = 1.0
MIN_CURVATURE = 1.0
MIN_GAIN = 1e-6
# Scores are stored after so many trees; passes in between work out the trees grown since.
STORE_EVERY = 10
# A task merges the sums of this many blocks at a time, so that they never pile up.
MERGE_BLOCKS = 16
# A node of at most so many rows fits one task, which then finishes it with all nodes below.
FINISH_ROWS = 20_000

TREE_COLUMNS = "tree int, node int, feature string, threshold double, gain double, value double, rows long"
# Arrays are kept as their bytes, which Spark hands on unread.
_BLOCK_TYPES = {"codes": np.int32, "values": np.float64, "widths": np.int32, "labels": np.float64, "scores": np.float64}
_BLOCK_COLUMNS = ", ".join(f"{name} binary" for name in _BLOCK_TYPES)


class Tree:
    """Nodes in arrays: the root is 1, the children of n are 2n (below the threshold) and 2n + 1."""

    def __init__(self, depth: int):
        self.depth = depth
        self.feature = np.full(2 << depth, -1)
        self.threshold = np.zeros(2 << depth)
        self.value = np.zeros(2 << depth)
        self.gain: dict[int, float] = {}  # of nodes with a split
        self.rows: dict[int, int] = {}  # of all nodes in use

    def table(self, predictors: list[str]) -> list[tuple]:
        """Node, predictor, threshold, gain, value and rows of every node in use."""
        split = {n: (predictors[self.feature[n]], float(self.threshold[n]), gain, None) for n, gain in self.gain.items()}
        return [(n, *split.get(n, (None, None, None, float(self.value[n]))), rows) for n, rows in sorted(self.rows.items())]

    def nodes(self, n_rows: int, predictor) -> np.ndarray:
        """The node that each row ends in; `predictor(j, i)` gives predictors `j` of rows `i`."""
        at = np.ones(n_rows, dtype=np.int64)
        for _ in range(self.depth):
            inner = np.flatnonzero(self.feature[at] >= 0)
            node = at[inner]
            at[inner] = 2 * node + (predictor(self.feature[node], inner) >= self.threshold[node])
        return at

    def scores(self, n_rows: int, predictor) -> np.ndarray:
        return self.value[self.nodes(n_rows, predictor)]


@dataclass
class Block:
    codes: np.ndarray  # per predictor and row, the position of its value
    values: np.ndarray  # distinct values, predictor after predictor
    widths: np.ndarray  # number of distinct values of each predictor
    labels: np.ndarray
    scores: np.ndarray

    def nodes(self, tree: Tree) -> np.ndarray:
        """The node that each row ends in.  Values are in order, so thresholds are compared as positions."""
        inner = np.flatnonzero(tree.feature >= 0)
        ends = np.cumsum(self.widths)
        first = np.zeros(len(tree.feature), dtype=np.int64)  # where the predictor's codes begin
        cut = np.full(len(tree.feature), len(self.values))  # no code reaches it, so rows stay in a leaf
        low = np.arange(len(tree.feature))
        low[inner] *= 2
        for n in inner:
            j = tree.feature[n]
            start = ends[j] - self.widths[j]
            first[n] = j * len(self.labels)
            cut[n] = start + np.searchsorted(self.values[start : ends[j]], tree.threshold[n])
        codes, rows = self.codes.ravel(), np.arange(len(self.labels))
        at = np.ones(len(rows), dtype=np.int64)
        for _ in range(int(inner.max(initial=0)).bit_length()):
            at = low[at] + (codes[first[at] + rows] >= cut[at])
        return at

    def scores_after(self, trees: list[Tree]) -> np.ndarray:
        return self.scores + sum(t.value[self.nodes(t)] for t in trees)


def _blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    for k in range(len(batch)):
        codes, *rest = (np.frombuffer(column[k].as_buffer(), kind) for column, kind in zip(batch.columns, _BLOCK_TYPES.values()))
        yield Block(codes.reshape(len(rest[1]), -1), *rest)


def _record(block: Block) -> pa.RecordBatch:
    arrays = [pa.array([getattr(block, name).astype(kind).tobytes()], pa.binary()) for name, kind in _BLOCK_TYPES.items()]
    return pa.RecordBatch.from_arrays(arrays, names=list(_BLOCK_TYPES))


def _pack(train: DataFrame) -> DataFrame:
    """The training rows in blocks, with scores of 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) == 0:
                continue
            x = batch.column(0).flatten().to_numpy().reshape(len(batch), -1)
            values, codes = zip(*(np.unique(column, return_inverse=True) for column in x.T))
            widths = np.array([len(v) for v in values], dtype=np.int32)
            codes = np.stack(codes) + (np.cumsum(widths) - widths)[:, None]
            yield _record(Block(codes, np.concatenate(values), widths, batch.column(1).to_numpy(), np.zeros(len(batch))))

    rows = train.select(vector_to_array(F.col(FEATURES)).alias("x"), F.col(LABEL).cast("double").alias("y"))
    return rows.hint("rebalance").mapInArrow(run, _BLOCK_COLUMNS)  # few full blocks, evenly dealt


def _with_scores(blocks: DataFrame, trees: list[Tree]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch):
                block.scores = block.scores_after(trees)
                yield _record(block)

    return blocks.mapInArrow(run, _BLOCK_COLUMNS)


def _value_sums(blocks: DataFrame, trees: list[Tree], tree: Tree, nodes: list[int]) -> DataFrame:
    """Gradient `g`, curvature `h` and number of `rows` per node, predictor and distinct value, added up within each task."""
    slots = np.full(len(tree.feature), -1)
    slots[nodes] = np.arange(len(nodes))
    keys, sums = ["node", "feature", "value"], ["g", "h", "rows"]

    def block_sums(block: Block) -> pa.Table:
        slot = slots[block.nodes(tree)]
        rows = np.flatnonzero(slot >= 0)
        p = 1 / (1 + np.exp(-block.scores_after(trees)[rows]))
        width = len(block.values)
        key = (slot[rows] * width + block.codes[:, rows]).ravel()
        count = np.bincount(key, minlength=len(nodes) * width)
        used = np.flatnonzero(count)
        g, h = (np.bincount(key, np.tile(w, len(block.widths)), len(count))[used] for w in (p - block.labels[rows], p * (1 - p)))
        feature = np.repeat(np.arange(len(block.widths)), block.widths)[used % width]
        return pa.table([np.array(nodes)[used // width], feature, block.values[used % width], g, h, count[used]], names=keys + sums)

    def merged(parts: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(parts).group_by(keys).aggregate([(c, "sum") for c in sums]).select(keys + [f"{c}_sum" for c in sums]).rename_columns(keys + sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.Table] = []
        for batch in batches:
            for block in _blocks(batch):
                parts.append(block_sums(block))
                if len(parts) == MERGE_BLOCKS:
                    parts = [merged(parts)]
        if parts:
            yield from merged(parts).to_batches()

    return blocks.mapInArrow(run, "node long, feature long, value double, g double, h double, rows long")


def _best_splits(sums: DataFrame) -> DataFrame:
    """Per node and predictor the node's sums and the best split, whose gain is null if no split leaves enough on both sides.

    All steps group by node and predictor, so the sums are shuffled once.
    """
    of_one = "OVER (PARTITION BY node, feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND"
    totals = [f"sum({c}) {of_one} {end}) AS {c}_{name}" for name, end in (("below", "1 PRECEDING"), ("all", "UNBOUNDED FOLLOWING")) for c in ("g", "h", "rows")]
    strength = "pow({g}, 2) / ({h} + %s)" % L2
    below, above, whole = (
        strength.format(g=g, h=h) for g, h in (("g_below", "h_below"), ("(g_all - g_below)", "(h_all - h_below)"), ("g_all", "h_all"))
    )
    # Nothing is below the first value, which leaves its sums null.
    gain = f"CASE WHEN h_below IS NOT NULL AND least(h_below, h_all - h_below) >= {MIN_CURVATURE} THEN {below} + {above} - {whole} END"
    merged = sums.repartition("node", "feature").groupBy("node", "feature", "value").agg(*[F.sum(c).alias(c) for c in ("g", "h", "rows")])
    split = F.expr(
        f"max(struct({gain} AS gain, value, g_below, h_below, rows_below, g_all, h_all, rows_all)) AS best"
    )
    return merged.selectExpr("node", "feature", "value", *totals).groupBy("node", "feature").agg(split).select("node", "feature", "best.*")


_SPLIT_SUMS = ["g_below", "h_below", "rows_below", "g_all", "h_all", "rows_all"]


def _split_rows(x: np.ndarray, g: np.ndarray, h: np.ndarray) -> tuple:
    """The best split of these rows: predictor, gain (None without a split), threshold and the sums of both sides."""

    def strength(g, h):
        return g * g / (h + L2)

    order = np.argsort(x, axis=0)
    ordered = np.take_along_axis(x, order, axis=0)
    g_below, h_below = (np.cumsum(w[order], axis=0)[:-1] for w in (g, h))
    g_all, h_all = g.sum(), h.sum()
    gain = strength(g_below, h_below) + strength(g_all - g_below, h_all - h_below) - strength(g_all, h_all)
    gain[(ordered[1:] == ordered[:-1]) | (np.minimum(h_below, h_all - h_below) < MIN_CURVATURE)] = -np.inf
    if gain.size == 0 or gain.max() <= MIN_GAIN:
        return 0, None, None, None, None, None, g_all, h_all, len(g)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    return j, gain[i, j], ordered[i + 1, j], g_below[i, j], h_below[i, j], i + 1, g_all, h_all, len(g)


def _finished(blocks: DataFrame, trees: list[Tree], tree: Tree, nodes: list[int]) -> DataFrame:
    """Splits of `nodes` and of all below them.  The rows of each node go to one task, so they must be few."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch):
                at = block.nodes(tree)
                rows = np.flatnonzero(np.isin(at, nodes))
                p = 1 / (1 + np.exp(-block.scores_after(trees)[rows]))
                x = block.values[block.codes[:, rows]].T
                ends = np.arange(len(rows) + 1, dtype=np.int32) * x.shape[1]
                columns = [pa.array(at[rows]), pa.ListArray.from_arrays(pa.array(ends), pa.array(x.ravel())), pa.array(p - block.labels[rows]), pa.array(p * (1 - p))]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "x", "g", "h"])

    def finish(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        waiting, found = [(key[0], np.stack(rows["x"]), rows["g"].to_numpy(), rows["h"].to_numpy())], []
        while waiting:
            node, x, g, h = waiting.pop()
            split = _split_rows(x, g, h)
            found.append((node, *split))
            if split[1] is not None and 2 * node < 1 << tree.depth:
                low = x[:, split[0]] < split[2]
                waiting += [(2 * node, x[low], g[low], h[low]), (2 * node + 1, x[~low], g[~low], h[~low])]
        return pd.DataFrame(found, columns=["node", "feature", "gain", "value", *_SPLIT_SUMS]).astype({"rows_below": "Int64"})

    sums = ", ".join(f"{c} {'long' if c.startswith('rows') else 'double'}" for c in _SPLIT_SUMS)
    rows = blocks.mapInArrow(run, "node long, x array<double>, g double, h double")
    return rows.groupBy("node").applyInPandas(finish, f"node long, feature long, gain double, value double, {sums}")


def _grow(blocks: DataFrame, trees: list[Tree], n_rows: int, depth: int, learning_rate: float) -> Tree:
    """The next tree; `trees` are those that the blocks' scores lack.

    Nodes of many rows are split level by level.  Those of at most FINISH_ROWS rows wait for the end, when one pass
    finishes them with all below them.
    """
    tree = Tree(depth)
    tree.rows[1] = n_rows

    def take(s: Row) -> list[int]:
        """Add a split, and return the children that may be split again."""
        node = s["node"]
        sums = {node: [s[f"{c}_all"] for c in ("g", "h", "rows")]}
        if s["gain"] is not None and s["gain"] > MIN_GAIN:
            tree.gain[node], tree.feature[node], tree.threshold[node] = s["gain"], s["feature"], s["value"]
            sums[2 * node] = [s[f"{c}_below"] for c in ("g", "h", "rows")]
            sums[2 * node + 1] = [a - b for a, b in zip(sums[node], sums[2 * node])]
        for n, (g, h, rows) in sums.items():
            tree.value[n] = -learning_rate * g / (h + L2)
            tree.rows[n] = rows
        # A node with less curvature cannot leave enough on both sides.
        return [n for n, (_, h, _) in sums.items() if n > node and n < 1 << depth and h >= 2 * MIN_CURVATURE * (1 - 1e-9)]

    growing, few = [1] if n_rows else [], []
    while growing:
        few += [n for n in growing if tree.rows[n] <= FINISH_ROWS]
        many = [n for n in growing if tree.rows[n] > FINISH_ROWS]
        best: dict[int, Row] = {}
        for s in _best_splits(_value_sums(blocks, trees, tree, many)).collect() if many else []:  # one row per node and predictor
            if s["node"] not in best or (s["gain"] or 0) > (best[s["node"]]["gain"] or 0):
                best[s["node"]] = s
        growing = [child for s in best.values() for child in take(s)]
    for s in _finished(blocks, trees, tree, few).collect() if few else []:  # at most one row per node
        take(s)
    return tree


def fit_trees(
    train: DataFrame, predictors: list[str], trees: int = DEFAULT_TREES, depth: int = DEFAULT_DEPTH, learning_rate: float = DEFAULT_LEARNING_RATE
) -> BoostedTrees:
    """Fit on all rows of `train` (vector `features`, 0/1 `label`).  Without rows, every tree is one leaf of value 0."""
    spark = train.sparkSession
    run_dir = workspace.new_run_dir(spark, "boosted-trees")

    def stored(blocks: DataFrame, step: int) -> DataFrame:
        parquet.write_table(blocks, f"{run_dir}/{step}")
        return spark.read.schema(_BLOCK_COLUMNS).parquet(f"{run_dir}/{step}")

    blocks = stored(_pack(train), 0)
    n_rows = blocks.agg(F.coalesce(F.sum(F.expr("octet_length(labels) div 8")), F.lit(0))).first()[0]
    recent: list[Tree] = []
    nodes: list[tuple] = []
    for number in range(1, trees + 1):
        tree = _grow(blocks, recent, n_rows, depth, learning_rate)
        nodes += [(number, *node) for node in tree.table(predictors)]
        recent.append(tree)
        if len(recent) == STORE_EVERY and number < trees:
            blocks, recent = stored(_with_scores(blocks, recent), number), []
    return BoostedTrees(nodes)


@dataclass
class BoostedTrees:
    """Fitted trees, one row per node as in TREE_COLUMNS.  Predictors are known by name."""

    nodes: list[tuple]

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.nodes, TREE_COLUMNS)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees, replacing what was at `path`."""
        parquet.write_table(self.table(spark).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        return cls([tuple(r) for r in spark.read.schema(TREE_COLUMNS).parquet(path).orderBy("tree", "node").collect()])

    def probability(self, predictor=F.col) -> Column:
        """Probability of label 1, from the columns that `predictor` gives for the predictors' names.

        It is null for rows that lack a predictor which the trees use.
        """
        names = sorted({n[2] for n in self.nodes if n[2] is not None})
        trees: dict[int, Tree] = {}
        depth = max((n[1].bit_length() - 1 for n in self.nodes), default=0)
        for number, node, feature, threshold, _, value, _ in self.nodes:
            tree = trees.setdefault(number, Tree(depth))
            if feature is None:
                tree.value[node] = value
            else:
                tree.feature[node], tree.threshold[node] = names.index(feature) + 1, threshold

        @F.pandas_udf("double")
        def score(rows: pd.Series) -> pd.Series:
            x = np.array(rows.tolist(), dtype=float).reshape(len(rows), -1)
            total = sum((t.scores(len(x), lambda j, i: x[i, j]) for t in trees.values()), np.zeros(len(x)))
            return pd.Series(np.where(np.isnan(x).any(axis=1), np.nan, 1 / (1 + np.exp(-total))))

        # The first element keeps the array's type when no tree has a split.
        return F.nanvl(score(F.array(F.lit(0.0), *[predictor(n).cast("double") for n in names])), F.lit(None).cast("double"))
