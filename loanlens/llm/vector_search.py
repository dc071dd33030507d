"""Exact nearest vectors by inner product, with one KD-tree per shard of the vectors.

Vectors are dealt into shards, and each shard becomes a KD-tree: rows split at the median of
the widest component, with a tight bounding box at every node.  The box gives an upper bound on the
score of all vectors below it, so a query opens nodes in the order of their bounds and stops when
no open node can reach its k-th best score so far.  The best of all shards are ranked together.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.common import stored
from loanlens.sources.tables import read_table

SCALE = 1024
SHARD_ROWS = 8192
LEAF_ROWS = 128
QUERY_BLOCK_ROWS = 1024
_EXACT = 2.0**53  # whole numbers below this are exact in floating point


class KDTree:
    """Median splits over the rows of one shard; nodes are numbered from the root, 0."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        self.spans, self.children, boxes = [], [], []
        waiting = [(0, len(ids), None)]
        while waiting:
            start, stop, parent = waiting.pop()
            node = len(self.spans)
            if parent is not None:
                self.children[parent].append(node)
            rows = vectors[order[start:stop]]
            low, high = rows.min(axis=0), rows.max(axis=0)
            self.spans.append((start, stop))
            self.children.append([])
            boxes.append((low, high))
            if stop - start > LEAF_ROWS and (high > low).any():
                widest = int(np.argmax(high - low))
                middle = (stop - start) // 2
                order[start:stop] = order[start:stop][np.argpartition(rows[:, widest], middle)]
                waiting += [(start, start + middle, node), (start + middle, stop, node)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.low, self.high = (np.array([b[k] for b in boxes]) for k in (0, 1))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest score each node could hold for each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of each query's k best rows; equal scores prefer the smaller id."""
        size = max(np.abs(queries).max(initial=0), 1) * max(np.abs(self.vectors).max(initial=0), 1) * max(queries.shape[1], 1)
        if size >= _EXACT:
            return [self._search_all(i, q, k) for i, q in zip(query_ids, queries)]
        bounds = self.bounds(queries)
        return [self._search(i, q, b, k) for i, q, b in zip(query_ids, queries, bounds)]

    def _search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        ids, scores, kth = np.zeros(0, dtype=np.int64), np.zeros(0), -math.inf
        nodes = [(-bounds[0], 0)]
        while nodes and -nodes[0][0] >= kth:
            _, node = heapq.heappop(nodes)
            if self.children[node]:
                for child in self.children[node]:
                    if bounds[child] >= kth:
                        heapq.heappush(nodes, (-bounds[child], child))
                continue
            start, stop = self.spans[node]
            found = self.vectors[start:stop] @ query
            good = (found >= kth) & (self.ids[start:stop] != query_id)
            if good.any():
                ids, scores = np.append(ids, self.ids[start:stop][good]), np.append(scores, found[good])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                kth = scores[-1] if len(scores) == k else -math.inf
        return ids, scores.astype(np.int64)

    def _search_all(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """For components too large for exact floating point: whole-number scores of all rows, kept within 64 bits."""
        whole = [int(x) for x in query]
        rows = [
            (-max(min(sum(a * int(b) for a, b in zip(whole, v)), 2**63 - 1), -(2**63)), int(i))
            for i, v in zip(self.ids, self.vectors)
            if i != query_id
        ]
        best = heapq.nsmallest(k, rows)
        return np.array([i for _, i in best], dtype=np.int64), np.array([-s for s, _ in best], dtype=np.int64)


def usable(vectors: DataFrame) -> DataFrame:
    """`vec_id` and `embedding` of the vectors without null or non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite
    )


def _grouped(vectors: DataFrame, group_rows: int, pack) -> tuple[DataFrame, int]:
    """Deal rows of equal length into groups of about `group_rows`, each packed into one row (size, part, packed)."""
    parts = max(1, math.ceil(vectors.count() / group_rows))

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        matrix = np.floor(SCALE * np.array(rows["embedding"].tolist(), dtype=np.float64).reshape(len(rows), key[0]))
        packed = pack(rows["vec_id"].to_numpy(dtype=np.int64), matrix)
        return pd.DataFrame({"size": [key[0]], "part": [key[1]], "packed": [pickle.dumps(packed)]})

    part = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(parts)).cast("int")
    dealt = vectors.select("vec_id", "embedding", F.size("embedding").alias("size"), part.alias("part"))
    return dealt.groupBy("size", "part").applyInPandas(run, "size int, part int, packed binary"), parts


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The `k` best vectors of every query: query_id, rank from 1, vec_id, score.

    Components count as floor(1024 x).  Both inputs have `vec_id` and `embedding`.  Vectors that are null
    or hold null or non-finite components take no part; vectors meet only those of their length.  Rows
    with a query's own id are not its neighbours; a repeated query counts once, a repeated vector each time.
    """
    vectors, queries = usable(vectors), usable(queries).groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    trees, n_shards = _grouped(vectors, SHARD_ROWS, KDTree)
    blocks, _ = _grouped(queries, QUERY_BLOCK_ROWS, lambda ids, matrix: (ids, matrix))
    blocks = stored(blocks, "query-blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, at = None, None
        for batch in batches:
            for size, shard, is_query, packed in zip(*(c for c in batch.columns)):
                here = (size.as_py(), shard.as_py())
                if not is_query.as_py():
                    tree, at = pickle.loads(packed.as_py()), here
                elif at == here:
                    ids, matrix = pickle.loads(packed.as_py())
                    found = tree.search(ids, matrix, k)
                    columns = [np.repeat(ids, [len(f[0]) for f in found]), *(np.concatenate([f[j] for f in found]) for j in (0, 1))]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    # Every query block visits every shard; a shard's tree comes first in its partition.
    visits = blocks.select("size", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("part"), F.lit(True).alias("is_query"), "packed")
    best = (
        trees.select("size", "part", F.lit(False).alias("is_query"), "packed")
        .unionByName(visits)
        .repartition(n_shards, "size", "part")
        .sortWithinPartitions("size", "part", "is_query")
        .mapInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 best matches of every embedding whose id is divisible by 100, among all embeddings."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))
