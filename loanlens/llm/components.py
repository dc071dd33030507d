"""Connected components of a graph given as an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import stored


def _hang_below_smallest(pairs: DataFrame, keep) -> DataFrame:
    """Every neighbour that `keep` selects hangs below the smallest node next to its `u`."""
    smallest = pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("root"))
    return pairs.join(smallest, "u").where(keep).select(F.col("v").alias("u"), F.col("root").alias("v")).where("u != v")


def connected_components(edges: DataFrame) -> DataFrame:
    """`id` and `component` (the smallest id reachable) of every node of the edges `u`, `v` (long).

    Each step first links larger neighbours to the smallest one nearby, then smaller ones, until every
    component is a star.  The number of steps grows with the logarithm of its longest path.
    """
    links = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang_below_smallest(both, F.col("v") > F.col("u")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("root"))
        small = large.join(smallest, "u").select(F.col("v").alias("u"), F.col("root").alias("v")).where("u != v")
        links = stored(small.unionByName(smallest.withColumnRenamed("root", "v")).distinct(), "components")
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            roots = links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            return links.toDF("id", "component").unionByName(roots)
        before = now
