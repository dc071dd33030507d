"""Approximate percentiles, distinct counts and heavy hitters.

Percentiles use Spark's mergeable quantile summaries (`percentile_approx`)
with accuracy 10000, a rank error of at most 0.01% of the group size;
distinct counts use HyperLogLog++ with 1% relative standard deviation.
Both combine map-side, so a skewed group costs one partial sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10000
DISTINCT_RSD = 0.01


def quantiles(df: DataFrame, group: str, value: str, qs: list[float], out: str) -> DataFrame:
    """One row per (group, q) with an approximate q-quantile of `value`."""
    pct = F.percentile_approx(value, F.array(*[F.lit(q) for q in qs]), QUANTILE_ACCURACY)
    agg = df.groupBy(group).agg(pct.alias("_p"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_p").alias("v"))
    return agg.select(group, F.explode(pairs).alias("z")).select(
        group, F.col("z.q").cast("double").alias("q"), F.col("z.v").cast("long").alias(out)
    )


def distinct_per_group(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    return df.groupBy(group).agg(F.approx_count_distinct(value, DISTINCT_RSD).alias(out))


def heavy_hitters(weights: DataFrame, key: str, weight: str, min_share: float) -> DataFrame:
    """Keys whose share of the total weight is at least `min_share`.

    `weights` is already reduced to one row per fine-grained unit (e.g. loan),
    so the per-key totals are exact.  The grand total is one number computed
    by a global aggregate, so no task ever holds all keys.
    """
    total = weights.agg(F.sum(weight)).first()[0] or 0
    per_key = weights.groupBy(key).agg(F.sum(weight).alias("records"))
    share = F.col("records") / F.lit(total) if total else F.lit(0.0)
    return per_key.where(share >= min_share).select(
        key, F.col("records").cast("long").alias("records")
    )
