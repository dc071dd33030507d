"""Global row numbering by a sort key without a single-partition window.

`Window.orderBy` with no partition moves every row into one task.  Instead
the rows are range-partitioned on the sort key (balanced even under ties,
because the key includes a tie-breaker), each range is numbered locally, and
each range's offset is the row count of the ranges before it.  Only one count
per range - bounded by the number of partitions - is combined globally.

The range partition id is materialised with a reliable checkpoint to the
shared checkpoint folder, so the counts and the rows always agree on it even
if tasks are retried on other executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.sources import workspace


def with_row_index(df: DataFrame, order: list[str], name: str = "row_index", partitions: int | None = None) -> DataFrame:
    """Add a 0-based `name` column giving each row's position in `order`, plus `n_rows`.

    `order` must make rows distinct for the numbering to be deterministic.
    """
    spark = df.sparkSession
    workspace.ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n_parts, *[F.col(c).asc_nulls_first() for c in order])
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range: the running total over ranges is a tiny window.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_range",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias("n_rows"),
    )
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*[F.col(c).asc_nulls_first() for c in order])) - 1
    numbered = ranged.withColumn("_local", local)
    return (
        numbered.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_range", "_offset", "_local")
    )


def with_total_before(
    df: DataFrame, groups: list[str], order: list[str], weight: str, name: str, partitions: int | None = None
) -> DataFrame:
    """Add `name`: the sum of `weight` over rows of the same group that sort before this one.

    Rows are range-partitioned on (groups, order); each range sums its rows
    locally and adds the totals of earlier ranges of the same group, so no
    task ever holds a whole group.  `order` must make rows within a group distinct.
    """
    spark = df.sparkSession
    workspace.ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in groups + order]
    ranged = df.repartitionByRange(n_parts, *keys).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    sizes = ranged.groupBy("_range", *groups).agg(F.sum(weight).alias("_size"))
    # At most (ranges + groups) rows: the per-group running total over ranges is small.
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", *groups, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local_before = Window.partitionBy("_range", *groups).orderBy(*[F.col(c).asc_nulls_first() for c in order]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = F.coalesce(F.sum(weight).over(local_before), F.lit(0))
    return (
        ranged.withColumn("_local", local)
        .join(F.broadcast(offsets), ["_range", *groups])
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_range", "_offset", "_local")
    )
