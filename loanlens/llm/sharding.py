"""Reproducible shuffle into shards of equal row counts, with a computable shard and slot.

Every row gets a global number from 0, a keyed permutation of all numbers shuffles them,
and the permuted number alone says where the row goes: `shard = p % shards` and
`slot = p // shards`.  The permutation is a Feistel network over a grid of a x b >= n cells;
a result outside the n rows is permuted again until it falls inside (cycle walking).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.common import documents, free_name

N_BUCKETS = 4096
ROUNDS = 6


def permuted(index: Column, n: Column, seed: int) -> Column:
    """Position of row `index` of `n` in the shuffled order: a bijection on 0 .. n-1."""
    a = F.ceil(F.sqrt(n))
    b = F.ceil(n / a)

    def once(x: Column) -> Column:
        left, right = F.floor(x / b), x % b
        for r in range(ROUNDS):
            if r % 2 == 0:
                left = (left + F.pmod(F.xxhash64(F.lit(seed), F.lit(r), right), a)) % a
            else:
                right = (right + F.pmod(F.xxhash64(F.lit(seed), F.lit(r), left), b)) % b
        return (left * b + right).cast("long")

    first = once(index)
    # Fewer than `a` cells lie outside, so a walk ends within that many further steps,
    # and about one row in `a` starts one.
    outside = (a * b - n).cast("int")
    walk = F.aggregate(
        F.sequence(F.lit(0), outside), first, lambda x, _: F.when(x < n, x).otherwise(once(x))
    )
    return F.when(first < n, first).otherwise(walk)


def with_row_number(df: DataFrame, key: str, ties: list[str], number: str, total: str) -> DataFrame:
    """Add a gapless global row number from 0 and the row count.

    Rows are numbered within hash buckets of `key` (order: `key`, then `ties`), after the rows of
    earlier buckets.  No sampling is involved, so reruns agree whatever the partitioning is.
    """
    bucket = free_name(df, "bucket")
    hashed = df.withColumn(bucket, F.pmod(F.xxhash64(key), F.lit(N_BUCKETS)))
    counts = hashed.groupBy(bucket).agg(F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(  # at most N_BUCKETS rows
        F.col(bucket),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("rows").over(Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(total),
    )
    offsets = offsets.withColumnRenamed("rows_before", free_name(df, "rows_before"))
    within = Window.partitionBy(bucket).orderBy(*[F.col(c).asc_nulls_first() for c in [key, *ties]])
    return (
        hashed.withColumn(number, F.row_number().over(within) - 1)
        .join(F.broadcast(offsets), bucket)
        .withColumn(number, F.col(number) + F.col(offsets.columns[1]))
        .drop(bucket, offsets.columns[1])
    )


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id", ties: list[str] | None = None, seed: int = 42) -> DataFrame:
    """Add `shard` (int) and `slot` (long) to every row; shard sizes differ by one row at most.

    Slots of a shard are gapless from 0.  Rows are told apart by `key` and `ties`; rows equal in all
    of them are interchangeable.  A null key is a key like any other; an empty table stays empty.
    Columns named `shard` or `slot` are replaced.
    """
    df = df.drop("shard", "slot")
    number, total = free_name(df, "row_number"), free_name(df, "n_rows")
    numbered = with_row_number(df, key, ties or [], number, total)
    place = free_name(df, "place")
    return (
        numbered.withColumn(place, permuted(F.col(number), F.col(total), seed))
        .withColumn("shard", (F.col(place) % n_shards).cast("int"))
        .withColumn("slot", F.floor(F.col(place) / n_shards))
        .drop(number, total, place)
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents dealt into 40 shards of equal row counts.

    `size` is the UTF-8 length of the text plus 16 bytes of record overhead; a null text has no bytes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents(spark, base_dir).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = assign_shards(rows, 40, ties=["size", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
