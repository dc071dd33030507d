"""Small helpers shared by the text operators: input table, stored intermediates, free column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.sources import workspace
from loanlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write `df` once to a fresh folder all executors share, and read it back.

    Later steps then start from files that survive a lost executor, and never repeat the work.
    """
    path = workspace.new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores in front until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def learning_row(key: Column, folds: int, held_out: int) -> Column:
    """False for rows of the held-out fold: crc32 of the key as text, modulo `folds`."""
    return F.crc32(key.cast("string").cast("binary")) % folds != held_out


FILTER_BUCKETS = 1 << 20


def split_by_keys(df: DataFrame, keys: list[str], named: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of `df` that may have a key in `named`, and rows that surely have none.

    Keys are compared by hash bucket.  There are FILTER_BUCKETS buckets at most, so the table that says
    which are in use is small enough to broadcast whatever the size of `named`.  It spares the
    second part a shuffle before an exact join of the first.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(FILTER_BUCKETS)).cast("int")
    name = free_name(df, "used_bucket")
    used = F.broadcast(named.select(bucket.alias(name)).distinct())
    return df.join(used, bucket == F.col(name), "left_semi"), df.join(used, bucket == F.col(name), "left_anti")
