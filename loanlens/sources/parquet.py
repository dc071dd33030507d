"""Parquet sinks and scans used as hand-offs between jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write `df` as Parquet at `path`, replacing what a previous run left there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_glob(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the Parquet part files matched by a path pattern (globs allowed)."""
    return spark.read.parquet(pattern)
