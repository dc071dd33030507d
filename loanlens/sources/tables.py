"""Reading the loan tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens import schema


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table `name` from `base_dir` (any Hadoop URI: file://, s3a://, hdfs://)."""
    return spark.read.parquet(table_path(base_dir, name))


def loan_origination(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "loan_origination")


def monthly_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "monthly_performance")


def delivery_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "delivery_lines")


def performance_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The record fields of monthly performance, all declared as text."""
    columns = ", ".join(f"{name} string" for name in schema.PERFORMANCE_COLUMNS)
    return spark.read.schema(columns).parquet(table_path(base_dir, "monthly_performance"))


def origination_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """The origination fields that features are built from, with their declared types."""
    kinds = {name: kind for _, name, kind in schema.ORIGINATION_FIELDS}
    columns = ", ".join(f"{raw} {kinds[name]}" for raw, name in schema.RAW_ORIGINATION_COLUMNS.items())
    return spark.read.schema(columns).parquet(table_path(base_dir, "loan_origination"))


def state_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "state_codes")


def disposition_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "disposition_items")
