"""The metrics report sink: a (model, metric, value) table and its text form.

A run empties the table first, then each model appends its rows; the text
form is rendered from the table (model name line, 'name: value' lines, a
blank line per model).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import schema
from loanlens.operators.metrics import report_text


class MetricsTable:
    """Parquet-backed metrics and confusion tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.metrics_path = f"{self.folder}/metrics"
        self.confusion_path = f"{self.folder}/confusion"
        self.text_path = f"{self.folder}/accuracy_report"

    def reset(self) -> None:
        """Replace both tables with empty ones at the start of a run."""
        empty_m = self.spark.createDataFrame([], schema.METRICS_SCHEMA)
        empty_c = self.spark.createDataFrame([], schema.CONFUSION_SCHEMA)
        empty_m.write.mode("overwrite").parquet(self.metrics_path)
        empty_c.write.mode("overwrite").parquet(self.confusion_path)

    def add_metrics(self, metrics: DataFrame) -> None:
        metrics.select("model", "metric", F.col("value").cast("double")).write.mode("append").parquet(
            self.metrics_path
        )

    def add_confusion(self, confusion: DataFrame) -> None:
        confusion.select(
            "model",
            F.col("label").cast("int"),
            F.col("prediction").cast("int"),
            F.col("n").cast("long"),
            F.col("rate").cast("double"),
        ).write.mode("append").parquet(self.confusion_path)

    def metrics(self) -> DataFrame:
        return self.spark.read.schema(schema.METRICS_SCHEMA).parquet(self.metrics_path)

    def confusion(self) -> DataFrame:
        return self.spark.read.schema(schema.CONFUSION_SCHEMA).parquet(self.confusion_path)

    def write_text(self) -> None:
        """Render the text report, one block per model, into a single text file."""
        report_text(self.metrics()).orderBy("model").coalesce(1).select("value").write.mode("overwrite").text(
            self.text_path
        )
