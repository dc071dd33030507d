"""From raw delivery files to stored labels, stored features and the model report, all by path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import schema
from loanlens.operators import dataset, metrics, models
from loanlens.operators.reports import MetricsTable
from loanlens.plans.delivery import (
    ORIGINATION_PREFIX, PERFORMANCE_PREFIX, performance_quarantine, run_features_from_lines, run_labels_from_lines,
)
from loanlens.plans.modeling import BOOSTED, ID_COLUMNS, LOGISTIC, build_design, compare_models
from loanlens.sources import delimited, parquet, tables, workspace

METRICS = ["train_score", "test_score", "f1"]


def compare_stored_tables(spark: SparkSession, feature_path: str, label_path: str, report_path: str, trees: int = models.DEFAULT_TREES) -> None:
    """Fit and compare both models on the stored tables, and write the report, emptied first.

    If all training rows have one label, both models predict it for every row.  The report always has six
    metrics: a score is null for a split without rows, and all are null without training rows.
    """
    sink = MetricsTable(spark, report_path)
    sink.reset()
    d = build_design(dataset.training_table(spark.read.parquet(feature_path), spark.read.parquet(label_path)))
    known = [r[0] for r in d.train.select(schema.LABEL).distinct().collect()]
    if len(known) > 1:
        predicted = compare_models(d, trees)
    else:
        both = F.explode(F.array(F.lit(LOGISTIC), F.lit(BOOSTED))).alias("model")
        predicted = d.rows.select(*ID_COLUMNS, both, F.lit(known[0] if known else None).cast("int").alias("prediction"))
        d.release()
    predicted = predicted.where(F.lit(bool(known)))
    grid = spark.createDataFrame([(m, k, 0.0 if k == "f1" and known else None) for m in (LOGISTIC, BOOSTED) for k in METRICS], schema.METRICS_SCHEMA)
    found = metrics.metrics_report(predicted).withColumnRenamed("value", "found")
    sink.add_metrics(grid.join(found, ["model", "metric"], "left").withColumn("value", F.coalesce("found", "value")))
    # A model without test rows still has its four cells.
    cells = spark.createDataFrame([(m, a, b) for m in (LOGISTIC, BOOSTED) for a in (0, 1) for b in (0, 1)], "model string, label int, prediction int")
    confusion = metrics.confusion_matrix(predicted.where("split = 'test'"), ["model"])
    sink.add_confusion(cells.join(confusion, ["model", "label", "prediction"], "left").na.fill({"n": 0, "rate": 0.0}))


def run_report_from_lines(lines: DataFrame, run_dir: str, trees: int = models.DEFAULT_TREES) -> None:
    """Labels, features, quarantine and report of delivered lines, each in its place below `run_dir`."""
    spark = lines.sparkSession
    workspace.ensure_checkpoint_dir(spark)
    records = delimited.lines_of(lines, PERFORMANCE_PREFIX)
    parquet.write_table(performance_quarantine(records), f"{run_dir}/performance_quarantine.parquet")
    run_labels_from_lines(records, f"{run_dir}/label.parquet")
    originations = delimited.lines_of(lines, ORIGINATION_PREFIX)
    run_features_from_lines(originations, f"{run_dir}/feature.parquet", f"{run_dir}/quarantine.parquet")
    compare_stored_tables(spark, f"{run_dir}/feature.parquet", f"{run_dir}/label.parquet", f"{run_dir}/report", trees)


def run_report_from_files(spark: SparkSession, path: str, run_dir: str, trees: int = models.DEFAULT_TREES) -> None:
    """The same for the text files at `path`."""
    run_report_from_lines(delimited.read_lines(spark, path), run_dir, trees)


def model_report_from_delivery_files(spark: SparkSession, base_dir: str, trees: int = models.DEFAULT_TREES) -> DataFrame:
    """The metrics of both models on what the delivered lines hold."""
    run = workspace.new_run_dir(spark, "file-report")
    run_report_from_lines(tables.delivery_lines(spark, base_dir), run, trees)
    return MetricsTable(spark, f"{run}/report").metrics()
