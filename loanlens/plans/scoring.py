"""Fitting the default model once, and scoring loans with what was saved."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import dataset, features, labels, models
from loanlens.operators.scoring import DefaultModel
from loanlens.plans.delivery import ORIGINATION_PREFIX, quarantine_bad_lines
from loanlens.plans.modeling import build_design
from loanlens.sources import delimited, parquet, tables, workspace


def fit_default_model(origination: DataFrame, performance: DataFrame) -> DefaultModel:
    """The logistic model of default, fitted on the training loans of both tables."""
    table, encoder = features.build_feature_table(features.canonical_origination(origination))
    d = build_design(dataset.training_table(table, labels.default_labels(performance)))
    fit = models.fit_logistic(d.train, n_train=d.n_train)
    d.release()
    return DefaultModel(encoder.level_map(), d.predictors, fit)


def score_delivered_lines(lines: DataFrame, model: DefaultModel, output_path: str, quarantine_path: str) -> None:
    """Score raw origination lines, replacing earlier output; lines that are no records go to quarantine."""
    typed = delimited.origination_fields(lines).persist(StorageLevel.MEMORY_AND_DISK)
    parquet.write_table(model.score(quarantine_bad_lines(lines, typed, quarantine_path)), output_path)
    typed.unpersist()


def score_delivery_files(spark: SparkSession, path: str, model_path: str, output_path: str, quarantine_path: str) -> None:
    """Score the origination files at `path` with the model saved at `model_path`."""
    lines = delimited.lines_of(delimited.read_lines(spark, path), ORIGINATION_PREFIX)
    score_delivered_lines(lines, DefaultModel.load(spark, model_path), output_path, quarantine_path)


def next_quarter_scoring_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and save the model on past loans, then score newly delivered origination lines with the saved model."""
    run = workspace.new_run_dir(spark, "next-quarter")
    workspace.ensure_checkpoint_dir(spark)
    past = fit_default_model(tables.loan_origination(spark, base_dir), tables.monthly_performance(spark, base_dir))
    past.save(spark, f"{run}/model")
    lines = delimited.lines_of(tables.delivery_lines(spark, base_dir), ORIGINATION_PREFIX)
    score_delivered_lines(lines, DefaultModel.load(spark, f"{run}/model"), f"{run}/scores", f"{run}/quarantine")
    return spark.read.parquet(f"{run}/scores")
