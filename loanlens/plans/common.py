"""Shared inputs of the query plans: labels, features and the modelling table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import dataset, features, labels
from loanlens.operators.encoding import NamedOneHotModel
from loanlens.sources import tables


def label_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.default_labels(tables.monthly_performance(spark, base_dir))


def canonical_origination(spark: SparkSession, base_dir: str, keep: list[str] | None = None) -> DataFrame:
    return features.canonical_origination(tables.loan_origination(spark, base_dir), keep)


@dataclass
class FeatureBuild:
    table: DataFrame
    encoder: NamedOneHotModel


def feature_build(spark: SparkSession, base_dir: str) -> FeatureBuild:
    table, encoder = features.build_feature_table(canonical_origination(spark, base_dir))
    return FeatureBuild(table, encoder)


def training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return dataset.training_table(feature_build(spark, base_dir).table, label_table(spark, base_dir))


def raw_score_training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modelling rows with the raw origination credit score kept beside the features."""
    canonical = canonical_origination(spark, base_dir).withColumn("RAW_CREDIT_SCORE", F.col("CREDIT_SCORE"))
    cleaned = features.clean_canonical(canonical)
    encoder = features.fit_encoder(cleaned)
    feats = features.feature_table(cleaned, encoder, keep=["RAW_CREDIT_SCORE"])
    return dataset.training_table(feats, label_table(spark, base_dir))

