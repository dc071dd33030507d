"""Joining features to labels, the hold-out split and the design matrix."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T
from pyspark.sql import functions as F

from loanlens import schema


def split_bucket(key: Column | str, seed: int = schema.SPLIT_SEED, buckets: int = schema.SPLIT_BUCKETS) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned integer, mod `buckets`."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % buckets).cast("long")


def split_name(bucket: Column, test_buckets: int = schema.TEST_BUCKETS) -> Column:
    return F.when(bucket < test_buckets, F.lit("test")).otherwise(F.lit("train"))


def with_split(df: DataFrame, key: str = schema.KEY, seed: int = schema.SPLIT_SEED) -> DataFrame:
    """Tag rows 'train' or 'test' by a hash of the key: independent of partitioning and order."""
    return df.withColumn("split", split_name(split_bucket(key, seed)))


def training_table(features: DataFrame, labels: DataFrame, seed: int = schema.SPLIT_SEED) -> DataFrame:
    """Feature rows inner-joined to labels on a non-null equal loan number, with the split.

    Both sides grow with the number of loans, so no side is forced to broadcast;
    adaptive execution picks the join strategy from runtime sizes.
    """
    lab = labels.where(F.col(schema.KEY).isNotNull()).select(
        F.col(schema.KEY).alias("_label_key"), schema.LABEL
    )
    feats = features.where(F.col(schema.KEY).isNotNull())
    joined = feats.join(lab, feats[schema.KEY] == lab["_label_key"], "inner")
    rest = [c for c in features.columns if c != schema.KEY]
    return joined.select(
        schema.KEY,
        schema.LABEL,
        split_name(split_bucket(schema.KEY, seed)).alias("split"),
        *rest,
    )


def _may_be_missing(df: DataFrame, column: str) -> bool:
    """A column can hold null or NaN unless the schema rules both out."""
    field = df.schema[column]
    return field.nullable or isinstance(field.dataType, (T.FloatType, T.DoubleType))


def no_null_predictors(df: DataFrame, predictors: list[str]) -> DataFrame:
    """Rows whose predictors are all present (null or NaN counts as missing).

    Only columns that can hold a missing value are tested: the one-hot and flag
    columns are never null, and leaving them out keeps the filter small enough
    that pushing it below projections and joins stays cheap to plan.
    """
    subset = [c for c in predictors if _may_be_missing(df, c)]
    return df.na.drop(how="any", subset=subset) if subset else df


def assemble(df: DataFrame, predictors: list[str], output: str = "features") -> DataFrame:
    """Vector column of the predictors, in order; rows with a missing predictor are left out."""
    complete = no_null_predictors(df, predictors)
    return VectorAssembler(inputCols=predictors, outputCol=output, handleInvalid="error").transform(complete)
