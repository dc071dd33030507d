"""The origination feature table: scaled score, flags, one-hot levels and logs.

Everything after level discovery is one projection over the cleaned rows, so
the feature table is a scan, a filter and a select with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens import schema
from loanlens.functions import features as fx
from loanlens.operators import cleaning
from loanlens.operators.encoding import NamedOneHotEncoder, NamedOneHotModel

# Columns of the feature table before and after the one-hot block.
LEADING_COLUMNS = [
    "CREDIT_SCORE",
    "FIRST_TIME_HOMEBUYER_FLAG",
    "NUMBER_OF_UNITS",
    "DTI",
    "ORIGINAL_INTEREST_RATE",
    "LOAN_SEQUENCE_NUMBER",
    "ORIGINAL_LOAN_TERM",
    "HARP_INDICATOR",
]
TRAILING_COLUMNS = ["LOG_RATE_PROD_TERM", "ORIGINAL_UPB"]


def canonical_origination(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The twelve used fields of the delivered table under their file-layout names."""
    cols = [F.col(src).alias(dst) for src, dst in schema.RAW_ORIGINATION_COLUMNS.items()]
    return raw.select(*cols, *(keep or []))


def clean_canonical(df: DataFrame) -> DataFrame:
    """Cleaning rules applied to file-layout (upper-case) column names."""
    return cleaning.clean(df, cleaning.feature_column)


def scalar_features(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per-row features of cleaned rows; nominal columns stay raw text.

    ORIGINAL_UPB holds the natural log of the balance, under its original name.
    """
    return df.select(
        fx.scaled_credit_score("CREDIT_SCORE").alias("CREDIT_SCORE"),
        fx.yes_flag("FIRST_TIME_HOMEBUYER_FLAG").alias("FIRST_TIME_HOMEBUYER_FLAG"),
        F.col("NUMBER_OF_UNITS"),
        F.col("DTI"),
        F.col("ORIGINAL_INTEREST_RATE"),
        F.col("LOAN_SEQUENCE_NUMBER"),
        F.col("ORIGINAL_LOAN_TERM"),
        fx.yes_flag("HARP_INDICATOR").alias("HARP_INDICATOR"),
        *[F.col(c) for c in schema.NOMINAL_COLUMNS],
        fx.log_rate_prod_term("ORIGINAL_INTEREST_RATE", "ORIGINAL_LOAN_TERM").alias("LOG_RATE_PROD_TERM"),
        fx.log_balance("ORIGINAL_UPB").alias("ORIGINAL_UPB"),
        *(keep or []),
    )


def fit_encoder(cleaned: DataFrame) -> NamedOneHotModel:
    """Learn the one-hot levels from cleaned rows (before any split)."""
    return NamedOneHotEncoder(inputCols=schema.NOMINAL_COLUMNS).fit(cleaned)


def feature_table(cleaned: DataFrame, encoder: NamedOneHotModel, keep: list[str] | None = None) -> DataFrame:
    """Feature table columns in output order from cleaned file-layout rows."""
    scalars = scalar_features(cleaned, keep)
    encoded = encoder.transform(scalars)
    return encoded.select(
        *LEADING_COLUMNS, *encoder.output_columns(), *TRAILING_COLUMNS, *(keep or [])
    )


def build_feature_table(canonical: DataFrame) -> tuple[DataFrame, NamedOneHotModel]:
    """Clean, learn levels and build the feature table from file-layout rows."""
    cleaned = clean_canonical(canonical)
    encoder = fit_encoder(cleaned)
    return feature_table(cleaned, encoder), encoder


def predictor_columns(features: DataFrame) -> list[str]:
    """Model inputs in table order: every feature except the key and HARP_INDICATOR."""
    excluded = {schema.KEY, "HARP_INDICATOR", schema.LABEL, "split"}
    return [c for c in features.columns if c not in excluded]
