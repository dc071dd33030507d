"""Validity rules of origination rows and the cleaning filter built from them.

Missing values arrive as in-band sentinels: '9' in the text fields, 999 in
DTI, out-of-range credit scores.  The text tests are null-safe, so a null
flag, occupancy, channel or purpose passes; a null score, unit count or DTI
fails its range test.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens import schema

ColumnOf = Callable[[str], Column]

# Cleaning rule names in report order; each names the field it tests.
RULES = [
    "credit_score",
    "first_time_homebuyer_flag",
    "number_of_units",
    "occupancy_status",
    "dti",
    "channel",
    "loan_purpose",
]


def raw_column(name: str) -> Column:
    """Column of the delivered origination table (lower-case names)."""
    return F.col(name)


def feature_column(name: str) -> Column:
    """Column of a parsed origination file (upper-case names)."""
    return F.col(name.upper())


def failing_rules(col: ColumnOf = raw_column) -> dict[str, Column]:
    """For each rule, a never-null predicate that is true when the row fails it."""
    na = schema.TEXT_NOT_AVAILABLE
    score = col("credit_score")
    units = col("number_of_units")
    dti = col("dti")
    return {
        "credit_score": F.coalesce(
            ~score.between(schema.CREDIT_SCORE_MIN, schema.CREDIT_SCORE_MAX), F.lit(True)
        ),
        "first_time_homebuyer_flag": col("first_time_homebuyer_flag").eqNullSafe(na),
        "number_of_units": F.coalesce(units >= schema.MAX_UNITS_EXCLUSIVE, F.lit(True)),
        "occupancy_status": col("occupancy_status").eqNullSafe(na),
        "dti": F.coalesce(dti == schema.DTI_NOT_AVAILABLE, F.lit(True)),
        "channel": col("channel").eqNullSafe(na),
        "loan_purpose": col("loan_purpose").eqNullSafe(na),
    }


def is_valid(col: ColumnOf = raw_column) -> Column:
    """True when a row passes every cleaning rule."""
    return ~reduce(lambda a, b: a | b, failing_rules(col).values())


def clean(df: DataFrame, col: ColumnOf = raw_column) -> DataFrame:
    """Rows that pass all cleaning rules, unchanged; repeated rows stay repeated."""
    return df.where(is_valid(col))


def validity_report(df: DataFrame, col: ColumnOf = raw_column) -> DataFrame:
    """Rows failing each rule, rows kept and all rows, in one pass over the table."""
    rules = failing_rules(col)
    counts = df.agg(
        *[F.count_if(pred).alias(name) for name, pred in rules.items()],
        F.count_if(is_valid(col)).alias("kept"),
        F.count(F.lit(1)).alias("total"),
    )
    names = list(rules) + ["kept", "total"]
    return counts.unpivot([], names, "rule", "failed_rows").select(
        "rule", F.col("failed_rows").cast("long")
    )
