"""Approximate summaries of the loan book for monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import cleaning, portfolio, sketches
from loanlens.sources import tables

LOAN = "loan_sequence_number"
# Percentiles reported for credit scores.
SCORE_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
# Servicers reported as heavy hitters hold at least this share of all records.
HEAVY_HITTER_SHARE = 0.05


def approx_credit_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    kept = cleaning.clean(tables.loan_origination(spark, base_dir))
    return sketches.quantiles(kept, "loan_purpose", "credit_score", SCORE_QUANTILES, "score")


def approx_distinct_loans_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    perf = tables.monthly_performance(spark, base_dir)
    return sketches.distinct_per_group(perf, "monthly_reporting_period", LOAN, "loans")


def approx_median_dti_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    kept = cleaning.clean(tables.loan_origination(spark, base_dir))
    pct = F.percentile_approx("dti", F.array(F.lit(0.5), F.lit(0.9)), sketches.QUANTILE_ACCURACY)
    return kept.groupBy("channel").agg(pct.alias("p")).select(
        "channel", F.col("p")[0].cast("long").alias("dti_median"), F.col("p")[1].cast("long").alias("dti_p90")
    )


def approx_top_servicers_by_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Servicers holding at least 5% of all performance records.

    Records are counted per loan first (combining map-side, so a loan with a
    huge resent history costs one partial count per task), then attributed to
    the servicer of the loan's latest delivery through a one-to-one join.
    """
    per_loan = tables.monthly_performance(spark, base_dir).groupBy(LOAN).agg(F.count(F.lit(1)).alias("n"))
    latest = portfolio.latest_deliveries(tables.loan_origination(spark, base_dir), ["servicer_name"])
    servicer = F.coalesce(F.upper(F.trim(F.col("servicer_name"))), F.lit("UNKNOWN"))
    attributed = per_loan.join(latest, LOAN, "left").select(servicer.alias("servicer"), "n")
    return sketches.heavy_hitters(attributed, "servicer", "n", HEAVY_HITTER_SHARE)
