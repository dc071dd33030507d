"""Default rates of the loan book cut by origination attributes.

Loans are distinct loan numbers of the origination table, each described by
its latest delivery, inner-matched to the label table.  Both inputs are
reduced to one row per loan before they meet, so the join is one-to-one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens import schema
from loanlens.functions import periods
from loanlens.functions.text import normalise_name
from loanlens.operators.latest import latest_by

LOAN = "loan_sequence_number"


def latest_deliveries(orig: DataFrame, columns: list[str]) -> DataFrame:
    """One row per loan number: the listed fields of its latest delivery."""
    cols = [c for c in columns if c not in (LOAN, "delivered_at")] + ["delivered_at"]
    return latest_by(orig.where(F.col(LOAN).isNotNull()), [LOAN], "delivered_at", cols)


def labelled_loans(orig: DataFrame, labels: DataFrame, columns: list[str]) -> DataFrame:
    """Latest delivery of each loan inner-joined to its label."""
    latest = latest_deliveries(orig, columns)
    lab = labels.select(F.col(schema.KEY).alias(LOAN), schema.LABEL)
    return latest.join(lab, LOAN, "inner")


def default_rates(loans: DataFrame, by: list[Column | str]) -> DataFrame:
    """loans, defaults and default_rate per group."""
    return loans.groupBy(*by).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col(schema.LABEL) == 1).alias("defaults"),
    ).withColumn("default_rate", F.col("defaults") / F.col("loans"))


def credit_band(score: Column | str) -> Column:
    """Credit score band; 'missing' when null or outside 301..850."""
    s = F.col(score) if isinstance(score, str) else score
    return (
        F.when(s.isNull() | ~s.between(schema.CREDIT_SCORE_MIN, schema.CREDIT_SCORE_MAX), F.lit("missing"))
        .when(s <= 619, F.lit("301-619"))
        .when(s <= 659, F.lit("620-659"))
        .when(s <= 699, F.lit("660-699"))
        .when(s <= 739, F.lit("700-739"))
        .when(s <= 779, F.lit("740-779"))
        .otherwise(F.lit("780-850"))
    )


def dti_band(dti: Column | str) -> Column:
    """Debt-to-income band; 'missing' for null or the 999 sentinel."""
    d = F.col(dti) if isinstance(dti, str) else dti
    return (
        F.when(d.isNull() | (d == schema.DTI_NOT_AVAILABLE), F.lit("missing"))
        .when(d <= 20, F.lit("0-20"))
        .when(d <= 30, F.lit("21-30"))
        .when(d <= 40, F.lit("31-40"))
        .when(d <= 50, F.lit("41-50"))
        .otherwise(F.lit("51+"))
    )


def rate_by_vintage(loans: DataFrame) -> DataFrame:
    return default_rates(loans, [periods.vintage("first_payment_date").alias("vintage")])


def rate_by_credit_band(loans: DataFrame) -> DataFrame:
    return default_rates(loans, [credit_band("credit_score").alias("band")])


def rate_by_region(loans: DataFrame, states: DataFrame) -> DataFrame:
    """Rates per (census region, state); unmatched codes are 'unknown', null regions 'none'."""
    code = F.upper(F.trim(F.col("property_state")))
    lk = states.select(
        F.col("state_code").alias("_code"), F.coalesce(F.col("census_region"), F.lit("none")).alias("_region")
    )
    joined = loans.withColumn("state_code", code).join(
        lk, F.col("state_code") == F.col("_code"), "left"
    )
    region = F.when(F.col("_code").isNull(), F.lit("unknown")).otherwise(F.col("_region"))
    return default_rates(joined, [region.alias("census_region"), "state_code"])


def rate_score_dti_grid(loans: DataFrame) -> DataFrame:
    """Rates per (credit band, DTI band) with per-band subtotals and a grand total ('all')."""
    banded = loans.select(
        credit_band("credit_score").alias("band"), dti_band("dti").alias("dti_band"), schema.LABEL
    )
    cube = banded.cube("band", "dti_band").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col(schema.LABEL) == 1).alias("defaults"),
    )
    return cube.select(
        F.coalesce("band", F.lit("all")).alias("band"),
        F.coalesce("dti_band", F.lit("all")).alias("dti_band"),
        "loans",
        "defaults",
        (F.col("defaults") / F.col("loans")).alias("default_rate"),
    )


def rate_by_seller(loans: DataFrame) -> DataFrame:
    return default_rates(loans, [normalise_name("seller_name").alias("seller")])


def rate_by_seller_servicer(loans: DataFrame) -> DataFrame:
    """Rates per (seller, servicer) pair of normalised names, flagging servicing transfers."""
    seller = normalise_name("seller_name").alias("seller")
    servicer = normalise_name("servicer_name").alias("servicer")
    rates = default_rates(loans.select(seller, servicer, schema.LABEL), ["seller", "servicer"])
    return rates.select(
        "seller", "servicer", (F.col("seller") != F.col("servicer")).alias("transferred"), "loans", "defaults", "default_rate"
    )


def record_spans(records: DataFrame) -> DataFrame:
    """Per loan: number of `records`, `first_period` and `last_period` by text.

    Text extremes make Spark sort all records, while numbers are kept in a hash table with one entry per loan.
    So periods of six digits are compared as numbers, which orders them alike.  Any other period is grouped
    by its text, and only these few groups are compared as text.
    """
    loan, period = "loan_sequence_number", F.col("monthly_reporting_period")
    month = F.when(period.rlike(r"\A[0-9]{6}\z"), period.cast("int"))
    text = lambda number: F.lpad(F.col(number).cast("string"), 6, "0")
    groups = records.groupBy(loan, F.when(month.isNull(), period).alias("other")).agg(
        F.count(F.lit(1)).alias("n"), F.min(month).alias("first"), F.max(month).alias("last")
    )
    return groups.groupBy(loan).agg(
        F.sum("n").alias("records"),
        F.min(F.coalesce("other", text("first"))).alias("first_period"),
        F.max(F.coalesce("other", text("last"))).alias("last_period"),
    )
