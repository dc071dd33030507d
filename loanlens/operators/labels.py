"""Ever-default labels and the per-loan status summaries behind them.

A loan defaulted when any of its performance records is 90 or more days
delinquent (status of 3 or more months) or carries an adverse zero balance
code ('03', '06', '09').  Record order is irrelevant, so every summary here is
a single `groupBy(loan)` whose partial aggregation runs before the shuffle:
a loan with millions of resent records still sends at most one partial row
per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens import schema
from loanlens.functions import status as st

LOAN = "loan_sequence_number"
STATUS = "current_loan_delinquency_status"
CODE = "zero_balance_code"


def status_sets(perf: DataFrame, loan: str = LOAN, status: str = STATUS, code: str = CODE) -> DataFrame:
    """Per loan, the sorted distinct non-null statuses and zero balance codes (never null)."""
    return perf.groupBy(F.col(loan).alias(schema.KEY)).agg(
        F.array_sort(F.collect_set(status)).alias("statuses"),
        F.array_sort(F.collect_set(code)).alias("codes"),
    )


def ever_delinquent(perf: DataFrame, loan: str = LOAN, status: str = STATUS) -> DataFrame:
    """Per loan: ever 90+ days delinquent, and the largest lenient status value."""
    return perf.groupBy(F.col(loan).alias(schema.KEY)).agg(
        F.coalesce(F.bool_or(st.is_serious_delinquency(status)), F.lit(False)).alias("delinquent_90"),
        F.coalesce(F.max(st.lenient_months(status)), F.lit(0).cast("long")).alias("max_status"),
    )


def adverse_zero_balance(perf: DataFrame, loan: str = LOAN, code: str = CODE) -> DataFrame:
    """Per loan: any adverse zero balance code, and the smallest such code."""
    adverse = st.is_adverse_code(code)
    return perf.groupBy(F.col(loan).alias(schema.KEY)).agg(
        F.coalesce(F.bool_or(adverse), F.lit(False)).alias("adverse"),
        F.min(F.when(adverse, F.col(code))).alias("adverse_code"),
    )


def default_labels(perf: DataFrame, loan: str = LOAN, status: str = STATUS, code: str = CODE) -> DataFrame:
    """The label table: one row per loan, label 1 if it ever defaulted, else 0."""
    return perf.groupBy(F.col(loan).alias(schema.KEY)).agg(
        F.coalesce(F.bool_or(st.is_default_record(status, code)), F.lit(False))
        .cast("int")
        .alias(schema.LABEL)
    )


def lenient_status_values(perf: DataFrame, status: str = STATUS) -> DataFrame:
    """Each distinct raw status (null included), its lenient month count and row count."""
    return perf.groupBy(F.col(status).alias("status")).agg(F.count(F.lit(1)).alias("rows")).select(
        "status", st.lenient_months("status").alias("months"), "rows"
    )


def class_balance(labels: DataFrame) -> DataFrame:
    """Loans per label value and their share of all labelled loans."""
    counts = labels.groupBy(schema.LABEL).agg(F.count(F.lit(1)).alias("loans"))
    # At most two rows, so the global total is a cheap window.
    total = F.sum("loans").over(Window.partitionBy())
    return counts.select(schema.LABEL, "loans", (F.col("loans") / total).alias("share"))


def first_default_month(
    perf: DataFrame, loan: str = LOAN, status: str = STATUS, code: str = CODE
) -> DataFrame:
    """Per defaulted loan, its first default period and the loan age then.

    The age is the smallest parsable loan_age among default records of that
    period (null when none parses); ordering a struct with a missing-age flag
    ahead of the age puts parsable ages first.
    """
    age = st.parse_int_or_null("loan_age")
    first = perf.where(st.is_default_record(status, code)).groupBy(F.col(loan).alias(LOAN)).agg(
        F.min(
            F.struct(
                F.col("monthly_reporting_period").alias("period"),
                age.isNull().alias("age_missing"),
                age.alias("age"),
            )
        ).alias("m")
    )
    return first.select(
        LOAN,
        F.col("m.period").alias("default_period"),
        F.col("m.age").alias("months_to_default"),
    )

