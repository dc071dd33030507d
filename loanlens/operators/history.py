"""Loan histories: monthly performance reduced to one record per loan and month.

Deduplication keeps the latest received revision of each (loan, month); after
it a loan has at most one record per month, so per-loan windows over the
reduced records are bounded by the loan's life in months however often its
history was resent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens import schema
from loanlens.functions import periods
from loanlens.functions import status as st
from loanlens.operators.latest import latest_by

LOAN = "loan_sequence_number"
PERIOD = "monthly_reporting_period"
STATUS = "current_loan_delinquency_status"
CODE = "zero_balance_code"

DEDUP_COLUMNS = [
    PERIOD,
    "current_actual_upb",
    STATUS,
    "loan_age",
    CODE,
    "received_at",
]

# Text of a decimal amount such as a balance.
_AMOUNT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def dedup(perf: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One record per (loan, month): the one received last."""
    cols = [c for c in (columns or perf.columns) if c not in (LOAN, PERIOD)]
    return latest_by(perf, [LOAN, PERIOD], "received_at", cols)


def latest_status(perf: DataFrame, columns: list[str]) -> DataFrame:
    """Per loan, its latest month's latest revision, in a single aggregate.

    The maximum of (period, received_at, ...) is the last revision of the last
    month, which is what deduplicating first and then taking the last month gives.
    """
    rest = [c for c in columns if c not in (PERIOD, "received_at")]
    best = F.max(F.struct(F.col(PERIOD), F.col("received_at"), *[F.col(c) for c in rest])).alias("b")
    return perf.groupBy(LOAN).agg(best).select(LOAN, *[F.col(f"b.{c}").alias(c) for c in [PERIOD, *rest, "received_at"]])


def amount(c: str):
    """A decimal amount of dollars, 0 when the text is not a number."""
    col = F.col(c)
    value = F.when(col.rlike(_AMOUNT), F.trim(col).try_cast("decimal(38,10)"))
    return F.coalesce(value, F.lit(0).cast("decimal(38,10)"))


def roll_rates(reduced: DataFrame) -> DataFrame:
    """Transitions between delinquency buckets of consecutive calendar months."""
    rec = reduced.select(LOAN, periods.month_index(PERIOD).alias("m"), st.delinquency_bucket(STATUS).alias("b"))
    nxt = F.lead(F.struct("m", "b")).over(Window.partitionBy(LOAN).orderBy("m"))
    pairs = rec.withColumn("n", nxt).where(F.col("n.m") == F.col("m") + 1)
    counts = pairs.groupBy(F.col("b").alias("from_bucket"), F.col("n.b").alias("to_bucket")).agg(
        F.count(F.lit(1)).alias("transitions")
    )
    # At most 25 bucket pairs, so the per-source total is a tiny window.
    total = F.sum("transitions").over(Window.partitionBy("from_bucket"))
    return counts.withColumn("rate", F.col("transitions") / total)


def delinquency_summary(reduced: DataFrame) -> DataFrame:
    return reduced.groupBy(PERIOD, st.delinquency_bucket(STATUS).alias("bucket")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(amount("current_actual_upb")).cast("double").alias("upb"),
    )


def prepayment_rate(reduced: DataFrame) -> DataFrame:
    agg = reduced.groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("reported"),
        F.count_if(F.col(CODE).eqNullSafe(schema.PREPAID_ZERO_BALANCE_CODE)).alias("prepaid"),
    )
    return agg.withColumn("smm", F.col("prepaid") / F.col("reported"))


def cures(reduced: DataFrame) -> DataFrame:
    """Loans reaching 90+ days and later reporting current, with the months it took."""
    value = st.parse_int_or_null(STATUS)
    serious = st.is_serious_delinquency(STATUS)
    first_90 = F.min(F.when(serious, F.col(PERIOD))).over(Window.partitionBy(LOAN))
    marked = reduced.select(LOAN, PERIOD, (value == 0).alias("current"), first_90.alias("first_90_period"))
    cured = marked.groupBy(LOAN).agg(
        F.min("first_90_period").alias("first_90_period"),
        F.min(F.when(F.col("current") & (F.col(PERIOD) > F.col("first_90_period")), F.col(PERIOD))).alias(
            "cure_period"
        ),
    ).where(F.col("cure_period").isNotNull())
    return cured.select(
        LOAN,
        "first_90_period",
        "cure_period",
        (periods.month_index("cure_period") - periods.month_index("first_90_period")).cast("int").alias("months_to_cure"),
    )


def modification_outcomes(reduced: DataFrame) -> DataFrame:
    """Modified loans: first modified month and whether a later month defaulted."""
    mod_period = F.min(F.when(F.col("modification_flag").eqNullSafe("Y"), F.col(PERIOD))).over(
        Window.partitionBy(LOAN)
    )
    marked = reduced.select(
        LOAN, PERIOD, st.is_default_record(STATUS, CODE).alias("bad"), mod_period.alias("mod_period")
    ).where(F.col("mod_period").isNotNull())
    return marked.groupBy(LOAN).agg(
        F.min("mod_period").alias("mod_period"),
        F.coalesce(F.bool_or(F.col("bad") & (F.col(PERIOD) > F.col("mod_period"))), F.lit(False)).alias(
            "redefaulted"
        ),
    )


def late_records(perf: DataFrame, late_after_days: int = 60) -> DataFrame:
    """Per month: records, records received more than N days after the month-after start, max delay."""
    start = periods.next_month_start_utc(PERIOD)
    delay_us = F.unix_micros("received_at") - F.unix_micros(start)
    day_us = 86_400_000_000
    return perf.groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(delay_us > late_after_days * day_us).alias("late"),
        F.max(F.floor(delay_us / day_us)).cast("long").alias("max_delay_days"),
    )


def record_profile(perf: DataFrame) -> DataFrame:
    """Per loan: rows, distinct months and the most copies of one month."""
    per_month = perf.groupBy(LOAN, PERIOD).agg(F.count(F.lit(1)).alias("copies"))
    return per_month.groupBy(LOAN).agg(
        F.sum("copies").alias("records"), F.count(F.lit(1)).alias("months"), F.max("copies").alias("max_copies")
    )


def top_record_loans(perf: DataFrame, k: int = 10) -> DataFrame:
    """The k loans with the most records (ties by loan number), ranked 1..k."""
    top = record_profile(perf).orderBy(F.col("records").desc(), F.col(LOAN).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("records").desc(), F.col(LOAN).asc()))
    return top.select(rank.cast("int").alias("rank"), LOAN, "records", "months", "max_copies")


def first_default_age(first_default: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Months from first payment to first default for loans with both."""
    joined = first_default.join(deliveries, LOAN, "inner")
    age = periods.month_index("default_period") - periods.month_index("first_payment_date")
    return joined.select(LOAN, "vintage", age.cast("int").alias("default_age"))


def vintage_curves(loans: DataFrame, default_ages: DataFrame) -> DataFrame:
    """Cumulative default counts and rates per vintage and loan age 0..max default age."""
    sizes = loans.groupBy("vintage").agg(F.count(F.lit(1)).alias("loans"))
    hist = default_ages.groupBy("vintage", "default_age").agg(F.count(F.lit(1)).alias("d"))
    span = hist.groupBy("vintage").agg(F.max("default_age").alias("max_age"))
    grid = span.where(F.col("max_age") >= 0).select("vintage", F.explode(F.sequence(F.lit(0), "max_age")).alias("age"))
    # Ages below 0 (default before first payment) count from age 0 on.
    at_age = hist.select("vintage", F.greatest(F.col("default_age"), F.lit(0)).alias("age"), "d").groupBy(
        "vintage", "age"
    ).agg(F.sum("d").alias("d"))
    cum = F.sum(F.coalesce(F.col("d"), F.lit(0))).over(
        Window.partitionBy("vintage").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    )
    curves = grid.join(at_age, ["vintage", "age"], "left").withColumn("cumulative_defaults", cum.cast("long"))
    return curves.join(sizes, "vintage").select(
        "vintage",
        F.col("age").cast("int").alias("age"),
        "cumulative_defaults",
        (F.col("cumulative_defaults") / F.col("loans")).alias("cumulative_rate"),
    )


def delinquency_by_age(reduced: DataFrame, loans: DataFrame) -> DataFrame:
    """Per vintage and loan age: loans reporting, and the shares 30, 60 and 90+ days delinquent.

    `reduced` holds one record per loan and month; `loans` one row per loan
    with its vintage, so the join is many-to-one on the loan number.
    """
    age = st.parse_int_or_null("loan_age")
    rec = reduced.select(LOAN, age.alias("loan_age"), st.delinquency_bucket(STATUS).alias("bucket")).where(
        F.col("loan_age").isNotNull()
    )
    joined = rec.join(loans.select(LOAN, "vintage"), LOAN, "inner")
    agg = joined.groupBy("vintage", F.col("loan_age").cast("int").alias("loan_age")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("bucket") == "30").alias("d30"),
        F.count_if(F.col("bucket") == "60").alias("d60"),
        F.count_if(F.col("bucket") == "90+").alias("d90"),
    )
    return agg.select(
        "vintage",
        "loan_age",
        "loans",
        (F.col("d30") / F.col("loans")).alias("dq30_share"),
        (F.col("d60") / F.col("loans")).alias("dq60_share"),
        (F.col("d90") / F.col("loans")).alias("dq90_plus_share"),
    )


def rate_band(rate: str):
    """Note-rate band of a percent interest rate."""
    r = F.col(rate)
    return (
        F.when(r.isNull(), F.lit("missing"))
        .when(r < 4.5, F.lit("<4.5"))
        .when(r < 5.0, F.lit("4.5-5.0"))
        .when(r < 5.5, F.lit("5.0-5.5"))
        .when(r < 6.0, F.lit("5.5-6.0"))
        .otherwise(F.lit("6.0+"))
    )


def prepayment_by_rate_band(reduced: DataFrame, loans: DataFrame) -> DataFrame:
    """Single-month prepayment rate (code '01' records over records) per note-rate band."""
    joined = reduced.select(LOAN, CODE).join(loans.select(LOAN, "original_interest_rate"), LOAN, "inner")
    agg = joined.groupBy(rate_band("original_interest_rate").alias("rate_band")).agg(
        F.count(F.lit(1)).alias("loan_months"),
        F.count_if(F.col(CODE).eqNullSafe(schema.PREPAID_ZERO_BALANCE_CODE)).alias("prepaid"),
    )
    return agg.withColumn("smm", F.col("prepaid") / F.col("loan_months"))
