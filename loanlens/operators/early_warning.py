"""Loan-month panels for early-warning models: recent payment behaviour and what follows within a year.

Records are first reduced to one row per loan and month, so a resent history costs a partial aggregate and
the windows per loan stay as short as its life.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import periods
from loanlens.functions import status as st
from loanlens.operators import labels
from loanlens.operators.history import LOAN, PERIOD, STATUS

HORIZON_MONTHS = 12
BEHAVIOUR = ["months_delinquent", "worst_6m", "delinquent_12m"]


def with_valid_period(perf: DataFrame) -> DataFrame:
    """The records whose reporting period is a month, 'YYYYMM'."""
    return perf.where(F.col(PERIOD).rlike("^[0-9]{4}(0[1-9]|1[0-2])$"))


def payment_behaviour(perf: DataFrame) -> DataFrame:
    """Per loan and reported month: months delinquent, the worst of 6 calendar months, and delinquent months of 12.

    A month's status is that of the latest received record, the highest if several tie.  Months without a
    record add nothing.  `month` numbers calendar months.
    """
    latest = F.max(F.struct("received_at", st.lenient_months(STATUS).alias("months")))["months"]
    months = with_valid_period(perf).groupBy(LOAN, PERIOD).agg(latest.alias("months_delinquent"))
    by_month = Window.partitionBy(LOAN).orderBy("month")
    return months.withColumn("month", periods.month_index(PERIOD)).select(
        LOAN,
        PERIOD,
        "month",
        "months_delinquent",
        F.max("months_delinquent").over(by_month.rangeBetween(-5, 0)).alias("worst_6m"),
        F.count_if(F.col("months_delinquent") >= 1).over(by_month.rangeBetween(-11, 0)).alias("delinquent_12m"),
    )


def early_warning_panel(perf: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Loan-months before any default whose next `horizon` months are over, with whether the loan defaults in them."""
    valid = with_valid_period(perf)
    last = valid.agg(F.max(periods.month_index(PERIOD))).first()[0]
    default = labels.first_default_month(valid).select(LOAN, periods.month_index("default_period").alias("default_month"))
    known = payment_behaviour(perf).where(F.col("month") <= F.lit(last) - horizon).join(default, LOAN, "left")
    ahead = F.col("default_month") - F.col("month")
    return known.where(ahead.isNull() | (ahead > 0)).select(
        LOAN, PERIOD, *BEHAVIOUR, F.coalesce(ahead <= horizon, F.lit(False)).cast("int").alias(f"defaults_{horizon}m")
    )
