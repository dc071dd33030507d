"""Portfolio balance explained month by month, and expected delinquency of the months ahead.

Both start from one record per loan and calendar month, reduced by an aggregate, so that the windows
over a loan are bounded by its life in months.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens import schema
from loanlens.functions import periods
from loanlens.functions import status as st
from loanlens.operators.history import CODE, LOAN, PERIOD, STATUS, amount

STATES = ["current", "30", "60", "90+", "reo", "prepaid", "removed"]
FINAL_STATES = ["prepaid", "removed"]
MONTHS_AHEAD = 12

FLOWS = ["added", "paid_down", "prepaid", "defaulted", "other_removed"]


def _loan_months(perf: DataFrame, **values: Column) -> DataFrame:
    """`values` of the latest received record per loan and month `m`; the greatest values if several tie."""
    rows = perf.where(F.col(PERIOD).rlike("^[0-9]{4}(0[1-9]|1[0-2])$"))
    best = F.max(F.struct("received_at", *[v.alias(name) for name, v in values.items()])).alias("best")
    reduced = rows.groupBy(LOAN, periods.month_index(PERIOD).alias("m")).agg(best)
    return reduced.select(LOAN, "m", *[F.col(f"best.{name}").alias(name) for name in values])


def balance_rollforward(perf: DataFrame) -> DataFrame:
    """One row per calendar month from the first to the last reported: opening balance, flows and closing balance."""
    records = _loan_months(perf, balance=amount("current_actual_upb"), code=F.col(CODE))
    life = Window.partitionBy(LOAN).orderBy("m")
    before, after = F.lag(F.struct("m", "balance")).over(life), F.lead("m").over(life)
    records = records.withColumns({"before": before, "after": after})

    zero = F.lit(0).cast(records.schema["balance"].dataType)
    opening = F.when(F.col("before.m") == F.col("m") - 1, F.col("before.balance")).otherwise(zero)
    flow = (
        F.when(F.col("code").isNull(), "paid_down")
        .when(F.col("code") == schema.PREPAID_ZERO_BALANCE_CODE, "prepaid")
        .when(st.is_adverse_code("code"), "defaulted")
        .otherwise("other_removed")
    )
    flow = F.when((opening == 0) & (F.col("balance") > 0), "added").otherwise(flow)

    def move(month: Column, start: Column, end: Column, to: Column, reported: bool) -> Column:
        return F.struct(month.alias("m"), start.alias("opening"), end.alias("closing"), to.alias("flow"), F.lit(reported).alias("reported"))

    # A loan that is not reported in the month after has lost its whole balance by then.
    reported = move(F.col("m"), opening, F.col("balance"), flow, True)
    missing = move(F.col("m") + 1, F.col("balance"), zero, F.lit("other_removed"), False)
    gap = F.coalesce(F.col("after") != F.col("m") + 1, F.lit(True))
    moves = records.select(F.inline(F.when(gap, F.array(reported, missing)).otherwise(F.array(reported))))

    change = F.when(F.col("flow") == "added", F.col("closing") - F.col("opening")).otherwise(F.col("opening") - F.col("closing"))
    sums = {name: F.sum(F.when(F.col("flow") == name, change).otherwise(zero)) for name in FLOWS}
    sums = {"opening": F.sum("opening"), **sums, "closing": F.sum("closing")}
    months = moves.groupBy("m").agg(F.bool_or("reported").alias("reported"), *[s.alias(name) for name, s in sums.items()])

    # These windows see one row per month.  Months in which nothing moved are filled in with zeros.
    last = F.max(F.when(F.col("reported"), F.col("m"))).over(Window.partitionBy())
    months = months.withColumn("last", last).where("m <= last")
    months = months.withColumn("until", F.coalesce(F.lead("m").over(Window.orderBy("m")) - 1, F.col("m")))
    months = months.withColumn("month", F.explode(F.sequence("m", "until")))
    period = F.format_string("%04d%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    value = lambda name: F.when(F.col("month") == F.col("m"), F.col(name)).otherwise(zero).cast("double")
    return months.select(period.alias(PERIOD), *[value(name).alias(name) for name in sums])


def _state_number() -> Column:
    """Position in STATES of a record's state."""
    state = (
        F.when(F.col(CODE) == schema.PREPAID_ZERO_BALANCE_CODE, "prepaid")
        .when(F.col(CODE).isNotNull(), "removed")
        .otherwise(st.delinquency_bucket(STATUS))
    )
    return F.array_position(F.array(*map(F.lit, STATES)), state).cast("int") - 1


def delinquency_forecast(perf: DataFrame, months_ahead: int = MONTHS_AHEAD) -> DataFrame:
    """Expected number of loans per state, for the latest reported month (0) and each month after it.

    Loans move by the rates seen between consecutive months of all loans.  They never leave a final state,
    nor one that no loan was seen to go on from.  Without records, all numbers are 0.
    """
    records = _loan_months(perf, state=_state_number())
    following = F.lead(F.struct("m", "state")).over(Window.partitionBy(LOAN).orderBy("m"))
    to = F.when(following["m"] == F.col("m") + 1, following["state"])
    by_month = records.select("m", "state", to.alias("to")).groupBy("m", "state", "to").agg(F.count(F.lit(1)).alias("n"))
    # One row per month and pair of states from here on, and one per pair of states on the driver.
    latest = F.col("m") == F.max("m").over(Window.partitionBy())
    pairs = by_month.withColumn("now", F.when(latest, F.col("n")).otherwise(0)).groupBy("state", "to").agg(F.sum("n").alias("n"), F.sum("now").alias("now"))

    loans, rates = np.zeros(len(STATES)), np.zeros((len(STATES), len(STATES)))
    for row in pairs.collect():
        loans[row["state"]] += row["now"]
        if row["to"] is not None and STATES[row["state"]] not in FINAL_STATES:
            rates[row["state"], row["to"]] = row["n"]
    stays = rates.sum(axis=1) == 0
    rates[stays, stays] = 1
    rates /= rates.sum(axis=1, keepdims=True)
    rows = []
    for ahead in range(months_ahead + 1):
        rows += [(ahead, state, float(n)) for state, n in zip(STATES, loans)]
        loans = loans @ rates
    return perf.sparkSession.createDataFrame(rows, "months_ahead int, state string, loans double")
