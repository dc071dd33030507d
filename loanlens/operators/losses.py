"""Loss severity of defaulted loans, and the losses to expect from active ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens import schema
from loanlens.functions import status as st
from loanlens.operators.history import CODE, LOAN, PERIOD, STATUS, amount

SALE = "sale_proceeds"
MONEY_RECEIVED = [SALE, "mi_recovery"]


def _last_balance(balance: Column) -> Column:
    """The balance of a loan's last month, latest received record and, if several tie, greatest amount; nulls are skipped."""
    return F.max(F.when(balance.isNotNull(), F.struct(PERIOD, "received_at", balance.alias("balance"))))["balance"].cast("double")


def loss_given_default(perf: DataFrame, items: DataFrame) -> DataFrame:
    """Balance, money received and spent, loss and severity of every defaulted loan that was sold.

    Exact repeats of an item count once, reversals carry a negative amount, and a null amount counts as 0.
    Loss and severity are null for a loan that never had a positive balance; neither is clipped.
    """
    upb = amount("current_actual_upb")
    loans = perf.groupBy(LOAN).agg(
        F.bool_or(st.is_default_record(STATUS, CODE)).alias("defaulted"), _last_balance(F.when(upb > 0, upb)).alias("balance")
    )
    kind = F.lower(F.trim("item_type"))
    money = F.coalesce("amount", F.lit(0.0))
    received = F.coalesce(kind.isin(MONEY_RECEIVED), F.lit(False))
    sums = items.distinct().groupBy(LOAN).agg(
        F.sum(F.when(received, money).otherwise(0.0)).alias("proceeds"),
        F.sum(F.when(received, 0.0).otherwise(money)).alias("expenses"),
        F.bool_or(kind == SALE).alias("sold"),
    )
    loss = F.col("balance") + F.col("expenses") - F.col("proceeds")
    return loans.where("defaulted").join(sums.where("sold"), LOAN).select(
        LOAN, "balance", "proceeds", "expenses", loss.alias("loss"), (loss / F.col("balance")).alias("severity")
    )


def portfolio_severity(losses: DataFrame) -> float | None:
    """Loss per dollar of balance over all loans with a balance; None without any."""
    return losses.where("balance is not null").agg(F.sum("loss") / F.sum("balance")).first()[0]


def latest_scores(origination: DataFrame, scored: DataFrame) -> DataFrame:
    """The `probability` of each loan's latest delivery, if it has one; the highest if several deliveries tie.

    `scored` has the loan number, `delivered_at` and `probability` of the deliveries that could be scored.
    """
    latest = origination.groupBy(F.col(LOAN)).agg(F.max("delivered_at").alias("latest"))
    best = scored.groupBy(F.col(schema.KEY).alias(LOAN), "delivered_at").agg(F.max("probability").alias("probability"))
    return latest.join(best, LOAN).where(F.col("delivered_at") == F.col("latest")).select(LOAN, "probability")


def expected_losses(perf: DataFrame, probabilities: DataFrame, severity: float | None) -> DataFrame:
    """Expected loss of every loan with a probability that never defaulted and has no zero balance code."""
    loans = perf.groupBy(LOAN).agg(
        F.bool_or(st.is_default_record(STATUS, CODE) | F.col(CODE).isNotNull()).alias("gone"),
        _last_balance(amount("current_actual_upb")).alias("balance"),
    )
    severity = F.lit(severity).cast("double")
    return loans.where("not gone").join(probabilities, LOAN).select(
        LOAN, "balance", "probability", severity.alias("severity"), (F.col("balance") * F.col("probability") * severity).alias("expected_loss")
    )
