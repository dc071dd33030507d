"""Feature formulas of the origination feature table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens import schema


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scaled_credit_score(
    c: Column | str, lo: int = schema.CREDIT_SCORE_MIN, hi: int = schema.CREDIT_SCORE_MAX
) -> Column:
    """Min-max scaling with fixed bounds (not fitted to the data), as a 32-bit float."""
    return ((_col(c) - F.lit(lo)) / F.lit(hi - lo)).cast("float")


def yes_flag(c: Column | str) -> Column:
    """1 when the text is exactly 'Y', else 0 (also for null)."""
    return _col(c).eqNullSafe("Y").cast("int")


def log_rate_prod_term(rate: Column | str, term: Column | str) -> Column:
    """ln(1 + rate/100) * term: the percent rate compounded once per month of term."""
    return F.log(_col(rate) / 100 + 1) * _col(term)


def log_balance(c: Column | str) -> Column:
    """Natural log of the balance; null when it is zero, negative or null."""
    c = _col(c)
    return F.when(c > 0, F.log(c.cast("double")))
