"""Helpers for 'YYYYMM' period text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year(period: Column | str) -> Column:
    return F.substring(_col(period), 1, 4).try_cast("int")


def month(period: Column | str) -> Column:
    return F.substring(_col(period), 5, 2).try_cast("int")


def month_index(period: Column | str) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    return year(period) * 12 + month(period) - 1


def vintage(period: Column | str) -> Column:
    """'YYYYQn' of a 'YYYYMM' period (months 1-3 are Q1)."""
    p = _col(period)
    q = F.floor((month(p) - 1) / 3).cast("int") + 1
    return F.concat(F.substring(p, 1, 4), F.lit("Q"), q.cast("string"))


def next_month_start_utc(period: Column | str) -> Column:
    """First instant (UTC) of the month after the period, as a timestamp."""
    idx = month_index(period) + 1
    y = F.floor(idx / 12).cast("int")
    m = (idx % 12 + 1).cast("int")
    return F.make_timestamp(y, m, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
