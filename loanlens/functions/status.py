"""Reading delinquency statuses and zero balance codes.

Statuses arrive as text.  A status counts as a number of months only when,
after trimming white space, it is an optional sign followed by ASCII digits;
anything else ('R', 'XX', '2.6', null) reads as 0.  Zero balance codes are
compared as exact text, so '3' is not '03'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens import schema

# An optional sign and ASCII digits, with surrounding white space allowed.
_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(c: Column | str) -> Column:
    """The trimmed text when it is an optional sign and digits, else '' (never null for text)."""
    return F.regexp_extract(_col(c), _INTEGER_TEXT, 1)


def parse_int_or_null(c: Column | str) -> Column:
    """Integer value of an integer-looking text that fits in 64 bits, else null."""
    return integer_text(c).try_cast("long")


def lenient_months(c: Column | str) -> Column:
    """Months delinquent: the integer value, or 0 when the text does not parse."""
    return F.coalesce(parse_int_or_null(c), F.lit(0).cast("long"))


def is_serious_delinquency(c: Column | str, threshold: int = schema.DEFAULT_STATUS_MONTHS) -> Column:
    """True when the status is an integer of at least `threshold` months; never null.

    An integer too large for 64 bits still compares by its sign.  Most statuses are small numbers, which a plain
    cast finds much sooner than the pattern; it accepts all that the pattern accepts, so it may only rule out.
    """
    text = integer_text(c)
    value = text.try_cast("long")
    serious = F.coalesce(
        value >= threshold,
        (text != "") & ~text.startswith("-"),
        F.lit(False),
    )
    return F.when(_col(c).try_cast("long") < threshold, F.lit(False)).otherwise(serious)


def is_adverse_code(c: Column | str, codes: list[str] | None = None) -> Column:
    """True when the zero balance code is exactly one of the adverse codes; never null."""
    codes = codes if codes is not None else schema.ADVERSE_ZERO_BALANCE_CODES
    return F.coalesce(_col(c).isin(codes), F.lit(False))


def is_default_record(status: Column | str, code: Column | str) -> Column:
    """A record marks a default: 90+ days delinquent or an adverse zero balance code."""
    return is_serious_delinquency(status) | is_adverse_code(code)


def delinquency_bucket(status: Column | str) -> Column:
    """Bucket of a status: 'reo' for 'R', else current / 30 / 60 / 90+ from lenient months."""
    status = _col(status)
    months = lenient_months(status)
    return (
        F.when(status.eqNullSafe(schema.REO_STATUS), F.lit("reo"))
        .when(is_serious_delinquency(status), F.lit("90+"))
        .when(months == 2, F.lit("60"))
        .when(months == 1, F.lit("30"))
        .otherwise(F.lit("current"))
    )


# SQL (DuckDB dialect) fragments of the same rules, for equivalent SQL queries.
# `{c}` is the status column.
INTEGER_TEXT_SQL = "regexp_extract({c}, '^\\s*([+-]?[0-9]+)\\s*$', 1)"
LENIENT_MONTHS_SQL = "COALESCE(TRY_CAST(" + INTEGER_TEXT_SQL + " AS BIGINT), 0)"
SERIOUS_SQL = (
    "COALESCE(TRY_CAST(" + INTEGER_TEXT_SQL + " AS BIGINT) >= 3, "
    "(" + INTEGER_TEXT_SQL + " <> '' AND NOT starts_with(" + INTEGER_TEXT_SQL + ", '-')), FALSE)"
)
ADVERSE_SQL = "COALESCE({z} IN ('03', '06', '09'), FALSE)"


def serious_sql(c: str) -> str:
    return SERIOUS_SQL.replace("{c}", c)


def lenient_sql(c: str) -> str:
    return LENIENT_MONTHS_SQL.replace("{c}", c)


def adverse_sql(z: str) -> str:
    return ADVERSE_SQL.replace("{z}", z)
