"""Default rates of the loan book and matching checks between the two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import periods
from loanlens.operators import history, labels, portfolio
from loanlens.plans.common import label_table
from loanlens.plans.labels import DEFAULT_LABELS_SQL, FIRST_DEFAULT_MONTH_SQL
from loanlens.sources import tables

LOAN = "loan_sequence_number"


def _loans(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    return portfolio.labelled_loans(tables.loan_origination(spark, base_dir), label_table(spark, base_dir), columns)


def default_rate_by_vintage(spark: SparkSession, base_dir: str) -> DataFrame:
    return portfolio.rate_by_vintage(_loans(spark, base_dir, ["first_payment_date"]))


def default_rate_by_credit_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return portfolio.rate_by_credit_band(_loans(spark, base_dir, ["credit_score"]))


def default_rate_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    loans = _loans(spark, base_dir, ["property_state"])
    return portfolio.rate_by_region(loans, tables.state_codes(spark, base_dir))


def default_rate_score_dti_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return portfolio.rate_score_dti_grid(_loans(spark, base_dir, ["credit_score", "dti"]))


def seller_default_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return portfolio.rate_by_seller(_loans(spark, base_dir, ["seller_name"]))


def servicer_transfer_default_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default rates per seller and servicer pair, showing which loans changed hands for servicing."""
    return portfolio.rate_by_seller_servicer(_loans(spark, base_dir, ["seller_name", "servicer_name"]))


def orphan_performance_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Performance loan numbers with no origination delivery, with their record span.

    Records are summarised per loan first (combining map-side), so the join
    sees one row per loan on each side.  An anti-join would not do: Spark may
    move it below the summary, and then all records of a loan meet in one task.
    """
    summary = portfolio.record_spans(tables.monthly_performance(spark, base_dir))
    delivered = tables.loan_origination(spark, base_dir).select(LOAN, F.lit(True).alias("delivered")).distinct()
    return summary.join(delivered, LOAN, "left").where("delivered IS NULL").drop("delivered")


def loans_without_history(spark: SparkSession, base_dir: str) -> DataFrame:
    orig = tables.loan_origination(spark, base_dir)
    summary = orig.groupBy(LOAN).agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("delivered_at").alias("first_delivered_at")
    )
    reported = tables.monthly_performance(spark, base_dir).select(LOAN).distinct()
    return summary.join(reported, LOAN, "left_anti")


def vintage_default_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative default share of each vintage by loan age in months."""
    perf = tables.monthly_performance(spark, base_dir)
    latest = portfolio.latest_deliveries(tables.loan_origination(spark, base_dir), ["first_payment_date"])
    reported = perf.select(LOAN).distinct()
    loans = latest.join(reported, LOAN, "left_semi").select(
        LOAN, "first_payment_date", periods.vintage("first_payment_date").alias("vintage")
    )
    first = labels.first_default_month(perf)
    ages = history.first_default_age(first, loans)
    return history.vintage_curves(loans, ages)


# Equivalent SQL (DuckDB dialect) over the raw tables, as tests of the queries above.

def latest_labelled_loans_sql(tie_break: list[str]) -> str:
    """Latest delivery per loan (equal times broken by `tie_break`, highest first) with its label."""
    order = ", ".join(["delivered_at DESC"] + [f"{c} DESC NULLS LAST" for c in tie_break])
    return f"""
WITH labels AS ({DEFAULT_LABELS_SQL}),
latest AS (
  SELECT * FROM loan_origination WHERE loan_sequence_number IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY loan_sequence_number ORDER BY {order}) = 1
)
SELECT latest.*, labels.label FROM latest JOIN labels ON latest.loan_sequence_number = labels.LOAN_SEQUENCE_NUMBER
"""


CREDIT_BAND_SQL = """CASE WHEN credit_score IS NULL OR credit_score NOT BETWEEN 301 AND 850 THEN 'missing'
            WHEN credit_score <= 619 THEN '301-619' WHEN credit_score <= 659 THEN '620-659'
            WHEN credit_score <= 699 THEN '660-699' WHEN credit_score <= 739 THEN '700-739'
            WHEN credit_score <= 779 THEN '740-779' ELSE '780-850' END"""

DTI_BAND_SQL = """CASE WHEN dti IS NULL OR dti = 999 THEN 'missing' WHEN dti <= 20 THEN '0-20'
            WHEN dti <= 30 THEN '21-30' WHEN dti <= 40 THEN '31-40' WHEN dti <= 50 THEN '41-50' ELSE '51+' END"""

NORMALISED_NAME_SQL = "CASE WHEN {c} IS NULL THEN 'UNKNOWN' ELSE upper(trim(regexp_replace({c}, '\\s+', ' ', 'g'))) END"


DEFAULT_RATE_BY_VINTAGE_SQL = f"""
SELECT substr(first_payment_date, 1, 4) || 'Q' || CAST((CAST(substr(first_payment_date, 5, 2) AS INTEGER) - 1) // 3 + 1 AS VARCHAR) AS vintage,
       COUNT(*) AS loans, COUNT_IF(label = 1) AS defaults, COUNT_IF(label = 1) / COUNT(*) AS default_rate
FROM ({latest_labelled_loans_sql(["first_payment_date"])}) GROUP BY 1
"""

DEFAULT_RATE_BY_CREDIT_BAND_SQL = f"""
SELECT {CREDIT_BAND_SQL} AS band,
       COUNT(*) AS loans, COUNT_IF(label = 1) AS defaults, COUNT_IF(label = 1) / COUNT(*) AS default_rate
FROM ({latest_labelled_loans_sql(["credit_score"])}) GROUP BY 1
"""

DEFAULT_RATE_SCORE_DTI_GRID_SQL = f"""
WITH b AS (
  SELECT {CREDIT_BAND_SQL} AS band, {DTI_BAND_SQL} AS dti_band, label
  FROM ({latest_labelled_loans_sql(["credit_score", "dti"])})
)
SELECT COALESCE(band, 'all') AS band, COALESCE(dti_band, 'all') AS dti_band, COUNT(*) AS loans,
       COUNT_IF(label = 1) AS defaults, COUNT_IF(label = 1) / COUNT(*) AS default_rate
FROM b GROUP BY CUBE (band, dti_band)
"""

SELLER_DEFAULT_RATES_SQL = f"""
SELECT {NORMALISED_NAME_SQL.replace("{c}", "seller_name")} AS seller, COUNT(*) AS loans,
       COUNT_IF(label = 1) AS defaults, COUNT_IF(label = 1) / COUNT(*) AS default_rate
FROM ({latest_labelled_loans_sql(["seller_name"])}) GROUP BY 1
"""

DEFAULT_RATE_BY_REGION_SQL = f"""
WITH l AS (SELECT upper(trim(property_state)) AS code, label FROM ({latest_labelled_loans_sql(["property_state"])}))
SELECT CASE WHEN s.state_code IS NULL THEN 'unknown' ELSE COALESCE(s.census_region, 'none') END AS census_region,
       l.code AS state_code, COUNT(*) AS loans, COUNT_IF(label = 1) AS defaults, COUNT_IF(label = 1) / COUNT(*) AS default_rate
FROM l LEFT JOIN state_codes s ON l.code = s.state_code
GROUP BY 1, 2
"""

ORPHAN_PERFORMANCE_LOANS_SQL = """
SELECT loan_sequence_number, COUNT(*) AS records, MIN(monthly_reporting_period) AS first_period,
       MAX(monthly_reporting_period) AS last_period
FROM monthly_performance
WHERE loan_sequence_number NOT IN (SELECT loan_sequence_number FROM loan_origination WHERE loan_sequence_number IS NOT NULL)
GROUP BY loan_sequence_number
"""

LOANS_WITHOUT_HISTORY_SQL = """
SELECT loan_sequence_number, COUNT(*) AS deliveries, MIN(delivered_at) AS first_delivered_at
FROM loan_origination
WHERE loan_sequence_number NOT IN (SELECT loan_sequence_number FROM monthly_performance WHERE loan_sequence_number IS NOT NULL)
GROUP BY loan_sequence_number
"""

SERVICER_TRANSFER_DEFAULT_RATES_SQL = f"""
WITH n AS (
  SELECT {NORMALISED_NAME_SQL.replace("{c}", "seller_name")} AS seller,
         {NORMALISED_NAME_SQL.replace("{c}", "servicer_name")} AS servicer, label
  FROM ({latest_labelled_loans_sql(["seller_name", "servicer_name"])})
)
SELECT seller, servicer, seller <> servicer AS transferred, COUNT(*) AS loans, COUNT_IF(label = 1) AS defaults,
       COUNT_IF(label = 1) / COUNT(*) AS default_rate
FROM n GROUP BY seller, servicer
"""

VINTAGE_DEFAULT_CURVES_SQL = f"""
WITH latest AS (
  SELECT loan_sequence_number, first_payment_date FROM loan_origination WHERE loan_sequence_number IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY loan_sequence_number ORDER BY delivered_at DESC, first_payment_date DESC NULLS LAST) = 1
),
loans AS (
  SELECT l.loan_sequence_number, l.first_payment_date,
         substr(first_payment_date, 1, 4) || 'Q' || CAST((CAST(substr(first_payment_date, 5, 2) AS INTEGER) - 1) // 3 + 1 AS VARCHAR) AS vintage
  FROM latest l WHERE l.loan_sequence_number IN (SELECT loan_sequence_number FROM monthly_performance)
),
firsts AS ({FIRST_DEFAULT_MONTH_SQL}),
ages AS (
  SELECT loans.vintage,
         CAST(CAST(substr(default_period, 1, 4) AS INTEGER) * 12 + CAST(substr(default_period, 5, 2) AS INTEGER)
            - CAST(substr(first_payment_date, 1, 4) AS INTEGER) * 12 - CAST(substr(first_payment_date, 5, 2) AS INTEGER) AS INTEGER) AS a
  FROM firsts JOIN loans ON firsts.loan_sequence_number = loans.loan_sequence_number
),
sizes AS (SELECT vintage, COUNT(*) AS n FROM loans GROUP BY vintage),
grid AS (SELECT vintage, CAST(generate_series AS INTEGER) AS age FROM (SELECT vintage, MAX(a) AS m FROM ages GROUP BY vintage),
         generate_series(0, m) WHERE m >= 0)
SELECT g.vintage, g.age, CAST((SELECT COUNT(*) FROM ages WHERE ages.vintage = g.vintage AND ages.a <= g.age) AS BIGINT) AS cumulative_defaults,
       (SELECT COUNT(*) FROM ages WHERE ages.vintage = g.vintage AND ages.a <= g.age) / s.n AS cumulative_rate
FROM grid g JOIN sizes s ON g.vintage = s.vintage
"""
