"""Monthly performance history: deduplication, status, roll rates, cures and timeliness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import periods
from loanlens.operators import history, portfolio
from loanlens.functions import status as st
from loanlens.sources import parquet, tables, workspace


def _perf(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.monthly_performance(spark, base_dir)


def _reduced(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """Latest revision per loan and month, carrying only `columns` (and received_at).

    The reduction keeps whole rows inside one aggregate value, which the
    optimizer cannot prune afterwards, so each query names what it needs.
    """
    return history.dedup(_perf(spark, base_dir), [*columns, "received_at"])


DEDUP_OUTPUT_COLUMNS = history.DEDUP_COLUMNS


def performance_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.dedup(_perf(spark, base_dir), history.DEDUP_COLUMNS).select(
        history.LOAN, *history.DEDUP_COLUMNS
    )


def latest_loan_status(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = [
        "monthly_reporting_period",
        "current_loan_delinquency_status",
        "current_actual_upb",
        "zero_balance_code",
        "received_at",
    ]
    return history.latest_status(_perf(spark, base_dir), cols)


def delinquency_roll_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.roll_rates(_reduced(spark, base_dir, [history.STATUS]))


def monthly_delinquency_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.delinquency_summary(_reduced(spark, base_dir, [history.STATUS, "current_actual_upb"]))


def monthly_prepayment_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.prepayment_rate(_reduced(spark, base_dir, [history.CODE]))


def cure_after_default(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.cures(_reduced(spark, base_dir, [history.STATUS]))


def modification_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.modification_outcomes(
        _reduced(spark, base_dir, [history.STATUS, history.CODE, "modification_flag"])
    )


def late_record_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.late_records(_perf(spark, base_dir))


def hot_loan_record_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.top_record_loans(_perf(spark, base_dir))


def _loans_with_vintage(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = portfolio.latest_deliveries(
        tables.loan_origination(spark, base_dir), ["first_payment_date", "original_interest_rate"]
    )
    return latest.withColumn("vintage", periods.vintage("first_payment_date"))


def loan_age_delinquency_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delinquency shares by loan age within each origination vintage."""
    reduced = _reduced(spark, base_dir, [history.STATUS, "loan_age"])
    return history.delinquency_by_age(reduced, _loans_with_vintage(spark, base_dir))


def prepayment_speed_by_rate_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepayment rate of reported loan-months per note-rate band at origination."""
    reduced = _reduced(spark, base_dir, [history.CODE])
    return history.prepayment_by_rate_band(reduced, _loans_with_vintage(spark, base_dir))


ARCHIVE_COLUMNS = [
    "loan_sequence_number",
    "monthly_reporting_period",
    "current_actual_upb",
    "current_loan_delinquency_status",
    "zero_balance_code",
    "received_at",
]


def write_archive(perf: DataFrame, folder: str) -> None:
    """Write records to Parquet partitioned by reporting year, replacing earlier output.

    Rows are clustered by year before the write so each task writes few files; a large year takes several tasks.
    """
    year = F.substring("monthly_reporting_period", 1, 4)
    clustered = perf.withColumn("reporting_year", year).hint("rebalance", F.col("reporting_year"))
    parquet.write_table(clustered, folder, ["reporting_year"])


def read_archive_year(spark: SparkSession, folder: str, year: str) -> DataFrame:
    """Read back only the part files of one year; a year without records gives no rows."""
    columns = ", ".join(f"{c} {'timestamp' if c == 'received_at' else 'string'}" for c in [*ARCHIVE_COLUMNS, "reporting_year"])
    archive = spark.read.schema(columns).option("pathGlobFilter", "part-*").parquet(folder)
    return archive.where(F.col("reporting_year") == year)


def performance_parquet_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = f"{workspace.new_run_dir(spark, 'archive')}/performance"
    write_archive(_perf(spark, base_dir), folder)
    return read_archive_year(spark, folder, "2012").select(*ARCHIVE_COLUMNS)


# Equivalent SQL (DuckDB dialect) over the raw tables, as tests of the queries above.
def dedup_sql(tie_break: list[str]) -> str:
    """Latest revision per loan and month; equal receipt times broken by `tie_break`, highest first."""
    order = ", ".join(["received_at DESC"] + [f"{c} DESC NULLS LAST" for c in tie_break])
    return f"""
SELECT * FROM monthly_performance
QUALIFY ROW_NUMBER() OVER (PARTITION BY loan_sequence_number, monthly_reporting_period ORDER BY {order}) = 1
"""


LATE_RECORD_REPORT_SQL = """
WITH r AS (
  SELECT monthly_reporting_period AS p,
         (epoch_us(received_at) - epoch_us(make_timestamp(
            CAST(substr(monthly_reporting_period, 1, 4) AS BIGINT) + CASE WHEN substr(monthly_reporting_period, 5, 2) = '12' THEN 1 ELSE 0 END,
            CASE WHEN substr(monthly_reporting_period, 5, 2) = '12' THEN 1 ELSE CAST(substr(monthly_reporting_period, 5, 2) AS BIGINT) + 1 END,
            1, 0, 0, 0))) AS delay_us
  FROM monthly_performance
)
SELECT p AS monthly_reporting_period, COUNT(*) AS records, COUNT_IF(delay_us > 60 * 86400000000) AS late,
       CAST(MAX(floor(delay_us / 86400000000)) AS BIGINT) AS max_delay_days
FROM r GROUP BY p
"""

HOT_LOAN_RECORD_PROFILE_SQL = """
WITH per_month AS (
  SELECT loan_sequence_number, monthly_reporting_period, COUNT(*) AS copies
  FROM monthly_performance GROUP BY 1, 2
), per_loan AS (
  SELECT loan_sequence_number, SUM(copies) AS records, COUNT(*) AS months, MAX(copies) AS max_copies
  FROM per_month GROUP BY 1
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY records DESC, loan_sequence_number) AS INTEGER) AS rank,
       loan_sequence_number, CAST(records AS BIGINT) AS records, months, max_copies
FROM per_loan ORDER BY records DESC, loan_sequence_number LIMIT 10
"""

MONTHLY_PREPAYMENT_RATE_SQL = f"""
WITH d AS ({dedup_sql(["zero_balance_code"])})
SELECT monthly_reporting_period, COUNT(*) AS reported, COUNT_IF(zero_balance_code = '01') AS prepaid,
       COUNT_IF(zero_balance_code = '01') / COUNT(*) AS smm
FROM d GROUP BY 1
"""

LATEST_DELIVERY_SQL = """
SELECT * FROM loan_origination WHERE loan_sequence_number IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY loan_sequence_number ORDER BY delivered_at DESC) = 1
"""

LOAN_AGE_DELINQUENCY_PROFILE_SQL = f"""
WITH d AS ({dedup_sql(["current_loan_delinquency_status", "loan_age"])}), o AS ({LATEST_DELIVERY_SQL}),
r AS (
  SELECT substr(o.first_payment_date, 1, 4) || 'Q' || CAST((CAST(substr(o.first_payment_date, 5, 2) AS INTEGER) - 1) // 3 + 1 AS VARCHAR) AS vintage,
         CAST(TRY_CAST(regexp_extract(d.loan_age, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) AS INTEGER) AS loan_age,
         d.current_loan_delinquency_status AS s,
         {st.lenient_sql("d.current_loan_delinquency_status")} AS m,
         {st.serious_sql("d.current_loan_delinquency_status")} AS serious
  FROM d JOIN o ON d.loan_sequence_number = o.loan_sequence_number
)
SELECT vintage, loan_age, COUNT(*) AS loans,
       COUNT_IF(s IS DISTINCT FROM 'R' AND NOT serious AND m = 1) / COUNT(*) AS dq30_share,
       COUNT_IF(s IS DISTINCT FROM 'R' AND NOT serious AND m = 2) / COUNT(*) AS dq60_share,
       COUNT_IF(s IS DISTINCT FROM 'R' AND serious) / COUNT(*) AS dq90_plus_share
FROM r WHERE loan_age IS NOT NULL GROUP BY vintage, loan_age
"""

PREPAYMENT_SPEED_BY_RATE_BAND_SQL = f"""
WITH d AS ({dedup_sql(["zero_balance_code"])}), o AS ({LATEST_DELIVERY_SQL})
SELECT CASE WHEN o.original_interest_rate IS NULL THEN 'missing' WHEN o.original_interest_rate < 4.5 THEN '<4.5'
            WHEN o.original_interest_rate < 5.0 THEN '4.5-5.0' WHEN o.original_interest_rate < 5.5 THEN '5.0-5.5'
            WHEN o.original_interest_rate < 6.0 THEN '5.5-6.0' ELSE '6.0+' END AS rate_band,
       COUNT(*) AS loan_months, COUNT_IF(d.zero_balance_code = '01') AS prepaid,
       COUNT_IF(d.zero_balance_code = '01') / COUNT(*) AS smm
FROM d JOIN o ON d.loan_sequence_number = o.loan_sequence_number
GROUP BY 1
"""

BUCKET_SQL = (
    "CASE WHEN {s} = 'R' THEN 'reo' WHEN " + st.serious_sql("{s}") + " THEN '90+' "
    "WHEN " + st.lenient_sql("{s}") + " = 2 THEN '60' WHEN " + st.lenient_sql("{s}") + " = 1 THEN '30' ELSE 'current' END"
)
MONTH_INDEX_SQL = "(CAST(substr({p}, 1, 4) AS INTEGER) * 12 + CAST(substr({p}, 5, 2) AS INTEGER) - 1)"


def _bucket(c: str) -> str:
    return BUCKET_SQL.replace("{s}", c)


def _month(c: str) -> str:
    return MONTH_INDEX_SQL.replace("{p}", c)


DELINQUENCY_ROLL_RATES_SQL = f"""
WITH d AS ({dedup_sql(["current_loan_delinquency_status"])}),
r AS (SELECT loan_sequence_number AS l, {_month("monthly_reporting_period")} AS m,
             {_bucket("current_loan_delinquency_status")} AS b FROM d),
t AS (SELECT a.b AS from_bucket, n.b AS to_bucket FROM r a JOIN r n ON a.l = n.l AND n.m = a.m + 1)
SELECT from_bucket, to_bucket, COUNT(*) AS transitions,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY from_bucket) AS rate
FROM t GROUP BY from_bucket, to_bucket
"""

MONTHLY_DELINQUENCY_SUMMARY_SQL = f"""
WITH d AS ({dedup_sql(["current_loan_delinquency_status", "current_actual_upb"])})
SELECT monthly_reporting_period, {_bucket("current_loan_delinquency_status")} AS bucket, COUNT(*) AS loans,
       CAST(SUM(CASE WHEN regexp_full_match(current_actual_upb, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*')
                     THEN CAST(trim(current_actual_upb) AS DECIMAL(38, 10)) ELSE 0 END) AS DOUBLE) AS upb
FROM d GROUP BY 1, 2
"""

CURE_AFTER_DEFAULT_SQL = f"""
WITH d AS ({dedup_sql(["current_loan_delinquency_status"])}),
r AS (SELECT loan_sequence_number AS l, monthly_reporting_period AS p,
             {st.serious_sql("current_loan_delinquency_status")} AS serious,
             TRY_CAST(regexp_extract(current_loan_delinquency_status, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) = 0 AS cur
      FROM d),
f AS (SELECT l, MIN(p) AS first_90_period FROM r WHERE serious GROUP BY l),
c AS (SELECT f.l, f.first_90_period, MIN(r.p) AS cure_period FROM f JOIN r ON r.l = f.l AND r.cur AND r.p > f.first_90_period
      GROUP BY f.l, f.first_90_period)
SELECT l AS loan_sequence_number, first_90_period, cure_period,
       CAST({_month("cure_period")} - {_month("first_90_period")} AS INTEGER) AS months_to_cure
FROM c
"""

MODIFICATION_OUTCOMES_SQL = f"""
WITH d AS ({dedup_sql(["current_loan_delinquency_status", "zero_balance_code", "modification_flag"])}),
m AS (SELECT loan_sequence_number AS l, MIN(monthly_reporting_period) AS mod_period FROM d
      WHERE modification_flag = 'Y' GROUP BY 1)
SELECT m.l AS loan_sequence_number, m.mod_period,
       COALESCE(BOOL_OR(d.monthly_reporting_period > m.mod_period AND
                        ({st.serious_sql("d.current_loan_delinquency_status")} OR {st.adverse_sql("d.zero_balance_code")})), FALSE)
         AS redefaulted
FROM m JOIN d ON d.loan_sequence_number = m.l
GROUP BY m.l, m.mod_period
"""

LATEST_LOAN_STATUS_SQL = """
SELECT loan_sequence_number, monthly_reporting_period, current_loan_delinquency_status, current_actual_upb,
       zero_balance_code, received_at
FROM monthly_performance
QUALIFY ROW_NUMBER() OVER (PARTITION BY loan_sequence_number
  ORDER BY monthly_reporting_period DESC, received_at DESC, current_loan_delinquency_status DESC NULLS LAST,
           current_actual_upb DESC NULLS LAST, zero_balance_code DESC NULLS LAST) = 1
"""

PERFORMANCE_DEDUP_SQL = f"""
SELECT loan_sequence_number, {", ".join(DEDUP_OUTPUT_COLUMNS)}
FROM ({dedup_sql(["current_actual_upb", "current_loan_delinquency_status", "loan_age", "zero_balance_code"])})
"""

PERFORMANCE_PARQUET_ARCHIVE_SQL = f"""
SELECT {", ".join(ARCHIVE_COLUMNS)} FROM monthly_performance WHERE starts_with(monthly_reporting_period, '2012')
"""
