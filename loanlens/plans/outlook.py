"""Balance roll-forward and delinquency forecast of the whole portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import outlook
from loanlens.sources import parquet, tables, workspace


def portfolio_balance_rollforward(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's change in the portfolio's balance, by cause."""
    return outlook.balance_rollforward(tables.monthly_performance(spark, base_dir))


def run_delinquency_forecast(perf: DataFrame, output_path: str) -> None:
    """Write the forecast table, replacing the previous one."""
    parquet.write_table(outlook.delinquency_forecast(perf), output_path)


def delinquency_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the expected loans per state for the next 12 months, and return the table."""
    path = workspace.new_run_dir(spark, "delinquency-forecast")
    run_delinquency_forecast(tables.monthly_performance(spark, base_dir), path)
    return spark.read.parquet(path)


PORTFOLIO_BALANCE_ROLLFORWARD_SQL = """
WITH records AS (
    SELECT loan_sequence_number AS loan, zero_balance_code AS code, received_at,
           CAST(substr(monthly_reporting_period, 1, 4) AS INTEGER) * 12 + CAST(substr(monthly_reporting_period, 5, 2) AS INTEGER) - 1 AS m,
           COALESCE(TRY_CAST(current_actual_upb AS DECIMAL(28, 4)), 0) AS balance
    FROM monthly_performance
    WHERE regexp_full_match(monthly_reporting_period, '[0-9]{4}(0[1-9]|1[0-2])')
), latest AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY loan, m ORDER BY received_at DESC NULLS LAST, balance DESC, code DESC NULLS LAST) = 1
), months AS (
    SELECT unnest(range(min(m), max(m) + 1)) AS m FROM latest
), moves AS (
    SELECT COALESCE(b.m, a.m + 1) AS m, COALESCE(a.balance, 0) AS o, COALESCE(b.balance, 0) AS c, b.code, b.m IS NOT NULL AS reported
    FROM latest a FULL JOIN latest b ON a.loan IS NOT DISTINCT FROM b.loan AND b.m = a.m + 1
), flows AS (
    SELECT *, CASE WHEN o = 0 AND c > 0 THEN 'added'
                   WHEN reported AND code IS NULL THEN 'paid_down'
                   WHEN code = '01' THEN 'prepaid'
                   WHEN code IN ('03', '06', '09') THEN 'defaulted'
                   ELSE 'other_removed' END AS flow
    FROM moves
)
SELECT printf('%04d%02d', months.m // 12, months.m % 12 + 1) AS monthly_reporting_period,
       CAST(COALESCE(sum(o), 0) AS DOUBLE) AS opening,
       CAST(COALESCE(sum(c - o) FILTER (flow = 'added'), 0) AS DOUBLE) AS added,
       CAST(COALESCE(sum(o - c) FILTER (flow = 'paid_down'), 0) AS DOUBLE) AS paid_down,
       CAST(COALESCE(sum(o - c) FILTER (flow = 'prepaid'), 0) AS DOUBLE) AS prepaid,
       CAST(COALESCE(sum(o - c) FILTER (flow = 'defaulted'), 0) AS DOUBLE) AS defaulted,
       CAST(COALESCE(sum(o - c) FILTER (flow = 'other_removed'), 0) AS DOUBLE) AS other_removed,
       CAST(COALESCE(sum(c), 0) AS DOUBLE) AS closing
FROM months LEFT JOIN flows ON flows.m = months.m
GROUP BY months.m
"""
