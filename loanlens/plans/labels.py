"""Label job and per-loan status summaries over monthly performance records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions import status as st
from loanlens.operators import labels
from loanlens.plans.common import label_table
from loanlens.sources import parquet, tables, workspace


def run_label_job(perf: DataFrame, output_path: str) -> None:
    """Label every loan and write the label table as Parquet, replacing earlier output.

    The job is a single aggregate and one write; rerunning it after a stop
    rewrites the same table.
    """
    parquet.write_table(labels.default_labels(perf), output_path)


def default_label_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the label job into a fresh shared folder and return the written table."""
    out = f"{workspace.new_run_dir(spark, 'labels')}/label.parquet"
    run_label_job(tables.performance_text(spark, base_dir), out)
    return spark.read.parquet(out)


def loan_status_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.status_sets(tables.monthly_performance(spark, base_dir))


def ever_delinquent_90(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.ever_delinquent(tables.monthly_performance(spark, base_dir))


def adverse_zero_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.adverse_zero_balance(tables.monthly_performance(spark, base_dir))


def lenient_status_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.lenient_status_values(tables.monthly_performance(spark, base_dir))


def label_class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.class_balance(label_table(spark, base_dir))


def first_default_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.first_default_month(tables.monthly_performance(spark, base_dir))


def label_parquet_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the label table twice with overwrite to one folder and read it back."""
    out = f"{workspace.new_run_dir(spark, 'label-roundtrip')}/label.parquet"
    table = label_table(spark, base_dir)
    parquet.write_table(table, out)
    parquet.write_table(table, out)
    return spark.read.parquet(out)


# Equivalent SQL (DuckDB dialect) over the raw tables, as tests of the queries above.
_S = "current_loan_delinquency_status"
_Z = "zero_balance_code"
_DEFAULT = f"({st.serious_sql(_S)} OR {st.adverse_sql(_Z)})"

DEFAULT_LABELS_SQL = f"""
SELECT loan_sequence_number AS LOAN_SEQUENCE_NUMBER,
       CAST(COALESCE(BOOL_OR({_DEFAULT}), FALSE) AS INTEGER) AS label
FROM monthly_performance
GROUP BY loan_sequence_number
"""

EVER_DELINQUENT_90_SQL = f"""
SELECT loan_sequence_number AS LOAN_SEQUENCE_NUMBER,
       COALESCE(BOOL_OR({st.serious_sql(_S)}), FALSE) AS delinquent_90,
       COALESCE(MAX({st.lenient_sql(_S)}), 0) AS max_status
FROM monthly_performance
GROUP BY loan_sequence_number
"""

ADVERSE_ZERO_BALANCE_SQL = f"""
SELECT loan_sequence_number AS LOAN_SEQUENCE_NUMBER,
       COALESCE(BOOL_OR({st.adverse_sql(_Z)}), FALSE) AS adverse,
       MIN(CASE WHEN {st.adverse_sql(_Z)} THEN {_Z} END) AS adverse_code
FROM monthly_performance
GROUP BY loan_sequence_number
"""

LENIENT_STATUS_SQL = f"""
SELECT {_S} AS status, {st.lenient_sql(_S)} AS months, COUNT(*) AS rows
FROM monthly_performance
GROUP BY {_S}
"""

LABEL_CLASS_BALANCE_SQL = f"""
WITH labels AS ({DEFAULT_LABELS_SQL})
SELECT label, COUNT(*) AS loans, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM labels GROUP BY label
"""

FIRST_DEFAULT_MONTH_SQL = f"""
WITH bad AS (
  SELECT loan_sequence_number, monthly_reporting_period AS p,
         TRY_CAST(regexp_extract(loan_age, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) AS age
  FROM monthly_performance WHERE {_DEFAULT}
), first AS (
  SELECT loan_sequence_number, MIN(p) AS default_period FROM bad GROUP BY loan_sequence_number
)
SELECT f.loan_sequence_number, f.default_period, MIN(b.age) AS months_to_default
FROM first f JOIN bad b ON b.loan_sequence_number = f.loan_sequence_number AND b.p = f.default_period
GROUP BY f.loan_sequence_number, f.default_period
"""

LOAN_STATUS_SETS_SQL = f"""
SELECT loan_sequence_number AS LOAN_SEQUENCE_NUMBER,
       COALESCE(list_sort(list(DISTINCT {_S}) FILTER (WHERE {_S} IS NOT NULL)), []) AS statuses,
       COALESCE(list_sort(list(DISTINCT {_Z}) FILTER (WHERE {_Z} IS NOT NULL)), []) AS codes
FROM monthly_performance
GROUP BY loan_sequence_number
"""
