"""Origination cleaning, feature building and feature-table reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens import schema
from loanlens.functions import features as fx
from loanlens.functions import periods
from loanlens.operators import cleaning, encoding, features
from loanlens.plans.common import canonical_origination, feature_build
from loanlens.sources import parquet, tables, workspace

# Columns of the delivered origination table returned by the cleaning query.
CLEAN_COLUMNS = [
    "loan_sequence_number",
    "credit_score",
    "first_time_homebuyer_flag",
    "number_of_units",
    "occupancy_status",
    "dti",
    "original_upb",
    "original_interest_rate",
    "channel",
    "loan_purpose",
    "original_loan_term",
    "harp_indicator",
    "delivered_at",
]


def clean_origination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Origination rows passing every validity rule, unchanged."""
    return cleaning.clean(tables.loan_origination(spark, base_dir)).select(*CLEAN_COLUMNS)


def origination_validity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.validity_report(tables.loan_origination(spark, base_dir))


def _cleaned(spark: SparkSession, base_dir: str, keep: list[str] | None = None) -> DataFrame:
    return features.clean_canonical(canonical_origination(spark, base_dir, keep))


def scale_and_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cleaned(spark, base_dir).select(
        "LOAN_SEQUENCE_NUMBER",
        fx.scaled_credit_score("CREDIT_SCORE").alias("CREDIT_SCORE"),
        fx.yes_flag("FIRST_TIME_HOMEBUYER_FLAG").alias("FIRST_TIME_HOMEBUYER_FLAG"),
        fx.yes_flag("HARP_INDICATOR").alias("HARP_INDICATOR"),
    )


def log_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cleaned(spark, base_dir).select(
        "LOAN_SEQUENCE_NUMBER",
        fx.log_rate_prod_term("ORIGINAL_INTEREST_RATE", "ORIGINAL_LOAN_TERM").alias("LOG_RATE_PROD_TERM"),
        fx.log_balance("ORIGINAL_UPB").alias("ORIGINAL_UPB"),
    )


def category_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return encoding.category_levels(_cleaned(spark, base_dir), schema.NOMINAL_COLUMNS)


def one_hot_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    cleaned = _cleaned(spark, base_dir)
    model = features.fit_encoder(cleaned)
    return model.transform(cleaned.select("LOAN_SEQUENCE_NUMBER", *schema.NOMINAL_COLUMNS))


def run_feature_job(canonical: DataFrame, output_path: str) -> DataFrame:
    """Clean, encode and write the feature table as Parquet, replacing earlier output."""
    table, _ = features.build_feature_table(canonical)
    parquet.write_table(table, output_path)
    return table


def origination_feature_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the feature job into a fresh shared folder and return the written table."""
    out = f"{workspace.new_run_dir(spark, 'features')}/feature.parquet"
    run_feature_job(features.canonical_origination(tables.origination_fields(spark, base_dir)), out)
    return spark.read.parquet(out)


def feature_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, min, max, mean and sample stddev of every numeric feature column, in one pass."""
    table = feature_build(spark, base_dir).table
    cols = [c for c in table.columns if c != schema.KEY]
    stats = []
    for c in cols:
        x = F.col(c).cast("double")
        stats += [
            F.count(x).alias(f"{c}__n"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__sd"),
        ]
    row = table.agg(*stats)
    per_feature = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"{c}__n").alias("non_null"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__max").alias("max_value"),
                F.col(f"{c}__mean").alias("mean_value"),
                F.col(f"{c}__sd").alias("stddev"),
            )
            for c in cols
        ]
    )
    return row.select(F.explode(per_feature).alias("s")).select("s.*")


def category_level_drift_by_vintage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each nominal level among kept rows of each origination vintage."""
    cleaned = _cleaned(spark, base_dir, keep=["first_payment_date"])
    stacked = cleaned.select(
        periods.vintage("first_payment_date").alias("vintage"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in schema.NOMINAL_COLUMNS])
        ).alias("kv"),
    ).select("vintage", "kv.column_name", "kv.level").where(F.col("level").isNotNull())
    counts = stacked.groupBy("vintage", "column_name", "level").agg(F.count(F.lit(1)).alias("rows"))
    # One row per level of a vintage: the per-(vintage, column) total is a small window.
    total = F.sum("rows").over(Window.partitionBy("vintage", "column_name"))
    return counts.select("vintage", "column_name", "level", "rows", (F.col("rows") / total).alias("share"))


# Equivalent SQL (DuckDB dialect) over the raw tables, as tests of the queries above.
VALID_ORIGINATION_SQL = """
credit_score BETWEEN 301 AND 850 AND number_of_units < 5 AND dti <> 999
AND first_time_homebuyer_flag IS DISTINCT FROM '9' AND occupancy_status IS DISTINCT FROM '9'
AND channel IS DISTINCT FROM '9' AND loan_purpose IS DISTINCT FROM '9'
"""

CLEAN_ORIGINATION_SQL = f"""
SELECT {", ".join(CLEAN_COLUMNS)} FROM loan_origination WHERE {VALID_ORIGINATION_SQL}
"""

ORIGINATION_VALIDITY_REPORT_SQL = f"""
SELECT 'credit_score' AS rule, COUNT_IF(credit_score IS NULL OR credit_score NOT BETWEEN 301 AND 850) AS failed_rows FROM loan_origination
UNION ALL SELECT 'first_time_homebuyer_flag', COUNT_IF(first_time_homebuyer_flag = '9') FROM loan_origination
UNION ALL SELECT 'number_of_units', COUNT_IF(number_of_units IS NULL OR number_of_units >= 5) FROM loan_origination
UNION ALL SELECT 'occupancy_status', COUNT_IF(occupancy_status = '9') FROM loan_origination
UNION ALL SELECT 'dti', COUNT_IF(dti IS NULL OR dti = 999) FROM loan_origination
UNION ALL SELECT 'channel', COUNT_IF(channel = '9') FROM loan_origination
UNION ALL SELECT 'loan_purpose', COUNT_IF(loan_purpose = '9') FROM loan_origination
UNION ALL SELECT 'kept', COUNT_IF(COALESCE({VALID_ORIGINATION_SQL}, FALSE)) FROM loan_origination
UNION ALL SELECT 'total', COUNT(*) FROM loan_origination
"""

SCALE_AND_FLAGS_SQL = f"""
SELECT loan_sequence_number AS LOAN_SEQUENCE_NUMBER,
       CAST((credit_score - 301) / 549.0 AS FLOAT) AS CREDIT_SCORE,
       CAST(COALESCE(first_time_homebuyer_flag = 'Y', FALSE) AS INTEGER) AS FIRST_TIME_HOMEBUYER_FLAG,
       CAST(COALESCE(harp_indicator = 'Y', FALSE) AS INTEGER) AS HARP_INDICATOR
FROM loan_origination WHERE {VALID_ORIGINATION_SQL}
"""

LOG_FEATURES_SQL = f"""
SELECT loan_sequence_number AS LOAN_SEQUENCE_NUMBER,
       ln(1 + original_interest_rate / 100) * original_loan_term AS LOG_RATE_PROD_TERM,
       CASE WHEN original_upb > 0 THEN ln(original_upb) END AS ORIGINAL_UPB
FROM loan_origination WHERE {VALID_ORIGINATION_SQL}
"""

CATEGORY_LEVELS_SQL = f"""
WITH kept AS (SELECT * FROM loan_origination WHERE {VALID_ORIGINATION_SQL}),
stacked AS (
  SELECT 'OCCUPANCY_STATUS' AS column_name, occupancy_status AS level FROM kept
  UNION ALL SELECT 'CHANNEL', channel FROM kept
  UNION ALL SELECT 'LOAN_PURPOSE', loan_purpose FROM kept
)
SELECT column_name, level, COUNT(*) AS rows,
       CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY level) AS INTEGER) AS position
FROM stacked WHERE level IS NOT NULL GROUP BY column_name, level
"""

CATEGORY_LEVEL_DRIFT_BY_VINTAGE_SQL = f"""
WITH kept AS (
  SELECT substr(first_payment_date, 1, 4) || 'Q' || CAST((CAST(substr(first_payment_date, 5, 2) AS INTEGER) - 1) // 3 + 1 AS VARCHAR) AS vintage,
         occupancy_status, channel, loan_purpose
  FROM loan_origination WHERE {VALID_ORIGINATION_SQL}
),
stacked AS (
  SELECT vintage, 'OCCUPANCY_STATUS' AS column_name, occupancy_status AS level FROM kept
  UNION ALL SELECT vintage, 'CHANNEL', channel FROM kept
  UNION ALL SELECT vintage, 'LOAN_PURPOSE', loan_purpose FROM kept
)
SELECT vintage, column_name, level, COUNT(*) AS rows,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY vintage, column_name) AS share
FROM stacked WHERE level IS NOT NULL GROUP BY vintage, column_name, level
"""

# Nominal levels present in the delivered origination data, used by the equivalent SQL of the
# feature table (the Spark job learns them from the data).
DELIVERED_LEVELS = {
    "OCCUPANCY_STATUS": ["I", "P", "S"],
    "CHANNEL": ["B", "C", "R", "T"],
    "LOAN_PURPOSE": ["C", "N", "P"],
}

ONE_HOT_SQL = ",\n  ".join(
    f"CAST(COALESCE({c.lower()} = '{v}', FALSE) AS BIGINT) AS {c}_{v}" for c, vs in DELIVERED_LEVELS.items() for v in vs
)

FEATURE_TABLE_SQL = f"""
SELECT CAST((credit_score - 301) / 549.0 AS FLOAT) AS CREDIT_SCORE,
  CAST(COALESCE(first_time_homebuyer_flag = 'Y', FALSE) AS INTEGER) AS FIRST_TIME_HOMEBUYER_FLAG,
  number_of_units AS NUMBER_OF_UNITS, dti AS DTI, original_interest_rate AS ORIGINAL_INTEREST_RATE,
  loan_sequence_number AS LOAN_SEQUENCE_NUMBER, original_loan_term AS ORIGINAL_LOAN_TERM,
  CAST(COALESCE(harp_indicator = 'Y', FALSE) AS INTEGER) AS HARP_INDICATOR,
  {ONE_HOT_SQL},
  ln(1 + original_interest_rate / 100) * original_loan_term AS LOG_RATE_PROD_TERM,
  CASE WHEN original_upb > 0 THEN ln(original_upb) END AS ORIGINAL_UPB
FROM loan_origination WHERE {VALID_ORIGINATION_SQL}
"""

ONE_HOT_ENCODING_SQL = f"""
SELECT loan_sequence_number AS LOAN_SEQUENCE_NUMBER,
  {ONE_HOT_SQL}
FROM loan_origination WHERE {VALID_ORIGINATION_SQL}
"""

_FEATURE_COLUMNS = [
    "CREDIT_SCORE", "FIRST_TIME_HOMEBUYER_FLAG", "NUMBER_OF_UNITS", "DTI", "ORIGINAL_INTEREST_RATE",
    "ORIGINAL_LOAN_TERM", "HARP_INDICATOR", *[f"{c}_{v}" for c, vs in DELIVERED_LEVELS.items() for v in vs],
    "LOG_RATE_PROD_TERM", "ORIGINAL_UPB",
]

FEATURE_PROFILE_SQL = "WITH f AS (" + FEATURE_TABLE_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, COUNT({c}) AS non_null, MIN(CAST({c} AS DOUBLE)) AS min_value, "
    f"MAX(CAST({c} AS DOUBLE)) AS max_value, AVG(CAST({c} AS DOUBLE)) AS mean_value, "
    f"STDDEV_SAMP(CAST({c} AS DOUBLE)) AS stddev FROM f"
    for c in _FEATURE_COLUMNS
)
