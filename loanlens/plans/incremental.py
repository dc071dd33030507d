"""Incremental maintenance of the origination snapshot, labels and features.

Each job applies batches through `VersionedTable`, so reruns skip applied
batches.  Batches are cut by calendar month of the delivery time, or by a
receipt cut-off for performance records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import schema
from loanlens.functions import features as fx
from loanlens.operators import cleaning, labels
from loanlens.operators.latest import latest_by
from loanlens.operators.upsert import VersionedTable, merge_labels, merge_latest
from loanlens.plans.features import CLEAN_COLUMNS, VALID_ORIGINATION_SQL
from loanlens.sources import tables, workspace

LOAN = "loan_sequence_number"


def delivery_batches(deliveries: DataFrame) -> list[tuple[str, DataFrame]]:
    """The deliveries of each calendar month, in order, with a batch id.

    The id names the month's row count and latest delivery, so a month that has grown since it was applied
    is a new batch.  Merging a row again changes nothing.  One batch per month, so there are few.
    """
    month = F.date_trunc("month", "delivered_at")
    months = (
        deliveries.where(F.col("delivered_at").isNotNull())
        .groupBy(month.alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.max("delivered_at").alias("latest"))
        .select(
            F.date_format("month", "yyyy-MM-dd").alias("start"),
            F.date_format(F.add_months("month", 1), "yyyy-MM-dd").alias("end"),
            F.concat_ws("/", F.date_format("month", "yyyy-MM"), "rows", F.unix_micros("latest")).alias("batch_id"),
        )
    )
    at = F.col("delivered_at")
    return [
        (m["batch_id"], deliveries.where((at >= F.lit(m["start"]).cast("timestamp")) & (at < F.lit(m["end"]).cast("timestamp"))))
        for m in months.orderBy("start").collect()
    ]


def current_origination_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest delivery of each loan, merged into an empty snapshot table in one batch."""
    orig = tables.loan_origination(spark, base_dir).select(*CLEAN_COLUMNS)
    table = VersionedTable(spark, workspace.new_run_dir(spark, "snapshot"), orig.schema)
    table.apply("all", orig.where(F.col(LOAN).isNotNull()), merge_latest([LOAN], "delivered_at"))
    return table.current()


UPSERT_COLUMNS = [LOAN, "credit_score", "dti", "channel", "delivered_at"]


def apply_deliveries(table: VersionedTable, deliveries: DataFrame) -> None:
    """Merge deliveries month by month; months that have not changed since are skipped."""
    merge = merge_latest([LOAN], "delivered_at")
    for batch_id, batch in delivery_batches(deliveries):
        table.apply(batch_id, batch, merge)


def origination_delivery_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    orig = tables.loan_origination(spark, base_dir).where(F.col(LOAN).isNotNull()).select(*UPSERT_COLUMNS)
    table = VersionedTable(spark, workspace.new_run_dir(spark, "delivery-upsert"), orig.schema)
    apply_deliveries(table, orig)
    return table.current()


# Stored label table: records received before this instant (UTC) form the base.
LABEL_CUTOFF = dt.datetime(2014, 1, 1, tzinfo=dt.timezone.utc)


def incremental_label_upsert(spark: SparkSession, base_dir: str, cutoff: dt.datetime = LABEL_CUTOFF) -> DataFrame:
    """Build the label table from history before `cutoff`, then merge the later records."""
    perf = tables.monthly_performance(spark, base_dir)
    ts = F.lit(cutoff).cast("timestamp")
    table = VersionedTable(spark, workspace.new_run_dir(spark, "label-upsert"), schema.LABEL_SCHEMA)
    merge = merge_labels(schema.KEY, schema.LABEL)
    table.apply("base", labels.default_labels(perf.where(F.col("received_at") < ts)), merge)
    new_batch = labels.default_labels(perf.where(F.col("received_at") >= ts))
    table.apply("from-" + cutoff.strftime("%Y%m%d"), new_batch, merge)
    # Applying the same batch again is a no-op.
    table.apply("from-" + cutoff.strftime("%Y%m%d"), new_batch, merge)
    return table.current()


FEATURE_STATE_SCHEMA = T.StructType(
    [
        T.StructField("LOAN_SEQUENCE_NUMBER", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("CREDIT_SCORE", T.FloatType()),
        T.StructField("FIRST_TIME_HOMEBUYER_FLAG", T.IntegerType()),
        T.StructField("NUMBER_OF_UNITS", T.LongType()),
        T.StructField("DTI", T.LongType()),
        T.StructField("ORIGINAL_INTEREST_RATE", T.DoubleType()),
        T.StructField("ORIGINAL_LOAN_TERM", T.LongType()),
        T.StructField("HARP_INDICATOR", T.IntegerType()),
        T.StructField("OCCUPANCY_STATUS", T.StringType()),
        T.StructField("CHANNEL", T.StringType()),
        T.StructField("LOAN_PURPOSE", T.StringType()),
        T.StructField("LOG_RATE_PROD_TERM", T.DoubleType()),
        T.StructField("ORIGINAL_UPB", T.DoubleType()),
    ]
)


def feature_state(deliveries: DataFrame) -> DataFrame:
    """Per delivery: whether it passes cleaning and its features (raw nominal text).

    The state keeps failing deliveries too, so a later failing re-delivery
    removes the loan from the feature table.
    """
    ok = cleaning.is_valid()
    return deliveries.select(
        F.col(LOAN).alias("LOAN_SEQUENCE_NUMBER"),
        "delivered_at",
        ok.alias("valid"),
        fx.scaled_credit_score("credit_score").alias("CREDIT_SCORE"),
        fx.yes_flag("first_time_homebuyer_flag").alias("FIRST_TIME_HOMEBUYER_FLAG"),
        F.col("number_of_units").alias("NUMBER_OF_UNITS"),
        F.col("dti").alias("DTI"),
        F.col("original_interest_rate").alias("ORIGINAL_INTEREST_RATE"),
        F.col("original_loan_term").alias("ORIGINAL_LOAN_TERM"),
        fx.yes_flag("harp_indicator").alias("HARP_INDICATOR"),
        F.col("occupancy_status").alias("OCCUPANCY_STATUS"),
        F.col("channel").alias("CHANNEL"),
        F.col("loan_purpose").alias("LOAN_PURPOSE"),
        fx.log_rate_prod_term("original_interest_rate", "original_loan_term").alias("LOG_RATE_PROD_TERM"),
        fx.log_balance("original_upb").alias("ORIGINAL_UPB"),
    )


def apply_feature_deliveries(state: VersionedTable, deliveries: DataFrame) -> None:
    """Merge deliveries month by month into the feature state; months that have not changed since are skipped."""

    def merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
        both = stored.unionByName(feature_state(batch).select(stored.columns))
        cols = [c for c in stored.columns if c != "LOAN_SEQUENCE_NUMBER"]
        return latest_by(both, ["LOAN_SEQUENCE_NUMBER"], "delivered_at", cols)

    for batch_id, batch in delivery_batches(deliveries):
        state.apply(batch_id, batch, merge)


def current_features(state: VersionedTable) -> DataFrame:
    """Features of the loans whose latest delivery is valid."""
    out = [f.name for f in FEATURE_STATE_SCHEMA.fields if f.name not in ("delivered_at", "valid")]
    return state.current().where("valid").select(*out, "delivered_at")


def incremental_feature_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply deliveries month by month to the feature state; return rows whose latest delivery is valid."""
    orig = tables.loan_origination(spark, base_dir).where(F.col(LOAN).isNotNull())
    state = VersionedTable(spark, workspace.new_run_dir(spark, "feature-upsert"), FEATURE_STATE_SCHEMA)
    apply_feature_deliveries(state, orig)
    return current_features(state)


# Equivalent SQL (DuckDB dialect) over the raw tables, as tests of the queries above.
def _latest_delivery_sql(columns: list[str]) -> str:
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in columns if c not in (LOAN, "delivered_at"))
    return f"""
SELECT {", ".join(columns)} FROM loan_origination WHERE loan_sequence_number IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY loan_sequence_number ORDER BY delivered_at DESC, {ties}) = 1
"""


CURRENT_ORIGINATION_SNAPSHOT_SQL = _latest_delivery_sql(CLEAN_COLUMNS)
ORIGINATION_DELIVERY_UPSERT_SQL = _latest_delivery_sql(UPSERT_COLUMNS)

INCREMENTAL_FEATURE_UPSERT_SQL = f"""
WITH s AS (
  SELECT loan_sequence_number AS LOAN_SEQUENCE_NUMBER, delivered_at,
         COALESCE({VALID_ORIGINATION_SQL}, FALSE) AS valid,
         CAST((credit_score - 301) / 549.0 AS FLOAT) AS CREDIT_SCORE,
         CAST(COALESCE(first_time_homebuyer_flag = 'Y', FALSE) AS INTEGER) AS FIRST_TIME_HOMEBUYER_FLAG,
         number_of_units AS NUMBER_OF_UNITS, dti AS DTI, original_interest_rate AS ORIGINAL_INTEREST_RATE,
         original_loan_term AS ORIGINAL_LOAN_TERM,
         CAST(COALESCE(harp_indicator = 'Y', FALSE) AS INTEGER) AS HARP_INDICATOR,
         occupancy_status AS OCCUPANCY_STATUS, channel AS CHANNEL, loan_purpose AS LOAN_PURPOSE,
         ln(1 + original_interest_rate / 100) * original_loan_term AS LOG_RATE_PROD_TERM,
         CASE WHEN original_upb > 0 THEN ln(original_upb) END AS ORIGINAL_UPB
  FROM loan_origination WHERE loan_sequence_number IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY loan_sequence_number ORDER BY delivered_at DESC, valid DESC,
    CREDIT_SCORE DESC NULLS LAST, FIRST_TIME_HOMEBUYER_FLAG DESC, NUMBER_OF_UNITS DESC NULLS LAST, DTI DESC NULLS LAST,
    ORIGINAL_INTEREST_RATE DESC NULLS LAST, ORIGINAL_LOAN_TERM DESC NULLS LAST, HARP_INDICATOR DESC,
    OCCUPANCY_STATUS DESC NULLS LAST, CHANNEL DESC NULLS LAST, LOAN_PURPOSE DESC NULLS LAST,
    LOG_RATE_PROD_TERM DESC NULLS LAST, ORIGINAL_UPB DESC NULLS LAST) = 1
)
SELECT LOAN_SEQUENCE_NUMBER, CREDIT_SCORE, FIRST_TIME_HOMEBUYER_FLAG, NUMBER_OF_UNITS, DTI, ORIGINAL_INTEREST_RATE,
       ORIGINAL_LOAN_TERM, HARP_INDICATOR, OCCUPANCY_STATUS, CHANNEL, LOAN_PURPOSE, LOG_RATE_PROD_TERM, ORIGINAL_UPB,
       delivered_at
FROM s WHERE valid
"""
