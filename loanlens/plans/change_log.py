"""The stored performance table as a log of changes.

Records arrive in monthly batches.  A batch adds only the loan-months that it inserts or corrects, so its
cost follows the batch and not the table.  The last row of each loan-month gives the current table, and the
last one up to a batch gives the table as of then.

Each run writes its changes as a partition of its own and records its batches last.  Readers only see runs
with recorded batches, so a stopped run leaves nothing that counts and is simply repeated.  Runs must follow
each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.operators.history import CODE, LOAN, PERIOD, STATUS
from loanlens.sources import tables, workspace

KEYS = [LOAN, PERIOD]
VALUES = ["current_actual_upb", STATUS, CODE]
LOG_COLUMNS = ["batch", *KEYS, "change", *VALUES]
_LOG_SCHEMA = ", ".join(f"{c} string" for c in [*LOG_COLUMNS, "run"])
_BATCH_SCHEMA = "batch string, run string"


class PerformanceLog:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        for name, schema in (("changes", ", ".join(f"{c} string" for c in LOG_COLUMNS)), ("batches", "batch string")):
            # Gives an empty log its tables and leaves others alone.
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.folder}/{name}/run=none")

    def batches(self) -> DataFrame:
        """The batches applied so far."""
        return self.spark.read.schema(_BATCH_SCHEMA).parquet(f"{self.folder}/batches")

    def changes(self) -> DataFrame:
        """All changes of finished runs, one row per batch and loan-month."""
        log = self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.folder}/changes")
        return log.join(self.batches().select("run").distinct(), "run", "left_semi").select(*LOG_COLUMNS)

    def table(self, as_of: str | None = None) -> DataFrame:
        """The stored values of every loan-month, now or after the batch `as_of`."""
        log = self.changes() if as_of is None else self.changes().where(F.col("batch") <= as_of)
        last = F.max(F.struct("batch", *VALUES)).alias("last")
        return log.groupBy(*KEYS).agg(last).select(*KEYS, "last.*")

    def apply(self, records: DataFrame) -> None:
        """Add the changes of all batches in `records` that the log does not have yet.

        A record belongs to the calendar month (UTC) in which it was received.  Within a batch the latest one
        of a loan-month counts; if several tie, the greatest by the stored values, null lowest.
        """
        run = f"run={uuid.uuid4().hex}"
        month = F.date_format(F.to_utc_timestamp("received_at", F.current_timezone()), "yyyyMM")
        new = records.withColumn("batch", month).join(self.batches().select("batch"), "batch", "left_anti")
        latest = new.groupBy("batch", *KEYS).agg(F.max(F.struct("received_at", *VALUES)).alias("r")).select("batch", *KEYS, *[f"r.{v}" for v in VALUES])
        stored = self.table().join(latest.select(*KEYS).distinct(), KEYS, "left_semi")
        rows = latest.withColumn("new", F.lit(True)).unionByName(stored.withColumn("new", F.lit(False)))

        values = F.struct(*VALUES)
        before = F.lag(values).over(Window.partitionBy(*KEYS).orderBy("batch"))
        change = F.when(F.col("before").isNull(), "insert").when(~F.col("before").eqNullSafe(values), "update")
        changed = rows.withColumn("before", before).withColumn("change", change).where("new and change is not null")
        changed.select(*LOG_COLUMNS).write.parquet(f"{self.folder}/changes/{run}")
        new.select("batch").distinct().coalesce(1).write.parquet(f"{self.folder}/batches/{run}")


def performance_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all monthly batches to a fresh log and return its changes."""
    log = PerformanceLog(spark, workspace.new_run_dir(spark, "performance-log"))
    log.apply(tables.monthly_performance(spark, base_dir))
    return log.changes()


# Equivalent SQL (DuckDB dialect) over the raw table, as a test of the log of all batches.
PERFORMANCE_CHANGE_LOG_SQL = """
WITH r AS (
  SELECT strftime(received_at, '%Y%m') AS batch, loan_sequence_number AS loan, monthly_reporting_period AS period,
         current_actual_upb AS upb, current_loan_delinquency_status AS status, zero_balance_code AS code
  FROM monthly_performance
  QUALIFY row_number() OVER (PARTITION BY batch, loan, period
    ORDER BY received_at DESC, upb DESC NULLS LAST, status DESC NULLS LAST, code DESC NULLS LAST) = 1
), l AS (
  SELECT *, row_number() OVER w AS n, lag(upb) OVER w AS old_upb, lag(status) OVER w AS old_status, lag(code) OVER w AS old_code
  FROM r WINDOW w AS (PARTITION BY loan, period ORDER BY batch)
)
SELECT batch, loan, period, CASE WHEN n = 1 THEN 'insert' ELSE 'update' END AS change, upb, status, code
FROM l WHERE n = 1 OR upb IS DISTINCT FROM old_upb OR status IS DISTINCT FROM old_status OR code IS DISTINCT FROM old_code
"""
