"""Streaming jobs: labels, default alerts, status counts, deduplication, receipt windows.

Each job writes through `foreachBatch` into a `VersionedTable` whose ledger
is keyed by the micro-batch id, and the query keeps its progress in a
checkpoint folder: a restarted query resumes after the last committed batch,
and a batch replayed after a failure is recognised and skipped, so records
are neither lost nor applied twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import schema
from loanlens.functions import periods
from loanlens.functions import status as st
from loanlens.operators import labels
from loanlens.operators.upsert import VersionedTable, merge_labels, merge_latest

LOAN = "loan_sequence_number"
PERIOD = "monthly_reporting_period"


def run(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str, timeout_s: float | None = None):
    """Process everything available, batch by batch, then stop; past `timeout_s`, stop early and raise TimeoutError."""
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if query.awaitTermination(timeout_s) is False:
        query.stop()
        raise TimeoutError(f"the stream was not finished after {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()
    return query


def run_in_order(streams: list[DataFrame], on_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run one stream after the other into the same job, each with its own progress below `checkpoint`.

    Batch ids are distinct across streams, so a run that is started again skips what was applied.
    """
    for i, stream in enumerate(streams):
        first = i << 32
        run(stream, lambda batch, batch_id: on_batch(batch, first + batch_id), f"{checkpoint}/{i:06d}")


def apply_each_batch(table: VersionedTable, merge) -> Callable[[DataFrame, int], None]:
    """foreachBatch function merging each micro-batch into `table` once, keyed by batch id."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table.apply(f"batch-{batch_id:09d}", batch, merge)

    return on_batch


# ------------------------------------------------------------------ labels


def label_updates(table: VersionedTable) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: labels of the batch's loans, merged so a 1 is never undone."""
    merge = merge_labels(schema.KEY, schema.LABEL)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table.apply(f"batch-{batch_id:09d}", labels.default_labels(batch), merge)

    return on_batch


# ------------------------------------------------------------------ alerts

ALERT_SCHEMA = T.StructType(
    [
        T.StructField(LOAN, T.StringType()),
        T.StructField("alert_received_at", T.TimestampType()),
        T.StructField("alert_period", T.StringType()),
    ]
)


def first_defaults(batch: DataFrame) -> DataFrame:
    """Per loan of a batch, its earliest default record (received time, then period)."""
    bad = batch.where(st.is_default_record("current_loan_delinquency_status", "zero_balance_code"))
    first = bad.groupBy(LOAN).agg(F.min(F.struct(F.col("received_at"), F.col(PERIOD))).alias("f"))
    return first.select(LOAN, F.col("f.received_at").alias("alert_received_at"), F.col(f"f.{PERIOD}").alias("alert_period"))


def merge_alerts(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Alerts are append-only: a loan already alerted keeps its alert."""
    new = first_defaults(batch).join(stored.select(LOAN), LOAN, "left_anti")
    return stored.unionByName(new)


# ------------------------------------------------------------------ status counts

COUNT_SCHEMA = T.StructType(
    [
        T.StructField(PERIOD, T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("records", T.LongType()),
        T.StructField("finalised", T.BooleanType()),
        T.StructField("seen_until", T.TimestampType()),
    ]
)


def accept_deadline(days: int):
    """Last receipt instant at which a record of its month is still accepted."""
    return periods.next_month_start_utc(PERIOD) + F.make_dt_interval(F.lit(days))


def status_count_batch(
    table: VersionedTable, rejected: VersionedTable, late_days: int = 90
) -> Callable[[DataFrame, int], None]:
    """Count accepted records per (month, bucket); write too-late records to a side table.

    A month is finalised once the latest receipt time seen passes its
    deadline: no accepted record can arrive for it after that.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        bid = f"batch-{batch_id:09d}"
        ok = F.col("received_at") <= accept_deadline(late_days)
        rejected.apply(bid, batch.where(~ok), lambda stored, b: stored.unionByName(b.select(stored.columns)))

        def merge(stored: DataFrame, b: DataFrame) -> DataFrame:
            counts = b.groupBy(PERIOD, st.delinquency_bucket("current_loan_delinquency_status").alias("bucket")).agg(
                F.count_if(ok).alias("records"), F.max("received_at").alias("seen_until")
            )
            summed = (
                stored.select(PERIOD, "bucket", "records", "seen_until")
                .unionByName(counts)
                .groupBy(PERIOD, "bucket")
                .agg(F.sum("records").cast("long").alias("records"), F.max("seen_until").alias("seen_until"))
            )
            # One row per month and bucket, so the latest receipt time of all is a cheap window.
            out = summed.withColumn("seen_until", F.max("seen_until").over(Window.partitionBy())).where("records > 0")
            return out.withColumn("finalised", F.col("seen_until") > accept_deadline(late_days))

        table.apply(bid, batch, merge)

    return on_batch


# ------------------------------------------------------------------ dedup

DEDUP_SCHEMA = T.StructType(
    [
        T.StructField(LOAN, T.StringType()),
        T.StructField(PERIOD, T.StringType()),
        T.StructField("current_loan_delinquency_status", T.StringType()),
        T.StructField("zero_balance_code", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def merge_dedup(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Keep per (loan, month) the record received last; an older late record never replaces it."""
    return merge_latest([LOAN, PERIOD], "received_at")(stored, batch)


# ------------------------------------------------------------------ receipt windows

WINDOW_LOAN_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField(LOAN, T.StringType()),
        T.StructField("records", T.LongType()),
    ]
)


def window_loan_counts(batch: DataFrame, days: int = 7) -> DataFrame:
    """Number of 90+-day records of a batch per (7-day receipt window, loan)."""
    serious = batch.where(st.is_serious_delinquency("current_loan_delinquency_status"))
    return serious.groupBy(F.window("received_at", f"{days} days").alias("w"), LOAN).agg(
        F.count(F.lit(1)).alias("records")
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), LOAN, "records"
    )


def merge_window_counts(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Counts of the batch are added to the stored ones, so a late record still updates its window.

    The stored table is the only state: it holds each batch once and needs no executor's memory.
    """
    both = stored.unionByName(window_loan_counts(batch))
    return both.groupBy("window_start", "window_end", LOAN).agg(F.sum("records").alias("records"))


def windows_summary(table: DataFrame) -> DataFrame:
    return table.groupBy("window_start", "window_end").agg(
        F.sum("records").cast("long").alias("records"), F.count(F.lit(1)).alias("loans")
    )
