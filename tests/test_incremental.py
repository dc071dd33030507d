"""Batch merges with a ledger, and streaming jobs equal to their batch versions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loanlens import schema
from loanlens.operators import labels
from loanlens.operators.upsert import VersionedTable, merge_labels, merge_latest
from loanlens.plans import incremental
from loanlens.sources import workspace
from tests.oracle import normalise, spark_rows


def test_ledger_skips_applied_batches(spark):
    table = VersionedTable(spark, workspace.new_run_dir(spark, "test-ledger"), schema.LABEL_SCHEMA)
    merge = merge_labels(schema.KEY, schema.LABEL)
    b1 = spark.createDataFrame([("A", 0), ("B", 1)], schema.LABEL_SCHEMA)
    b2 = spark.createDataFrame([("A", 1), ("B", 0), ("C", 0)], schema.LABEL_SCHEMA)
    assert table.apply("b1", b1, merge)
    assert table.apply("b2", b2, merge)
    assert not table.apply("b2", b2, merge)
    assert sorted(spark_rows(table.current())) == [("A", 1), ("B", 1), ("C", 0)]


def test_merge_latest_never_goes_back(spark):
    sch = "k string, t long, v string"
    table = VersionedTable(spark, workspace.new_run_dir(spark, "test-latest"), spark.createDataFrame([], sch).schema)
    merge = merge_latest(["k"], "t")
    table.apply("1", spark.createDataFrame([("a", 5, "new")], sch), merge)
    table.apply("2", spark.createDataFrame([("a", 3, "old"), ("b", 1, "x")], sch), merge)
    assert sorted(spark_rows(table.current())) == [("a", 5, "new"), ("b", 1, "x")]


def test_incremental_tables_equal_full_recompute(spark, sf_small):
    full = labels.default_labels(spark.read.parquet(os.path.join(sf_small, "monthly_performance.parquet")))
    assert normalise(spark_rows(incremental.incremental_label_upsert(spark, sf_small))) == normalise(spark_rows(full))
    snap = incremental.current_origination_snapshot(spark, sf_small)
    upserted = incremental.origination_delivery_upsert(spark, sf_small)
    cols = ["loan_sequence_number", "delivered_at"]
    assert normalise(spark_rows(snap.select(cols))) == normalise(spark_rows(upserted.select(cols)))


def test_late_records_are_added_to_their_receipt_window(spark):
    from loanlens.streaming import jobs

    cols = "loan_sequence_number string, current_loan_delinquency_status string, received_at timestamp"
    day = lambda d: dt.datetime(2010, 1, d, 12)
    batches = [[("A", "3", day(7)), ("A", "0", day(8)), ("B", "4", day(14))], [("A", "5", day(8)), ("C", "3", day(9)), ("B", "4", day(9))]]
    table = VersionedTable(spark, workspace.new_run_dir(spark, "test-windows"), jobs.WINDOW_LOAN_SCHEMA)
    on_batch = jobs.apply_each_batch(table, jobs.merge_window_counts)
    for i, rows in [*enumerate(batches), (1, batches[1])]:  # the last one is a replay
        on_batch(spark.createDataFrame(rows, cols), i)
    got = jobs.windows_summary(table.current()).select(F.dayofmonth("window_start"), "records", "loans")
    assert sorted(spark_rows(got)) == [(7, 4, 3), (14, 1, 1)]


def test_feature_state_drops_loan_when_latest_delivery_fails(spark):
    import datetime as dt

    from loanlens.operators.latest import latest_by

    cols = (
        "loan_sequence_number string, credit_score long, first_time_homebuyer_flag string, number_of_units long, "
        "occupancy_status string, dti long, original_upb long, original_interest_rate double, channel string, "
        "loan_purpose string, original_loan_term long, harp_indicator string, delivered_at timestamp"
    )
    t0, t1 = dt.datetime(2010, 1, 5), dt.datetime(2010, 2, 5)
    batch1 = spark.createDataFrame(
        [("A", 700, "N", 1, "P", 30, 100000, 5.0, "R", "P", 360, None, t0),
         ("B", 720, "N", 1, "P", 30, 100000, 5.0, "R", "P", 360, None, t0)], cols)
    # B is re-delivered with the DTI sentinel, so it fails cleaning and must leave the table.
    batch2 = spark.createDataFrame(
        [("B", 720, "N", 1, "P", 999, 100000, 5.0, "R", "P", 360, None, t1),
         ("A", 650, "N", 1, "P", 30, 100000, 5.0, "R", "P", 360, None, t0 - dt.timedelta(days=1))], cols)
    table = VersionedTable(spark, workspace.new_run_dir(spark, "test-feature-state"), incremental.FEATURE_STATE_SCHEMA)

    def merge(stored, batch):
        both = stored.unionByName(batch.select(stored.columns))
        return latest_by(both, ["LOAN_SEQUENCE_NUMBER"], "delivered_at", [c for c in stored.columns if c != "LOAN_SEQUENCE_NUMBER"])

    table.apply("m1", incremental.feature_state(batch1), merge)
    table.apply("m2", incremental.feature_state(batch2), merge)
    kept = {r["LOAN_SEQUENCE_NUMBER"]: r for r in table.current().where("valid").collect()}
    assert set(kept) == {"A"}
    assert abs(kept["A"]["CREDIT_SCORE"] - (700 - 301) / 549) < 1e-6


def test_status_counts_reject_late_records_and_finalise_months(spark):
    import datetime as dt

    from loanlens.streaming import jobs

    cols = "loan_sequence_number string, monthly_reporting_period string, current_loan_delinquency_status string, received_at timestamp"
    # 201001's deadline is 2010-02-01 plus 90 days = 2010-05-02.
    b0 = spark.createDataFrame(
        [("A", "201001", "0", dt.datetime(2010, 2, 10)), ("B", "201001", "1", dt.datetime(2010, 5, 2))], cols)
    b1 = spark.createDataFrame(
        [("C", "201001", "0", dt.datetime(2010, 5, 3)), ("A", "201004", "3", dt.datetime(2010, 5, 20))], cols)
    run = workspace.new_run_dir(spark, "test-status-counts")
    table = VersionedTable(spark, f"{run}/counts", jobs.COUNT_SCHEMA)
    rejected = VersionedTable(spark, f"{run}/late", b0.schema)
    on_batch = jobs.status_count_batch(table, rejected)
    on_batch(b0, 0)
    first = {(r[0], r[1]): r["finalised"] for r in table.current().collect()}
    assert first == {("201001", "current"): False, ("201001", "30"): False}
    on_batch(b1, 1)
    on_batch(b1, 1)
    got = {(r[0], r[1]): (r["records"], r["finalised"]) for r in table.current().collect()}
    assert got == {("201001", "current"): (1, True), ("201001", "30"): (1, True), ("201004", "90+"): (1, False)}
    assert [r["loan_sequence_number"] for r in rejected.current().collect()] == ["C"]


def test_a_month_first_seen_after_its_deadline_is_final(spark):
    """Made-up records: the second batch is older than the first, and May has only a late record."""
    from loanlens.streaming import jobs

    cols = "loan_sequence_number string, monthly_reporting_period string, current_loan_delinquency_status string, received_at timestamp"
    batches = [[("A", "201012", "0", dt.datetime(2011, 1, 5))], [("B", "201001", "0", dt.datetime(2010, 2, 5)), ("C", "201005", "0", dt.datetime(2010, 12, 5))]]
    run = workspace.new_run_dir(spark, "test-final-months")
    table = VersionedTable(spark, f"{run}/counts", jobs.COUNT_SCHEMA)
    rejected = VersionedTable(spark, f"{run}/late", spark.createDataFrame([], cols).schema)
    for i, rows in enumerate(batches):
        jobs.status_count_batch(table, rejected)(spark.createDataFrame(rows, cols), i)
    got = sorted((r[0], r["records"], r["finalised"]) for r in table.current().collect())
    assert got == [("201001", 1, True), ("201012", 1, False)]
    assert [r[0] for r in rejected.current().collect()] == ["C"]


def test_a_month_that_grows_is_merged_again(spark):
    """Half of January is applied first; a correction and a new loan of that month come later (made-up loans)."""
    columns = "loan_sequence_number string, credit_score long, dti long, channel string, delivered_at timestamp"
    t = lambda day: dt.datetime(2010, 1, day)
    half = [("A", 700, 30, "R", t(5))]
    whole = half + [("A", 710, 30, "R", t(20)), ("B", 650, 40, "B", t(21))]
    table = VersionedTable(spark, workspace.new_run_dir(spark, "test-growth"), spark.createDataFrame([], columns).schema)
    for rows in (half, whole, whole):
        incremental.apply_deliveries(table, spark.createDataFrame(rows, columns))
    assert sorted(spark_rows(table.current())) == sorted(whole[1:])
    assert len(table.applied()) == 2


def test_feature_state_takes_later_deliveries_of_a_month(spark, sf_small):
    deliveries = spark.read.parquet(os.path.join(sf_small, "loan_origination.parquet")).where("loan_sequence_number IS NOT NULL")
    state = VersionedTable(spark, workspace.new_run_dir(spark, "test-features"), incremental.FEATURE_STATE_SCHEMA)
    incremental.apply_feature_deliveries(state, deliveries.where("day(delivered_at) < 15"))
    incremental.apply_feature_deliveries(state, deliveries)
    want = incremental.incremental_feature_upsert(spark, sf_small)
    assert normalise(spark_rows(incremental.current_features(state))) == normalise(spark_rows(want))
