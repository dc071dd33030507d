"""The log of changes: all at once, batch by batch, repeated and stopped.  All records are made up for the tests."""

import datetime as dt
import os

import pytest

from loanlens.plans import change_log
from tests.oracle import duckdb_rows, normalise, spark_rows

RECORDS = (
    "loan_sequence_number string, monthly_reporting_period string, current_actual_upb string, current_loan_delinquency_status string, "
    "zero_balance_code string, received_at timestamp"
)


def record(month, day, *values, loan="A", period="201001"):
    return (loan, period, *values, dt.datetime(2010, month, day, tzinfo=dt.timezone.utc))


ROWS = [
    record(1, 5, "100", "0", None), record(1, 6, "90", "0", None), record(1, 6, "90", "1", None), record(1, 7, "5", None, None, loan="B"),
    record(2, 1, "90", "1", None), record(2, 1, "90", "1", None), record(2, 28, "5", None, None, loan="B"),
    record(3, 1, "90", "1", "01"), record(3, 31, "7", "0", None, period="201002"), record(4, 1, "90", "1", None),
]
WANT = {
    ("201001", "A", "201001", "insert", "90", "1", None), ("201001", "B", "201001", "insert", "5", None, None), ("201003", "A", "201001", "update", "90", "1", "01"),
    ("201003", "A", "201002", "insert", "7", "0", None), ("201004", "A", "201001", "update", "90", "1", None),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_equivalent_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    got = spark_rows(change_log.performance_change_log(spark, base))
    assert got and normalise(got) == normalise(duckdb_rows(base, change_log.PERFORMANCE_CHANGE_LOG_SQL))


def test_batches_add_only_their_changes(spark, tmp_path):
    log = change_log.PerformanceLog(spark, f"{tmp_path}/log")
    for months in ([1], [1, 2], [1, 2, 3], [3, 4], [4]):  # batches that were applied before change nothing
        log.apply(spark.createDataFrame([r for r in ROWS if r[-1].month in months], RECORDS))
    assert sorted(spark_rows(log.changes()), key=str) == sorted(WANT, key=str)
    assert sorted(r["batch"] for r in log.batches().collect()) == ["201001", "201002", "201003", "201004"]
    values = lambda table: {tuple(r)[:2] + tuple(r)[3:] for r in table.collect()}
    assert values(log.table("201002")) == {("A", "201001", "90", "1", None), ("B", "201001", "5", None, None)}
    assert values(log.table()) == {("A", "201001", "90", "1", None), ("B", "201001", "5", None, None), ("A", "201002", "7", "0", None)}


def test_a_stopped_run_is_repeated(spark, tmp_path):
    log = change_log.PerformanceLog(spark, f"{tmp_path}/log")
    log.apply(spark.createDataFrame(ROWS, RECORDS))
    stopped = log.changes().where("batch = '201001'").withColumn("batch", change_log.F.lit("201005"))
    stopped.write.parquet(f"{tmp_path}/log/changes/run=stopped")  # changes without a record of their batch
    assert sorted(spark_rows(log.changes()), key=str) == sorted(WANT, key=str)
