"""Performance-history operators on hand-built records."""

import datetime as dt

from pyspark.sql import functions as F

from loanlens.operators import history, latest, portfolio
from loanlens.plans import performance
from loanlens.plans.portfolio import orphan_performance_loans

SCHEMA = (
    "loan_sequence_number string, monthly_reporting_period string, current_actual_upb string, "
    "current_loan_delinquency_status string, loan_age string, modification_flag string, "
    "zero_balance_code string, received_at timestamp"
)


def _t(day):
    return dt.datetime(2010, 1, 1) + dt.timedelta(days=day)


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_dedup_keeps_latest_revision(spark):
    rows = [
        ("A", "201001", "10.00", "0", "1", None, None, _t(1)),
        ("A", "201001", "10.00", "1", "1", None, None, _t(5)),
        ("A", "201001", "10.00", "1", "1", None, None, _t(5)),
        ("A", "201002", "9.00", "2", "2", None, None, _t(3)),
    ]
    got = {r["monthly_reporting_period"]: r["current_loan_delinquency_status"] for r in history.dedup(_df(spark, rows)).collect()}
    assert got == {"201001": "1", "201002": "2"}


def test_latest_by_with_null_order_loses(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", 2, 2), ("b", None, 3)], "k string, o int, v int")
    got = {r["k"]: r["v"] for r in latest.latest_by(df, ["k"], "o").collect()}
    assert got == {"a": 2, "b": 3}


def test_roll_rates_need_consecutive_months(spark):
    rows = [
        ("A", "201011", "1", "0", "1", None, None, _t(1)),
        ("A", "201012", "1", "1", "2", None, None, _t(2)),
        ("A", "201101", "1", "3", "3", None, None, _t(3)),
        ("A", "201103", "1", "R", "5", None, None, _t(4)),
    ]
    got = {(r["from_bucket"], r["to_bucket"]): r["transitions"] for r in history.roll_rates(_df(spark, rows)).collect()}
    assert got == {("current", "30"): 1, ("30", "90+"): 1}


def test_cure_and_modification(spark):
    rows = [
        ("A", "201001", "1", "3", "1", None, None, _t(1)),
        ("A", "201002", "1", "R", "2", None, None, _t(2)),
        ("A", "201004", "1", " 0", "4", None, None, _t(3)),
        ("B", "201001", "1", "0", "1", "Y", None, _t(1)),
        ("B", "201003", "1", "0", "3", None, "03", _t(2)),
        ("C", "201001", "1", "5", "1", "Y", None, _t(1)),
    ]
    df = _df(spark, rows)
    cures = {r[0]: tuple(r[1:]) for r in history.cures(df).collect()}
    assert cures == {"A": ("201001", "201004", 3)}
    mods = {r[0]: (r[1], r[2]) for r in history.modification_outcomes(df).collect()}
    assert mods == {"B": ("201001", True), "C": ("201001", False)}


def test_late_records_use_utc_month_end(spark):
    rows = [
        ("A", "201012", "1", "0", "1", None, None, dt.datetime(2011, 3, 2, 0, 0, 1)),
        ("A", "201012", "1", "0", "1", None, None, dt.datetime(2011, 3, 1, 23, 59, 59)),
    ]
    r = history.late_records(_df(spark, rows)).first()
    assert (r["records"], r["late"], r["max_delay_days"]) == (2, 1, 60)


def test_upb_amounts_sum_exactly(spark):
    rows = [
        ("A", "201001", "0.10", "0", "1", None, None, _t(1)),
        ("B", "201001", "0.20", "0", "1", None, None, _t(1)),
        ("C", "201001", "abc", "0", "1", None, None, _t(1)),
    ]
    r = history.delinquency_summary(_df(spark, rows)).first()
    assert r["loans"] == 3 and r["upb"] == 0.3


def test_archive_splits_a_large_year_over_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    perf = spark.range(0, 200_000, 1, 8).select(
        F.sha2(F.col("id").cast("string"), 256).alias("loan_sequence_number"),
        F.when(F.col("id") % 100 == 0, "201101").otherwise("201203").alias("monthly_reporting_period"),
    )
    spark.conf.set(size, "1m")
    try:
        performance.write_archive(perf, str(tmp_path / "archive"))
    finally:
        spark.conf.unset(size)
    assert len(list((tmp_path / "archive" / "reporting_year=2012").glob("part-*"))) > 1
    assert spark.read.parquet(str(tmp_path / "archive")).count() == 200_000


def test_record_spans_compare_periods_as_text(spark):
    rows = [("A", "201002"), ("A", "200912"), ("A", "200912"), ("B", "0999"), ("B", "201001"), ("B", None), ("C", None), ("D", "000102")]
    spans = portfolio.record_spans(spark.createDataFrame(rows, "loan_sequence_number string, monthly_reporting_period string"))
    assert sorted(tuple(r) for r in spans.collect()) == [
        ("A", 3, "200912", "201002"), ("B", 3, "0999", "201001"), ("C", 1, None, None), ("D", 1, "000102", "000102")
    ]


def test_orphan_loans_are_matched_after_their_records_are_summarised(spark, sf_small):
    orphans = orphan_performance_loans(spark, sf_small)
    plan = orphans._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")
