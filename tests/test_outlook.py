"""Balance roll-forward and delinquency forecast, on built rows and against equivalent SQL."""

import collections
import datetime as dt
import os

import pytest

from loanlens.operators import outlook
from loanlens.plans import outlook as plans
from tests.oracle import duckdb_rows, normalise, spark_rows

SCHEMA = (
    "loan_sequence_number string, monthly_reporting_period string, current_actual_upb string, "
    "current_loan_delinquency_status string, zero_balance_code string, received_at timestamp"
)


def record(loan, period, balance, status="0", code=None, day=1):
    return (loan, period, balance, status, code, dt.datetime(2012, 1, day))


def test_each_change_of_balance_has_one_cause(spark):
    rows = [
        record("A", "201011", "100.00"),
        record("A", "201012", "70"),
        record("A", "201012", "90.00", day=2),  # a later revision
        record("A", "201012", "90.00", day=2),
        record("A", "201101", "0.00", code="01"),
        record("B", "201012", "50.00"),
        record("B", "201102", "40.00"),  # not reported in between
        record("C", "201012", "30.00"),
        record("C", "201101", "n/a", code="09"),
        record("D", "201105", "5.00"),
        record("D", "2011-5", "7.00"),
    ]
    got = {r[0]: tuple(r[1:]) for r in outlook.balance_rollforward(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        "201011": (0, 100, 0, 0, 0, 0, 100),
        "201012": (100, 80, 10, 0, 0, 0, 170),
        "201101": (170, 0, 0, 90, 30, 50, 0),
        "201102": (0, 40, 0, 0, 0, 0, 40),
        "201103": (40, 0, 0, 0, 0, 40, 0),
        "201104": (0, 0, 0, 0, 0, 0, 0),
        "201105": (0, 5, 0, 0, 0, 0, 5),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rollforward_matches_equivalent_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    got = spark_rows(plans.portfolio_balance_rollforward(spark, base))
    assert normalise(got) == normalise(duckdb_rows(base, plans.PORTFOLIO_BALANCE_ROLLFORWARD_SQL))
    for _, opening, added, paid_down, prepaid, defaulted, other, closing in got:
        assert opening + added - paid_down - prepaid - defaulted - other == pytest.approx(closing, abs=1e-4)


def test_forecast_moves_loans_by_observed_rates(spark):
    rows = [
        record("A", "201012", "1", "0"), record("A", "201101", "1", "1"), record("A", "201102", "1", "0"),
        record("B", "201012", "1", "0"), record("B", "201101", "1", "0"), record("B", "201102", "0", "0", "01"),
        record("C", "201010", "1", "2"), record("C", "201102", "1", "R"),  # no consecutive months
        record("D", "201102", "1", "1"), record("D", "201102", "1", "4"),  # a tie: the last state in order counts
        record("E", "201101", "0", "0", "02"), record("E", "201102", "1", "0"),  # back after removal
    ]
    got = collections.defaultdict(dict)
    for r in outlook.delinquency_forecast(spark.createDataFrame(rows, SCHEMA)).collect():
        got[r["months_ahead"]][r["state"]] = r["loans"]
    now = {"current": 2.0, "30": 0.0, "60": 0.0, "90+": 1.0, "reo": 1.0, "prepaid": 1.0, "removed": 0.0}
    assert got[0] == now and len(got) == 13
    for ahead in range(1, 13):  # current goes to current, 30 and prepaid alike; 30 goes to current
        third = now["current"] / 3
        now = now | {"current": third + now["30"], "30": third, "prepaid": now["prepaid"] + third}
        assert got[ahead] == pytest.approx(now)


def test_empty_history(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert outlook.balance_rollforward(empty).count() == 0
    forecast = outlook.delinquency_forecast(empty).collect()
    assert len(forecast) == 91 and not any(r["loans"] for r in forecast)


def test_forecast_job_replaces_the_table(spark, data_root, tmp_path):
    perf = spark.read.parquet(os.path.join(data_root, "sf0.001", "monthly_performance.parquet"))
    for _ in range(2):
        plans.run_delinquency_forecast(perf, str(tmp_path / "forecast"))
    loans = collections.Counter()
    for r in spark.read.parquet(str(tmp_path / "forecast")).collect():
        loans[r["months_ahead"]] += r["loans"]
    assert set(loans) == set(range(13)) and max(loans.values()) == pytest.approx(min(loans.values()))
