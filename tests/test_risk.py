"""Early warning, losses and backtests against SQL and plain Python.  All loans and amounts are made up for the tests."""

import datetime as dt
import os

import numpy as np
import pytest

from loanlens.operators import losses, models
from loanlens.operators.early_warning import early_warning_panel
from loanlens.plans import modeling, risk
from tests.oracle import duckdb_rows, normalise, spark_rows

PERF = (
    "loan_sequence_number string, monthly_reporting_period string, current_loan_delinquency_status string, zero_balance_code string, "
    "current_actual_upb string, loan_age string, received_at timestamp"
)


def at(day):
    return dt.datetime(2012, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query,sql", [(risk.early_warning_panel_job, risk.EARLY_WARNING_PANEL_SQL), (risk.loss_given_default, risk.LOSS_GIVEN_DEFAULT_SQL)]
)
def test_matches_equivalent_sql(spark, data_root, folder, query, sql):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    got = spark_rows(query(spark, base))
    assert got and normalise(got) == normalise(duckdb_rows(base, sql))


def month(k):
    return f"{2010 + k // 12}{k % 12 + 1:02d}"


def test_panel_on_loans_with_gaps(spark):
    rng = np.random.default_rng(4)
    history, rows = {}, [("L0", "unknown", "9", None, "1", "1", at(0)), ("L0", "201013", "9", None, "1", "1", at(0))]
    for loan in range(40):
        months = sorted(rng.choice(40, size=int(rng.integers(1, 30)), replace=False).tolist())
        history[f"L{loan}"] = {m: int(rng.choice([0, 0, 0, 1, 2, 3 if loan % 3 else 0])) for m in months}
        for m, status in history[f"L{loan}"].items():
            # An earlier record with another status, and a tie that the higher status wins.
            sent = [("2", m), (str(status), m + 1), (str(min(status, 1)), m + 1)]
            rows += [(f"L{loan}", month(m), s, None, "1", "1", at(t)) for s, t in sent]
    last = max(max(h) for h in history.values())
    want = set()
    for loan, h in history.items():
        default = min((m for m, s in h.items() if s >= 3), default=None)
        for m, status in h.items():
            if m <= last - 12 and (default is None or m < default):
                worst = max(s for k, s in h.items() if m - 6 < k <= m)
                late = sum(s >= 1 for k, s in h.items() if m - 12 < k <= m)
                want.add((loan, month(m), status, worst, late, int(default is not None and default - m <= 12)))
    got = early_warning_panel(spark.createDataFrame(rows, PERF)).collect()
    assert len(got) == len(want) > 50 and {tuple(r) for r in got} == want
    assert early_warning_panel(spark.createDataFrame([], PERF)).count() == 0


def test_losses_with_reversals_repeats_and_missing_amounts(spark):
    perf = spark.createDataFrame(
        [
            ("A", "201001", "3", None, "90000.00", "1", at(1)), ("A", "201002", "4", None, "80000.00", "2", at(2)),
            ("A", "201002", "4", None, "85000.00", "2", at(2)), ("A", "201003", "5", "09", "0.00", "3", at(3)),
            ("B", "201001", "0", "03", "abc", "1", at(1)), ("C", "201001", "0", "02", "1000.00", "1", at(1)), ("D", "201001", "9", None, "5.00", "1", at(1)),
        ],
        PERF,
    )
    rows = [
        (1, "A", "sale_proceeds", 50_000.0), (1, "A", "sale_proceeds", 50_000.0), (2, "A", "Sale_Proceeds ", -1_000.0), (3, "A", "mi_recovery", 5_000.0),
        (4, "A", "legal", 700.0), (5, "A", "taxes_insurance", None), (6, "B", "sale_proceeds", 10.0), (7, "C", "sale_proceeds", 10.0), (8, "D", "legal", 10.0),
    ]
    items = spark.createDataFrame([(i, loan, k, a, at(9)) for i, loan, k, a in rows], "item_id long, loan_sequence_number string, item_type string, amount double, posted_at timestamp")
    found = losses.loss_given_default(perf, items)
    loss = 85_000 + 700 - 54_000
    assert {tuple(r) for r in found.collect()} == {("A", 85_000.0, 54_000.0, 700.0, loss, loss / 85_000), ("B", None, 10.0, 0.0, None, None)}
    assert losses.portfolio_severity(found) == loss / 85_000
    assert losses.portfolio_severity(found.limit(0)) is None


def test_expected_losses_of_active_loans(spark):
    perf = spark.createDataFrame(
        [
            ("A", "201001", "0", None, "90.00", "1", at(5)), ("A", "201002", "0", None, "70.00", "2", at(2)), ("A", "201002", "0", None, "80.00", "2", at(3)),
            ("A", "201002", "0", None, "80.00", "2", at(3)), ("B", "201001", "0", "01", "10.00", "1", at(1)), ("C", "201001", "3", None, "10.00", "1", at(1)),
            ("D", "201001", "0", None, "n/a", "1", at(1)), ("E", "201001", "0", None, "10.00", "1", at(1)),
        ],
        PERF,
    )
    delivered = spark.createDataFrame([("A", at(1)), ("A", at(2)), ("A", at(2)), ("D", at(1)), ("E", at(1)), ("E", at(2))], "loan_sequence_number string, delivered_at timestamp")
    scores = [("A", at(1), 0.9), ("A", at(2), 0.25), ("A", at(2), 0.5), ("D", at(1), 0.5), ("E", at(1), 0.5)]  # the last delivery of E has no score
    latest = losses.latest_scores(delivered, spark.createDataFrame(scores, "LOAN_SEQUENCE_NUMBER string, delivered_at timestamp, probability double"))
    assert {tuple(r) for r in latest.collect()} == {("A", 0.5), ("D", 0.5)}
    got = {tuple(r) for r in losses.expected_losses(perf, latest, 0.25).collect()}
    assert got == {("A", 80.0, 0.5, 0.25, 10.0), ("D", 0.0, 0.5, 0.25, 0.0)}
    assert {r["expected_loss"] for r in losses.expected_losses(perf, latest, None).collect()} == {None}


def test_expected_loss_job_combines_scores_and_severity(spark, sf_mid):
    found = risk.expected_loss_job(spark, sf_mid).collect()
    severity = losses.portfolio_severity(risk.loss_given_default(spark, sf_mid))
    scores = {(r["LOAN_SEQUENCE_NUMBER"], round(r["probability"], 9)) for r in modeling.loan_default_scoring(spark, sf_mid).collect()}
    assert len(found) == len({r["loan_sequence_number"] for r in found}) > 100
    for r in found:
        assert (r["loan_sequence_number"], round(r["probability"], 9)) in scores
        assert r["severity"] == pytest.approx(severity) and r["expected_loss"] == pytest.approx(r["balance"] * r["probability"] * severity)


def newton(x, y, c=10.0):
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.append(np.ones(x.shape[1] - 1), 0.0)
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.lstsq(c * (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), c * x.T @ (p - y) + penalty * w, rcond=1e-15)[0]
    return w


def test_nested_fits_equal_separate_ones(spark):
    rng = np.random.default_rng(9)
    x, part = rng.normal(size=(600, 3)), np.arange(600) % 5
    y = (rng.random(600) < 1 / (1 + np.exp(-(x @ [1.0, -2.0, 0.5] + part / 3)))).astype(float)
    rows = spark.createDataFrame([(a.tolist(), float(b), int(k)) for a, b, k in zip(x, y, part)], "x array<double>, y double, part int")
    fits = models.fit_logistic_by_part(rows, 3, [1, 3, 5])
    for k, fit in fits.items():
        assert np.allclose([*fit.coefficients, fit.intercept], newton(x[part < k], y[part < k]), rtol=1e-7)


def test_backtest_equals_separate_fits_per_vintage(spark, sf_mid):
    rows = modeling.design_matrix(spark, sf_mid).collect()
    payment = dict(duckdb_rows(sf_mid, "SELECT DISTINCT loan_sequence_number, first_payment_date FROM loan_origination"))
    vintage = np.array([f"{p[:4]}Q{(int(p[4:]) + 2) // 3}" for p in (payment[r["LOAN_SEQUENCE_NUMBER"]] for r in rows)])
    x, y = np.array([r["features"] for r in rows]), np.array([float(r["label"]) for r in rows])
    found = {r["vintage"]: r for r in risk.vintage_backtest_job(spark, sf_mid).collect()}
    assert sorted(found) == sorted(set(vintage))[1:]
    for v, r in found.items():
        before, here = vintage < v, vintage == v
        assert (r["train_rows"], r["test_rows"]) == (before.sum(), here.sum())
        if len(set(y[before])) < 2:
            assert (r["accuracy"], r["f1"], r["auc"]) == (None, None, None)
            continue
        w = newton(x[before], y[before])
        p = 1 / (1 + np.exp(-(x[here] @ w[:-1] + w[-1])))
        assert r["accuracy"] == pytest.approx(np.mean((p > 0.5) == y[here]))
        good, bad = p[y[here] == 1], p[y[here] == 0]
        if len(good):
            assert r["auc"] == pytest.approx(np.mean((good[:, None] > bad) + 0.5 * (good[:, None] == bad)), abs=1e-3)
        else:
            assert r["auc"] is None
