"""The model queries against NumPy on the same design matrix, with few trees."""

import numpy as np
import pytest

from loanlens.plans import approx, file_report, modeling, performance
from loanlens.operators import features
from tests.oracle import duckdb_rows

TREES = 3


@pytest.fixture(scope="module")
def design(spark, sf_mid):
    rows = modeling.design_matrix(spark, sf_mid).collect()
    x, y = np.array([r["features"] for r in rows]), np.array([r["label"] for r in rows])
    return [r["LOAN_SEQUENCE_NUMBER"] for r in rows], x, y, np.array([r["split"] == "train" for r in rows])


def newton(x, y, c=10.0):
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.append(np.ones(x.shape[1] - 1), 0.0)
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.lstsq(c * (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), c * x.T @ (p - y) + penalty * w, rcond=1e-15)[0]
    return w


def probabilities(x, w):
    return 1 / (1 + np.exp(-(x @ w[:-1] + w[-1])))


def axes(x):
    values, vectors = np.linalg.eigh(np.cov(x, rowvar=False))
    top = vectors[:, np.argsort(-values)[:5]]
    return top * np.sign(top[np.abs(top).argmax(axis=0), range(5)]), np.sort(values)[::-1][:5]


def auc(p, y):
    good, bad = p[y == 1], p[y == 0]
    return np.mean((good[:, None] > bad) + 0.5 * (good[:, None] == bad))


def by_loan(rows, value="probability"):
    return sorted((r["LOAN_SEQUENCE_NUMBER"], r[value]) for r in rows)


def same(found, loans, values, **tolerance):
    want = sorted(zip(loans, values))
    return [f[0] for f in found] == [w[0] for w in want] and np.allclose([f[1] for f in found], [w[1] for w in want], **tolerance)


def test_logistic_queries(spark, sf_mid, design):
    loans, x, y, train = design
    w = newton(x[train], y[train])
    fitted = [r["coefficient"] for r in modeling.logistic_regression_fit(spark, sf_mid).collect()]
    assert np.allclose(fitted, w, rtol=1e-4, atol=1e-6)
    p = probabilities(x, w)
    predicted = modeling.logistic_predictions(spark, sf_mid).collect()
    assert same(by_loan(predicted), loans, p, rtol=1e-4)
    assert all(r["prediction"] == (r["probability"] > 0.5) for r in predicted)
    scored = dict(by_loan(modeling.loan_default_scoring(spark, sf_mid).collect()))
    assert all(scored[loan] > 0 for loan in loans) and len(scored) >= len(set(loans))

    deciles = modeling.probability_calibration_deciles(spark, sf_mid).orderBy("decile").collect()
    order = np.argsort(p[~train], kind="stable")
    parts = np.array_split(order, 10)
    assert [r["rows"] for r in deciles] == [len(k) for k in parts]
    assert np.allclose([r["mean_probability"] for r in deciles], [p[~train][k].mean() for k in parts], rtol=1e-3)
    bins = modeling.score_separation_by_label(spark, sf_mid).collect()
    assert len(bins) == 200 and sum(r["loans"] for r in bins) == (~train).sum()
    low = {r["label"]: r["loans"] for r in bins if r["bin"] == 0}
    assert all(abs(low[k] - (p[~train & (y == k)] < 0.01).sum()) <= 1 for k in (0, 1))


def test_principal_component_queries(spark, sf_mid, design):
    loans, x, y, train = design
    loadings, variances = axes(x[train])
    found = np.array([(r["loading"], r["variance"]) for r in modeling.pca_axes(spark, sf_mid).orderBy("component").collect()])
    assert np.allclose(np.unique(found[:, 1])[::-1], variances, rtol=1e-6)
    assert np.allclose(np.sort(np.abs(found[: x.shape[1], 0])), np.sort(np.abs(loadings[:, 0])), atol=1e-6)
    z = (x - x[train].mean(axis=0)) @ loadings
    projected = modeling.pca_projection(spark, sf_mid).collect()
    for k in range(5):
        assert same(by_loan(projected, f"pc{k + 1}"), loans, z[:, k], atol=1e-5)
    p = probabilities(z, newton(z[train], y[train]))
    assert same(by_loan(modeling.logistic_on_pca_predictions(spark, sf_mid).collect()), loans, p, rtol=1e-3)


def test_boosted_tree_queries(spark, sf_mid, design):
    loans, _, y, train = design
    for query in (modeling.boosted_tree_predictions, modeling.boosted_trees_on_pca_predictions):
        rows = query(spark, sf_mid, trees=TREES).collect()
        assert sorted(r["LOAN_SEQUENCE_NUMBER"] for r in rows) == sorted(loans)
        assert all(0 <= r["probability"] <= 1 and r["prediction"] == (r["probability"] > 0.5) for r in rows)
        learned = [(r["probability"], r["label"]) for r in rows if r["split"] == "train"]
        assert auc(*map(np.array, zip(*learned))) > 0.7
    importance = modeling.boosted_tree_feature_importance(spark, sf_mid, trees=TREES).collect()
    assert sum(r["importance"] for r in importance) == pytest.approx(1) and min(r["importance"] for r in importance) >= 0


def test_comparison_queries_report_the_predictions(spark, sf_mid, design):
    loans, x, y, train = design
    p = {"Logistic Regression": probabilities(x, newton(x[train], y[train]))}
    boosted = {r["LOAN_SEQUENCE_NUMBER"]: r["probability"] for r in modeling.boosted_tree_predictions(spark, sf_mid, trees=TREES).collect()}
    p["Boosted Trees"] = np.array([boosted[loan] for loan in loans])
    table = {(r["model"], r["metric"]): r["value"] for r in modeling.model_metrics_table(spark, sf_mid, trees=TREES).collect()}
    job = {(r["model"], r["metric"]): r["value"] for r in modeling.model_comparison_job(spark, sf_mid, trees=TREES).collect()}
    assert len(table) == 6 and table == pytest.approx(job)
    cells = {(r["model"], r["label"], r["prediction"]): r["n"] for r in modeling.model_confusion_table(spark, sf_mid, trees=TREES).collect()}
    refreshed = modeling.default_model_refresh(spark, sf_mid, trees=TREES).collect()
    assert {(r["model"], r["label"], r["prediction"]): r["n"] for r in refreshed} == cells
    areas = {r["model"]: r["auc"] for r in modeling.model_roc_auc(spark, sf_mid, trees=TREES).collect()}
    for model, q in p.items():
        right = (q > 0.5) == y
        tp, wrong = ((q > 0.5) & (y == 1) & ~train).sum(), (~right & ~train).sum()
        want = {"train_score": right[train].mean(), "test_score": right[~train].mean(), "f1": 2 * tp / max(2 * tp + wrong, 1)}
        assert {k: table[model, k] for k in want} == pytest.approx(want)
        assert cells[model, 1, 1] == tp and sum(n for (m, *_), n in cells.items() if m == model) == (~train).sum()
        assert areas[model] == pytest.approx(auc(q[~train], y[~train]), abs=1e-3)


def test_comparison_on_components_reports_six_metrics(spark, sf_mid, design):
    loans, x, y, train = design
    z = (x - x[train].mean(axis=0)) @ axes(x[train])[0]
    right = (probabilities(z, newton(z[train], y[train])) > 0.5) == y
    found = {(r["model"], r["metric"]): r["value"] for r in modeling.model_comparison_pca_job(spark, sf_mid, trees=TREES).collect()}
    assert len(found) == 6 and found["Logistic Regression", "test_score"] == pytest.approx(right[~train].mean())


def test_median_dti_is_close_to_the_exact_one(spark, sf_mid):
    kept = "credit_score BETWEEN 301 AND 850 AND number_of_units < 5 AND dti <> 999"
    passing = " AND ".join(f"{c} IS DISTINCT FROM '9'" for c in ("first_time_homebuyer_flag", "occupancy_status", "channel", "loan_purpose"))
    sql = f"SELECT channel, quantile_disc(dti, [0.5, 0.9]) FROM loan_origination WHERE {kept} AND {passing} GROUP BY channel"
    exact = dict(duckdb_rows(sf_mid, sql))
    found = {r["channel"]: [r["dti_median"], r["dti_p90"]] for r in approx.approx_median_dti_by_channel(spark, sf_mid).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(a - b) <= 1 for k in exact for a, b in zip(found[k], exact[k]))


def line(loan, score):
    # A made-up origination record in the file layout.
    return f"{score}|201101|N|204012||0|1|P|80|30|{100_000 + 1000 * score}|80|5.5|R|N|FRM|CA|SF|90000|{loan}|P|360|1||||||||"


@pytest.mark.parametrize("defaults", [0, 1, 7])
def test_report_from_text_files(spark, tmp_path, defaults):
    """Every so many loans default: none, all, or one in seven."""
    bad = [defaults > 0 and i % defaults == 0 for i in range(60)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "orig_1.txt").write_text("\n".join(line(f"L{i}", 400 if b else 800) for i, b in enumerate(bad)) + "\nbad|line\n")
    (tmp_path / "in" / "perf_1.txt").write_text("\n".join(f"L{i}|201101|1.00|{3 * b}|1|359|||||5.5" for i, b in enumerate(bad)) + "\nbad|line\n")
    for _ in range(2):  # a second run replaces the first
        file_report.run_report_from_files(spark, f"{tmp_path}/in", f"{tmp_path}/run", trees=TREES)
    found = {(r["model"], r["metric"]): r["value"] for r in spark.read.parquet(f"{tmp_path}/run/report/metrics").collect()}
    assert found == {(m, k): 0.0 if k == "f1" and not defaults else 1.0 for m in ("Logistic Regression", "Boosted Trees") for k in file_report.METRICS}
    assert spark.read.parquet(f"{tmp_path}/run/report/confusion").count() == 8
    assert spark.read.parquet(f"{tmp_path}/run/quarantine.parquet").count() == spark.read.parquet(f"{tmp_path}/run/performance_quarantine.parquet").count() == 1


def test_report_without_loans_is_null(spark, tmp_path):
    file_report.run_report_from_lines(spark.createDataFrame([], "file_name string, line_no long, line string"), f"{tmp_path}/run")
    found = spark.read.parquet(f"{tmp_path}/run/report/metrics").collect()
    assert len(found) == 6 and {r["value"] for r in found} == {None}


def test_archive_year_without_records_is_empty(spark, tmp_path):
    columns = ", ".join(f"{c} {'timestamp' if c == 'received_at' else 'string'}" for c in performance.ARCHIVE_COLUMNS)
    performance.write_archive(spark.createDataFrame([("L", "201001", "1", "0", None, None)], columns), f"{tmp_path}/archive")
    assert performance.read_archive_year(spark, f"{tmp_path}/archive", "2012").count() == 0
    assert performance.read_archive_year(spark, f"{tmp_path}/archive", "2010").count() == 1
