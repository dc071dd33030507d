"""Loading delivery files: counts, repeats across loads, reruns and stopped loads.  All lines are made up for the tests."""

import os

import pytest

from loanlens.plans import file_load
from tests.oracle import duckdb_rows, normalise, spark_rows

LINES = "file_name string, line_no long, line string"


def perf(loan, month="201101"):
    return f"{loan}|{month}|100.00|0|1|359|||||5.5"


def orig(loan, score="700"):
    return "|".join([score, "201101", "N", "204012", "", "0", "1", "P", "80", "30", "100000", "80", "5.5", "R", "N", "FRM", "CA", "SF", "90000", loan, "P", "360", "1", "", "", "", "", "", "", "", ""])


def counts(store):
    return {r[0]: tuple(r[1:]) for r in store.table("files").collect()}


@pytest.fixture
def store(spark, tmp_path):
    return file_load.DeliveryStore(spark, f"{tmp_path}/store")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_file_load_matches_equivalent_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    got = spark_rows(file_load.delivery_file_load(spark, base))
    assert got and normalise(got) == normalise(duckdb_rows(base, file_load.DELIVERY_FILE_LOAD_SQL))


def test_each_record_is_loaded_once(spark, store):
    lines = [
        ("perf_b.txt", 1, perf("L1")), ("perf_b.txt", 2, perf("L2")), ("perf_a.txt", 7, perf("L1") + "\r"), ("perf_a.txt", 9, perf("L1")),
        ("perf_a.txt", 10, ""), ("perf_a.txt", 11, "a|b"), ("perf_a.txt", 12, perf("l1")), ("orig_a.txt", 1, orig("L1")),
        ("orig_a.txt", 2, orig("L1", "abc")), ("orig_a.txt", 3, orig("L1")), ("notes.txt", 1, perf("L9")),
    ]
    store.load(spark.createDataFrame(lines, LINES))
    want = {"perf_a.txt": (5, 2, 1, 2), "perf_b.txt": (2, 1, 1, 0), "orig_a.txt": (3, 1, 1, 1)}
    assert counts(store) == want
    stored = store.table("performance").select("file_name", "line_no", "loan_sequence_number", "current_interest_rate")
    assert sorted(spark_rows(stored)) == [("perf_a.txt", 7, "L1", "5.5"), ("perf_a.txt", 12, "l1", "5.5"), ("perf_b.txt", 2, "L2", "5.5")]
    assert [(r["LOAN_SEQUENCE_NUMBER"], r["CREDIT_SCORE"]) for r in store.table("origination").collect()] == [("L1", 700)]
    bad = {(r["file_name"], r["line_no"], r["reason"]) for r in store.table("quarantine").collect()}
    assert bad == {("perf_a.txt", 10, "empty"), ("perf_a.txt", 11, "short"), ("orig_a.txt", 2, "type")}

    # Again, together with a new file that repeats stored records.
    more = [("perf_0.txt", 1, perf("L1")), ("perf_0.txt", 2, perf("L3"))]
    store.load(spark.createDataFrame(lines + more, LINES))
    assert counts(store) == want | {"perf_0.txt": (2, 1, 1, 0)}
    assert store.table("performance").count() == 4 and store.table("quarantine").count() == 3
    store.load(spark.createDataFrame(lines, LINES))
    assert counts(store) == want | {"perf_0.txt": (2, 1, 1, 0)}


def test_a_stopped_load_leaves_nothing_that_counts(spark, store, monkeypatch):
    lines = spark.createDataFrame([("perf_a.txt", 1, perf("L1")), ("perf_a.txt", 2, "")], LINES)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(file_load.F, "coalesce", stop)  # after the records are written, before the files are recorded
        with pytest.raises(RuntimeError):
            store.load(lines)
    assert store.table("performance").count() == 0 and counts(store) == {}
    store.load(lines)
    assert store.table("performance").count() == 1 and counts(store) == {"perf_a.txt": (2, 1, 0, 1)}


def test_text_files_are_loaded_from_a_path(spark, tmp_path):
    files = tmp_path / "delivered"
    files.mkdir()
    (files / "perf_1.txt").write_text("\n".join([perf("L2"), perf("L1"), "", perf("L2")]) + "\n")
    (files / "orig_1.txt").write_text(orig("L1") + "\n")
    found = file_load.load_delivery_files(spark, str(files), f"{tmp_path}/store")
    assert {tuple(r) for r in found.collect()} == {("perf_1.txt", 4, 2, 1, 1), ("orig_1.txt", 1, 1, 0, 0)}
    stored = file_load.DeliveryStore(spark, f"{tmp_path}/store").table("performance")
    assert {(r["loan_sequence_number"], r["line_no"]) for r in stored.collect()} == {("L2", 1), ("L1", 2)}
