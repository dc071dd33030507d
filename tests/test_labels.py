"""Ever-default labels on hand-built performance histories."""

import pytest

from loanlens.functions import status as st
from loanlens.operators import labels

SCHEMA = "loan_sequence_number string, current_loan_delinquency_status string, zero_balance_code string"

# (statuses, codes, expected label); each case is one loan's records.
CASES = [
    (["0", "1", "2"], [None], 0),
    (["0", "3", "0"], [None], 1),
    (["12"], [None], 1),
    (["R", "XX"], [None], 0),
    (["2.6", "3.0", "-4"], [None], 0),
    (["03"], [None], 1),
    ([None], [None], 0),
    (["0"], ["03"], 1),
    (["R"], ["06"], 1),
    ([None], ["09"], 1),
    (["0"], ["01", "02", "3"], 0),
    ([" 3 ", "+4"], [None], 1),
    (["99999999999999999999"], [None], 1),
    (["-99999999999999999999"], [None], 0),
    ([""], [" 03"], 0),
]


@pytest.fixture(scope="module")
def history(spark):
    rows = []
    for i, (statuses, codes, _) in enumerate(CASES):
        for s in statuses:
            for c in codes:
                rows.append((f"L{i:03d}", s, c))
    return spark.createDataFrame(rows, SCHEMA)


def test_default_labels(history):
    got = {r[0]: r[1] for r in labels.default_labels(history).collect()}
    assert got == {f"L{i:03d}": want for i, (_, _, want) in enumerate(CASES)}


def test_labels_ignore_order_and_repeats(spark, history):
    shuffled = history.unionAll(history).repartition(7).orderBy("current_loan_delinquency_status")
    a = sorted(labels.default_labels(history).collect())
    b = sorted(labels.default_labels(shuffled).collect())
    assert a == b


def test_label_equals_delinquent_or_adverse(history):
    lab = labels.default_labels(history)
    d = labels.ever_delinquent(history)
    z = labels.adverse_zero_balance(history)
    joined = lab.join(d, "LOAN_SEQUENCE_NUMBER").join(z, "LOAN_SEQUENCE_NUMBER").collect()
    for r in joined:
        assert r["label"] == int(r["delinquent_90"] or r["adverse"])


def test_label_types_and_never_null(history):
    lab = labels.default_labels(history)
    assert dict(lab.dtypes) == {"LOAN_SEQUENCE_NUMBER": "string", "label": "int"}
    assert lab.where("label IS NULL").count() == 0


def test_status_sets_keep_exact_text(spark):
    df = spark.createDataFrame(
        [("A", " 0", "3"), ("A", "0", "03"), ("A", None, None), ("B", None, None)], SCHEMA
    )
    got = {r[0]: (r[1], r[2]) for r in labels.status_sets(df).collect()}
    assert got == {"A": ([" 0", "0"], ["03", "3"]), "B": ([], [])}


def test_max_status_and_lenient_values(spark):
    df = spark.createDataFrame([("A", "R", None), ("A", "12", None), ("B", "XX", None)], SCHEMA)
    got = {r[0]: (r[1], r[2]) for r in labels.ever_delinquent(df).collect()}
    assert got == {"A": (True, 12), "B": (False, 0)}
    vals = {r["status"]: r["months"] for r in labels.lenient_status_values(df).collect()}
    assert vals == {"R": 0, "12": 12, "XX": 0}


def test_label_plan_has_no_python_and_one_exchange(history):
    plan = labels.default_labels(history)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_serious_delinquency_follows_the_pattern(spark):
    texts = {
        "0": False, "2": False, "3": True, " +3\t": True, "-7": False, "003": True, "99999999999999999999": True,
        "-99999999999999999999": False, "2.6": False, "3.0": False, "1e3": False, "4L": False, "\x013": False, "": False, "R": False, None: False,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "status string")
    got = {r[0]: r[1] for r in rows.select("status", st.is_serious_delinquency("status")).collect()}
    assert got == texts
