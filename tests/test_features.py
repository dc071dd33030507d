"""Cleaning rules, scalar features and one-hot encoding on hand-built rows."""

import pytest
from pyspark.sql import Row

from loanlens.operators import cleaning, encoding, features

COLS = [
    "LOAN_SEQUENCE_NUMBER",
    "CREDIT_SCORE",
    "FIRST_TIME_HOMEBUYER_FLAG",
    "NUMBER_OF_UNITS",
    "OCCUPANCY_STATUS",
    "DTI",
    "ORIGINAL_UPB",
    "ORIGINAL_INTEREST_RATE",
    "CHANNEL",
    "LOAN_PURPOSE",
    "ORIGINAL_LOAN_TERM",
    "HARP_INDICATOR",
]
SCHEMA = (
    "LOAN_SEQUENCE_NUMBER string, CREDIT_SCORE long, FIRST_TIME_HOMEBUYER_FLAG string, NUMBER_OF_UNITS long, "
    "OCCUPANCY_STATUS string, DTI long, ORIGINAL_UPB long, ORIGINAL_INTEREST_RATE double, CHANNEL string, "
    "LOAN_PURPOSE string, ORIGINAL_LOAN_TERM long, HARP_INDICATOR string"
)
BASE = dict(
    CREDIT_SCORE=750, FIRST_TIME_HOMEBUYER_FLAG="N", NUMBER_OF_UNITS=1, OCCUPANCY_STATUS="P", DTI=30,
    ORIGINAL_UPB=200000, ORIGINAL_INTEREST_RATE=5.125, CHANNEL="R", LOAN_PURPOSE="P", ORIGINAL_LOAN_TERM=360,
    HARP_INDICATOR=None,
)

# (change to a valid row, kept?)
RULES = [
    ({"CREDIT_SCORE": 300}, False),
    ({"CREDIT_SCORE": 851}, False),
    ({"CREDIT_SCORE": 9999}, False),
    ({"CREDIT_SCORE": None}, False),
    ({"CREDIT_SCORE": 301}, True),
    ({"CREDIT_SCORE": 850}, True),
    ({"NUMBER_OF_UNITS": 0}, True),
    ({"NUMBER_OF_UNITS": 4}, True),
    ({"NUMBER_OF_UNITS": 5}, False),
    ({"NUMBER_OF_UNITS": 99}, False),
    ({"DTI": 998}, True),
    ({"DTI": 1000}, True),
    ({"DTI": 999}, False),
    ({"DTI": None}, False),
    ({"FIRST_TIME_HOMEBUYER_FLAG": "9"}, False),
    ({"OCCUPANCY_STATUS": "9"}, False),
    ({"CHANNEL": "9"}, False),
    ({"LOAN_PURPOSE": "9"}, False),
    ({"CHANNEL": " 9"}, True),
    ({"HARP_INDICATOR": "9"}, True),
    ({"FIRST_TIME_HOMEBUYER_FLAG": None}, True),
    ({"CHANNEL": None}, True),
]


def _rows(spark, changes):
    rows = []
    for i, change in enumerate(changes):
        r = dict(BASE, LOAN_SEQUENCE_NUMBER=f"L{i:03d}")
        r.update(change)
        rows.append(tuple(r[c] for c in COLS))
    return spark.createDataFrame(rows, SCHEMA)


def test_cleaning_rules(spark):
    df = _rows(spark, [c for c, _ in RULES])
    kept = {r[0] for r in features.clean_canonical(df).select("LOAN_SEQUENCE_NUMBER").collect()}
    assert kept == {f"L{i:03d}" for i, (_, ok) in enumerate(RULES) if ok}


def test_validity_report_counts(spark):
    df = _rows(spark, [c for c, _ in RULES])
    report = {r[0]: r[1] for r in cleaning.validity_report(df, cleaning.feature_column).collect()}
    assert report["total"] == len(RULES)
    assert report["kept"] == sum(ok for _, ok in RULES)
    assert report["credit_score"] == 4 and report["dti"] == 2 and report["number_of_units"] == 2


def test_feature_values(spark):
    df = _rows(
        spark,
        [
            {"CREDIT_SCORE": 301},
            {"CREDIT_SCORE": 750, "FIRST_TIME_HOMEBUYER_FLAG": "Y", "HARP_INDICATOR": "Y"},
            {"CREDIT_SCORE": 850, "FIRST_TIME_HOMEBUYER_FLAG": "y", "ORIGINAL_UPB": 0},
            {"FIRST_TIME_HOMEBUYER_FLAG": " Y", "CHANNEL": None},
        ],
    )
    table, enc = features.build_feature_table(df)
    got = {r["LOAN_SEQUENCE_NUMBER"]: r for r in table.collect()}
    assert got["L000"]["CREDIT_SCORE"] == 0.0
    assert abs(got["L001"]["CREDIT_SCORE"] - 0.817851) < 1e-6
    assert got["L002"]["CREDIT_SCORE"] == 1.0
    assert got["L001"]["FIRST_TIME_HOMEBUYER_FLAG"] == 1 and got["L001"]["HARP_INDICATOR"] == 1
    assert got["L002"]["FIRST_TIME_HOMEBUYER_FLAG"] == 0 and got["L003"]["FIRST_TIME_HOMEBUYER_FLAG"] == 0
    assert abs(got["L000"]["LOG_RATE_PROD_TERM"] - 17.992776) < 1e-6
    assert abs(got["L000"]["ORIGINAL_UPB"] - 12.206073) < 1e-6
    assert got["L002"]["ORIGINAL_UPB"] is None
    assert enc.level_map()["CHANNEL"] == ["R"]
    assert got["L003"]["CHANNEL_R"] == 0
    assert dict(table.dtypes)["CREDIT_SCORE"] == "float"


def test_one_hot_keeps_every_level_and_ignores_removed_rows(spark):
    df = _rows(spark, [{"CHANNEL": "B"}, {"CHANNEL": "C"}, {"CHANNEL": "T", "DTI": 999}, {"CHANNEL": "B"}])
    table, enc = features.build_feature_table(df)
    assert enc.output_columns() == ["OCCUPANCY_STATUS_P", "CHANNEL_B", "CHANNEL_C", "LOAN_PURPOSE_P"]
    assert "CHANNEL_T" not in table.columns
    for r in table.collect():
        assert r["CHANNEL_B"] + r["CHANNEL_C"] == 1
        assert r["OCCUPANCY_STATUS_P"] == 1


def test_encoder_refuses_too_many_levels(spark):
    df = spark.createDataFrame([Row(c=str(i)) for i in range(5)])
    with pytest.raises(ValueError):
        encoding.NamedOneHotEncoder(inputCols=["c"], maxLevels=3).fit(df)


def _line(fields: dict[int, str], n: int = 31) -> str:
    return "|".join(fields.get(i, "") for i in range(n))


def test_log_balance_non_positive_is_null(spark):
    df = _rows(spark, [{"ORIGINAL_UPB": -5}])
    table, _ = features.build_feature_table(df)
    assert table.first()["ORIGINAL_UPB"] is None
