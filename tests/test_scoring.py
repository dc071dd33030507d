"""The saved default model against a separate fit, and scores of single lines."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens import schema
from loanlens.operators import features, models
from loanlens.operators.scoring import DefaultModel
from loanlens.plans import scoring

MODEL = DefaultModel(
    {"OCCUPANCY_STATUS": ["I", "P"], "CHANNEL": ["R"], "LOAN_PURPOSE": []},
    ["CREDIT_SCORE", "DTI", "OCCUPANCY_STATUS_I", "OCCUPANCY_STATUS_P", "CHANNEL_R"],
    models.LogisticFit(np.array([-2.0, 0.01, 0.5, -0.25, 1.0]), 0.125),
)


def record(loan, **changes):
    row = dict(
        CREDIT_SCORE=700, FIRST_TIME_HOMEBUYER_FLAG="N", NUMBER_OF_UNITS=1, OCCUPANCY_STATUS="P", DTI=30, ORIGINAL_UPB=100_000,
        ORIGINAL_INTEREST_RATE=5.0, CHANNEL="R", LOAN_SEQUENCE_NUMBER=loan, LOAN_PURPOSE="P", ORIGINAL_LOAN_TERM=360, HARP_INDICATOR=None,
    )
    return tuple((row | changes)[name] for _, name, _ in schema.ORIGINATION_FIELDS)


def test_saved_model_scores_alone_and_ignores_unknown_levels(spark, tmp_path):
    MODEL.save(spark, f"{tmp_path}/model")
    MODEL.save(spark, f"{tmp_path}/model")
    model = DefaultModel.load(spark, f"{tmp_path}/model")
    columns = ", ".join(f"{name} {kind}" for _, name, kind in schema.ORIGINATION_FIELDS)
    rows = [record("A"), record("A"), record("B", OCCUPANCY_STATUS="S", CHANNEL="new"), record("C", CREDIT_SCORE=9999), record("D", DTI=None)]
    scored = model.score(spark.createDataFrame(rows, columns)).collect()
    scaled = (700 - 301) / (850 - 301)
    want = {"A": -2 * scaled + 0.3 - 0.25 + 1 + 0.125, "B": -2 * scaled + 0.3 + 0.125}
    assert sorted(r["LOAN_SEQUENCE_NUMBER"] for r in scored) == ["A", "A", "B"]
    for r in scored:
        assert r["probability"] == pytest.approx(1 / (1 + math.exp(-want[r["LOAN_SEQUENCE_NUMBER"]])), rel=1e-6)
        assert r["prediction"] == int(r["probability"] > 0.5)
    alone = model.score(spark.createDataFrame(rows[2:3], columns)).first()
    assert alone["probability"] == next(r["probability"] for r in scored if r["LOAN_SEQUENCE_NUMBER"] == "B")


def test_files_are_scored_from_a_path(spark, tmp_path):
    fields = [""] * 31
    for position, name, _ in schema.ORIGINATION_FIELDS:
        value = dict(zip([n for _, n, _ in schema.ORIGINATION_FIELDS], record("A")))[name]
        fields[position] = "" if value is None else str(value)
    os.makedirs(f"{tmp_path}/in")
    with open(f"{tmp_path}/in/orig_1.txt", "w") as f:
        f.write("|".join(fields) + "\nbad|line\n")
    MODEL.save(spark, f"{tmp_path}/model")
    scoring.score_delivery_files(spark, f"{tmp_path}/in", f"{tmp_path}/model", f"{tmp_path}/out", f"{tmp_path}/bad")
    assert [r[0] for r in spark.read.parquet(f"{tmp_path}/out").collect()] == ["A"]
    assert [(r["line_no"], r["reason"]) for r in spark.read.parquet(f"{tmp_path}/bad").collect()] == [(2, "short")]
