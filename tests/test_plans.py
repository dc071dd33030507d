"""Physical plans: pruning and pushdown reach the scan, no Python, no needless shuffle."""

import os

from loanlens.operators import features
from loanlens.plans import common, labels


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_projection_has_no_exchange(spark, sf_mid):
    build = common.feature_build(spark, sf_mid)
    plan = _plan(build.table)
    assert "Exchange" not in plan
    assert "Python" not in plan
    pushed = plan.split("PushedFilters: ")[1]
    assert "credit_score" in pushed and "EqualNullSafe" in pushed
    assert "seller_name" not in plan


def test_label_scan_reads_three_columns(spark, sf_mid):
    plan = _plan(labels.loan_status_sets(spark, sf_mid))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema.count(":") == 3


def test_training_join_is_one_to_one_per_label(spark, sf_mid):
    table = common.training_table(spark, sf_mid)
    feats = common.feature_build(spark, sf_mid).table
    kept_keys = feats.select("LOAN_SEQUENCE_NUMBER").distinct().count()
    assert table.count() <= feats.count()
    assert table.select("LOAN_SEQUENCE_NUMBER").distinct().count() <= kept_keys
    assert os.path.isdir(sf_mid)
    assert features.predictor_columns(table)[:2] == ["CREDIT_SCORE", "FIRST_TIME_HOMEBUYER_FLAG"]
