"""Early warning, losses and out-of-time tests of the default model."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import schema
from loanlens.functions import periods
from loanlens.functions import status as st
from loanlens.operators import dataset, early_warning, features, labels, losses, metrics, models
from loanlens.plans.labels import DEFAULT_LABELS_SQL, FIRST_DEFAULT_MONTH_SQL
from loanlens.plans.scoring import fit_default_model
from loanlens.sources import parquet, tables, workspace


def run_early_warning_panel(perf: DataFrame, output_path: str) -> None:
    parquet.write_table(early_warning.early_warning_panel(perf), output_path)


def early_warning_panel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the loan-month training table of the early-warning model."""
    out = f"{workspace.new_run_dir(spark, 'early-warning')}/panel"
    run_early_warning_panel(tables.monthly_performance(spark, base_dir), out)
    return spark.read.parquet(out)


def loss_given_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loss severity of every defaulted loan that was sold."""
    return losses.loss_given_default(tables.monthly_performance(spark, base_dir), tables.disposition_items(spark, base_dir))


def run_expected_losses(origination: DataFrame, perf: DataFrame, items: DataFrame, output_path: str) -> None:
    """Write the expected loss of every active loan, replacing earlier output."""
    severity = losses.portfolio_severity(losses.loss_given_default(perf, items))
    delivered = features.canonical_origination(origination, ["delivered_at"])
    scored = fit_default_model(origination, perf).score(delivered, ["delivered_at"])
    parquet.write_table(losses.expected_losses(perf, losses.latest_scores(origination, scored), severity), output_path)


def expected_loss_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected loss of active loans: balance times default probability times the portfolio's severity."""
    out = f"{workspace.new_run_dir(spark, 'expected-loss')}/losses"
    workspace.ensure_checkpoint_dir(spark)
    read = [f(spark, base_dir) for f in (tables.loan_origination, tables.monthly_performance, tables.disposition_items)]
    run_expected_losses(*read, out)
    return spark.read.parquet(out)


def vintage_backtest(origination: DataFrame, perf: DataFrame) -> DataFrame:
    """For each vintage but the first, how well the model does that learns from all earlier ones.

    All fits share their passes over the rows.  A vintage whose predecessors lack one of the labels has no
    model, and so no metrics.
    """
    spark = origination.sparkSession
    canonical = features.canonical_origination(origination, [periods.vintage("first_payment_date").alias("vintage")])
    cleaned = features.clean_canonical(canonical)
    table = features.feature_table(cleaned, features.fit_encoder(cleaned), keep=["vintage"])
    predictors = [c for c in features.predictor_columns(table) if c != "vintage"]
    joined = dataset.no_null_predictors(dataset.training_table(table, labels.default_labels(perf)), predictors)
    x = F.array(*[F.col(c).cast("double") for c in predictors])
    rows = joined.select("vintage", F.col(schema.LABEL).alias("label"), x.alias("x")).persist(StorageLevel.MEMORY_AND_DISK)

    counts = rows.groupBy("vintage").agg(F.count(F.lit(1)), F.sum("label")).orderBy("vintage").collect()  # one per quarter
    plan, n, positive = [], 0, 0
    for k, (vintage, here, defaults) in enumerate(counts):
        if k:
            plan.append((k, vintage, n, here, 0 < positive < n))
        n, positive = n + here, positive + defaults
    part = F.broadcast(spark.createDataFrame([(r[0], k) for k, r in enumerate(counts)], "vintage string, part int"))
    learn = rows.join(part, "vintage").select("x", F.col("label").cast("double").alias("y"), "part")
    fits = models.fit_logistic_by_part(learn, len(predictors), [k for k, *_, fitted in plan if fitted])

    weights = [(v, fits[k].coefficients.tolist(), fits[k].intercept) for k, v, *_ in plan if k in fits]
    fitted = F.broadcast(spark.createDataFrame(weights, "vintage string, w array<double>, b double"))
    margin = F.aggregate(F.zip_with("x", "w", lambda a, w: a * w), F.col("b"), lambda total, t: total + t)
    scored = models.with_class(rows.join(fitted, "vintage").select("vintage", "label", (1 / (1 + F.exp(-margin))).alias("probability")))
    tested = metrics.confusion_counts(scored, ["vintage"]).select(
        "vintage",
        ((F.col("tp") + F.col("tn")) / F.col("rows")).alias("accuracy"),
        metrics.f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"),
    )
    sizes = spark.createDataFrame([(v, n, here) for _, v, n, here, _ in plan], "vintage string, train_rows long, test_rows long")
    report = sizes.join(tested, "vintage", "left").join(metrics.roc_auc(scored, ["vintage"]), "vintage", "left")
    found = spark.createDataFrame(report.collect(), report.schema)  # one row per quarter
    rows.unpersist()
    return found


def vintage_backtest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-time test of the default model, vintage by vintage."""
    return vintage_backtest(tables.loan_origination(spark, base_dir), tables.monthly_performance(spark, base_dir))


# Equivalent SQL (DuckDB dialect) over the raw tables, as tests of the queries above.

_MONTH = "(CAST(substr({p}, 1, 4) AS INTEGER) * 12 + CAST(substr({p}, 5, 2) AS INTEGER))"
_M = _MONTH.replace("{p}", "monthly_reporting_period")

EARLY_WARNING_PANEL_SQL = f"""
WITH monthly AS (
  SELECT * FROM monthly_performance WHERE regexp_full_match(monthly_reporting_period, '[0-9]{{4}}(0[1-9]|1[0-2])')
), lm AS (
  SELECT loan_sequence_number, monthly_reporting_period, {_M} AS m, {st.lenient_sql("current_loan_delinquency_status")} AS months_delinquent
  FROM monthly
  QUALIFY row_number() OVER (PARTITION BY loan_sequence_number, monthly_reporting_period
                             ORDER BY received_at DESC, months_delinquent DESC) = 1
), d AS (
  SELECT loan_sequence_number, {_MONTH.replace("{p}", "default_period")} AS default_month
  FROM ({FIRST_DEFAULT_MONTH_SQL.replace("monthly_performance", "monthly")})
), b AS (
  SELECT *, MAX(months_delinquent) OVER (w RANGE BETWEEN 5 PRECEDING AND CURRENT ROW) AS worst_6m,
         COUNT_IF(months_delinquent >= 1) OVER (w RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS delinquent_12m
  FROM lm WINDOW w AS (PARTITION BY loan_sequence_number ORDER BY m)
)
SELECT b.loan_sequence_number, b.monthly_reporting_period, months_delinquent, worst_6m, CAST(delinquent_12m AS BIGINT) AS delinquent_12m,
       CAST(COALESCE(default_month - m <= 12, FALSE) AS INTEGER) AS defaults_12m
FROM b LEFT JOIN d ON b.loan_sequence_number = d.loan_sequence_number
WHERE m <= (SELECT MAX(m) FROM lm) - 12 AND (default_month IS NULL OR m < default_month)
"""

LOSS_GIVEN_DEFAULT_SQL = f"""
WITH labels AS ({DEFAULT_LABELS_SQL}), i AS (
  SELECT loan_sequence_number, lower(trim(item_type)) AS kind, COALESCE(amount, 0) AS amount FROM (SELECT DISTINCT * FROM disposition_items)
), s AS (
  SELECT loan_sequence_number, SUM(CASE WHEN kind IN ('sale_proceeds', 'mi_recovery') THEN amount ELSE 0 END) AS proceeds,
         SUM(CASE WHEN kind IN ('sale_proceeds', 'mi_recovery') THEN 0 ELSE amount END) AS expenses
  FROM i GROUP BY loan_sequence_number HAVING BOOL_OR(kind = 'sale_proceeds')
), b AS (
  SELECT loan_sequence_number, TRY_CAST(current_actual_upb AS DOUBLE) AS balance FROM monthly_performance
  WHERE TRY_CAST(current_actual_upb AS DOUBLE) > 0
  QUALIFY row_number() OVER (PARTITION BY loan_sequence_number ORDER BY monthly_reporting_period DESC, received_at DESC, balance DESC) = 1
)
SELECT l.LOAN_SEQUENCE_NUMBER AS loan_sequence_number, balance, proceeds, expenses,
       balance + expenses - proceeds AS loss, (balance + expenses - proceeds) / balance AS severity
FROM labels l JOIN s ON l.LOAN_SEQUENCE_NUMBER = s.loan_sequence_number
LEFT JOIN b ON l.LOAN_SEQUENCE_NUMBER = b.loan_sequence_number WHERE l.label = 1
"""
