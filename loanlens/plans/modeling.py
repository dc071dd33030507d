"""Modelling: training table, split, design matrix, fitted models and their metrics.

The design matrix is built once per run and its training rows are cached,
since each fit passes over them many times; everything else is a lazy plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens import schema
from loanlens.operators import boosted_trees, dataset, features, metrics, models
from loanlens.operators.ranking import with_row_index
from loanlens.operators.reports import MetricsTable
from loanlens.plans import common
from loanlens.plans.features import DELIVERED_LEVELS, FEATURE_TABLE_SQL, VALID_ORIGINATION_SQL, run_feature_job
from loanlens.plans.labels import DEFAULT_LABELS_SQL, run_label_job
from loanlens.sources import parquet, tables, workspace

LOGISTIC = "Logistic Regression"
BOOSTED = "Boosted Trees"
RULE = "Score Rule"
ALL_NEGATIVE = "All Negative"
# Stand-in predictor: decline loans with a raw credit score at or below this.
RULE_SCORE_CUTOFF = 660
# Cut-offs of the credit-score sweep.
SWEEP_CUTOFFS = list(range(580, 801, 20))

ID_COLUMNS = [schema.KEY, "split", schema.LABEL]


# ---------------------------------------------------------------- tables


def run_training_table_job(features_df: DataFrame, labels_df: DataFrame, output_path: str) -> None:
    parquet.write_table(dataset.training_table(features_df, labels_df), output_path)


def training_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Join features to labels, tag the split and write the modelling table."""
    out = f"{workspace.new_run_dir(spark, 'training')}/training.parquet"
    build = common.feature_build(spark, base_dir)
    run_training_table_job(build.table, common.label_table(spark, base_dir), out)
    return spark.read.parquet(out)


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    keys = common.training_table(spark, base_dir).select(schema.KEY).distinct()
    bucket = dataset.split_bucket(schema.KEY)
    return keys.select(schema.KEY, bucket.alias("bucket"), dataset.split_name(bucket).alias("split"))


def split_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = common.training_table(spark, base_dir).groupBy("split", schema.LABEL).agg(
        F.count(F.lit(1)).alias("rows")
    )
    # At most four cells, so the per-split total is a cheap window.
    total = F.sum("rows").over(Window.partitionBy("split"))
    return counts.select("split", schema.LABEL, "rows", (F.col("rows") / total).alias("share"))


def design_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered predictor array and label of each joined row with no missing predictor."""
    train = common.training_table(spark, base_dir)
    preds = features.predictor_columns(train)
    rows = dataset.no_null_predictors(train, preds)
    return rows.select(*ID_COLUMNS, F.array(*[F.col(c).cast("double") for c in preds]).alias("features"))


# ---------------------------------------------------------------- rule models


def _rule_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = common.raw_score_training_table(spark, base_dir)
    return rows.select(
        *ID_COLUMNS,
        F.col("RAW_CREDIT_SCORE").alias("credit_score"),
        (F.col("RAW_CREDIT_SCORE") <= RULE_SCORE_CUTOFF).cast("int").alias("prediction"),
    )


def rule_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.accuracy_by_split(_rule_rows(spark, base_dir))


def rule_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    test = _rule_rows(spark, base_dir).where(F.col("split") == "test")
    return metrics.f1_table(test)


def rule_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    test = _rule_rows(spark, base_dir).where(F.col("split") == "test")
    return metrics.confusion_matrix(test)


def rule_metrics_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics of the score rule written through the report sink, table and text."""
    sink = MetricsTable(spark, workspace.new_run_dir(spark, "rule-report"))
    sink.reset()
    sink.add_metrics(metrics.metrics_report(_rule_rows(spark, base_dir).withColumn("model", F.lit(RULE))))
    sink.write_text()
    return sink.metrics()


def all_negative_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = common.training_table(spark, base_dir).select(
        *ID_COLUMNS, F.lit(0).alias("prediction"), F.lit(ALL_NEGATIVE).alias("model")
    )
    return metrics.metrics_report(rows)


def credit_score_cutoff_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall and F1 of 'decline at or below c' for each cut-off, on test rows.

    Test rows are first reduced to counts per distinct raw score (a few
    hundred values), and only that small table is expanded over cut-offs.
    """
    test = _rule_rows(spark, base_dir).where(F.col("split") == "test")
    per_score = test.groupBy("credit_score").agg(
        F.count_if(F.col(schema.LABEL) == 1).alias("pos"), F.count_if(F.col(schema.LABEL) == 0).alias("neg")
    )
    swept = per_score.select(
        "credit_score", "pos", "neg", F.explode(F.array(*[F.lit(c) for c in SWEEP_CUTOFFS])).alias("cutoff")
    )
    agg = swept.groupBy("cutoff").agg(
        F.sum(F.when(F.col("credit_score") <= F.col("cutoff"), F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("credit_score") <= F.col("cutoff"), F.col("neg")).otherwise(0)).alias("fp"),
        F.sum("pos").alias("all_pos"),
    )
    tp, fp = F.col("tp"), F.col("fp")
    fn = F.col("all_pos") - tp
    return agg.select(
        F.col("cutoff").cast("int").alias("cutoff"),
        tp.cast("long").alias("tp"),
        fp.cast("long").alias("fp"),
        fn.cast("long").alias("fn"),
        metrics._ratio(tp, tp + fp).alias("precision"),
        metrics._ratio(tp, tp + fn).alias("recall"),
        metrics.f1_from_counts(tp, fp, fn).alias("f1"),
    )


# ---------------------------------------------------------------- fitted models


@dataclass
class Design:
    """Assembled modelling rows and the predictor names, train rows cached."""

    rows: DataFrame
    train: DataFrame
    predictors: list[str]
    n_train: int

    def release(self) -> None:
        self.train.unpersist()


def build_design(train_table: DataFrame) -> Design:
    preds = features.predictor_columns(train_table)
    rows = dataset.assemble(train_table, preds).select(*ID_COLUMNS, "features")
    train = rows.where(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    n_train = train.count()
    return Design(rows=rows, train=train, predictors=preds, n_train=n_train)


def design(spark: SparkSession, base_dir: str) -> Design:
    workspace.ensure_checkpoint_dir(spark)
    return build_design(common.training_table(spark, base_dir))


def logistic_regression_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    d = design(spark, base_dir)
    model = models.fit_logistic(d.train, n_train=d.n_train)
    d.release()
    coefs = [(name, float(w)) for name, w in zip(d.predictors, model.coefficients)]
    coefs.append(("(intercept)", float(model.intercept)))
    return spark.createDataFrame(coefs, "feature string, coefficient double")


def logistic_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    d = design(spark, base_dir)
    model = models.fit_logistic(d.train, n_train=d.n_train)
    d.release()
    return models.predict(model, d.rows, ID_COLUMNS)


def boosted_tree_predictions(spark: SparkSession, base_dir: str, trees: int = models.DEFAULT_TREES) -> DataFrame:
    d = design(spark, base_dir)
    model = models.fit_boosted_trees(d.train, trees=trees)
    d.release()
    return models.predict(model, d.rows, ID_COLUMNS)


def boosted_tree_feature_importance(spark: SparkSession, base_dir: str, trees: int = models.DEFAULT_TREES) -> DataFrame:
    """Normalised split-gain importance of each predictor in the fitted boosted trees."""
    d = design(spark, base_dir)
    model = models.fit_boosted_trees(d.train, trees=trees)
    d.release()
    imp = model.featureImportances.toArray()
    rows = [(i + 1, name, float(imp[i])) for i, name in enumerate(d.predictors)]
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def second_order_boosted_trees(spark: SparkSession, base_dir: str, trees: int = models.DEFAULT_TREES) -> DataFrame:
    """Fit second-order boosted trees on the training rows, save them, and return the saved nodes."""
    d = design(spark, base_dir)
    fitted = boosted_trees.fit_trees(d.train, d.predictors, trees)
    d.release()
    path = workspace.new_run_dir(spark, "boosted-tree-model")
    fitted.save(spark, path)
    return spark.read.schema(boosted_trees.TREE_COLUMNS).parquet(path)


def _pca(d: Design, k: int = models.DEFAULT_PCA_COMPONENTS) -> models.PcaFit:
    return models.fit_pca(d.train, k=k)


def pca_axes(spark: SparkSession, base_dir: str) -> DataFrame:
    d = design(spark, base_dir)
    fit = _pca(d)
    d.release()
    rows = [
        (j + 1, name, float(fit.axes[i, j]), float(fit.variances[j]))
        for j in range(fit.axes.shape[1])
        for i, name in enumerate(d.predictors)
    ]
    return spark.createDataFrame(rows, "component int, feature string, loading double, variance double")


PC_COLUMNS = [f"pc{i}" for i in range(1, models.DEFAULT_PCA_COMPONENTS + 1)]


def _projected(d: Design) -> DataFrame:
    return _pca(d).project(d.rows)


def pca_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    d = design(spark, base_dir)
    out = _projected(d).select(*ID_COLUMNS, *PC_COLUMNS)
    d.release()
    return out


def _pca_design(d: Design) -> Design:
    proj = _projected(d)
    rows = VectorAssembler(inputCols=PC_COLUMNS, outputCol="features").transform(
        proj.select(*ID_COLUMNS, *PC_COLUMNS)
    ).select(*ID_COLUMNS, "features")
    d.release()
    train = rows.where(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    return Design(rows=rows, train=train, predictors=PC_COLUMNS, n_train=train.count())


def logistic_on_pca_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _pca_design(design(spark, base_dir))
    model = models.fit_logistic(d.train, n_train=d.n_train)
    d.release()
    return models.predict(model, d.rows, ID_COLUMNS)


def boosted_trees_on_pca_predictions(spark: SparkSession, base_dir: str, trees: int = models.DEFAULT_TREES) -> DataFrame:
    d = _pca_design(design(spark, base_dir))
    model = models.fit_boosted_trees(d.train, trees=trees)
    d.release()
    return models.predict(model, d.rows, ID_COLUMNS)


def compare_models(d: Design, trees: int = models.DEFAULT_TREES) -> DataFrame:
    """Predictions of both models on every design row, tagged with the model name; one pass over the rows."""
    lr = models.fit_logistic(d.train, n_train=d.n_train)
    gbt = models.fit_boosted_trees(d.train, trees=trees)
    d.release()
    boosted = gbt.transform(d.rows).select(*ID_COLUMNS, "features", models.positive_probability().alias("boosted"))
    by_model = [(LOGISTIC, "probability"), (BOOSTED, "boosted")]
    each = F.array(*[F.struct(F.col(p).alias("probability"), F.lit(name).alias("model")) for name, p in by_model])
    scored = lr.transform(boosted).select(*ID_COLUMNS, F.explode(each).alias("by_model")).select(*ID_COLUMNS, "by_model.*")
    return models.with_class(scored)


def model_metrics_table(spark: SparkSession, base_dir: str, trees: int = models.DEFAULT_TREES) -> DataFrame:
    return metrics.metrics_report(compare_models(design(spark, base_dir), trees))


def model_confusion_table(spark: SparkSession, base_dir: str, trees: int = models.DEFAULT_TREES) -> DataFrame:
    preds = compare_models(design(spark, base_dir), trees)
    return metrics.confusion_matrix(preds.where(F.col("split") == "test"), ["model"])


def model_roc_auc(spark: SparkSession, base_dir: str, trees: int = models.DEFAULT_TREES) -> DataFrame:
    preds = compare_models(design(spark, base_dir), trees)
    return metrics.roc_auc(preds.where(F.col("split") == "test"), ["model"])


def write_comparison(preds: DataFrame, sink: MetricsTable) -> None:
    """Write metrics and test confusion rows to the emptied report tables."""
    preds = preds.persist(StorageLevel.MEMORY_AND_DISK)
    sink.add_metrics(metrics.metrics_report(preds))
    sink.add_confusion(metrics.confusion_matrix(preds.where(F.col("split") == "test"), ["model"]))
    sink.write_text()
    preds.unpersist()


def model_comparison_job(spark: SparkSession, base_dir: str, trees: int = models.DEFAULT_TREES) -> DataFrame:
    sink = MetricsTable(spark, workspace.new_run_dir(spark, "model-comparison"))
    sink.reset()
    write_comparison(compare_models(design(spark, base_dir), trees), sink)
    return sink.metrics()


def model_comparison_pca_job(spark: SparkSession, base_dir: str, trees: int = models.DEFAULT_TREES) -> DataFrame:
    sink = MetricsTable(spark, workspace.new_run_dir(spark, "model-comparison-pca"))
    sink.reset()
    write_comparison(compare_models(_pca_design(design(spark, base_dir)), trees), sink)
    return sink.metrics()


def default_model_refresh(
    spark: SparkSession, base_dir: str, run_dir: str | None = None, trees: int = models.DEFAULT_TREES
) -> DataFrame:
    """Label table, feature table, then the model comparison on what was written.

    All steps write below `run_dir` (default: a fresh folder) and replace what they wrote there before.
    """
    run = run_dir or workspace.new_run_dir(spark, "refresh")
    workspace.ensure_checkpoint_dir(spark)
    label_path, feature_path = f"{run}/label.parquet", f"{run}/feature.parquet"
    run_label_job(tables.monthly_performance(spark, base_dir), label_path)
    run_feature_job(common.canonical_origination(spark, base_dir), feature_path)
    train = dataset.training_table(spark.read.parquet(feature_path), spark.read.parquet(label_path))
    sink = MetricsTable(spark, f"{run}/report")
    sink.reset()
    write_comparison(compare_models(build_design(train), trees), sink)
    return sink.confusion()


def loan_default_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the logistic model on training rows and score every cleaned origination row."""
    build = common.feature_build(spark, base_dir)
    d = build_design(dataset.training_table(build.table, common.label_table(spark, base_dir)))
    model = models.fit_logistic(d.train, n_train=d.n_train)
    d.release()
    preds = features.predictor_columns(build.table)
    rows = dataset.assemble(build.table, preds)
    scored = models.predict(model, rows, [schema.KEY])
    out = f"{workspace.new_run_dir(spark, 'scores')}/scores.parquet"
    parquet.write_table(scored, out)
    return spark.read.parquet(out)


def probability_calibration_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean predicted and observed default rate in ten equal-count probability bands of test rows.

    Rows are ordered by (probability, loan number) with a distributed ranking,
    never by a single-partition window, so the report scales with the test set.
    """
    test = logistic_predictions(spark, base_dir).where(F.col("split") == "test")
    indexed = with_row_index(test, ["probability", schema.KEY])
    q = F.floor(F.col("n_rows") / 10)
    r = F.col("n_rows") % 10
    i = F.col("row_index")
    # ntile(10): the first n % 10 groups hold one row more than the others.
    decile = F.when(i < r * (q + 1), F.floor(i / (q + 1))).otherwise(r + F.floor((i - r * (q + 1)) / q)) + 1
    return indexed.groupBy(decile.cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col(schema.LABEL).cast("double")).alias("observed_rate"),
    )


def score_separation(predictions: DataFrame, bins: int = 100) -> DataFrame:
    """Predictions per true label and probability bin, with their share of the label; empty bins included."""
    spark = predictions.sparkSession
    bin_ = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    counts = predictions.groupBy(F.col(schema.LABEL).cast("int").alias("label"), bin_.alias("bin")).agg(F.count(F.lit(1)).alias("loans"))
    grid = spark.range(2 * bins).select(
        F.floor(F.col("id") / bins).cast("int").alias("label"), (F.col("id") % bins).cast("int").alias("bin")
    )
    loans = F.coalesce("loans", F.lit(0)).cast("long")
    total = F.sum("loans").over(Window.partitionBy("label"))  # `bins` rows per label
    share = F.when(total > 0, F.col("loans") / total).otherwise(0.0)
    return grid.join(counts, ["label", "bin"], "left").withColumn("loans", loans).withColumn("share", share)


def score_separation_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the logistic model's probabilities separate defaulted from other loans on test rows."""
    return score_separation(logistic_predictions(spark, base_dir).where(F.col("split") == "test"))


# Equivalent SQL (DuckDB dialect) over the raw tables, as tests of the queries above.

JOINED_LOANS_SQL = f"""
WITH labels AS ({DEFAULT_LABELS_SQL}),
kept AS (SELECT * FROM loan_origination WHERE {VALID_ORIGINATION_SQL})
SELECT k.loan_sequence_number AS LOAN_SEQUENCE_NUMBER, l.label, k.credit_score,
       CAST('0x' || substr(md5('42:' || k.loan_sequence_number), 1, 8) AS BIGINT) % 10000 AS bucket,
       CASE WHEN CAST('0x' || substr(md5('42:' || k.loan_sequence_number), 1, 8) AS BIGINT) % 10000 < 3000
            THEN 'test' ELSE 'train' END AS split
FROM kept k JOIN labels l ON k.loan_sequence_number = l.LOAN_SEQUENCE_NUMBER
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT DISTINCT LOAN_SEQUENCE_NUMBER, bucket, split FROM ({JOINED_LOANS_SQL})
"""

SPLIT_LABEL_COUNTS_SQL = f"""
SELECT split, label, COUNT(*) AS rows, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY split) AS share
FROM ({JOINED_LOANS_SQL}) GROUP BY split, label
"""

RULE_ACCURACY_SQL = f"""
SELECT split, COUNT(*) AS rows, AVG(CASE WHEN CAST(credit_score <= 660 AS INTEGER) = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({JOINED_LOANS_SQL}) GROUP BY split
"""

RULE_F1_SQL = f"""
WITH t AS (SELECT label, CAST(credit_score <= 660 AS INTEGER) AS p FROM ({JOINED_LOANS_SQL}) WHERE split = 'test'),
c AS (SELECT COUNT_IF(label = 1 AND p = 1) AS tp, COUNT_IF(label = 0 AND p = 1) AS fp,
             COUNT_IF(label = 1 AND p = 0) AS fn FROM t)
SELECT tp, fp, fn, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1 FROM c
"""

RULE_CONFUSION_MATRIX_SQL = f"""
WITH t AS (SELECT label, CAST(credit_score <= 660 AS INTEGER) AS p FROM ({JOINED_LOANS_SQL}) WHERE split = 'test'),
grid AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(label, prediction)),
cells AS (
  SELECT g.label, g.prediction, COUNT(t.label) AS n
  FROM grid g LEFT JOIN t ON t.label = g.label AND t.p = g.prediction
  GROUP BY g.label, g.prediction
)
SELECT label, prediction, n,
       CASE WHEN SUM(n) OVER (PARTITION BY label) = 0 THEN 0.0 ELSE n / SUM(n) OVER (PARTITION BY label) END AS rate
FROM cells
"""

ALL_NEGATIVE_BASELINE_SQL = f"""
SELECT 'All Negative' AS model, 'train_score' AS metric, AVG(CASE WHEN label = 0 THEN 1.0 ELSE 0.0 END) AS value
FROM ({JOINED_LOANS_SQL}) WHERE split = 'train'
UNION ALL
SELECT 'All Negative', 'test_score', AVG(CASE WHEN label = 0 THEN 1.0 ELSE 0.0 END)
FROM ({JOINED_LOANS_SQL}) WHERE split = 'test'
UNION ALL SELECT 'All Negative', 'f1', 0.0
"""

CREDIT_SCORE_CUTOFF_SWEEP_SQL = f"""
WITH t AS (SELECT label, credit_score FROM ({JOINED_LOANS_SQL}) WHERE split = 'test'),
c AS (SELECT CAST(range AS INTEGER) AS cutoff FROM range(580, 801, 20)),
k AS (
  SELECT c.cutoff, COUNT_IF(t.label = 1 AND t.credit_score <= c.cutoff) AS tp,
         COUNT_IF(t.label = 0 AND t.credit_score <= c.cutoff) AS fp,
         COUNT_IF(t.label = 1 AND t.credit_score > c.cutoff) AS fn
  FROM c, t GROUP BY c.cutoff
)
SELECT cutoff, tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM k
"""

_ONE_HOT_NAMES = [f"{c}_{v}" for c, vs in DELIVERED_LEVELS.items() for v in vs]
_PREDICTORS_SQL = [
    "CREDIT_SCORE", "FIRST_TIME_HOMEBUYER_FLAG", "NUMBER_OF_UNITS", "DTI", "ORIGINAL_INTEREST_RATE",
    "ORIGINAL_LOAN_TERM", *_ONE_HOT_NAMES, "LOG_RATE_PROD_TERM", "ORIGINAL_UPB",
]

TRAINING_TABLE_SQL = f"""
WITH labels AS ({DEFAULT_LABELS_SQL}), f AS ({FEATURE_TABLE_SQL})
SELECT f.LOAN_SEQUENCE_NUMBER, l.label,
       CASE WHEN CAST('0x' || substr(md5('42:' || f.LOAN_SEQUENCE_NUMBER), 1, 8) AS BIGINT) % 10000 < 3000
            THEN 'test' ELSE 'train' END AS split,
       f.CREDIT_SCORE, f.FIRST_TIME_HOMEBUYER_FLAG, f.NUMBER_OF_UNITS, f.DTI, f.ORIGINAL_INTEREST_RATE,
       f.ORIGINAL_LOAN_TERM, f.HARP_INDICATOR, {", ".join("f." + c for c in _ONE_HOT_NAMES)},
       f.LOG_RATE_PROD_TERM, f.ORIGINAL_UPB
FROM f JOIN labels l ON f.LOAN_SEQUENCE_NUMBER = l.LOAN_SEQUENCE_NUMBER
"""

DESIGN_MATRIX_SQL = f"""
SELECT LOAN_SEQUENCE_NUMBER, split, label,
       [{", ".join(f"CAST({c} AS DOUBLE)" for c in _PREDICTORS_SQL)}] AS features
FROM ({TRAINING_TABLE_SQL})
WHERE {" AND ".join(f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in _PREDICTORS_SQL)}
"""

RULE_METRICS_REPORT_SQL = f"""
WITH t AS (SELECT split, label, CAST(credit_score <= 660 AS INTEGER) AS p FROM ({JOINED_LOANS_SQL}))
SELECT 'Score Rule' AS model, 'train_score' AS metric, AVG(CASE WHEN p = label THEN 1.0 ELSE 0.0 END) AS value
FROM t WHERE split = 'train' HAVING COUNT(*) > 0
UNION ALL
SELECT 'Score Rule', 'test_score', AVG(CASE WHEN p = label THEN 1.0 ELSE 0.0 END) FROM t WHERE split = 'test' HAVING COUNT(*) > 0
UNION ALL
SELECT 'Score Rule', 'f1', CASE WHEN 2 * COUNT_IF(label = 1 AND p = 1) + COUNT_IF(label = 0 AND p = 1) + COUNT_IF(label = 1 AND p = 0) = 0
  THEN 0.0 ELSE 2.0 * COUNT_IF(label = 1 AND p = 1) /
  (2 * COUNT_IF(label = 1 AND p = 1) + COUNT_IF(label = 0 AND p = 1) + COUNT_IF(label = 1 AND p = 0)) END
FROM t WHERE split = 'test'
"""
