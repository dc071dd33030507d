"""Classification metrics computed as aggregates over prediction tables.

Every metric comes from conditional counts in one aggregation, so scoring a
model is one pass over its predictions and only a handful of numbers per
model leave the executors.  F1 is the F1 of the positive class (label 1),
0.0 when there are no true or predicted positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators.ranking import with_total_before

LABEL = "label"
PREDICTION = "prediction"


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def f1_from_counts(tp: Column, fp: Column, fn: Column) -> Column:
    return _ratio(2 * tp, 2 * tp + fp + fn)


def confusion_counts(pred: DataFrame, by: list[str]) -> DataFrame:
    """tp, fp, fn, tn and row count per group."""
    label, p = F.col(LABEL), F.col(PREDICTION)
    return pred.groupBy(*by).agg(
        F.count_if((label == 1) & (p == 1)).alias("tp"),
        F.count_if((label == 0) & (p == 1)).alias("fp"),
        F.count_if((label == 1) & (p == 0)).alias("fn"),
        F.count_if((label == 0) & (p == 0)).alias("tn"),
        F.count(F.lit(1)).alias("rows"),
    )


def accuracy_by_split(pred: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows and share of correct predictions per split (splits without rows are absent)."""
    by = (by or []) + ["split"]
    return pred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col(LABEL) == F.col(PREDICTION)).cast("double")).alias("accuracy"),
    )


def f1_table(pred: DataFrame, by: list[str] | None = None) -> DataFrame:
    """tp, fp, fn and positive-class F1 per group."""
    counts = confusion_counts(pred, by or [])
    return counts.select(
        *(by or []), "tp", "fp", "fn", f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1")
    )


def confusion_matrix(pred: DataFrame, by: list[str] | None = None) -> DataFrame:
    """All four (label, prediction) cells per group, with n and the per-true-class rate."""
    by = by or []
    counts = confusion_counts(pred, by)
    pos = F.col("tp") + F.col("fn")
    neg = F.col("tn") + F.col("fp")
    cells = F.array(
        F.struct(F.lit(0).alias(LABEL), F.lit(0).alias(PREDICTION), F.col("tn").alias("n"), _ratio(F.col("tn"), neg).alias("rate")),
        F.struct(F.lit(0).alias(LABEL), F.lit(1).alias(PREDICTION), F.col("fp").alias("n"), _ratio(F.col("fp"), neg).alias("rate")),
        F.struct(F.lit(1).alias(LABEL), F.lit(0).alias(PREDICTION), F.col("fn").alias("n"), _ratio(F.col("fn"), pos).alias("rate")),
        F.struct(F.lit(1).alias(LABEL), F.lit(1).alias(PREDICTION), F.col("tp").alias("n"), _ratio(F.col("tp"), pos).alias("rate")),
    )
    return counts.select(*by, F.explode(cells).alias("c")).select(
        *by,
        F.col("c.label").cast("int").alias(LABEL),
        F.col("c.prediction").cast("int").alias(PREDICTION),
        F.col("c.n").cast("long").alias("n"),
        F.col("c.rate").alias("rate"),
    )


def metrics_report(pred: DataFrame, model_col: str = "model") -> DataFrame:
    """(model, metric, value) rows: train_score, test_score and test f1 per model.

    A split without rows gives no accuracy row; f1 is computed on test rows.
    """
    label, p, split = F.col(LABEL), F.col(PREDICTION), F.col("split")
    is_test = split == "test"
    agg = pred.groupBy(model_col).agg(
        F.avg(F.when(split == "train", (label == p).cast("double"))).alias("train_score"),
        F.avg(F.when(is_test, (label == p).cast("double"))).alias("test_score"),
        F.count_if(is_test & (label == 1) & (p == 1)).alias("tp"),
        F.count_if(is_test & (label == 0) & (p == 1)).alias("fp"),
        F.count_if(is_test & (label == 1) & (p == 0)).alias("fn"),
    ).withColumn("f1", f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn")))
    rows = F.array(
        F.struct(F.lit("train_score").alias("metric"), F.col("train_score").alias("value")),
        F.struct(F.lit("test_score").alias("metric"), F.col("test_score").alias("value")),
        F.struct(F.lit("f1").alias("metric"), F.col("f1").alias("value")),
    )
    return (
        agg.select(model_col, F.explode(rows).alias("r"))
        .select(F.col(model_col).alias("model"), "r.metric", F.col("r.value").cast("double").alias("value"))
        .where(F.col("value").isNotNull())
    )


def report_text(metrics: DataFrame) -> DataFrame:
    """Text form of a metrics table: per model a name line, 'name: value' lines, a blank line.

    One row per model block (`model`, `value`), ready for `write.text` after
    ordering; a block's lines are joined by newlines.
    """
    order = F.when(F.col("metric") == "train_score", 0).when(F.col("metric") == "test_score", 1).otherwise(2)
    lines = metrics.select(
        "model", F.struct(order.alias("o"), F.concat(F.col("metric"), F.lit(": "), F.col("value").cast("string")).alias("t")).alias("l")
    )
    return lines.groupBy("model").agg(F.array_sort(F.collect_list("l")).alias("ls")).select(
        "model",
        F.concat(F.col("model"), F.lit("\n"), F.array_join(F.transform("ls", lambda x: x["t"]), "\n"), F.lit("\n")).alias("value"),
    )


def roc_auc(scored: DataFrame, by: list[str], score: str = "probability") -> DataFrame:
    """Area under the ROC curve per group: P(score of a positive > score of a negative), ties 1/2.

    Exact: rows are first reduced to counts per (group, distinct score); the
    negatives below each score come from a range-partitioned running total, so
    no task holds a whole group's scores.  Null when a group lacks either class.
    """
    per_score = scored.groupBy(*by, score).agg(
        F.count_if(F.col(LABEL) == 1).alias("pos"), F.count_if(F.col(LABEL) == 0).alias("neg")
    )
    ranked = with_total_before(per_score, by, [score], "neg", "neg_below")
    agg = ranked.groupBy(*by).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("wins"),
        F.sum("pos").alias("p"),
        F.sum("neg").alias("n"),
    )
    return agg.select(
        *by,
        F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("wins") / (F.col("p") * F.col("n"))).alias("auc"),
    )
