"""Category discovery and one-hot encoding into named 0/1 columns.

The feature table keeps every level of each nominal column as its own integer
column `<COLUMN>_<level>`, levels learned from the cleaned rows before any
split.  The encoder is a pyspark.ml Estimator: fitting runs one small
aggregate over the data (distinct levels per column), and only the level
lists - whose size is checked against a cap - reach the driver, because the
output schema depends on them.  Transforming is a single projection.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def category_levels(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, level, rows, position) for each non-null value of each column.

    `position` is the level's 1-based rank within its column in binary text order.
    """
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in columns])
        ).alias("kv")
    ).select("kv.column_name", "kv.level")
    counts = (
        stacked.where(F.col("level").isNotNull())
        .groupBy("column_name", "level")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # The level table is tiny (one row per level), so the rank window is cheap.
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy("level"))
    return counts.select("column_name", "level", "rows", rank.cast("int").alias("position"))


def fit_levels(df: DataFrame, columns: list[str], max_levels: int | None = None) -> dict[str, list[str]]:
    """Sorted distinct non-null levels of each column; more than `max_levels` are refused, if it is given."""
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in category_levels(df, columns).orderBy("column_name", "position").collect():
        out[r["column_name"]].append(r["level"])
    too_many = {c: len(v) for c, v in out.items() if max_levels and len(v) > max_levels}
    if too_many:
        raise ValueError(f"too many levels to one-hot encode: {too_many} (limit {max_levels})")
    return out


def one_hot_columns(levels: dict[str, list[str]], columns: list[str]) -> list:
    """Named 0/1 long columns, field by field, levels in the given order."""
    return [
        F.col(c).eqNullSafe(v).cast("long").alias(f"{c}_{v}") for c in columns for v in levels.get(c, [])
    ]


class _OneHotParams(HasInputCols):
    levels = Param(
        Params._dummy(),
        "levels",
        "learned levels: list of [column, [level, ...]] pairs",
        typeConverter=TypeConverters.identity,
    )
    maxLevels = Param(
        Params._dummy(), "maxLevels", "most levels per column, 0 for no limit", typeConverter=TypeConverters.toInt
    )
    dropInputCols = Param(
        Params._dummy(), "dropInputCols", "drop the encoded columns", typeConverter=TypeConverters.toBoolean
    )

    def __init__(self, *args):
        super().__init__(*args)
        self._setDefault(maxLevels=0, dropInputCols=True, levels=[])


class NamedOneHotEncoder(Estimator, _OneHotParams, DefaultParamsReadable, DefaultParamsWritable):
    """Keeps every level; null or unseen values give all zeros."""

    @keyword_only
    def __init__(self, *, inputCols=None, maxLevels=0, dropInputCols=True):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "NamedOneHotModel":
        cols = self.getInputCols()
        learned = fit_levels(dataset, cols, self.getOrDefault(self.maxLevels))
        model = NamedOneHotModel()
        model._set(
            inputCols=cols,
            levels=[[c, learned[c]] for c in cols],
            dropInputCols=self.getOrDefault(self.dropInputCols),
        )
        return model


class NamedOneHotModel(Model, _OneHotParams, DefaultParamsReadable, DefaultParamsWritable):
    def level_map(self) -> dict[str, list[str]]:
        return {c: list(v) for c, v in self.getOrDefault(self.levels)}

    def output_columns(self) -> list[str]:
        return [f"{c}_{v}" for c, vs in self.getOrDefault(self.levels) for v in vs]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        encoded = one_hot_columns(self.level_map(), cols)
        keep = [c for c in dataset.columns if not (self.getOrDefault(self.dropInputCols) and c in cols)]
        return dataset.select(*keep, *encoded)
