"""A fitted default model as a stored table, with all that is needed to score new loans.

The table has one row per predictor, in order, and one for the intercept.  A one-hot predictor names its
column and level, so new rows are encoded with the levels the model knows: another level gives zeros only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from loanlens import schema
from loanlens.operators import dataset, features, models
from loanlens.operators.encoding import NamedOneHotModel
from loanlens.sources import parquet

INTERCEPT = "(intercept)"
MODEL_COLUMNS = "position int, predictor string, encoded_column string, level string, coefficient double"


@dataclass
class DefaultModel:
    """Logistic regression on the feature table, with the one-hot levels it was fitted on."""

    levels: dict[str, list[str]]
    predictors: list[str]
    fit: models.LogisticFit

    def encoder(self) -> NamedOneHotModel:
        model = NamedOneHotModel()
        model._set(inputCols=schema.NOMINAL_COLUMNS, levels=[[c, self.levels.get(c, [])] for c in schema.NOMINAL_COLUMNS])
        return model

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model, replacing what was at `path`."""
        level_of = {f"{c}_{v}": (c, v) for c, known in self.levels.items() for v in known}
        weights = [*zip(self.predictors, self.fit.coefficients), (INTERCEPT, self.fit.intercept)]
        rows = [(i, name, *level_of.get(name, (None, None)), float(w)) for i, (name, w) in enumerate(weights)]
        parquet.write_table(spark.createDataFrame(rows, MODEL_COLUMNS).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DefaultModel":
        rows = spark.read.schema(MODEL_COLUMNS).parquet(path).orderBy("position").collect()  # one per predictor
        levels: dict[str, list[str]] = {}
        for r in rows:
            if r["encoded_column"] is not None:
                levels.setdefault(r["encoded_column"], []).append(r["level"])
        *weights, intercept = rows
        coefficients = np.array([r["coefficient"] for r in weights])
        return cls(levels, [r["predictor"] for r in weights], models.LogisticFit(coefficients, intercept["coefficient"]))

    def score(self, canonical: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Probability and prediction of every row that passes cleaning and lacks no predictor.

        `canonical` has the origination fields under their file-layout names.
        """
        keep = keep or []
        table = features.feature_table(features.clean_canonical(canonical), self.encoder(), keep)
        return models.predict(self.fit, dataset.assemble(table, self.predictors), [schema.KEY, *keep])
