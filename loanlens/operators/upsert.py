"""Merging batches into stored tables, with a ledger of applied batches.

A stored table is a sequence of immutable Parquet versions under one folder.
Applying a batch reads the current version, computes the merged table with
a DataFrame merge function, writes it as a new version and only then records
the batch id in the ledger.  A batch already in the ledger is skipped, so a
job restarted after a stop neither loses nor applies a batch twice; a version
written by an interrupted run is never referenced and is simply ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.operators.latest import latest_by

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("sequence", T.LongType()),
        T.StructField("version_path", T.StringType()),
    ]
)


class VersionedTable:
    def __init__(self, spark: SparkSession, folder: str, table_schema: T.StructType):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = table_schema
        self.ledger_path = f"{self.folder}/_ledger"
        self._entries: list | None = None

    def _ledger(self) -> list:
        """Ledger entries in order; read from storage once per instance."""
        if self._entries is None:
            self._entries = self._read_ledger()
        return self._entries

    def _read_ledger(self) -> list:
        try:
            rows = self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path).collect()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return []  # no batch applied yet
        return sorted(rows, key=lambda r: r["sequence"])

    def applied(self) -> set[str]:
        return {r["batch_id"] for r in self._ledger()}

    def current(self) -> DataFrame:
        ledger = self._ledger()
        if not ledger:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(ledger[-1]["version_path"])

    def apply(self, batch_id: str, batch: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> bool:
        """Merge `batch` unless its id was applied before; True when applied now."""
        ledger = self._ledger()
        if batch_id in {r["batch_id"] for r in ledger}:
            return False
        merged = merge(self.current(), batch)
        version = f"{self.folder}/version-{len(ledger):06d}-{uuid.uuid4().hex}"
        merged.select([f.name for f in self.schema.fields]).write.parquet(version)
        entry = self.spark.createDataFrame([(batch_id, len(ledger), version)], LEDGER_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.ledger_path)
        self._entries = ledger + [entry.first()]
        return True


def merge_latest(keys: list[str], order: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge that keeps, per key, the row with the greatest `order` (stored or new)."""

    def merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
        cols = [c for c in stored.columns if c not in keys]
        return latest_by(stored.unionByName(batch.select(stored.columns)), keys, order, cols)

    return merge


def merge_labels(key: str, label: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge of ever-default labels: new loans are inserted, a 1 is never undone."""

    def merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
        both = stored.select(key, label).unionByName(batch.select(key, label))
        return both.groupBy(key).agg(F.max(label).cast("int").alias(label))

    return merge
