"""Loading raw delivery files into stored tables, each file once.

A store is a folder with four Parquet tables: `origination` and `performance` records, `quarantine` for
lines that are no records, and `files`, which accounts for every line of every loaded file.  Each load
writes its rows as a partition of its own.  Its files are recorded last, and readers only see loads with
recorded files.  So a load that was stopped leaves nothing behind that counts, and is simply run again.
Loads of one store must follow each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import schema
from loanlens.plans.delivery import (
    LINES_SQL, ORIGINATION_LINE_QUARANTINE_SQL, ORIGINATION_PREFIX, PERFORMANCE_LINE_QUARANTINE_SQL, PERFORMANCE_PREFIX,
    origination_quarantine, performance_quarantine,
)
from loanlens.sources import delimited, tables, workspace

PLACE = "file_name string, line_no long"
TABLES = {
    "origination": f"{PLACE}, line_key string, " + ", ".join(f"{name} {kind}" for _, name, kind in schema.ORIGINATION_FIELDS),
    "performance": f"{PLACE}, line_key string, " + ", ".join(f"{name} string" for name in schema.PERFORMANCE_COLUMNS),
    "quarantine": f"{PLACE}, reason string, line string",
    "files": "file_name string, lines long, loaded long, repeated long, quarantined long",
}


class DeliveryStore:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        for name, columns in TABLES.items():
            # Gives an empty store its tables and leaves others alone.
            spark.createDataFrame([], columns).write.mode("ignore").parquet(f"{self.folder}/{name}/load=none")

    def _read(self, name: str) -> DataFrame:
        full = T.StructType.fromDDL(f"{TABLES[name]}, load string")
        return self.spark.read.schema(full).parquet(f"{self.folder}/{name}")

    def table(self, name: str) -> DataFrame:
        """The rows of all finished loads."""
        finished = self._read("files").select("load").distinct()
        return self._read(name).join(finished, "load", "left_semi").drop("load")

    def load(self, lines: DataFrame) -> None:
        """Load the files in `lines` (`file_name`, `line_no`, `line`) that the store does not have yet.

        A file counts as known by its name.  Records with equal text are loaded once, from the first file
        and line that has them; those that an earlier load has stored are repeats as well.
        """
        load = f"load={uuid.uuid4().hex}"
        kinds = {"origination": ORIGINATION_PREFIX, "performance": PERFORMANCE_PREFIX}
        delivered = F.col("file_name").startswith(ORIGINATION_PREFIX) | F.col("file_name").startswith(PERFORMANCE_PREFIX)
        new = lines.where(delivered).join(self._read("files").select("file_name"), "file_name", "left_anti")
        new = new.select("file_name", "line_no", F.col("line").alias("raw_line"), delimited.strip_line("line").alias("line"))
        of = {kind: new.where(F.col("file_name").startswith(prefix)) for kind, prefix in kinds.items()}

        bad = origination_quarantine(of["origination"]).unionByName(
            performance_quarantine(of["performance"], keep=["raw_line"]).select("file_name", "line_no", "reason", F.col("raw_line").alias("line"))
        )
        bad.write.parquet(f"{self.folder}/quarantine/{load}")
        fields = delimited.field_count(F.col("line"))
        good = {
            "origination": delimited.origination_fields(of["origination"]).where("valid"),
            "performance": of["performance"].where(fields.between(schema.PERFORMANCE_MIN_FIELDS, schema.PERFORMANCE_LAYOUT_FIELDS)),
        }
        for kind, records in good.items():
            self._first_records(kind, records).write.parquet(f"{self.folder}/{kind}/{load}")

        counts = [new.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))]
        for name, column in (("origination", "loaded"), ("performance", "loaded"), ("quarantine", "quarantined")):
            written = self.spark.read.schema(TABLES[name]).parquet(f"{self.folder}/{name}/{load}")
            counts.append(written.groupBy("file_name").agg(F.count(F.lit(1)).alias(column)))
        every = counts[0]
        for c in counts[1:]:
            every = every.unionByName(c, allowMissingColumns=True)
        totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("lines", "loaded", "quarantined")]
        repeated = (F.col("lines") - F.col("loaded") - F.col("quarantined")).alias("repeated")
        files = every.groupBy("file_name").agg(*totals).select("file_name", "lines", "loaded", repeated, "quarantined")
        files.write.parquet(f"{self.folder}/files/{load}")

    def _first_records(self, kind: str, records: DataFrame) -> DataFrame:
        """One record per distinct line that the store does not have, with its fields."""
        first = records.groupBy("line").agg(F.min(F.struct("file_name", "line_no")).alias("at"))
        first = first.select("at.*", "line", F.md5("line").alias("line_key"))
        new = first.join(self.table(kind).select("line_key"), "line_key", "left_anti")
        if kind == "origination":
            typed = delimited.origination_fields(new, keep=["line_key"])
            return typed.select("file_name", "line_no", "line_key", *[name for _, name, _ in schema.ORIGINATION_FIELDS])
        fields = delimited.parse_fields(F.col("line"), schema.PERFORMANCE_LAYOUT_FIELDS)
        names = [F.col(f"f._c{i}").alias(name) for i, name in enumerate(schema.PERFORMANCE_COLUMNS)]
        return new.withColumn("f", fields).select("file_name", "line_no", "line_key", *names)


def load_delivery_files(spark: SparkSession, path: str, store: str) -> DataFrame:
    """Load the text files at `path` into the store and return its account of all files loaded so far."""
    target = DeliveryStore(spark, store)
    target.load(delimited.read_lines(spark, path))
    return target.table("files")


def delivery_file_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the delivered lines into a fresh store: per file, how many were loaded, repeated and quarantined."""
    store = DeliveryStore(spark, workspace.new_run_dir(spark, "delivery-store"))
    store.load(tables.delivery_lines(spark, base_dir))
    return store.table("files")


# Equivalent SQL (DuckDB dialect) over the raw lines, as a test of the load into an empty store.
DELIVERY_FILE_LOAD_SQL = f"""
WITH q AS (
  SELECT file_name, line_no FROM ({ORIGINATION_LINE_QUARANTINE_SQL})
  UNION ALL SELECT file_name, line_no FROM ({PERFORMANCE_LINE_QUARANTINE_SQL})
), l AS (
  SELECT 'o' AS kind, file_name, line_no, line FROM ({LINES_SQL.replace("{prefix}", "orig_")})
  UNION ALL SELECT 'p', file_name, line_no, line FROM ({LINES_SQL.replace("{prefix}", "perf_")})
), r AS (
  SELECT l.file_name, q.file_name IS NOT NULL AS bad,
         row_number() OVER (PARTITION BY l.kind, l.line, q.file_name IS NULL ORDER BY l.file_name, l.line_no) AS copy
  FROM l LEFT JOIN q ON l.file_name = q.file_name AND l.line_no = q.line_no
)
SELECT file_name, COUNT(*) AS lines, COUNT_IF(NOT bad AND copy = 1) AS loaded,
       COUNT_IF(NOT bad AND copy > 1) AS repeated, COUNT_IF(bad) AS quarantined
FROM r GROUP BY file_name
"""
