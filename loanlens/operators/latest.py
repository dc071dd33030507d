"""Keep the latest version of each keyed record.

The reduction is an aggregate, `max(struct(order, *rest))` per key, rather
than a row_number window: the aggregate combines map-side, so a key that is
resent millions of times (one loan can hold a large share of all records)
ships one partial row per map task instead of all its copies to one reducer.
Ties on the order column resolve deterministically by the remaining columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: list[str], order: str, columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest `order` value (nulls lose)."""
    columns = columns or [c for c in df.columns if c not in keys]
    rest = [c for c in columns if c != order]
    best = F.max(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in rest])).alias("_best")
    reduced = df.groupBy(*keys).agg(best)
    out = [F.col(k) for k in keys] + [
        (F.col("_best._o") if c == order else F.col(f"_best.{c}")).alias(c) for c in columns
    ]
    return reduced.select(*out)
