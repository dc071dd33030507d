"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a target number of words.  Complete epochs come first: every document is taken
`floor(target / source size)` times.  The rest is a weighted sample (Efraimidis and Spirakis): a
document draws an exponential key divided by its quality weight, and the documents with the
smallest keys fill what is left of the target.  Keys come from hashes, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.common import WORD, documents, free_name, stored

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
N_KEY_BANDS = 4096
SYMBOLS = "#*$%&|<>"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column, size: Column) -> Column:
    """1 for plain prose, falling towards 0 with the number of markup and junk symbols per word."""
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return F.coalesce(1 / (1 + 10 * symbols / F.greatest(size, F.lit(1))), F.lit(1.0))


def exponential_key(weight: Column, seed: int, *identity: Column) -> Column:
    """An exponential draw with rate `weight`, fixed by the seed and the row's identity."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) + 0.5) / F.lit(float(1 << 53))
    return -F.log(uniform) / weight


def source_targets(sized: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per source: its size and target.

    Sources in code point order, null last, take the `weights` in turn.  The total size is shared by
    weight; no target exceeds `max_epochs` times its source, and what that leaves over goes to the
    others by weight.  With sources ordered by size per weight, the common level of those below their
    limit is the largest of the levels reached when the sources before each one are at their limit.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (rank % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * max_epochs)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limits_before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_from_here = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - limits_before) / weight_from_here
    return (
        sources.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def _band(key: Column) -> Column:
    """Key range of a row: grows with the key, so whole bands can be added up before sorting one."""
    return F.floor((1 - F.exp(-key)) * N_KEY_BANDS)


def sampling_plan(sized: DataFrame) -> DataFrame:
    """Per source: target, complete `epochs`, and the largest key of the fractional selection.

    `sized` has `source`, `size` and `key`.  Sizes are summed by key band first, so that only the band
    in which the target is reached has to be sorted, however large its source is.  The document that
    crosses the target is taken if more than half of it fits.
    """
    plan = source_targets(sized)
    plan = plan.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    plan = plan.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    bands = sized.groupBy("source", _band(F.col("key")).alias("band")).agg(F.sum("size").alias("band_size"))
    up_to = Window.partitionBy("source").orderBy("band")
    reached = bands.withColumn("before", F.sum("band_size").over(up_to) - F.col("band_size"))
    last_band = (
        reached.withColumnRenamed("source", "s")
        .join(plan, F.col("s").eqNullSafe(F.col("source")))
        .where(F.col("before") < F.col("rest"))
        .groupBy("source")
        .agg(F.max(F.struct("band", "before", "rest")).alias("last"))
        .select(F.col("source").alias("s"), "last.*")
    )
    by_key = Window.partitionBy("source").orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last_key = (
        sized.join(last_band, F.col("s").eqNullSafe(F.col("source")) & (_band(F.col("key")) == F.col("band")))
        .withColumn("through", F.col("before") + F.sum("size").over(by_key))
        .groupBy("s", "band")
        .agg(F.max(F.when(F.col("through") - F.col("size") / 2 <= F.col("rest"), F.col("key"))).alias("last_key"))
    )
    return plan.join(last_key, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "rest")


def _copies(key: Column) -> Column:
    """How often a row is taken by the plan `p` of its source."""
    extra = (_band(key) < F.col("p.band")) | (key <= F.col("p.last_key"))
    return (F.col("p.epochs") + F.coalesce(extra, F.lit(False)).cast("long")).cast("long")


def mix_documents(docs: DataFrame, seed: int = 42) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken; columns as in `docs`.

    A null text has size 0 and draws a key like any other.  Exact repeats of a row draw the same key
    and are taken together.  An empty table gives an empty mix.
    """
    sized = _sized(docs, seed)
    plan = stored(sampling_plan(stored(sized.select("source", "size", "key"), "mix-sizes")), "mix-plan")
    copies = free_name(docs, "copies")
    text = F.col("d.text")
    size = word_count(text)
    key = exponential_key(quality_weight(text, size), seed, F.col("d.doc_id"), F.crc32(text.cast("binary")))
    plan = plan.withColumnRenamed("source", "s")
    return (
        docs.alias("d")
        .join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.s")))
        .select("d.*", _copies(key).alias(copies))
        .where(F.col(copies) > 0)
        .withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies))))
        .drop(copies)
    )


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    rows = docs.select("doc_id", "source", "text", word_count(F.col("text")).alias("size"))
    weight = quality_weight(F.col("text"), F.col("size"))
    key = exponential_key(weight, seed, F.col("doc_id"), F.crc32(F.col("text").cast("binary")))
    return rows.select("doc_id", "source", "size", key.alias("key"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with the size and target of its source."""
    sized = stored(_sized(documents(spark, base_dir), seed=42), "mix-sizes")
    plan = sampling_plan(sized).withColumnRenamed("source", "s")
    return sized.join(plan.alias("p"), F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies(F.col("key"))).alias("taken")
    )
