"""How far the sources of each language differ in the words they use.

Before sources are mixed it pays to know which of them write alike, and which words give a source away.
Each source gets smoothed word shares, in whole billionths, and two sources differ by the sum of their
absolute differences over all words of the language.

A share depends only on the source and on how often it has the word, its count level.  So every block of
words becomes a matrix of indicator columns, one per source and level.  Its product with its own transpose
says how many words have one level here and another there, for all pairs of sources at once.  Each such
cell is then priced with the difference of the two shares.  All numbers are whole, so blocks add up exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.common import documents, stored
from loanlens.llm.textarrays import LOWER, SpanHasher, byte_set, slices

MIN_DOCUMENTS = 30
PRIOR = 5  # added to every count
UNIT = 1_000_000_000
TOP_TERMS = 50
# Everything but letters: a term is a run of A-Z, a-z and characters beyond ASCII.
NOT_TERM = byte_set(bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
SLICE_BYTES = 1 << 21
BLOCK_TERMS = 2_048
TILE_SOURCES = 64
MAX_LEVELS = 1_024  # columns of one matrix; blocks with more are cut


def term_counts(docs: DataFrame) -> DataFrame:
    """`lang`, `source`, `term`, its occurrences (`n`) and documents (`docs`), added up within each slice of texts.

    Every source also has a row with a null term.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = pa.StructArray.from_arrays([batch.column(0), batch.column(1)], names=["lang", "source"])
            codes, groups = pd.factorize(pd.MultiIndex.from_arrays([names.field(0).to_pandas(), names.field(1).to_pandas()]))
            lang, source = (pa.array(groups.get_level_values(k), pa.string()) for k in (0, 1))
            none = pa.array(np.zeros(len(groups), dtype=np.int64))
            columns = [lang, source, pa.nulls(len(groups), pa.string()), none, none]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])
            for s in slices(batch.column(2), SLICE_BYTES):
                data = LOWER[s.data]
                starts, ends = s.words(NOT_TERM)
                if not len(starts):
                    continue
                rows = s.owner(starts)
                hashes, group = SpanHasher(data).spans(starts, ends), codes[s.first + rows]
                order = np.lexsort((rows, hashes, group))
                hashes, group, rows = hashes[order], group[order], rows[order]
                new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (group[1:] != group[:-1])))
                new_doc = new | np.concatenate(([True], rows[1:] != rows[:-1]))
                heads = np.flatnonzero(new)
                starts, sizes = starts[order[heads]], (ends - starts)[order[heads]]
                bounds = np.concatenate(([0], np.cumsum(sizes)))
                at = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)
                terms = pa.StringArray.from_buffers(len(heads), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data[at]))
                n = np.diff(np.append(heads, len(new)))
                picked = pa.array(group[heads])
                columns = [lang.take(picked), source.take(picked), terms, pa.array(n), pa.array(np.add.reduceat(new_doc.astype(np.int64), heads))]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])

    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")], "text")
    return named.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (count + PRIOR) / (total + PRIOR * terms)), exactly; null without terms."""
    wide = [c.cast("decimal(18,0)") for c in (count + PRIOR, total + PRIOR * terms)]
    return F.when(terms > 0, F.floor(F.call_function("div", wide[0] * F.lit(UNIT), wide[1])) + 1).cast("long")


def level_differences(shares: np.ndarray) -> np.ndarray:
    """Sum over the rows (words) of the absolute difference of every two columns (sources)."""
    words, sources = shares.shape
    source = np.tile(np.arange(sources), words)
    price = shares.ravel()
    order = np.lexsort((price, source))
    new = np.concatenate(([True], (source[order][1:] != source[order][:-1]) | (price[order][1:] != price[order][:-1])))
    if new.sum() > MAX_LEVELS and words > 1:
        return level_differences(shares[: words // 2]) + level_differences(shares[words // 2 :])
    level = np.empty(len(order), dtype=np.int64)
    level[order] = np.cumsum(new) - 1
    marks = np.zeros((words, int(new.sum())), dtype=np.float32)  # counts up to 2^24 are exact
    marks[np.repeat(np.arange(words), sources), level] = 1
    together = (marks.T @ marks).astype(np.int64)
    prices = price[order][new]
    together *= np.abs(prices[:, None] - prices[None, :])
    first = np.searchsorted(source[order][new], np.arange(sources))
    return np.add.reduceat(np.add.reduceat(together, first, axis=0), first, axis=1)


def _block_differences(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Differences of the sources of two tiles over the words of a block, and how many words those were."""
    lang, _, tile, other = key
    unseen = rows["term"].isna().to_numpy()
    sources = np.sort(rows["position"].to_numpy()[unseen])
    column = np.searchsorted(sources, rows["position"].to_numpy())
    base = np.empty(len(sources), dtype=np.int64)
    base[column[unseen]] = rows["share"].to_numpy()[unseen]
    word, words = pd.factorize(rows["term"].to_numpy()[~unseen])
    if not len(words):
        return pd.DataFrame({c: [] for c in ("lang", "a", "b", "value", "words")})
    shares = np.tile(base, (len(words), 1))
    shares[word, column[~unseen]] = rows["share"].to_numpy()[~unseen]
    # Words in order of frequency have few levels per matrix.
    value = level_differences(shares[np.argsort(shares.sum(axis=1), kind="stable")])
    a, b = (x.ravel() for x in np.meshgrid(sources, sources, indexing="ij"))
    wanted = (a != b) & ((tile == other) | (a // TILE_SOURCES != b // TILE_SOURCES))
    return pd.DataFrame({"lang": lang, "a": a[wanted], "b": b[wanted], "value": value.ravel()[wanted], "words": len(words)})


def source_distances(kept: DataFrame, sources: DataFrame) -> DataFrame:
    """`lang`, `a`, `b`, `value` and `words`: differences over the words that either tile of sources has.

    `kept` has a `term` and `share` per word of a source, `sources` the `base` share of words a source lacks;
    both have the `position` of the source in its language and the number of `terms` of the language.
    """
    tile = F.floor(F.col("position") / TILE_SOURCES).cast("int")
    last = F.floor((F.col("sources") - 1) / TILE_SOURCES).cast("int")
    others = F.explode(F.sequence(F.lit(0), last)).alias("other")
    blocks = F.ceil(F.col("terms") / BLOCK_TERMS)
    seen = kept.select("lang", F.pmod(F.xxhash64("term"), blocks).alias("block"), "position", "term", "share", tile.alias("tile"), others)
    unseen = sources.where("terms > 0").select("*", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"))
    unseen = unseen.select("lang", "block", "position", F.lit(None).cast("string").alias("term"), F.col("base").alias("share"), tile.alias("tile"), others)
    pair = [f("tile", "other").alias(c) for f, c in ((F.least, "tile"), (F.greatest, "other"))]
    dealt = seen.unionByName(unseen).select("lang", "block", *pair, "position", "term", "share")
    found = dealt.groupBy("lang", "block", "tile", "other").applyInPandas(_block_differences, "lang string, a int, b int, value long, words long")
    return found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("words").alias("words"))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """For every language and source, its distance to the others and the words it uses more than the language.

    `docs` has `lang`, `source` and `text`; nulls count as empty.  A language keeps the terms that
    `min_documents` of its documents have.  Rows of part 'pair' have another source as `item` and the distance
    as `value`; rows of part 'term' have one of the `top_terms` words and by how much its share exceeds that in
    the whole language.  `rank` counts from the largest value, equal ones in the order of `item`.  An empty
    table gives no rows, and a language without terms only distances of 0.
    """
    counted = stored(
        term_counts(docs).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts"
    )
    of_term = Window.partitionBy("lang", "term")
    totals = [F.sum("docs").over(of_term).alias("in_docs"), F.sum("n").over(of_term).alias("total")]
    first = (F.row_number().over(of_term.orderBy("source")) == 1).cast("long").alias("first")
    kept = counted.where("term is not null").select("lang", "term", "source", "n", *totals, first)
    kept = stored(kept.where(F.col("in_docs") >= min_documents), "kept-terms")

    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.sum("first").alias("terms"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("source_total"))
    by_lang = Window.partitionBy("lang")  # one row per source
    filled = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("lang_total", "terms", "source_total")}
    sources = counted.where("term is null").join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").withColumns(filled)
    sources = stored(
        sources.select(
            "lang",
            "source",
            "lang_total",
            "terms",
            "source_total",
            share(F.lit(0), F.col("source_total"), F.col("terms")).alias("base"),
            (F.row_number().over(by_lang.orderBy("source")) - 1).alias("position"),
            F.count(F.lit(1)).over(by_lang).alias("sources"),
        ),
        "term-sources",
    )
    priced = kept.join(sources, ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("source_total"), F.col("terms")))

    a = sources.select("lang", "source", F.col("position").alias("a"), F.col("base").alias("base_a"), "terms")
    b = sources.select("lang", F.col("source").alias("item"), F.col("position").alias("b"), F.col("base").alias("base_b"))
    # Words that neither tile has cost the same each.
    rest = (F.col("terms") - F.coalesce("words", F.lit(0))) * F.coalesce(F.abs(F.col("base_a") - F.col("base_b")), F.lit(0))
    pairs = a.join(b, "lang").where("a != b").join(source_distances(priced, sources), ["lang", "a", "b"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", (F.coalesce("value", F.lit(0)) + rest).cast("long").alias("value"))

    excess = F.col("share") - share(F.col("total"), F.col("lang_total"), F.col("terms"))
    terms = priced.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess.alias("value")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    best = terms.withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", rank).unionByName(best)


def document_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Divergence of the sources of `documents`, language by language."""
    return source_divergence(documents(spark, base_dir))
