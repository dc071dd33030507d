"""Removing lines that many documents share, with a sharded minimal perfect hash as the index.

Lines are reduced to 128-bit hashes, dealt into shards.  For the hashes of a shard that stand in
several documents, a minimal perfect hash gives every hash its own place in two compact arrays:
a fingerprint, which turns away all other lines, and the first document that has the line.
Documents do not join lines with each other: they send their hashes to the shard in blocks, where
each block is looked up in the arrays at once.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.llm.common import documents, free_name, split_by_keys, stored
from loanlens.llm.textarrays import LOWER, SPACE, SpanHasher, TextSlice, mix64, slices

MIN_LINE_CHARS = 10
PROBE_PARTS = 4
_LAST_ID = np.iinfo(np.int64).max  # stands for a null document id


class PerfectHash:
    """A minimal perfect hash of distinct 128-bit keys (two arrays of halves), built level by level.

    On each level a key's hash picks a bit; keys that have a bit to themselves stay there and the
    others go on.  A key's place is the number of bits set before its own.
    """

    def __init__(self, first: np.ndarray, second: np.ndarray):
        self.levels: list[np.ndarray] = []
        while len(first):
            size = 2 * len(first) + 1
            spot = self._spot(first, second, len(self.levels), size)
            alone = np.bincount(spot, minlength=size) == 1
            self.levels.append(alone)
            again = ~alone[spot]
            first, second = first[again], second[again]
        self._count()

    def _count(self) -> None:
        self._before = [np.cumsum(bits) - bits for bits in self.levels]
        self._offsets = np.cumsum([0, *(int(bits.sum()) for bits in self.levels)])

    @staticmethod
    def _spot(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = mix64(mix64(first + np.uint64(level + 1)) ^ second)
        return (mixed % np.uint64(size)).astype(np.int64)

    def places(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Each key's place; for a key that was not built in, -1 or some other key's place."""
        out = np.full(len(first), -1, dtype=np.int64)
        left = np.arange(len(first))
        for level, bits in enumerate(self.levels):
            spot = self._spot(first[left], second[left], level, len(bits))
            hit = bits[spot]
            out[left[hit]] = self._offsets[level] + self._before[level][spot[hit]]
            left = left[~hit]
        return out

    def __getstate__(self) -> list[tuple[int, bytes]]:
        return [(len(bits), np.packbits(bits).tobytes()) for bits in self.levels]

    def __setstate__(self, state: list[tuple[int, bytes]]) -> None:
        self.levels = [np.unpackbits(np.frombuffer(b, dtype=np.uint8), count=n).astype(bool) for n, b in state]
        self._count()


class LineIndex:
    """Shared lines of one shard: fingerprints and first documents, in the order of the perfect hash."""

    def __init__(self, first: np.ndarray, second: np.ndarray, first_doc: np.ndarray):
        self._hash = PerfectHash(first, second)
        place = self._hash.places(first, second)
        self._fingerprints, self._first_doc = np.empty_like(second), np.empty_like(first_doc)
        self._fingerprints[place], self._first_doc[place] = second, first_doc

    def first_documents(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The first document of every shared line, and -1 for lines that are not shared."""
        if not len(self._fingerprints):
            return np.full(len(first), -1, dtype=np.int64)
        place = self._hash.places(first, second)
        return np.where((place >= 0) & (self._fingerprints[place] == second), self._first_doc[place], -1)


def line_hashes(texts: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start, two hashes, and whether it is long enough to count, of every line.

    Space at both ends and the case of A-Z make no difference.
    """
    data = LOWER[texts.data]
    rows, starts, ends = texts.lines()
    solid = np.flatnonzero(~SPACE[data])
    low, high = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    filled = high > low
    solid = np.append(solid, 0)
    key_starts = np.where(filled, solid[np.minimum(low, len(solid) - 1)], starts)
    key_ends = np.where(filled, solid[high - 1] + 1, starts)
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    long_enough = characters[key_ends] - characters[key_starts] >= MIN_LINE_CHARS
    return rows, starts, SpanHasher(data).spans(key_starts, key_ends), SpanHasher(data, 1).spans(key_starts, key_ends), long_enough


BLOCK_SCHEMA = "shard int, part int, first binary, second binary, first_doc binary, several binary, line binary, doc binary"


def line_blocks(docs: DataFrame, n_shards: int) -> DataFrame:
    """Line hashes of the documents, in blocks by shard.

    A block has the distinct lines of some documents (hashes, smallest document, whether several have
    it) and, for every document and line, the line's position in the block and the document.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, batch in enumerate(batches):
            ids = batch.column(0).fill_null(int(_LAST_ID)).to_numpy()
            found = []
            for s in slices(batch.column(1)):
                rows, _, a, b, long_enough = line_hashes(s)
                found.append((ids[s.first + rows[long_enough]], a[long_enough], b[long_enough]))
            if not found:
                continue
            doc, a, b = (np.concatenate(x) for x in zip(*found))
            shard = (a % np.uint64(n_shards)).astype(np.int64)
            order = np.lexsort((doc, b, a, shard))
            doc, a, b, shard = doc[order], a[order], b[order], shard[order]
            new_line = np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])))[: len(a)]
            once = new_line | np.concatenate(([True], doc[1:] != doc[:-1]))[: len(a)]
            doc, a, b, shard, new_line = doc[once], a[once], b[once], shard[once], new_line[once]
            cuts = np.flatnonzero(np.concatenate(([True], shard[1:] != shard[:-1])))[: len(a)]
            out = []
            for start, stop in zip(cuts.tolist(), [*cuts[1:].tolist(), len(a)]):
                heads = np.flatnonzero(new_line[start:stop]) + start
                several = np.diff(np.append(heads, stop)) > 1
                line = (np.cumsum(new_line[start:stop]) - 1).astype(np.int32)
                arrays = (a[heads], b[heads], doc[heads], several, line, doc[start:stop])
                out.append((int(shard[start]), n % PROBE_PARTS, *(x.tobytes() for x in arrays)))
            if out:
                types = [pa.int32(), pa.int32(), *[pa.binary()] * 6]
                names = [c.split()[0] for c in BLOCK_SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(blocks, BLOCK_SCHEMA)


def build_index(blocks: DataFrame) -> DataFrame:
    """One row per shard with its pickled `LineIndex`.

    A line reaches its shard once per block at most, however many documents have it.
    """

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        a, b = (np.frombuffer(b"".join(rows[c]), dtype=np.uint64) for c in ("first", "second"))
        doc = np.frombuffer(b"".join(rows["first_doc"]), dtype=np.int64)
        several = np.frombuffer(b"".join(rows["several"]), dtype=bool)
        order = np.lexsort((doc, b, a))
        a, b, doc, several = a[order], b[order], doc[order], several[order]
        heads = np.flatnonzero(np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]))))
        lowest, highest = doc[heads], np.maximum.reduceat(doc, heads)
        shared = (lowest != highest) | np.logical_or.reduceat(several, heads)
        index = LineIndex(a[heads][shared], b[heads][shared], lowest[shared])
        return pd.DataFrame({"shard": [key[0]], "index": [pickle.dumps(index)]})

    return blocks.select("shard", "first", "second", "first_doc", "several").groupBy("shard").applyInPandas(build, "shard int, index binary")


def repeated_lines(blocks: DataFrame, index: DataFrame, n_shards: int) -> DataFrame:
    """`doc_id` and the first hashes of its lines that stand in an earlier document too.

    A shard's index comes first in its partition and the blocks stream past it.  Blocks of a shard are
    spread over several partitions, as one line may be in very many documents.
    """

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["index"] is not None:
                    index = pickle.loads(row["index"])
                    continue
                a, b = (np.frombuffer(row[c], dtype=np.uint64) for c in ("first", "second"))
                line, doc = np.frombuffer(row["line"], dtype=np.int32), np.frombuffer(row["doc"], dtype=np.int64)
                first_doc = index.first_documents(a, b)[line]
                drop = (first_doc >= 0) & (first_doc != doc)
                if drop.any():
                    order = np.argsort(doc[drop], kind="stable")
                    doc, hashes = doc[drop][order], a[line[drop][order]]
                    heads = np.flatnonzero(np.concatenate(([True], doc[1:] != doc[:-1])))
                    parts = [h.tobytes() for h in np.split(hashes, heads[1:])]
                    yield pa.RecordBatch.from_arrays([pa.array(doc[heads]), pa.array(parts, pa.binary())], names=["doc_id", "hashes"])

    everywhere = index.withColumn("part", F.explode(F.array(*[F.lit(i) for i in range(PROBE_PARTS)])))
    lookups = everywhere.unionByName(blocks.drop("first_doc", "several"), allowMissingColumns=True)
    return (
        lookups.repartition(n_shards * PROBE_PARTS, "shard", "part")
        .sortWithinPartitions("shard", "part", F.col("index").isNull())
        .mapInArrow(probe, "doc_id long, hashes binary")
        .groupBy("doc_id")
        .agg(F.collect_list("hashes").alias("hashes"))  # at most the document's own lines
    )


def dedup_lines(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with repeated lines removed from `text`, and a struct of line counts; returns its name too.

    A line of at least 10 characters that stands in several documents stays only in the one with the
    smallest `doc_id`; a null id comes last.  Rows with one `doc_id` are one document.  A null or empty
    text is one empty line and stays as it is.
    """
    n_shards = max(1, docs.rdd.getNumPartitions())
    blocks = stored(line_blocks(docs, n_shards), "line-blocks")
    repeated = repeated_lines(blocks, build_index(blocks), n_shards)
    name, drops = free_name(docs, "lines"), free_name(docs, "drops")
    counts = T.StructType([T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    columns_out = [*docs.columns, name]
    at = [c.lower() for c in docs.columns].index("text")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drop = batch.column(batch.num_columns - 1)
            for s in slices(batch.column(at)):
                texts, n_lines, n_dropped = [], [], []
                rows, starts, a, _, long_enough = line_hashes(s)
                bounds = np.searchsorted(rows, np.arange(len(s) + 1))
                data = s.data.tobytes()
                for i in range(len(s)):
                    lo, hi = bounds[i], bounds[i + 1]
                    text, n = data[s.offsets[i] : s.offsets[i + 1]], 0
                    hashes = drop[s.first + i].as_py()
                    if hashes:
                        gone = long_enough[lo:hi] & np.isin(a[lo:hi], np.frombuffer(b"".join(hashes), dtype=np.uint64))
                        n = int(gone.sum())
                        text = b"\n".join(line for line, g in zip(text.split(b"\n"), gone.tolist()) if not g)
                    texts.append(text if batch.column(at)[s.first + i].is_valid else None)
                    n_lines.append(hi - lo)
                    n_dropped.append(n)
                columns = list(batch.slice(s.first, len(s)).columns[:-1])
                columns[at] = pa.array(texts, pa.binary()).cast(pa.string())
                lines = pa.StructArray.from_arrays([pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], names=counts.names)
                yield pa.RecordBatch.from_arrays([*columns, lines], names=columns_out)

    key = free_name(docs, "line_key")
    rows = docs.withColumn(key, F.coalesce(docs["doc_id"].cast("long"), F.lit(int(_LAST_ID))))
    repeated = stored(repeated.toDF(key, drops), "repeated-lines")
    near, clean = split_by_keys(rows, [key], repeated)
    near = near.join(repeated, key, "left").select(*docs.columns, drops)
    joined = near.unionByName(clean.select(*docs.columns, F.lit(None).cast("array<binary>").alias(drops)))
    return joined.mapInArrow(remove, T.StructType([*docs.schema.fields, T.StructField(name, counts)])), name


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents less their repeated lines, with the columns of `docs`."""
    deduped, name = dedup_lines(docs)
    return deduped.drop(name)


def document_line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts and checksum of what is left of every document."""
    deduped, name = dedup_lines(documents(spark, base_dir).select("doc_id", "text"))
    return deduped.select("doc_id", f"{name}.*", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
