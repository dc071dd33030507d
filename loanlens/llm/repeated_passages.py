"""Removing long byte strings that occur more than once in a corpus, found by anchored fingerprints.

Only equality over the wanted length matters and not the order of suffixes, so no suffixes are sorted:
strings are compared by hashes, which a distributed aggregate can count.  Each window of the wanted length
has one anchor, the q bytes in it with the smallest hash, so equal windows have equal anchors wherever they
stand.  Consecutive windows with one anchor form a stretch and are compared together.

1. Anchors are counted by their q bytes.  Most are alone, and so are their windows.
2. The other stretches are compared by all bytes that their windows cover.  What repeats is a duplicate as a whole.
3. Where several different stretches share an anchor, their single windows are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.llm.common import documents, free_name, split_by_keys, stored
from loanlens.llm.textarrays import SpanHasher, TextSlice, slices

MIN_BYTES = 200
ANCHOR_BYTES = 64
# Single windows are sorted in blocks, and compared in shards, of about so many.  Each takes a task some 100 MB.
BLOCK_WINDOWS = 1 << 20

KEY = ["doc_id", "tag"]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def anchored_stretches(texts: TextSlice, length: int, q: int) -> tuple[np.ndarray, ...]:
    """Row, first window, number of windows, anchor hash and content hash of each run of windows with one anchor."""
    if len(texts.data) < length:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hasher = SpanHasher(texts.data)
    grams = hasher.windows(q)
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    anchor = (_sliding_minimum(ranked, length - q + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Windows must not cross the end of their text.
    sizes = np.diff(texts.offsets)
    room = np.repeat(texts.offsets[1:], sizes)[: len(anchor)]
    anchor[np.arange(len(anchor)) + length > room] = -1
    first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    count = np.diff(np.append(first, len(anchor)))
    inside = anchor[first] >= 0
    first, count = first[inside], count[inside]
    return texts.owner(first), first, count, grams[anchor[first]], hasher.spans(first, first + count - 1 + length)


def _row_key(docs: DataFrame) -> tuple[Column, Column]:
    """Id (null: the largest) and tag of a row.  The tag, a short hash of the text, tells rows with one id apart."""
    tag = F.pmod(F.xxhash64(F.coalesce(docs["text"], F.lit(""))), F.lit(1 << 15)).cast("smallint")
    return F.coalesce(docs["doc_id"].cast("long"), F.lit((1 << 63) - 1)), tag


def _keyed(docs: DataFrame) -> DataFrame:
    doc_id, tag = _row_key(docs)
    return docs.select(doc_id.alias("doc_id"), tag.alias("tag"), F.coalesce("text", F.lit("")).alias("text"))


def stretches(keyed: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in slices(batch.column(2)):
                row, first, count, anchor, content = anchored_stretches(s, length, ANCHOR_BYTES)
                here = pa.array(s.first + row)
                start = (first - s.offsets[row]).astype(np.int32)
                columns = [batch.column(0).take(here), batch.column(1).take(here), pa.array(start), pa.array(count.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                    names=[*KEY, "start", "n", "anchor", "content"],
                )

    return keyed.mapInArrow(run, "doc_id long, tag smallint, start int, n int, anchor long, content long")


def _windows(keyed: DataFrame, open_stretches: DataFrame, length: int, n_shards: int) -> DataFrame:
    """The single windows of the given stretches, dealt by their hash, in blocks.

    Equal windows of one block are duplicates already: they come out as `shard` -1, and only one of them
    goes on, with `known` set.  So a passage that very many documents share reaches its shard once a block.
    """
    by_doc = open_stretches.groupBy(*KEY).agg(F.collect_list(F.struct("start", "n")).alias("open"))
    near, _ = split_by_keys(keyed, KEY, by_doc)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        """Hash, document, tag and start of the windows."""
        found, size = [], 0
        for batch in batches:
            doc, tag = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for s in slices(batch.column(2)):
                hashes = SpanHasher(s.data).windows(length)
                lists = batch.column(3).slice(s.first, len(s))
                row = np.repeat(np.arange(len(s)), lists.value_lengths().to_numpy())
                start, n = (lists.flatten().field(i).to_numpy() for i in (0, 1))
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                row, at = np.repeat(row, n), np.repeat(start, n) + step
                found.append((hashes[s.offsets[row] + at], doc[s.first + row], tag[s.first + row], at.astype(np.int32)))
                size += len(at)
                if size >= BLOCK_WINDOWS:
                    yield tuple(np.concatenate(x) for x in zip(*found))
                    found, size = [], 0
        if size:
            yield tuple(np.concatenate(x) for x in zip(*found))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            order = np.argsort(block[0], kind="stable")
            window, doc, tag, at = (x[order] for x in block)
            again = np.concatenate(([False], window[1:] == window[:-1]))
            known = again.copy()
            known[:-1] |= again[1:]
            shard = (window % np.uint64(n_shards)).astype(np.int64)
            out = []
            for k, chosen in [(-1, np.flatnonzero(known))] + [
                (int(k), rows) for k, rows in _by_value(shard, np.flatnonzero(~again))
            ]:
                hashes = window[chosen] if k >= 0 else window[:0]
                arrays = (hashes, known[chosen], doc[chosen], tag[chosen], at[chosen])
                out.append((k, *(x.tobytes() for x in arrays)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), [pa.int32(), *[pa.binary()] * 5])], names=["shard", "window", "known", *KEY, "at"]
            )

    return near.join(by_doc, KEY).mapInArrow(run, "shard int, window binary, known binary, doc_id binary, tag binary, at binary")


def _by_value(values: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The given rows, grouped by their value."""
    rows = rows[np.argsort(values[rows], kind="stable")]
    cuts = np.flatnonzero(np.diff(values[rows])) + 1
    return ((values[part[0]], part) for part in np.split(rows, cuts) if len(part))


def _as_spans(doc: np.ndarray, tag: np.ndarray, at: np.ndarray) -> pd.DataFrame:
    """Windows as runs of consecutive starts, one list per document."""
    order = np.lexsort((at, tag, doc))
    doc, tag, at = doc[order], tag[order], at[order]
    same = (doc[1:] == doc[:-1]) & (tag[1:] == tag[:-1])
    heads = np.flatnonzero(np.concatenate(([True], ~same | (at[1:] > at[:-1] + 1)))[: len(at)])
    last = np.append(heads[1:], len(at))[: len(heads)] - 1
    return pd.DataFrame({"doc_id": doc[heads], "tag": tag[heads], "start": at[heads], "n": at[last] - at[heads] + 1})


def _unpack(rows: pd.DataFrame) -> list[np.ndarray]:
    types = {"window": np.uint64, "known": bool, "doc_id": np.int64, "tag": np.int16, "at": np.int32}
    return [np.frombuffer(b"".join(rows[c]), dtype=t) for c, t in types.items()]


SPAN_SCHEMA = "doc_id long, tag smallint, start int, n int"


def repeated_windows(windows: DataFrame) -> DataFrame:
    """Spans of the windows that occur in several stretches."""

    def compare(_: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        window, known, doc, tag, at = _unpack(rows)
        order = np.argsort(window, kind="stable")
        again = window[order][1:] == window[order][:-1]
        repeated = np.zeros(len(window), dtype=bool)
        repeated[order[1:][again]] = True
        repeated[order[:-1][again]] = True
        repeated &= ~known
        return _as_spans(doc[repeated], tag[repeated], at[repeated])

    def unpack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield _as_spans(*_unpack(part)[2:])

    across = windows.where("shard >= 0").groupBy("shard").applyInPandas(compare, SPAN_SCHEMA)
    return across.unionByName(windows.where("shard < 0").mapInPandas(unpack, SPAN_SCHEMA))


def repeated_spans(docs: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """`doc_id`, `tag`, `start`, `n`: n consecutive windows of `length` bytes that all occur elsewhere too."""
    keyed = _keyed(docs)
    anchored = stretches(keyed, length)
    shared = anchored.groupBy("anchor").count().where("count > 1").select("anchor")
    candidates = stored(anchored.join(shared, "anchor", "left_semi"), "shared-anchors")
    contents = stored(
        candidates.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(*KEY, "start", "n")).alias("first")),
        "anchor-contents",
    )
    whole = candidates.join(contents.where("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    several = contents.groupBy("anchor").count().where("count > 1").select("anchor")
    undecided = stored(contents.join(several, "anchor", "left_semi").select("first.*"), "undecided-stretches")
    n_windows = undecided.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    n_shards = n_windows // BLOCK_WINDOWS + 1
    single = repeated_windows(_windows(keyed, undecided, length, n_shards))
    return whole.select(*KEY, "start", "n").unionByName(single)


def remove_repeated_passages(docs: DataFrame, length: int = MIN_BYTES) -> tuple[DataFrame, str]:
    """All rows of `docs` with one struct column, and that column's name.

    The struct has `n_bytes`, `n_removed`, the `removed` byte spans (start, end) and the bytes `kept`.
    A byte goes if any string of `length` bytes around it also starts elsewhere in the corpus, the same text
    included.  Texts are UTF-8 bytes, null counts as empty, and no string crosses texts.  Repeated rows
    are copies of each other like any others.
    """
    name, gone, tag, key = (free_name(docs, n) for n in ("passages", "gone", "tag", "key"))
    spans = stored(repeated_spans(docs, length).groupBy(*KEY).agg(F.collect_list(F.struct("start", "n")).alias("gone")), "repeated-spans")
    rows = docs.withColumns(dict(zip((key, tag), _row_key(docs))))
    spans = spans.toDF(key, tag, gone)
    near, clean = split_by_keys(rows, [key, tag], spans)
    near = near.join(spans, [key, tag], "left").select(*docs.columns, gone)
    rows = near.unionByName(clean.select(*docs.columns, F.lit(None).cast(near.schema[gone].dataType).alias(gone)))
    at = [c.lower() for c in docs.columns].index("text")
    columns_out = [*docs.columns, name]
    fields = T._parse_datatype_string("n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary")
    arrow_spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = batch.column(batch.num_columns - 1)
            for s in slices(batch.column(at)):
                data, out = s.data.tobytes(), []
                for i in range(len(s)):
                    text, removed, kept, end = data[s.offsets[i] : s.offsets[i + 1]], [], [], 0
                    for start, n in sorted((w["start"], w["n"]) for w in windows[s.first + i].as_py() or ()):
                        stop = start + n - 1 + length
                        if removed and start <= end:
                            removed[-1]["end"] = end = max(end, stop)
                        else:
                            kept.append(text[end:start])
                            removed.append({"start": start, "end": stop})
                            end = stop
                    kept.append(text[end:])
                    out.append((len(text), sum(r["end"] - r["start"] for r in removed), removed, b"".join(kept)))
                arrays = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), arrow_spans, pa.binary()))]
                passages = pa.StructArray.from_arrays(arrays, names=fields.names)
                yield pa.RecordBatch.from_arrays([*batch.slice(s.first, len(s)).columns[:-1], passages], names=columns_out)

    return rows.mapInArrow(cut, T.StructType([*docs.schema.fields, T.StructField(name, fields)])), name


def document_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once all repeated strings of 200 bytes are gone."""
    cut, name = remove_repeated_passages(documents(spark, base_dir).select("doc_id", "text"))
    p = F.col(name)
    return cut.select(
        "doc_id", p["n_bytes"].alias("n_bytes"), p["n_removed"].alias("n_removed"), F.size(p["removed"]).cast("long").alias("n_spans"), F.sha2(p["kept"], 256).alias("kept_sha256")
    )
