"""Quality rules for documents, judged per document and per host.

Rule failures of single documents are added up by host.  Small hosts say little, so each
host's failure rate is shrunk towards the rate of all hosts with a beta prior.  The prior is as wide
as the host rates differ beyond what chance explains.  Documents of hosts that still fail too often are rejected as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.llm.common import documents, free_name, stored
from loanlens.llm.textarrays import SpanHasher, TextSlice, byte_set, mix64, slices

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = byte_set(b"#*$%&|<>")


def _repeated(groups: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices in (group, key) order, and whether each equals its predecessor."""
    order = np.lexsort((keys, groups))
    g, k = groups[order], keys[order]
    return order, np.concatenate(([False], (g[1:] == g[:-1]) & (k[1:] == k[:-1])))[: len(order)]


def measure(texts: TextSlice) -> dict[str, np.ndarray]:
    """The measures of every text of a slice."""
    data, n = texts.data, len(texts)
    starts, ends = texts.words()
    owner = texts.owner(starts)
    hasher = SpanHasher(data)
    in_word = np.zeros(len(data) + 1, dtype=np.int8)
    in_word[starts] += 1
    in_word[ends] -= 1  # a word may start where another text's word ends
    in_word = np.cumsum(in_word[:-1]) > 0
    out = {
        "n_words": np.bincount(owner, minlength=n),
        "word_chars": texts.per_row(in_word & ((data & 0xC0) != 0x80)),
        "n_symbols": texts.per_row(_SYMBOL[data]),
    }

    rows, line_starts, line_ends = texts.lines()
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    rows, line_starts, line_ends = rows[has_word], line_starts[has_word], line_ends[has_word]
    order, again = _repeated(rows, hasher.spans(line_starts, line_ends))
    out["n_dup_lines"] = np.bincount(rows[order][again], minlength=n)

    words = hasher.spans(starts, ends)
    in_window = np.zeros(len(words), dtype=bool)
    if len(words) > 2:
        first = np.flatnonzero(owner[2:] == owner[:-2])
        windows = mix64(mix64(words[first] + np.uint64(1)) + words[first + 1]) + words[first + 2]
        order, again = _repeated(owner[first], windows)
        again[:-1] |= again[1:].copy()  # the first of equal windows counts too
        hit = first[order[again]]
        for k in range(3):
            in_window[hit + k] = True
    out["n_repeat_words"] = np.bincount(owner[in_window], minlength=n)
    return out


def with_measures(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> tuple[DataFrame, str]:
    """The columns `keep` (default: all) with one more struct column of measures, and that column's name."""
    keep = docs.columns if keep is None else keep
    name, body = free_name(docs, "measures"), free_name(docs, "body")
    fields = T.StructType([T.StructField(m, T.LongType()) for m in MEASURES])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [measure(s) for s in slices(batch.column(batch.num_columns - 1))]
            columns = [
                pa.array(np.concatenate([p[m] for p in parts] or [np.zeros(0)]).astype(np.int64)) for m in MEASURES
            ]
            measures = pa.StructArray.from_arrays(columns, names=list(MEASURES))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], measures], names=[*keep, name])

    rows = docs.select(*[docs[c] for c in keep], docs[text].alias(body))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField(name, fields)])
    return rows.mapInArrow(run, schema), name


def host_verdicts(judged: DataFrame, host: str, failed: str, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Per host: documents, failures, shrunk failure rate and whether the host passes.

    The beta prior has the mean of the host rates, and their variance less the part that hosts of these
    sizes would show by chance.  If nothing is left of it, every host gets the common rate.
    """
    hosts = judged.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col(failed).cast("long")).alias("n_failed")
    )
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, chance = hosts.agg(F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))).first()
    # Rates of equally good hosts vary by mean * (1 - mean) / n_docs.
    beyond_chance = (variance or 0.0) - mean * (1 - mean) * chance if mean is not None else 0.0
    if beyond_chance > 0:
        strength = max(mean * (1 - mean) * (1 - chance) / beyond_chance - 1, 0.0)
        shrunk = (F.col("n_failed") + strength * mean) / (F.col("n_docs") + strength)
    else:
        shrunk = F.lit(mean)
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_passes", shrunk <= max_rate)


def judge_documents(docs: DataFrame, host: str = "source", keep: list[str] | None = None) -> tuple[DataFrame, str]:
    """The columns `keep` of every document with one struct column: measures, `base_failed` and `kept`.

    Returns the frame and the struct's name.  A null text has no words and fails; documents with a
    null host share one host.  Repeated rows are judged alike; an empty table stays empty.
    """
    measured, name = with_measures(docs, keep=keep)
    m = F.col(name)
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
    judged = stored(measured.withColumn(name, m.withField("base_failed", failed)), "host-rules")
    flag = free_name(judged, "failed")
    verdicts = host_verdicts(judged.select(host, m["base_failed"].alias(flag)), host, flag)
    verdicts = verdicts.select(F.struct("host", "host_passes").alias(free_name(judged, "verdict")))
    verdict = F.col(verdicts.columns[0])
    joined = judged.join(verdicts, judged[host].eqNullSafe(verdict["host"]))
    return joined.withColumn(name, m.withField("kept", ~m["base_failed"] & verdict["host_passes"])).drop(verdicts.columns[0]), name


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """Only the documents that pass their own rules and come from a host that passes; columns unchanged."""
    judged, name = judge_documents(docs)
    return judged.where(F.col(name)["kept"]).drop(name)


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule measures and verdict of every document; its `source` stands for the host."""
    judged, name = judge_documents(documents(spark, base_dir), keep=["doc_id", "source"])
    return judged.select("doc_id", *[F.col(name)[c].alias(c) for c in (*MEASURES, "base_failed", "kept")])
