"""Toxic passages: maximal scoring segments of word log-odds, and a calibrated score per document.

Every word has a log-odds of toxic against clean text, learned from labelled documents and
smoothed with a Dirichlet prior.  Less a small drift, these scores are negative on average in
clean text, so a linear scan finds all segments whose sum stands out.  How far a document's best
segment exceeds what chance gives in clean text of that length follows an extreme-value law;
that excess is turned into a probability with the labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.llm.common import documents, free_name, learning_row, stored
from loanlens.llm.labelled import fit_logistic, learning_texts
from loanlens.llm.textarrays import LOWER, SpanHasher, TextSlice, slices
from loanlens.sources.tables import read_table

N_WORD_BUCKETS = 1 << 20
PRIOR_OCCURRENCES = 3.0
DRIFT = 1.0
COUNTING_TASKS = 4

_SEPARATOR = np.ones(256, dtype=bool)
_SEPARATOR[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def word_buckets(texts: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, end and hash bucket of every word; letters A-Z count as lower case."""
    starts, ends = texts.words(_SEPARATOR)
    hashes = SpanHasher(LOWER[texts.data]).spans(starts, ends)
    return texts.owner(starts), starts, ends, (hashes % np.uint64(N_WORD_BUCKETS)).astype(np.int64)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, sum) of a score sequence, in one pass (Ruzzo and Tompa).

    Only positive scores can start or end a segment, so the scan visits those alone.  A segment whose
    left sum is not below that of a later one is never looked at again, which keeps the scan linear.
    """
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before, sum through
    rising: list[int] = []  # places in `found` that later segments may still join, by rising left sum
    for i in np.flatnonzero(scores > 0):
        start, end, left, right = int(i), int(i) + 1, float(sums[i]), float(sums[i + 1])
        while True:
            while rising and found[rising[-1]][2] >= left:
                rising.pop()
            if not rising or found[rising[-1]][3] >= right:
                rising.append(len(found))
                found.append((start, end, left, right))
                break
            j = rising.pop()
            start, left = found[j][0], found[j][2]
            del found[j:]
    return [(s, e, right - left) for s, e, left, right in found]


@dataclass
class ToxicityModel:
    """Word scores (log-odds less drift), the extreme-value rate, and the calibration weights."""

    scores: np.ndarray
    rate: float
    weights: np.ndarray

    def excess(self, best: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Best segment sum in units of the extreme-value law, less what the text's length gives by chance."""
        return self.rate * best - np.log(np.maximum(n_words, 1))


def _class_counts(sample: DataFrame) -> np.ndarray:
    """Occurrences of every word bucket in clean and toxic texts: one dense pair of arrays per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, N_WORD_BUCKETS), dtype=np.int64)
        for batch in batches:
            labels = batch.column(0).to_numpy(zero_copy_only=False)
            for s in slices(batch.column(1)):
                owner, _, _, bucket = word_buckets(s)
                toxic = labels[s.first + owner] == 1
                counts[0] += np.bincount(bucket[~toxic], minlength=N_WORD_BUCKETS)
                counts[1] += np.bincount(bucket[toxic], minlength=N_WORD_BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array([counts.astype(np.int32).tobytes()], pa.binary())], names=["counts"])

    parts = sample.select("label", "text").repartition(COUNTING_TASKS).mapInArrow(run, "counts binary")
    total = np.zeros(2 * N_WORD_BUCKETS, dtype=np.int64)
    for row in parts.collect():  # COUNTING_TASKS rows
        total += np.frombuffer(row["counts"], dtype=np.int32)
    return total.reshape(2, -1)


def word_scores(counts: np.ndarray) -> np.ndarray:
    """Log-odds of each bucket for toxic text, less the drift.

    The Dirichlet prior adds the same number of occurrences to every word, split between the classes
    by their sizes.  Log-odds then move one standard error towards 0, which silences rare words.
    """
    sizes = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = counts + PRIOR_OCCURRENCES * sizes / sizes.sum()
    odds = np.log(smoothed[1] / sizes[1]) - np.log(smoothed[0] / sizes[0])
    error = np.sqrt((1 / smoothed).sum(axis=0))
    return (np.sign(odds) * np.maximum(np.abs(odds) - error, 0) - DRIFT).astype(np.float32)


def extreme_value_rate(scores: np.ndarray, clean_counts: np.ndarray) -> float:
    """The positive root of E[exp(rate * score)] = 1 over words of clean text."""
    share = clean_counts / max(clean_counts.sum(), 1)
    low, high = 1e-3, 20.0
    if not clean_counts.any() or scores[clean_counts > 0].max() <= 0:
        return 1.0
    for _ in range(60):
        middle = (low + high) / 2
        if float(share @ np.exp(np.minimum(middle * scores.astype(np.float64), 700))) < 1:
            low = middle
        else:
            high = middle
    return low


SEGMENT_FIELDS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("best", T.DoubleType()),
        T.StructField("segments", T.ArrayType(T.StructType([
            T.StructField("start_byte", T.LongType()), T.StructField("end_byte", T.LongType()), T.StructField("sum", T.DoubleType()),
        ]))),
    ]
)


def with_segments(docs: DataFrame, scores: np.ndarray, keep: list[str], rate: float) -> tuple[DataFrame, str]:
    """The columns `keep` and a struct: words, best segment sum, and every significant segment.

    A segment is significant if clean text of that length would hold one as good in under 5 of 100 cases.
    """
    name, body = free_name(docs, "toxicity"), free_name(docs, "body")
    rows = docs.select(*[docs[c] for c in keep], docs["text"].alias(body))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField(name, SEGMENT_FIELDS)])
    arrow_segments = pa.list_(pa.struct([("start_byte", pa.int64()), ("end_byte", pa.int64()), ("sum", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words = np.zeros(len(batch), dtype=np.int64)
            best = np.zeros(len(batch))
            segments: list[list] = [[] for _ in range(len(batch))]
            for s in slices(batch.column(batch.num_columns - 1)):
                owner, starts, ends, bucket = word_buckets(s)
                points = scores[bucket].astype(np.float64)
                bounds = np.searchsorted(owner, np.arange(len(s) + 1))
                n_words[s.first : s.first + len(s)] = np.diff(bounds)
                for i in np.unique(owner[points > 0]):
                    a, b = bounds[i], bounds[i + 1]
                    found = maximal_segments(points[a:b])
                    best[s.first + i] = max(x[2] for x in found)
                    needed = (np.log(b - a) - np.log(0.05)) / rate
                    segments[s.first + i] = [
                        {"start_byte": int(starts[a + x] - s.offsets[i]), "end_byte": int(ends[a + y - 1] - s.offsets[i]), "sum": v}
                        for x, y, v in found
                        if v >= needed
                    ]
            fields = [pa.array(n_words), pa.array(best), pa.array(segments, arrow_segments)]
            toxicity = pa.StructArray.from_arrays(fields, names=SEGMENT_FIELDS.names)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], toxicity], names=[*keep, name])

    return rows.mapInArrow(run, schema), name


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample with `label` and `text`; without toxic or clean rows every score is the base rate."""
    counts = _class_counts(sample)
    scores = word_scores(counts)
    rate = extreme_value_rate(scores, counts[0])
    scored, name = with_segments(sample, scores, ["label"], rate)
    rows = scored.select("label", F.col(name)["n_words"], F.col(name)["best"]).toPandas().to_numpy(dtype=np.float64)
    model = ToxicityModel(scores, rate, np.zeros(2))
    model.weights = fit_logistic(model.excess(rows[:, 2], rows[:, 1]), rows[:, 0])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> tuple[DataFrame, str]:
    """The columns `keep` (default: all) with one struct: words, best sum, significant segments and `score`.

    Null and empty texts have no words and no segment, and get the score of such texts.  Repeated rows
    score alike; an empty table stays empty.
    """
    scored, name = with_segments(docs, model.scores, docs.columns if keep is None else keep, model.rate)
    t = F.col(name)
    excess = model.rate * t["best"] - F.log(F.greatest(t["n_words"], F.lit(1)).cast("double"))
    score = 1 / (1 + F.exp(-(float(model.weights[0]) + float(model.weights[1]) * excess)))
    return scored.withColumn(name, t.withField("score", score)), name


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; every fifth document by hash is held out from learning."""
    docs = documents(spark, base_dir)
    sample = stored(learning_texts(docs, read_table(spark, base_dir, "labels"), "toxic", folds=5, held_out=0), "toxicity-sample")
    scored, name = score_toxicity(docs, fit_toxicity(sample), keep=["doc_id"])
    score = F.col(name)["score"]
    return scored.select(
        "doc_id",
        (~learning_row(F.col("doc_id"), 5, 0)).alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        F.col(name)["segments"].alias("segments"),
    )
