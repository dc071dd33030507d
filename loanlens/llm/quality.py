"""Text quality by compression: which of two dictionaries shortens a text more?

One zstandard dictionary is built from good texts and one from bad ones.  A text is compressed with
each; the normalised difference of the two sizes says which kind it resembles.  A logistic
regression on labelled texts turns that into a probability, given how far the text shrinks at all
(endless repetition shrinks to nothing under either dictionary) and how short it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.llm.common import documents, free_name, learning_row, stored
from loanlens.llm.labelled import fit_logistic, learning_texts, probability
from loanlens.llm.textarrays import as_binary
from loanlens.sources.tables import read_table

PIECE_BYTES = 1024
DICTIONARY_BYTES = 64 << 10
MAX_DICTIONARY_PIECES = 4_000
N_FEATURES = 4


def pieces(text: bytes) -> list[bytes]:
    """A text in pieces short enough for a dictionary to matter in each."""
    return [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def build_dictionary(parts: list[bytes]) -> bytes:
    """A dictionary from pieces of texts; raw text if there are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(parts)[:DICTIONARY_BYTES] or b"\n" * 8


class CompressedSizes:
    """Compares the sizes of texts under the two dictionaries."""

    def __init__(self, good: bytes, bad: bytes):
        self._coders = []
        for content in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=3)
            self._coders.append(
                zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False)
            )

    def __call__(self, text: bytes) -> tuple[float, float, float, float]:
        """Size difference relative to the compressed and to the plain size, shrinkage, and shortness."""
        good, bad = (sum(len(coder.compress(p)) for p in pieces(text)) for coder in self._coders)
        length = max(len(text), 1)
        return (good - bad) / max(good + bad, 1), (good - bad) / length, good / length, length**-0.5


class QualityModel:
    def __init__(self, good: bytes, bad: bytes, weights: np.ndarray):
        self.good, self.bad, self.weights = good, bad, weights


def _spread_pieces(sample: DataFrame, chosen: list[Row]) -> dict[int, list[bytes]]:
    """By label, evenly spread pieces of the `chosen` texts (`doc_id`, `label`, `size`): under 2 * MAX_DICTIONARY_PIECES."""
    totals, first = {0: 0, 1: 0}, {}
    for r in chosen:
        first[r["doc_id"]] = totals[r["label"]]
        totals[r["label"]] += -(-r["size"] // PIECE_BYTES)
    steps = {label: max(1, n // MAX_DICTIONARY_PIECES) for label, n in totals.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), as_binary(batch.column(2))):
                if doc_id in first:
                    skipped = -first[doc_id] % steps[label]
                    parts = pieces(text.as_py())[skipped :: steps[label]]
                    number = first[doc_id] + skipped + steps[label] * np.arange(len(parts))
                    labels = np.full(len(parts), label, dtype=np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(labels), pa.array(number.astype(np.int64)), pa.array(parts, pa.binary())], names=["label", "number", "piece"]
                    )

    found = sorted(sample.select("doc_id", "label", "text").mapInArrow(run, "label int, number long, piece binary").collect())
    return {k: [bytes(r["piece"]) for r in found if r["label"] == k] for k in (0, 1)}


def _calibration_rows(sample: DataFrame, chosen: list[Row], good: bytes, bad: bytes) -> np.ndarray:
    """Label and features of the `chosen` texts, in their order."""
    place = {r["doc_id"]: i for i, r in enumerate(chosen)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = CompressedSizes(good, bad)
        for batch in batches:
            ids, labels, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist(), as_binary(batch.column(2))
            rows = [(place[i], [label, *sizes(t.as_py())]) for i, label, t in zip(ids, labels, texts) if i in place]
            columns = [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["place", "row"])

    found = sorted(sample.select("doc_id", "label", "text").mapInArrow(run, "place int, row array<double>").collect())
    return np.array([r["row"] for r in found], dtype=np.float64).reshape(-1, 1 + N_FEATURES)


def fit_quality(sample: DataFrame) -> QualityModel:
    """Fit on a bounded sample with `label` (1: good) and `text`, ordered by a hash of the id so that reruns agree.

    Each `doc_id` has one row.  Texts stay in the tasks; only sizes, dictionary pieces and features are collected.

    The dictionaries come from every other text and the calibration from the rest, as a dictionary
    knows its own texts too well.  A class without texts gets an empty dictionary.
    """
    sizes = sample.select("doc_id", "label", F.octet_length("text").alias("size"))
    rows = sizes.orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    parts = _spread_pieces(sample, rows[::2])
    good, bad = (build_dictionary(parts[k]) for k in (1, 0))
    calibration = _calibration_rows(sample, rows[1::2], good, bad)
    return QualityModel(good, bad, fit_logistic(calibration[:, 1:], calibration[:, 0]))


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str] | None = None) -> tuple[DataFrame, str]:
    """The columns `keep` (default: all) with the probability of good quality, and that column's name.

    A null text counts as empty; empty texts get the score of a text that resembles both kinds alike.
    """
    keep = docs.columns if keep is None else keep
    name, body = free_name(docs, "quality_score"), free_name(docs, "body")
    rows = docs.select(*[docs[c] for c in keep], docs["text"].alias(body))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = CompressedSizes(model.good, model.bad)
        for batch in batches:
            texts = as_binary(batch.column(batch.num_columns - 1))
            features = np.array([sizes(t.as_py()) for t in texts], dtype=np.float64).reshape(-1, N_FEATURES)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(probability(model.weights, features))], names=[*keep, name])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields[:-1], T.StructField(name, T.DoubleType())])), name


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; every fourth document by hash is held out from learning."""
    docs = documents(spark, base_dir)
    sample = stored(learning_texts(docs, read_table(spark, base_dir, "labels"), "quality", folds=4, held_out=2), "quality-sample")
    scored, name = score_quality(docs, fit_quality(sample), keep=["doc_id"])
    return scored.select(
        "doc_id",
        (~learning_row(F.col("doc_id"), 4, 2)).alias("held_out"),
        F.col(name).alias("score"),
        (F.col(name) >= 0.7).cast("int").alias("predicted"),
    )
