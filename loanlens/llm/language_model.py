"""Scores every text with a bigram language model learned from the corpus.

The model mixes how often a word follows another with how often it occurs at all.  Counts of word pairs are
kept in a log-frequency Bloom filter: a pair goes in once per count level it reaches, and repeated probes
find its level again.  That takes a few bits per pair and errs upwards for about one unseen pair in 250.

Such a filter grows with the corpus, so it is never sent whole to a worker.  It is dealt in parts of bounded
size by the hash of the pair.  Texts are cut into blocks of about a million words; each block asks each part
for the distinct words and pairs it needs, and gets counts and levels back.  A frequent word is asked for
once per block, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import documents, learning_row, stored
from loanlens.llm.textarrays import LOWER, SPACE, SpanHasher, TextSlice, mix64, slices

# A word's own share counts as much as so many observations after the word before it.
PRIOR_WEIGHT = 500.0
BLOCK_TOKENS = 1_000_000
PART_TOKENS = 4_000_000  # tokens of the corpus per part of the filter
PIECE_BYTES = 1 << 20
PROBES = 8
BITS_PER_ITEM = 12
# The least count of each level: about two levels per doubling.
LEVEL_COUNTS = np.unique(np.ceil(2 ** (np.arange(126) / 2)).astype(np.int64))
_END = np.uint64(1)  # stands for the end of a text, and so for what comes before its first word


class LogFrequencyFilter:
    """A Bloom filter of (key, level) items that answers with the level of a key's count, 0 for none."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        levels = np.searchsorted(LEVEL_COUNTS, counts, side="right")
        self._bits = np.zeros(BITS_PER_ITEM * int(levels.sum()) + 1, dtype=bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            reached = keys[levels >= level]
            for probe in range(PROBES):
                self._bits[self._spot(reached, level, probe)] = True

    def _spot(self, keys: np.ndarray, level: int, probe: int) -> np.ndarray:
        return mix64(keys * np.uint64(2 * PROBES) + np.uint64(probe) + np.uint64(level << 56)) % np.uint64(len(self._bits))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), dtype=np.uint8)
        left = np.arange(len(keys))
        for level in range(1, len(LEVEL_COUNTS) + 1):
            for probe in range(PROBES):
                left = left[self._bits[self._spot(keys[left], level, probe)]]
            if not len(left):
                break
            found[left] = level
        return found


def _pieces(texts: TextSlice) -> Iterator[tuple[TextSlice, bool]]:
    """The slice, or a single long text in pieces cut between words; and whether the texts end there."""
    start, size = 0, len(texts.data)
    while len(texts) == 1 and size - start > PIECE_BYTES:
        stop = start + PIECE_BYTES
        while stop < size:
            spaces = np.flatnonzero(SPACE[texts.data[stop : stop + 4096]])
            if len(spaces):
                stop += int(spaces[0])
                break
            stop = min(stop + 4096, size)
        yield TextSlice(texts.first, texts.data[start:stop], np.array([0, stop - start])), False
        start = stop
    yield TextSlice(texts.first, texts.data[start:], texts.offsets - start if start == 0 else np.array([0, size - start])), True


def _tokens(texts: TextSlice, end: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, each text followed by its end, and the number of tokens of each text."""
    starts, ends = texts.words()
    rows = texts.owner(starts)
    hashes = SpanHasher(LOWER[texts.data]).spans(starts, ends)
    if end:
        rows = np.concatenate((rows, np.arange(len(texts))))
        hashes = np.concatenate((hashes, np.full(len(texts), _END)))[np.argsort(rows, kind="stable")]
    return hashes, np.bincount(rows, minlength=len(texts))


def _packed(values: np.ndarray) -> bytes:
    """Length and bytes of an array, compressed."""
    raw = values.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpacked(packed: bytes, dtype: type) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    return np.frombuffer(pa.decompress(packed[8:], size, codec="zstd", asbytes=True), dtype=dtype)


_BLOCK_SCHEMA = (
    "block long, n_tokens long, learned long, words binary, tokens binary, "
    "texts array<long>, ids array<long>, learn array<boolean>, sizes array<long>"
)


def token_blocks(docs: DataFrame, learn) -> DataFrame:
    """The corpus as blocks of tokens: distinct words, each token's place among them, and whose tokens they are.

    The first token is the one before the block.  `learn` says which rows of `docs` the model learns from.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        before, text = _END, number
        held: list[tuple] = []

        def block() -> pa.RecordBatch:
            nonlocal before, number, held
            tokens = np.concatenate([[before], *(h[0] for h in held)]).astype(np.uint64)
            words, places = np.unique(tokens, return_inverse=True)
            sizes = np.concatenate([h[1] for h in held])
            texts, ids, flags = (pa.concat_arrays([h[k] for h in held]) for k in (2, 3, 4))
            learned = int(sizes[flags.to_numpy(zero_copy_only=False)].sum())
            row = [[number], [len(tokens) - 1], [learned], [words.tobytes()], [_packed(places.astype(np.int32))]]
            row += [[texts], [ids], [flags], [pa.array(sizes)]]
            types = [pa.int64()] * 3 + [pa.binary()] * 2 + [pa.list_(pa.int64())] * 2 + [pa.list_(pa.bool_()), pa.list_(pa.int64())]
            before, number, held = tokens[-1], number + 1, []
            arrays = [pa.array(v, t) if k < 5 else pa.ListArray.from_arrays([0, len(v[0])], v[0]) for k, (v, t) in enumerate(zip(row, types))]
            return pa.RecordBatch.from_arrays(arrays, names=[c.split()[0] for c in _BLOCK_SCHEMA.split(", ")])

        for batch in batches:
            for s in slices(batch.column(1)):
                for piece, end in _pieces(s):
                    hashes, sizes = _tokens(piece, end)
                    rows = batch.slice(s.first, len(s))
                    held.append((hashes, sizes, pa.array(np.arange(text, text + len(s))), rows.column(0), rows.column(2)))
                    if sum(len(h[0]) for h in held) >= BLOCK_TOKENS:
                        yield block()
                text += len(s)
        if held:
            yield block()

    return docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(True))).mapInArrow(run, _BLOCK_SCHEMA)


class _Block:
    """What a block needs to know: its distinct words and pairs, and how both are dealt to the parts."""

    def __init__(self, words: bytes, tokens: bytes, n_parts: int):
        self.words = np.frombuffer(words, dtype=np.uint64)
        places = _unpacked(tokens, np.int32).astype(np.int64)
        self.before, self.token = places[:-1], places[1:]
        codes, self.pair = np.unique(self.before * len(self.words) + self.token, return_inverse=True)
        first, second = self.words[codes // len(self.words)], self.words[codes % len(self.words)]
        pairs = mix64(mix64(first + np.uint64(1)) + second)
        self.pairs = pairs >> np.uint64(24)  # 40 bits tell the pairs of a part apart as well as the filter does
        self.word_order, self.word_cuts = self._deal(self.words % np.uint64(n_parts), n_parts)
        self.pair_order, self.pair_cuts = self._deal(pairs % np.uint64(n_parts), n_parts)

    @staticmethod
    def _deal(part: np.ndarray, n_parts: int) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(part, kind="stable")
        return order, np.searchsorted(part[order], np.arange(n_parts + 1))


_REQUEST_SCHEMA = "part int, block long, words binary, word_counts binary, high binary, low binary, pair_counts binary"


def _requests(blocks: DataFrame, n_parts: int) -> DataFrame:
    """What each block asks of each part, with what the part should learn from it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                number, words, tokens, learn, sizes = (c[i] for c in batch.columns)
                b = _Block(words.as_py(), tokens.as_py(), n_parts)
                counted = np.repeat(learn.values.to_numpy(zero_copy_only=False), sizes.values.to_numpy())
                word_counts = np.bincount(b.token[counted], minlength=len(b.words))[b.word_order]
                pair_counts = np.bincount(b.pair[counted], minlength=len(b.pairs))[b.pair_order]
                words, pairs = b.words[b.word_order], b.pairs[b.pair_order]
                high, low = (pairs >> np.uint64(8)).astype(np.uint32), pairs.astype(np.uint8)
                rows = []
                for part in range(n_parts):
                    w, p = slice(*b.word_cuts[part : part + 2]), slice(*b.pair_cuts[part : part + 2])
                    if w.stop > w.start or p.stop > p.start:
                        counts = _packed(word_counts[w]), _packed(pair_counts[p])
                        rows.append((part, number.as_py(), words[w].tobytes(), counts[0], high[p].tobytes(), low[p].tobytes(), counts[1]))
                types = [pa.int32(), pa.int64(), *[pa.binary()] * 5]
                names = [c.split()[0] for c in _REQUEST_SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return blocks.select("block", "words", "tokens", "learn", "sizes").mapInArrow(run, _REQUEST_SCHEMA)


def _answers(requests: DataFrame) -> DataFrame:
    """Per block and part, the counts of the words and the levels of the pairs, in the order of the request.

    `distinct_words` is the number of words the part has learned, on one of its rows.
    """

    def answer(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        words = np.frombuffer(b"".join(rows["words"]), dtype=np.uint64)
        word_cuts = np.cumsum([len(w) // 8 for w in rows["words"]])[:-1]
        distinct, place = np.unique(words, return_inverse=True)
        counts = np.zeros(len(distinct), dtype=np.int64)
        np.add.at(counts, place, np.concatenate([_unpacked(c, np.int64) for c in rows["word_counts"]]))
        high, low = (np.frombuffer(b"".join(rows[c]), dtype=t) for c, t in (("high", np.uint32), ("low", np.uint8)))
        pair_cuts = np.cumsum([len(p) for p in rows["low"]])[:-1]
        pairs, at = np.unique((high.astype(np.uint64) << np.uint64(8)) | low, return_inverse=True)
        seen = np.zeros(len(pairs), dtype=np.int64)
        np.add.at(seen, at, np.concatenate([_unpacked(c, np.int64) for c in rows["pair_counts"]]))
        levels = LogFrequencyFilter(pairs[seen > 0], seen[seen > 0]).levels(pairs)
        return pd.DataFrame(
            {
                "block": rows["block"],
                "part": key[0],
                "counts": [_packed(c) for c in np.split(counts[place], word_cuts)],
                "levels": [_packed(v) for v in np.split(levels[at], pair_cuts)],
                "distinct_words": [int((counts > 0).sum())] + [0] * (len(rows) - 1),
            }
        )

    return requests.groupBy("part").applyInPandas(answer, "block long, part int, counts binary, levels binary, distinct_words long")


def score_texts(docs: DataFrame, learn) -> DataFrame:
    """Log10 probability of every text of `docs` (`doc_id`, `text`), learned from the rows where `learn` holds.

    Tokens are words in lower case (A-Z only) and one end per text; a null text is empty.  `base_score` uses
    the words' own shares, `score` also the word before.  `n_known` counts the tokens that the model has
    learned, `train_tokens` all it learned from.  One row per row, repeated or null ids included; a row on
    which `learn` is null is learned from.  Texts of any length are taken whole, in pieces.
    """
    blocks = stored(token_blocks(docs, learn), "token-blocks")
    total, learned = (x or 0 for x in blocks.agg(F.sum("n_tokens"), F.sum("learned")).first())
    n_parts = max(1, -(-total // PART_TOKENS))
    answers = stored(_answers(_requests(blocks, n_parts)), "model-answers")
    vocabulary = answers.agg(F.sum("distinct_words")).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                words, tokens, texts, ids, sizes, learn, answers = (c[i] for c in batch.columns)
                b = _Block(words.as_py(), tokens.as_py(), n_parts)
                counts, levels = np.zeros(len(b.words), dtype=np.int64), np.zeros(len(b.pairs), dtype=np.uint8)
                for a in answers.as_py():
                    part = slice(a["part"], a["part"] + 2)
                    counts[b.word_order[slice(*b.word_cuts[part])]] = _unpacked(a["counts"], np.int64)
                    levels[b.pair_order[slice(*b.pair_cuts[part])]] = _unpacked(a["levels"], np.uint8)
                share = (counts + 0.5) / (learned + 0.5 * (vocabulary + 1))
                # A pair is no more frequent than its first word, whatever the filter says.
                after = np.minimum(np.append(0, LEVEL_COUNTS)[levels][b.pair], counts[b.before])
                mixed = (after + PRIOR_WEIGHT * share[b.token]) / (counts[b.before] + PRIOR_WEIGHT)
                sizes = sizes.values.to_numpy()
                text = np.repeat(np.arange(len(sizes)), sizes)
                sums = [np.bincount(text, x, minlength=len(sizes)) for x in (counts[b.token] > 0, np.log10(share)[b.token], np.log10(mixed))]
                columns = [texts.values, ids.values, learn.values, sizes, sums[0].astype(np.int64), *sums[1:]]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=names)

    names = ["text", "doc_id", "learned", "n_tokens", "n_known", "base_score", "score"]
    by_block = answers.groupBy("block").agg(F.collect_list(F.struct("part", "counts", "levels")).alias("answers"))
    known = blocks.join(by_block, "block").select("words", "tokens", "texts", "ids", "sizes", "learn", "answers")
    scored = known.mapInArrow(run, "text long, doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double")
    # The pieces of a long text may lie in several blocks.
    return scored.groupBy("text").agg(
        F.max("doc_id").alias("doc_id"),
        (~F.bool_and("learned")).alias("held_out"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        F.lit(learned).cast("long").alias("train_tokens"),
        F.sum("base_score").alias("base_score"),
        F.sum("score").alias("score"),
    ).drop("text")


def document_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of every document by a model that learns from four fifths of them."""
    return score_texts(documents(spark, base_dir), learning_row(F.col("doc_id"), folds=5, held_out=1))
