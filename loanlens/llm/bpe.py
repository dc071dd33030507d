"""Byte-pair encoding of whole texts, by proposing tokens and checking them.

A word is first cut greedily into the longest tokens of the vocabulary.  A sequence of tokens is
the byte-pair encoding of its text exactly if every two neighbours are the encoding of theirs, so
all neighbouring pairs are checked against pairs already known to be right or wrong.  Only words
with a wrong pair go through the merges one by one.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.llm.common import documents, free_name

WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LATIN = {k: "".join(re.escape(chr(c)) for c in range(256) if regex.match(k, chr(c))) for k in (r"\p{L}", r"\p{N}", r"\s")}
# The same words for texts of Latin-1 characters, on which the standard library's engine is faster.
LATIN_WORD_PATTERN = r"""'(?:[stmd]|re|ve|ll)| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+""".format(
    L=_LATIN[r"\p{L}"], N=_LATIN[r"\p{N}"], S=_LATIN[r"\s"]
)
MAX_REMEMBERED = 600_000
MAX_REMEMBERED_WORD = 64
_NO_MERGE = 1 << 30


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairTokenizer:
    """Encodes and decodes with a byte-level BPE vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, splitter = spec["model"], spec["pre_tokenizer"]
        plain = not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        if model["type"] != "BPE" or not plain or spec["normalizer"] or splitter != {**splitter, "type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        of_character = byte_characters()
        ids = {bytes(of_character[c] for c in token): i for token, i in model["vocab"].items()}
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that look at their surroundings are not supported")

        self._step: dict[int, int] = {}
        self._token_at = [-1]
        for token, i in ids.items():
            node = 0
            for b in token:
                node = self._step.setdefault(node << 8 | b, len(self._token_at))
                if node == len(self._token_at):
                    self._token_at.append(-1)
            self._token_at[node] = i
        self._bytes = [b""] * (max([*ids.values(), *specials.values()]) + 1)
        for token, i in [*ids.items(), *((t.encode(), i) for t, i in specials.items())]:
            self._bytes[i] = token
        self._of_byte = np.array([ids[bytes([b])] for b in range(256)], dtype=np.int64)
        self._merges: dict[tuple[int, int], int] = {}
        merged = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b = (bytes(of_character[c] for c in x) for x in (left, right))
            self._merges[ids[a], ids[b]] = rank
            merged.append(ids[a + b])
        self._merged = np.array(merged, dtype=np.int64)
        codes = np.array([a << 32 | b for a, b in self._merges], dtype=np.int64)
        order = np.argsort(codes)
        self._pairs, self._pair_ranks = codes[order], np.array(list(self._merges.values()), dtype=np.int64)[order]
        self._specials = specials
        self._split = regex.compile("(" + "|".join(map(regex.escape, sorted(specials, key=len, reverse=True))) + ")") if specials else None
        self._words, self._latin_words = regex.compile(WORD_PATTERN), re.compile(LATIN_WORD_PATTERN)
        self._encoded: dict[str, bytes] = {}
        self._right_pairs: dict[int, bool] = {}

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """The encodings of non-empty words by their definition: earliest merge first, leftmost among equals.

        All words advance together, one merge each per step.  `ranks` holds, for every token, the rank of
        its merge with the next one, and `_NO_MERGE` where there is none.
        """
        texts = np.frombuffer(b"".join(words), dtype=np.uint8)
        tokens = self._of_byte[texts]
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        place = np.arange(len(words))
        last = np.zeros(len(tokens), dtype=bool)
        last[np.cumsum(lengths) - 1] = True
        ranks = self._ranks(tokens, np.append(tokens[1:], 0), last)
        out: list[np.ndarray] = [tokens] * len(words)
        while len(place):
            starts = np.cumsum(lengths) - lengths
            best = np.minimum.reduceat((ranks << 32) | np.arange(len(tokens)), starts)
            open_words = best < _NO_MERGE << 32
            if not open_words.all():
                for i in np.flatnonzero(~open_words).tolist():
                    out[place[i]] = tokens[starts[i] : starts[i] + lengths[i]]
                held = np.repeat(open_words, lengths)
                tokens, ranks, last = tokens[held], ranks[held], last[held]
                place, lengths = place[open_words], lengths[open_words]
                continue
            at = best & 0xFFFFFFFF
            tokens[at] = self._merged[best >> 32]
            last[at] = last[at + 1]
            stays = np.ones(len(tokens), dtype=bool)
            stays[at + 1] = False
            at -= np.arange(len(at))  # one token fewer for every word before
            tokens, ranks, last = tokens[stays], ranks[stays], last[stays]
            lengths = lengths - 1
            for i in (at, at[at > 0] - 1):
                ranks[i] = self._ranks(tokens[i], tokens[np.minimum(i + 1, len(tokens) - 1)], last[i])
        return out

    def _ranks(self, left: np.ndarray, right: np.ndarray, last: np.ndarray) -> np.ndarray:
        codes = left << 32 | right
        i = np.minimum(np.searchsorted(self._pairs, codes), len(self._pairs) - 1)
        return np.where((self._pairs[i] == codes) & ~last, self._pair_ranks[i], _NO_MERGE)

    def merge_long(self, word: bytes) -> list[int]:
        """The same for one word of any length, in time that hardly grows faster than the word."""
        parts = self._of_byte[np.frombuffer(word, dtype=np.uint8)].tolist()
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting = [(self._merges[p], i, *p) for i, p in enumerate(zip(parts, parts[1:])) if p in self._merges]
        heapq.heapify(waiting)
        gone = -1
        while waiting:
            rank, i, a, b = heapq.heappop(waiting)
            j = after[i]
            if parts[i] != a or j >= len(parts) or parts[j] != b:
                continue
            parts[i], parts[j] = int(self._merged[rank]), gone
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < len(parts) and (parts[x], parts[y]) in self._merges:
                    heapq.heappush(waiting, (self._merges[parts[x], parts[y]], x, parts[x], parts[y]))
        return [p for p in parts if p != gone]

    def propose(self, word: bytes) -> list[int]:
        """The longest tokens from the left, found by walking the prefix tree of the vocabulary."""
        step, ends_here, tokens, start, n = self._step, self._token_at, [], 0, len(word)
        while start < n:
            node = 0
            for i in range(start, n):
                node = step.get(node << 8 | word[i])
                if node is None:
                    break
                if ends_here[node] >= 0:
                    token, stop = ends_here[node], i + 1
            tokens.append(token)
            start = stop
        return tokens

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids (little-endian, 4 bytes each) of distinct words."""
        texts = [w.encode() for w in words]
        proposals = [self.propose(t) for t in texts]
        lengths = np.fromiter(map(len, proposals), dtype=np.int64, count=len(proposals))
        tokens = np.fromiter((t for p in proposals for t in p), dtype=np.int64, count=int(lengths.sum()))
        ends = np.cumsum(lengths)
        # A word's last token pairs with itself alone (0): it must encode to itself as well.
        followers = np.append(tokens[1:] + 1, 0)
        followers[ends - 1] = 0
        codes, where = np.unique(tokens * (len(self._bytes) + 1) + followers, return_inverse=True)
        words_right = np.logical_and.reduceat(self._are_right(codes.tolist())[where], ends - lengths)
        packed = tokens.astype("<u4").tobytes()
        out = [packed[4 * (end - n) : 4 * end] for n, end in zip(lengths.tolist(), ends.tolist())]
        wrong = np.flatnonzero(~words_right).tolist()
        short = [i for i in wrong if len(texts[i]) <= MAX_REMEMBERED_WORD]
        if short:
            for i, tokens in zip(short, self.merge([texts[i] for i in short])):
                out[i] = tokens.astype("<u4").tobytes()
        for i in wrong:
            if len(texts[i]) > MAX_REMEMBERED_WORD:
                out[i] = np.array(self.merge_long(texts[i]), dtype="<u4").tobytes()
        return out

    def _are_right(self, codes: list[int]) -> np.ndarray:
        """Whether each pair of neighbours is the encoding of its own text."""
        known = self._right_pairs
        new = [c for c in codes if c not in known]
        if new:
            pairs = [(t, f - 1) if f else (t,) for t, f in (divmod(c, len(self._bytes) + 1) for c in new)]
            merged = self.merge([b"".join([self._bytes[t] for t in pair]) for pair in pairs])
            known.update((c, tuple(m.tolist()) == pair) for c, pair, m in zip(new, pairs, merged))
        return np.fromiter((known[c] for c in codes), dtype=bool, count=len(codes))

    def split(self, text: str) -> list[str]:
        """The words that are encoded one by one; together they are the text."""
        latin = text.isascii() or max(text) < "\u0100"
        return (self._latin_words if latin else self._words).findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of every text, little-endian and 4 bytes each; strings of added tokens become those tokens."""
        parts = [self._split.split(t) if self._split else [t] for t in texts]
        words = [[w for k, p in enumerate(ps) for w in ([None, p] if k % 2 else self.split(p))] for ps in parts]
        if len(self._encoded) > MAX_REMEMBERED:
            self._encoded.clear()
        if len(self._right_pairs) > MAX_REMEMBERED:
            self._right_pairs.clear()
        known = self._encoded
        new = list({w for ws in words for w in ws if w is not None and w not in known})
        encoded = dict(zip(new, self._encode_words(new))) if new else {}
        known.update((w, e) for w, e in encoded.items() if len(w) <= MAX_REMEMBERED_WORD)
        long_words = {w: e for w, e in encoded.items() if len(w) > MAX_REMEMBERED_WORD}
        out = []
        for ps, ws in zip(parts, words):
            if len(ps) > 1:
                special, ids = False, []
                for w in ws:
                    if w is None:
                        special = True
                    elif special:
                        ids.append(self._specials[w].to_bytes(4, "little"))
                        special = False
                    else:
                        ids.append(known.get(w) or long_words[w])
                out.append(b"".join(ids))
            elif long_words:
                out.append(b"".join([known.get(w) or long_words[w] for w in ws]))
            else:
                out.append(b"".join(map(known.__getitem__, ws)))
        return out

    def forget(self) -> None:
        """Free the words remembered so far; they only save time."""
        self._encoded.clear()
        self._right_pairs.clear()

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str) -> BytePairTokenizer:
    return BytePairTokenizer(definition)


ENCODED_FIELDS = T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])


def encode_documents(docs: DataFrame, tokenizer_file: str, keep: list[str] | None = None) -> tuple[DataFrame, str]:
    """The columns `keep` (default: all) with one struct column, and that column's name.

    The struct holds the token `ids` (little-endian, 4 bytes each) and the text `decoded` from them.
    Null and empty texts have no tokens.  Rows are independent: repeated rows encode alike.
    `tokenizer_file` is read once, here, so that executors need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    keep = docs.columns if keep is None else keep
    name, body = free_name(docs, "encoded"), free_name(docs, "body")
    rows = docs.select(*[docs[c] for c in keep], F.coalesce(docs["text"], F.lit("")).alias(body))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = tokenizer.encode(part.column(part.num_columns - 1).to_pylist())
                decoded = [tokenizer.decode(i) for i in ids]
                fields = [pa.array(ids, pa.binary()), pa.array(decoded, pa.string())]
                encoded = pa.StructArray.from_arrays(fields, names=ENCODED_FIELDS.names)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], encoded], names=[*keep, name])
        tokenizer.forget()  # the worker goes on to other stages

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields[:-1], T.StructField(name, ENCODED_FIELDS)])), name


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token count and checksums of the ids and of the decoded text, for every document."""
    encoded, name = encode_documents(docs, tokenizer_file, keep=["doc_id"])
    e = F.col(name)
    return encoded.select(
        "doc_id",
        (F.octet_length(e["ids"]) / 4).cast("long").alias("n_tokens"),
        F.sha2(e["ids"], 256).alias("ids_sha256"),
        F.sha2(e["decoded"].cast("binary"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token digests of all documents, with the vocabulary `byte_bpe_50k.json` of the folder TOKENIZER_DIR."""
    return encoding_digests(documents(spark, base_dir), default_tokenizer_file())
