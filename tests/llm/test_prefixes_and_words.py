"""Conversation trie, language model and source divergence against brute-force versions.

All turns and texts are made up for the tests.
"""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from loanlens.llm import conversation_trie, language_model, source_divergence
from loanlens.llm.textarrays import slices

TURNS = "conv_id long, turn long, role string, text string, depth string"
LOWER = {i: i + 32 for i in range(65, 91)}


def brute_force_trie(said):
    """Node rows of {conv_id: [(role, text), ...]}."""
    members = collections.defaultdict(list)
    for c, turns in said.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = collections.Counter(k[:-1] for k in members if k)
    leaves, saved = collections.Counter(), collections.Counter()
    for k, of in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += not children[k]
            saved[k[:d]] += (len(of) - 1) * len(k[-1][1]) if k else 0
    rows = set()
    for k, of in members.items():
        ends = ",".join(str(c) for c in sorted(of) if len(said[c]) == len(k))
        parent = min(members[k[:-1]]) if k else None
        rows.add((min(of), len(k), parent, len(of), children[k], leaves[k], saved[k], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_conversation_trie_equals_brute_force(spark):
    rng = random.Random(3)
    said = {c: [(rng.choice(["user", "bot"]), rng.choice(["hi", "naïve 🙂", ""])) for _ in range(rng.randint(0, 7))] for c in range(120)}
    long = [("user", str(i)) for i in range(700)]  # several stretches, with branches in each
    said |= {200: long, 201: long[:300], 202: long[:600] + [("bot", "other")], 203: long, 204: [], 1_000_000_007: long[:1]}
    rows = [(c, t if t else None, r, x or None, "clash") for c, turns in said.items() for t, (r, x) in enumerate(turns)]
    rows += [(None, 1, "user", "nobody's", "clash")]
    rng.shuffle(rows)
    named = spark.createDataFrame([(c,) for c in [*said, None, 200]], "conv_id long")
    found = conversation_trie.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), named).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute_force_trie(said)


def test_conversation_trie_keeps_repeated_turns_and_accepts_no_rows(spark):
    twice = spark.createDataFrame([(1, 1, "user", "a", None)] * 2 + [(2, 5, "user", "a", None)], TURNS)
    assert {tuple(r) for r in conversation_trie.prefix_trie(twice).collect()} == brute_force_trie({1: [("user", "a")] * 2, 2: [("user", "a")]})
    assert conversation_trie.prefix_trie(twice.limit(0)).count() == 0


@pytest.mark.parametrize(("low", "high", "want"), [(0, 1, 1), (0, 5, 4), (4, 7, 6), (5, 6, 6), (7, 9, 8), (8, 11, 10)])
def test_two_fattest_depth(low, high, want):
    assert conversation_trie.two_fattest(low, high) == want


# The last text is longer than a piece.
MODEL_TEXTS = {
    1: "The cat sat on the mat", 2: "the dog sat", 3: None, 4: "", 5: "the  cat\tsat\non the MAT", 6: "straße ÄÖ the cat",
    7: "unknown words only", 8: " ".join(f"w{i % 977} the" for i in range(250_000)),
}


def test_language_model_equals_plain_counts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in MODEL_TEXTS.items()], "doc_id long, text string, learned string").repartition(2)
    found = {r["doc_id"]: r for r in language_model.score_texts(docs, docs["doc_id"] != 7).collect()}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) + [None] for i, t in MODEL_TEXTS.items()}
    words, pairs = collections.Counter(), collections.Counter()
    for i, t in tokens.items():
        if i != 7:
            words.update(t)
            pairs.update(zip([None, *t], t))
    n, v, weight = sum(words.values()), len(words), language_model.PRIOR_WEIGHT
    share = lambda w: (words[w] + 0.5) / (n + 0.5 * (v + 1))
    level = lambda c: max((int(x) for x in language_model.LEVEL_COUNTS if x <= c), default=0)
    assert found.keys() == tokens.keys()
    for i, t in tokens.items():
        r = found[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (i == 7, len(t), sum(w in words for w in t), n)
        assert r["base_score"] == pytest.approx(sum(math.log10(share(w)) for w in t))
        score = sum(math.log10((level(pairs[a, b]) + weight * share(b)) / (words[a] + weight)) for a, b in zip([None, *t], t))
        assert r["score"] == pytest.approx(score, rel=1e-3)  # the filter may take an unseen pair for a seen one


def test_language_model_prefers_the_order_of_its_texts_and_accepts_odd_tables(spark):
    schema = "doc_id long, text string"
    rows = [(i, "one two three four five six") for i in range(2_000)]
    docs = spark.createDataFrame([*rows, (5_000, "one two three four five six"), (5_001, "six four two five three one"), (None, "one"), (None, "one")], schema)
    found = language_model.score_texts(docs, docs["doc_id"] < 5_000).collect()
    score = {r["doc_id"]: r["score"] for r in found}
    assert len(found) == 2_004 and score[5_000] > score[5_001] + 3
    assert language_model.score_texts(docs.limit(0), docs["doc_id"] > 0).count() == 0
    untrained = language_model.score_texts(docs.where("doc_id = 5000"), docs["doc_id"] < 0).first()
    assert (untrained["train_tokens"], untrained["n_known"], untrained["base_score"]) == (0, 0, 0.0)


def test_log_frequency_filter_never_loses_a_level():
    rng = np.random.default_rng(5)
    keys, counts = rng.integers(0, 1 << 40, 20_000).astype(np.uint64), rng.geometric(0.05, 20_000)
    levels = language_model.LogFrequencyFilter(keys, counts)
    true = np.searchsorted(language_model.LEVEL_COUNTS, counts, side="right")
    found = levels.levels(keys)
    assert (found >= true).all() and (found > true).mean() < 0.01
    assert (levels.levels(rng.integers(1 << 41, 1 << 42, 20_000).astype(np.uint64)) > 0).mean() < 0.01


def test_long_texts_are_cut_between_words():
    import pyarrow as pa

    text = "ab " * 500_000 + "x" * 1_500_000 + " end"
    (whole,) = slices(pa.array([text]))
    pieces = list(language_model._pieces(whole))
    assert len(pieces) > 2 and [end for _, end in pieces] == [False] * (len(pieces) - 1) + [True]
    parts = [bytes(p.data).decode() for p, _ in pieces]
    assert "".join(parts) == text and sum((p.split() for p in parts), []) == text.split()


def brute_force_divergence(rows, min_documents, top):
    counts, docs = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang, n_docs in docs.items():
        kept = [t for t, n in n_docs.items() if n >= min_documents]
        sources = {s: c for (of, s), c in counts.items() if of == lang}
        total = sum(sources.values(), collections.Counter())
        size = lambda c: sum(c[t] for t in kept) + 5 * len(kept)
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // size(c) for t in kept}
        of_lang, of_source = share(total), {s: share(c) for s, c in sources.items()}
        for s, p in of_source.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o, q in of_source.items() if o != s]
            terms = [(of_lang[t] - p[t], t.encode()) for t in kept if sources[s][t] and p[t] > of_lang[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, o.decode(), -v, k) for k, (v, o) in enumerate(items, 1)}
    return out


def test_source_divergence_equals_brute_force(spark):
    rng = random.Random(8)
    words = ["Alpha", "alpha", "béta", "γάμμα", "don't", "x1y", "🙂", "_", "zeta", *(f"word{chr(97 + i)}" for i in range(26))]
    rows = []
    for i in range(900):
        source = rng.choice([None, "", "wiki", "ΩΩ", *(f"host-{k}" for k in range(80))])  # more than one tile
        rows.append((" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "en", None]), source))
    rows += [(None, "de", "alone"), ("", "fr", "a"), ("rare", "fr", "b"), ("alpha " * 5_000, "en", "wiki")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, rank int").repartition(4)
    found = source_divergence.source_divergence(docs, min_documents=8, top_terms=6)
    got = found.select("lang", "source", "part", "item", "value", "rank").collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == brute_force_divergence(rows, 8, 6)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_blocks_with_many_levels_are_cut():
    shares = np.random.default_rng(2).integers(1, 10**6, (400, 9))
    want = np.abs(shares[:, :, None] - shares[:, None, :]).sum(axis=0)
    assert (source_divergence.level_differences(shares) == want).all()
