"""Text operators against brute-force versions, on small made-up texts with nulls, repeats and odd characters."""

import collections
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from loanlens.llm import bpe, host_rules, line_dedup, near_dedup, repeated_passages

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def odd_rows(seed=1, n=60):
    rng = random.Random(seed)
    words = ["alpha", "Beta", "gamma", "straße", "naïve", "x" * 90, "#$%", "don't", "12", "　", "ΩΩ"]
    text = lambda k: "".join(rng.choice(words) + rng.choice([" ", " ", "\n", "\t", "  "]) for _ in range(k))
    base = [text(80) for _ in range(6)]
    rows = [(i, rng.choice(base) if rng.random() < 0.4 else text(rng.randint(0, 90)), f"s{i % 4}") for i in range(n)]
    edited = [(n + i, b.replace("alpha", "omega", 1), None) for i, b in enumerate(base)]
    passage = "One passage that two otherwise different documents share, " * 5
    return rows + edited + [
        (500, None, None), (501, "", "s0"), (502, "word", "s1"), (503, "a" * 700, "s1"),
        (504, text(9) + passage + text(9), "s2"), (505, text(7) + passage + text(5), "s2"), (506, "word", "s3"), (None, base[0], "s1"),
        (507, text(20_000), "s1"),
    ]


@pytest.fixture(scope="module")
def rows():
    return odd_rows()


def test_repeated_passages_match_counting_all_strings(make_docs, rows):
    length = 200
    texts = {i: (t or "").encode() for i, t, _ in rows}
    count = collections.Counter(t[s : s + length] for t in texts.values() for s in range(len(t) - length + 1))
    cut, name = repeated_passages.remove_repeated_passages(make_docs(rows))
    for r in cut.collect():
        text = texts[r["doc_id"]]
        gone = np.zeros(len(text), dtype=bool)
        for s in range(len(text) - length + 1):
            if count[text[s : s + length]] > 1:
                gone[s : s + length] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (r[name]["n_bytes"], r[name]["n_removed"], bytes(r[name]["kept"])) == (len(text), int(gone.sum()), kept)


def test_repeated_windows_are_compared_in_bounded_blocks(make_docs, rows, monkeypatch):
    want, name = repeated_passages.remove_repeated_passages(make_docs(rows))
    want = {r["doc_id"]: r[name] for r in want.collect()}
    monkeypatch.setattr(repeated_passages, "BLOCK_WINDOWS", 500)
    shards = []
    compare = repeated_passages.repeated_windows
    monkeypatch.setattr(repeated_passages, "repeated_windows", lambda windows: shards.append(windows) or compare(windows))
    got, name = repeated_passages.remove_repeated_passages(make_docs(rows))
    assert {r["doc_id"]: r[name] for r in got.collect()} == want
    sizes = shards[0].where("shard >= 0").groupBy("shard").agg({"window": "count"}).count()
    assert sizes > 3  # more shards than the documents have partitions


def line_key(line):
    return line.strip(" \t\n\v\f\r").translate({i: i + 32 for i in range(65, 91)})


def test_line_dedup_matches_a_plain_count(make_docs, rows):
    first = {}
    holders = collections.defaultdict(set)
    for i, t, _ in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        for line in (t or "").split("\n"):
            if len(line_key(line)) >= 10:
                first.setdefault(line_key(line), i)
                holders[line_key(line)].add(i)
    texts = {i: t for i, t, _ in rows}
    deduped, name = line_dedup.dedup_lines(make_docs(rows))
    for r in deduped.collect():
        lines = (texts[r["doc_id"]] or "").split("\n")
        kept = [x for x in lines if len(holders[line_key(x)]) < 2 or first[line_key(x)] == r["doc_id"]]
        assert (r["text"] or "") == "\n".join(kept)
        assert tuple(r[name]) == (len(lines), len(lines) - len(kept))


@pytest.mark.parametrize("width, paired, short", [(2, 8, 32), (5, 8, 32), (2, 0, 2)])
def test_near_duplicates_match_comparing_all_pairs(make_docs, rows, monkeypatch, width, paired, short):
    monkeypatch.setattr(near_dedup, "PAIRED_LIST", paired)
    monkeypatch.setattr(near_dedup, "SHORT_LIST", short)
    sets = {}
    for i, t, _ in rows:
        w = WORDS.findall((t or "").translate({i: i + 32 for i in range(65, 91)}))
        sets[i] = {tuple(w[k : k + width]) for k in range(max(len(w) - width + 1, min(len(w), 1)))}
    order = sorted(sets, key=lambda i: (i is None, i))
    root = {i: i for i in order}
    for _ in order:  # enough passes for labels to settle
        for a in order:
            for b in order:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    low = min(root[a], root[b], key=lambda i: (i is None, i))
                    changed = root[a] != low or root[b] != low
                    root[a] = root[b] = low
        if not changed:
            break
    got = near_dedup.near_duplicate_components(make_docs(rows), width).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), root[i]) for i in order}


def test_a_family_of_edited_copies_is_not_compared_pair_by_pair(make_docs, monkeypatch):
    """Each of 80 copies has a tenth of its words replaced, so that it shares under 80% with all others."""
    words = [f"w{i}" for i in range(400)]
    rng = random.Random(3)
    copies = []
    for k in range(80):
        changed = set(rng.sample(range(400), 40))
        copies.append((k, " ".join(f"new{k}x{i}" if i in changed else w for i, w in enumerate(words)), "s"))
    compared = []
    confirm = near_dedup.confirmed_links
    monkeypatch.setattr(near_dedup, "confirmed_links", lambda pairs, *rest: compared.append(pairs.count()) or confirm(pairs, *rest))
    # Two more differ from copy 7 and from each other by one word.
    twins = [(200 + i, copies[7][1] + f" end{i}", "s") for i in range(2)]
    got = near_dedup.near_duplicate_components(make_docs(copies + twins), 2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: 7 if i >= 200 else i for i, _, _ in copies + twins}
    assert sum(compared) < 1000


def test_pipeline_keeps_documents_with_scattered_changes(spark, make_docs):
    """20 of 500 words changed leave 85% of the word pairs in common, but only 66% of the five-word shingles."""
    words = [f"w{i}" for i in range(500)]
    scattered = [f"new{i}" if i % 25 == 12 else w for i, w in enumerate(words)]
    one_place = words[:240] + [f"new{i}" for i in range(20)] + words[260:]
    docs = make_docs([(i, " ".join(w), "s") for i, w in enumerate((words, scattered, one_place))])
    assert {r["doc_id"] for r in corpus_pipeline.near_dedup(spark, docs, "").collect()} == {0, 1}


def test_rule_measures_match_plain_python(make_docs, rows):
    measured, name = host_rules.with_measures(make_docs(rows))
    texts = {i: t or "" for i, t, _ in rows}
    for r in measured.collect():
        text = texts[r["doc_id"]]
        words = WORDS.findall(text)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert tuple(r[name]) == want


def test_host_that_fails_too_often_is_rejected(make_docs):
    good = " ".join(f"w{i}" for i in range(60))
    docs = [(i, good, "fine") for i in range(30)] + [(100 + i, good if i < 3 else "short", "poor") for i in range(40)]
    kept = {r["doc_id"] for r in host_rules.keep_good_documents(make_docs(docs)).collect()}
    assert kept == set(range(30))


def test_tokens_equal_the_tokenizers_library(make_docs, rows):
    path = bpe.default_tokenizer_file()
    library = Tokenizer.from_file(path)
    texts = {i: t or "" for i, t, _ in rows} | {900: "a<|endoftext|> b  <|endoftext|>", 901: "   x\r\n\n  y", 902: "é" * 3000}
    encoded, name = bpe.encode_documents(make_docs([(i, t, "s") for i, t in texts.items()]), path)
    for r in encoded.collect():
        ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(r[name]["ids"], dtype="<u4").tolist() == ids
        assert r[name]["decoded"] == texts[r["doc_id"]]


def test_empty_tables_and_clashing_columns(make_docs):
    for run in (
        lambda d: repeated_passages.remove_repeated_passages(d)[0],
        lambda d: line_dedup.dedup_lines(d)[0],
        near_dedup.one_of_each_group,
        host_rules.keep_good_documents,
        lambda d: bpe.encode_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))[0],
    ):
        assert run(make_docs([])).count() == 0
        clash = make_docs([(1, "one two", "s"), (2, None, None)]).selectExpr("*", "1 AS measures", "2 AS body", "3 AS lines", "4 AS gone", "5 AS drops", "6 AS tag", "7 AS used_bucket", "8 AS epochs", "9 AS band", "10 AS last_key")
        assert run(clash).count() in (0, 2)
