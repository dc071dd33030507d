"""Sharding, mixing, vector search and classifiers, on small made-up rows."""

import collections
import random

import numpy as np
from pyspark.sql import functions as F

from loanlens.llm import host_rules, mixing, quality, sharding, toxicity, vector_search


def test_shards_are_even_and_reproducible(make_docs):
    docs = make_docs([(i // 2, f"text {i}", "s") for i in range(1001)] + [(None, None, None)] * 3)
    placed = [sharding.assign_shards(d, 7, ties=["text"]).select("doc_id", "text", "shard", "slot") for d in (docs, docs.repartition(9))]
    first, second = (collections.Counter(map(tuple, p.collect())) for p in placed)
    assert first == second
    slots = collections.defaultdict(list)
    for _, _, shard, slot in first.elements():
        slots[shard].append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {143, 144} and len(slots) == 7
    assert sharding.assign_shards(make_docs([]), 7).count() == 0


def test_permutation_is_a_bijection(spark):
    for n in (1, 2, 3, 17, 1000):
        got = spark.range(n).select(sharding.permuted(F.col("id"), F.lit(n), 1)).collect()
        assert sorted(r[0] for r in got) == list(range(n))


def test_mix_meets_its_targets(make_docs):
    rng = random.Random(3)
    docs = [(i, " ".join(["w"] * rng.randint(1, 40)), rng.choice(["a", "b", "c", "d", None])) for i in range(3000)]
    docs = [d if d[2] != "a" or d[0] % 9 == 0 else (d[0], d[1], "e") for d in docs] + [(-1, None, "b"), (-2, "", "zero")]
    sizes = collections.Counter()
    for _, t, s in docs:
        sizes[s] += len((t or "").split())
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), [5, 2, 1] * 3))
    target, capped = {}, set()
    while True:  # share by weight, cap, and share the excess again
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        free = sum(w for s, w in weights.items() if s not in capped)
        target = {s: 3 * sizes[s] if s in capped else rest * w / free for s, w in weights.items()}
        over = {s for s in target if target[s] > 3 * sizes[s]} - capped
        if not over:
            break
        capped |= over
    frame = make_docs(docs)
    sized = mixing._sized(frame, 42)
    assert {r["source"]: round(r["target"], 6) for r in mixing.source_targets(sized).collect()} == {s: round(t, 6) for s, t in target.items()}
    taken = collections.Counter()
    copies = collections.Counter()
    for r in mixing.mix_documents(frame).collect():
        taken[r["source"]] += len((r["text"] or "").split())
        copies[r["doc_id"]] += 1
    assert all(abs(taken[s] - target[s]) <= 20 for s in target)
    assert max(copies.values()) <= 3


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=6), 1)]) for i in range(900)]
    rows += [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (1000, rows[0][1]), (1001, rows[0][1]), (1100, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), k=10).collect()
    exact = {i: [int(np.floor(1024 * float(np.float32(x)))) for x in v] for i, v in rows if v and None not in v and v[0] == v[0]}
    want = []
    for q in (i for i in exact if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(exact[q], v)), i) for i, v in exact.items() if i != q and len(v) == len(exact[q]))
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:10])]
    assert sorted(map(tuple, got)) == sorted(want)


def test_maximal_segments_match_their_definition():
    """Recursively: the best segment, then the same to its left and right."""

    def split(scores, at=0):
        best = max(((sum(scores[i:j]), -(j - i), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        _, _, i, j = best
        return split(scores[:i], at) + [(at + i, at + j, best[0])] + split(scores[j:], at + j)

    rng = random.Random(7)
    for _ in range(50):
        scores = [rng.choice([-5.03, -2.01, -1.007, 1.0003, 2.11, 3.7]) + rng.random() / 1000 for _ in range(rng.randint(0, 14))]
        got = toxicity.maximal_segments(np.array(scores))
        assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in split(scores)]


def test_maximal_segments_of_a_long_clean_text_take_one_pass():
    scores = np.tile([1.0, -1.5], 300_000)  # each segment starts lower than all before
    assert len(toxicity.maximal_segments(scores)) == 300_000


def test_small_hosts_are_not_rejected_for_bad_luck(spark):
    rng = random.Random(6)
    rows = [(f"h{i}", rng.random() < 0.3) for i in range(3_000) for _ in range(1 + i % 3)]
    fair = host_rules.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean"), "host", "failed")
    assert fair.where("not host_passes").count() == 0
    bad = [("bad", True)] * 40 + [("bad", False)] * 4
    bad += [(f"big{i}", rng.random() < 0.1) for i in range(20) for _ in range(50)]
    judged = host_rules.host_verdicts(spark.createDataFrame(bad, "host string, failed boolean"), "host", "failed")
    assert [r["host"] for r in judged.where("not host_passes").collect()] == ["bad"]


def test_scores_without_labelled_texts(spark):
    nothing = labelled(spark, 1, list).limit(0)
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    toxic, name = toxicity.score_toxicity(docs, toxicity.fit_toxicity(nothing))
    assert [r[name]["score"] for r in toxic.collect()] == [0.5, 0.5]
    good, name = quality.score_quality(docs, quality.fit_quality(nothing))
    assert [r[name] for r in good.collect()] == [0.5, 0.5]


def labelled(spark, seed, marked):
    rng = random.Random(seed)
    rows = []
    for i in range(400):
        words = ["".join(rng.choice("abdeilnorst") for _ in range(rng.randint(2, 5))) for _ in range(60)]
        rows.append((i, int(i % 4 == 0), " ".join(marked(words) if i % 4 == 0 else words)))
    return spark.createDataFrame(rows, "doc_id long, label int, text string")


def test_toxic_passages_are_found_in_unseen_texts(spark):
    insult = lambda words: words[:30] + ["grumph", "blarg", "snorf"] + words[30:]  # made-up insults
    model = toxicity.fit_toxicity(labelled(spark, 1, insult))
    unseen = labelled(spark, 2, insult).unionByName(spark.createDataFrame([(-1, 0, None), (-2, 0, "")], "doc_id long, label int, text string"))
    scored, name = toxicity.score_toxicity(unseen, model)
    rows = scored.collect()
    assert all((r[name]["score"] >= 0.5) == (r["label"] == 1) for r in rows)
    found = next(r for r in rows if r["label"] == 1)
    spans = [found["text"].encode()[s["start_byte"] : s["end_byte"]].decode() for s in found[name]["segments"]]
    assert any("grumph blarg snorf" in s for s in spans)


def test_quality_separates_unseen_texts(spark):
    shout = lambda words: [w.upper() + "!!" for w in words]
    good = lambda df: df.withColumn("label", 1 - F.col("label"))
    model = quality.fit_quality(good(labelled(spark, 1, shout)))
    scored, name = quality.score_quality(good(labelled(spark, 2, shout)), model)
    right = [(r[name] >= 0.7) == (r["label"] == 1) for r in scored.collect()]
    assert np.mean(right) >= 0.97, np.mean(right)


def test_quality_fit_leaves_long_texts_in_the_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "MAX_DICTIONARY_PIECES", 10)
    rng = random.Random(4)
    rows = [(i, i % 2, "".join(rng.choice("abcde ") for _ in range(30_000))) for i in range(40)]
    sample = spark.createDataFrame(rows, "doc_id long, label int, text string")
    fetched = []

    def counted(fetch):
        def run(self, *args, **kwargs):
            found = list(fetch(self, *args, **kwargs))
            fetched.extend(len(x) for row in found for x in row if isinstance(x, (str, bytes, bytearray)))
            return iter(found) if fetch.__name__ == "toLocalIterator" else found

        return run

    for name in ("collect", "toLocalIterator"):
        monkeypatch.setattr(type(sample), name, counted(getattr(type(sample), name)))
    quality.fit_quality(sample)
    assert 0 < sum(fetched) <= 2 * 20 * quality.PIECE_BYTES
