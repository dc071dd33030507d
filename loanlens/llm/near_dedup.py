"""Near-duplicate documents by bottom-k sketches, confirmed on their full shingle sets.

A document's set holds its distinct shingles, runs of `width` words, as hashes.  Wider shingles are stricter,
as each changed word changes `width` of them.  Documents with equal sets form one
class; the rest works on classes.  A sketch keeps the k smallest hashes.  Two similar sets share most of
their sketches, so they meet in the inverted list of at least one of their less common sketch values.
Sketches of the union then estimate the similarity, and full sets decide.

Most values are rare.  Members of lists of up to 8 are compared with each other at once.
Longer lists are compared in two rounds, so that a large group of copies never yields all its pairs.  First every
member is compared with the centres of its list: the class with most copies and the one whose values are
most common, as edited copies resemble their original more than each other.  Only members that are still
in different components after that are compared with each other: directly in short lists, while members of
long lists are first listed anew under the rarest shingles of their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import documents, free_name, split_by_keys, stored
from loanlens.llm.components import connected_components
from loanlens.llm.textarrays import LOWER, SpanHasher, TextSlice, mix64, slices

SIMILAR_PERCENT = 80
SKETCH_SIZE = 32
# Two sets with 80% in common share fewer than 10 of 32 sketch values once in 10^9 cases.
MIN_SHARED = 10
# Values that so few classes have give all pairs of their lists at once.
PAIRED_LIST = 8
# Lists longer than this are refined with whole sets.
SHORT_LIST = 32
WHOLE_SET = 1 << 62
# A signature has one bit for each of a set's smallest hashes, in so many 64-bit words.  Similar sets have
# 26 bits in common, with the same odds; unrelated ones have 13 on average and 26 once in a million pairs.
SIGNATURE_VALUES = 64
SIGNATURE_WORDS = 4
MIN_COMMON_BITS = 26
CHUNK_DOCS = 2_000
_LAST_ID = (1 << 63) - 1  # stands for a null document id


def shingle_sets(texts: TextSlice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of all texts' shingles of `width` words, and the bounds of each text's part.

    All words of a shorter text are one shingle.
    """
    starts, ends = texts.words()
    owner = texts.owner(starts)
    words = SpanHasher(LOWER[texts.data]).spans(starts, ends)
    counts = np.bincount(owner, minlength=len(texts))
    left = np.cumsum(counts)[owner] - np.arange(len(owner))  # words from here to the end of the text
    first = np.flatnonzero((left >= width) | (left == counts[owner]))
    hashes, rows = words[first], owner[first]
    for k in range(1, width):
        longer = np.flatnonzero(left[first] > k)
        hashes[longer] = mix64(mix64(hashes[longer] + np.uint64(1)) + words[first[longer] + k])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])))[: len(rows)]
    hashes, rows = hashes[new], rows[new]
    return hashes, np.searchsorted(rows, np.arange(len(texts) + 1))


def signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One bit for each of the values between two bounds, as a row of 64-bit words."""
    bits = np.zeros((len(bounds) - 1, SIGNATURE_WORDS), dtype=np.uint64)
    bit = (values >> np.uint64(3)) % np.uint64(64 * SIGNATURE_WORDS)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    np.bitwise_or.at(bits, (row, (bit >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)))
    return bits


def sketches(docs: DataFrame, width: int, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """`doc_id`, `n_shingles`, the set's 128-bit identity (`set_a`, `set_b`), its `sketch` and its `signature`, for every row."""

    def smallest(hashes: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        counts = np.diff(bounds)
        kept = np.arange(len(hashes)) - np.repeat(bounds[:-1], counts) < k
        return hashes[kept], np.concatenate(([0], np.cumsum(np.minimum(counts, k)))).astype(np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in slices(batch.column(1)):
                hashes, bounds = shingle_sets(s, width)
                counts = np.diff(bounds)
                totals = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix64(hashes + np.uint64(k))))) for k in (1, 2)]
                sets = [(t[bounds[1:]] - t[bounds[:-1]]).view(np.int64) for t in totals]
                values, offsets = smallest(hashes, bounds, sketch_size)
                sketch = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))
                words = pa.array(np.arange(len(s) + 1, dtype=np.int32) * SIGNATURE_WORDS)
                signature = pa.ListArray.from_arrays(words, pa.array(signatures(*smallest(hashes, bounds, SIGNATURE_VALUES)).ravel().view(np.int64)))
                ids = batch.column(0).slice(s.first, len(s))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(counts.astype(np.int64)), *map(pa.array, sets), sketch, signature],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "sketch", "signature"],
                )

    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID))
    return docs.select(ids.alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>, signature array<long>"
    )


def _rarest_values(classes: DataFrame) -> DataFrame:
    """`id` and `values`: the sketch values (with their number of classes) that several classes have, rarest first."""
    values = classes.select("id", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("classes")).where("classes > 1")
    return values.join(shared, "value").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("classes", "value"))).alias("values"))


def _listed(needed: Column) -> Column:
    """How many of its rarest `values` a set must be listed under if similar sets have `needed` in common."""
    return F.greatest(F.size("values") - needed + 1, F.lit(0)).cast("int")  # less those of this class alone


def inverted_lists(classes: DataFrame) -> DataFrame:
    """`value`, its number of `classes` and `member`: the sketch values under which each class is listed.

    A member has its id and size, its signature, and sorts by its rank as a centre.

    Sets that share `t` of `k` values have one in common among the first `k - t + 1` of each, in any order
    that all classes use.  The order here is by how few classes have a value, which keeps lists short.
    Values of a single class come first and need no list.
    """
    bits = [F.col("signature")[k].alias(f"bits_{k}") for k in range(SIGNATURE_WORDS)]
    by_class = _rarest_values(classes).join(classes.select("id", F.col("n_shingles").alias("n"), "copies", *bits), "id")
    # A set this small has no similar set beyond the sketch size, so the exact bound holds.
    small = F.col("n") * 100 <= SKETCH_SIZE * SIMILAR_PERCENT
    listed = _listed(F.when(small, F.ceil(F.col("n") * SIMILAR_PERCENT / 100)).otherwise(MIN_SHARED))
    common = F.aggregate("values", F.lit(0).cast("long"), lambda total, v: total + v["classes"])
    member = F.struct("copies", common.alias("common"), "id", "n", *[f"bits_{k}" for k in range(SIGNATURE_WORDS)])
    return by_class.select(F.explode(F.slice("values", 1, listed)).alias("listed"), member.alias("member")).select("listed.*", "member")


def _may_be_similar(a: Column, b: Column) -> Column:
    """False if sizes or signatures rule out a link.

    Two small sets share fewer values: half as many bits as the smaller one has values are certain enough
    from 32 values on, and still smaller sets are not ruled out by bits.
    """
    smaller = F.least(a["n"], b["n"])
    sizes = 100 * F.least(a["n"], b["n"]) >= SIMILAR_PERCENT * F.greatest(a["n"], b["n"])
    bits = sum(F.bit_count(a[f"bits_{k}"].bitwiseAND(b[f"bits_{k}"])) for k in range(SIGNATURE_WORDS))
    return sizes & ((bits >= F.least(smaller / 2, F.lit(MIN_COMMON_BITS))) | (smaller < 32))


def _estimated_similar(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs whose union sketch holds at least MIN_SHARED common values (or all a small set needs)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = np.full((len(batch), 2 * SKETCH_SIZE), np.iinfo(np.uint64).max, dtype=np.uint64)
            for k in (0, 1):
                lists = batch.column(2 + k)
                lengths = lists.value_lengths().to_numpy()
                row = np.repeat(np.arange(len(batch)), lengths)
                column = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                merged[row, k * SKETCH_SIZE + column] = lists.flatten().to_numpy().view(np.uint64)
            merged.sort(axis=1)
            again = (merged[:, 1:] == merged[:, :-1]) & (merged[:, 1:] != np.iinfo(np.uint64).max)
            rank = np.arange(1, 2 * SKETCH_SIZE) - np.cumsum(again, axis=1)
            shared = (again & (rank < SKETCH_SIZE)).sum(axis=1)
            size = np.minimum((merged != np.iinfo(np.uint64).max).sum(axis=1) - again.sum(axis=1), SKETCH_SIZE)
            passes = pa.array(shared * SKETCH_SIZE >= MIN_SHARED * size)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["u", "v"]).filter(passes)

    pairs = stored(pairs, "near-candidates")
    near, _ = split_by_keys(classes.select("id", "sketch"), ["id"], pairs.select(F.explode(F.array("u", "v")).alias("id")))
    a, b = (near.select(F.col("id").alias(x), F.col("sketch").alias(f"sketch_{x}")) for x in "uv")
    return pairs.join(a, "u").join(b, "v").select("u", "v", "sketch_u", "sketch_v").mapInArrow(run, "u long, v long")


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The columns of `wanted` with the `text` of the document `id`."""
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("id"), "text")
    near, _ = split_by_keys(texts, ["id"], wanted)
    return near.join(wanted, "id")


def _full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """`shard`, `id` and packed shingle set of the documents in `wanted` (`id`, `shard`)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in slices(batch.column(2)):
                hashes, bounds = shingle_sets(s, width)
                packed = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                here = batch.slice(s.first, len(s))
                yield pa.RecordBatch.from_arrays([here.column(0), here.column(1), pa.array(packed, pa.binary())], names=["shard", "id", "shingles"])

    return _texts(docs, wanted).select("shard", "id", "text").mapInArrow(run, "shard int, id long, shingles binary")


def confirmed_links(pairs: DataFrame, classes: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """The pairs `u`, `v` whose full sets are similar.

    Pairs are dealt by the group of likely duplicates they belong to, so that a set travels once and not
    with every pair.  Large groups are cut into chunks, and each pair of chunks is dealt on its own.
    """
    likely = stored(_estimated_similar(pairs, classes), "near-pairs")
    groups = connected_components(likely)
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / CHUNK_DOCS).alias("chunks"))
    n_shards = max(1, -(-groups.count() // CHUNK_DOCS))
    chunks = [F.pmod(F.xxhash64(x), F.col("chunks")) for x in "uv"]
    shard = F.pmod(F.xxhash64("component", F.least(*chunks), F.greatest(*chunks)), F.lit(n_shards)).cast("int")
    dealt = stored(likely.join(groups.withColumnRenamed("id", "u"), "u").join(sizes, "component").select(shard.alias("shard"), "u", "v"), "near-shards")
    wanted = stored(dealt.select("shard", F.col("u").alias("id")).union(dealt.select("shard", "v")).distinct(), "near-ids")

    def confirm(pairs: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
        of = {i: np.frombuffer(s, dtype=np.uint64) for i, s in zip(sets["id"], sets["shingles"])}
        good = []
        for u, v in zip(pairs["u"], pairs["v"]):
            both = len(np.intersect1d(of[u], of[v], assume_unique=True))
            good.append(100 * both >= SIMILAR_PERCENT * (len(of[u]) + len(of[v]) - both))
        return pairs.loc[np.array(good, dtype=bool), ["u", "v"]]

    sets = _full_sets(docs, wanted, width).groupBy("shard")
    return stored(dealt.groupBy("shard").cogroup(sets).applyInPandas(confirm, "u long, v long"), "near-links")


def _pair(a: Column, b: Column) -> list[Column]:
    return [F.least(a["id"], b["id"]).alias("u"), F.greatest(a["id"], b["id"]).alias("v")]


def _short_list_pairs(lists: DataFrame) -> DataFrame:
    """All members of a list with each other."""
    a, b = (lists.select("value", F.col("member").alias(x)) for x in "ab")
    pairs = a.join(b, (a["value"] == b["value"]) & (F.col("a")["id"] < F.col("b")["id"]) & _may_be_similar(F.col("a"), F.col("b")))
    return pairs.select(F.col("a")["id"].alias("u"), F.col("b")["id"].alias("v"))


def _centre_pairs(lists: DataFrame) -> DataFrame:
    """Each member of a list with the list's centres."""
    member, centre = F.col("member"), F.col("centre")
    by_common = F.max_by("member", F.struct(member["common"], member["id"]))
    centres = lists.groupBy("value").agg(F.array_distinct(F.array(F.max("member"), by_common)).alias("centres"))
    centres = centres.select("value", F.explode("centres").alias("centre"))
    pairs = lists.join(centres, (lists["value"] == centres["value"]) & (member["id"] != centre["id"]) & _may_be_similar(member, centre))
    return pairs.select(*_pair(member, centre))


def _rank(member: Column) -> Column:
    """Orders members as their structs do, without carrying their signatures."""
    return F.struct(member["copies"].alias("copies"), member["common"].alias("common"), member["id"].alias("id"))


def _mixed_lists(placed: DataFrame) -> DataFrame:
    """Lists (`value`, `member`, `component`) whose members are in several components.

    Adds the largest component, `main`, the first of the list's centres and the number of `members`.
    """
    sizes = placed.groupBy("value", "component").agg(F.count(F.lit(1)).alias("size"), F.max(_rank(F.col("member"))).alias("centre"))
    mixed = sizes.groupBy("value").agg(
        F.max(F.struct("size", "component"))["component"].alias("main"),
        F.max("centre")["id"].alias("centre"),
        F.sum("size").alias("members"),
        F.count(F.lit(1)).alias("parts"),
    )
    return placed.join(mixed.where("parts > 1"), "value")


def _across_components(lists: DataFrame, may_be_similar) -> DataFrame:
    """Pairs of one list that are in different components.

    One of two such members is outside the list's largest component, so those are joined with the list.
    """
    a = lists.where("component != main").select("value", F.col("member").alias("a"), F.col("component").alias("in_a"))
    b = lists.select("value", F.col("member").alias("b"), F.col("component").alias("in_b"))
    pairs = a.join(b, (a["value"] == b["value"]) & (F.col("in_a") != F.col("in_b")) & may_be_similar(F.col("a"), F.col("b")))
    return pairs.select(*_pair(F.col("a"), F.col("b")))


def _whole_set_lists(lists: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """The members of `lists` in new lists, under the rarest shingles of their whole sets.

    A member's `position` says how many of its shingles are rarer than the one it is listed under.  Those that no
    other member has come first and need no list.
    """
    members = lists.groupBy("member.id").agg(F.any_value("member").alias("member"), F.any_value("component").alias("component"))
    members = stored(members, "near-long-list-members")
    texts = _texts(docs, members.select("id")).withColumnRenamed("id", "doc_id")
    sets = sketches(texts, width, WHOLE_SET).select(F.col("doc_id").alias("id"), "sketch").dropDuplicates(["id"])
    n = F.col("member")["n"]
    listed = F.slice("values", 1, _listed(F.ceil(n * SIMILAR_PERCENT / 100)))
    by_class = _rarest_values(stored(sets, "near-whole-sets")).join(members, "id")
    exploded = by_class.select("member", "component", (n - F.size("values")).alias("alone"), F.posexplode(listed).alias("position", "listed"))
    member = F.col("member").withField("position", F.col("alone") + F.col("position"))
    return exploded.select("listed.value", member.alias("member"), "component")


def _may_share_enough(a: Column, b: Column) -> Column:
    """False if two sets cannot be similar when the shingle they are listed under is the rarest they share."""
    most = F.least(a["n"] - a["position"], b["n"] - b["position"])
    return (100 * most >= SIMILAR_PERCENT * (a["n"] + b["n"] - most)) & _may_be_similar(a, b)


def _with_possible_partners(lists: DataFrame) -> DataFrame:
    """`lists` less the members that are too different from even the smallest set of their list.

    An edited copy has shingles of its own.  What it can share with others is then too little for a link with
    a set of its size, so that a large family of such copies is not compared pair by pair.
    """
    n, position = F.col("member")["n"], F.col("member")["position"]
    smallest = lists.groupBy("value").agg(F.min(n).alias("smallest"))
    # Similar sets have at least this size.
    partner = F.greatest("smallest", F.ceil(n * SIMILAR_PERCENT / 100))
    enough = (100 + SIMILAR_PERCENT) * (n - position) >= SIMILAR_PERCENT * (n + partner)
    return lists.join(smallest, "value").where(enough).drop("smallest")


def _second_round(lists: DataFrame, components: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """Members of one list that are in different components and were not compared yet."""
    component = F.coalesce("component", F.col("member")["id"]).alias("component")
    placed = lists.join(components, F.col("member")["id"] == F.col("id"), "left").select("value", "member", component)
    mixed = stored(_mixed_lists(placed).where("members > 2 and member.id != centre"), "near-mixed-lists")
    pairs = _across_components(mixed.where(F.col("members") <= SHORT_LIST), _may_be_similar)
    whole = _whole_set_lists(mixed.where(F.col("members") > SHORT_LIST), docs, width)
    whole = stored(_with_possible_partners(whole), "near-long-lists")
    return pairs.union(_across_components(_mixed_lists(whole), _may_share_enough)).distinct()


def near_duplicate_components(docs: DataFrame, width: int) -> DataFrame:
    """`doc_id`, `n_shingles`, `component_id` (smallest id reachable over links) and `kept`, for every row.

    Documents are linked if they share 80% of their shingles of `width` words.  Documents without words have
    no shingles and no links; fewer than `width` words are one shingle.  Rows with one `doc_id` count as one
    document.  A null id comes after all others.
    """
    sketched = stored(sketches(docs, width), "near-sketches")
    filled = sketched.where("n_shingles > 0")
    classes = stored(
        filled.groupBy("set_a", "set_b", "n_shingles").agg(
            F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.min("sketch").alias("sketch"),
            F.min("signature").alias("signature"),
        ),
        "near-classes",
    )
    lists = stored(inverted_lists(classes), "near-lists")
    long_lists = lists.where(F.col("classes") > PAIRED_LIST)
    first = _short_list_pairs(lists.where(F.col("classes") <= PAIRED_LIST)).union(_centre_pairs(long_lists)).distinct()
    links = confirmed_links(first, classes, docs, width)
    second = _second_round(long_lists, connected_components(links), docs, width)
    links = links.unionByName(confirmed_links(second, classes, docs, width))
    # Documents of one class hang below its first document.
    components = connected_components(links)
    of_class = classes.join(components, "id", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "id").alias("component_id")
    )
    found = sketched.join(of_class, ["set_a", "set_b", "n_shingles"], "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select(
        F.nullif(F.col("doc_id"), F.lit(_LAST_ID)).alias("doc_id"),
        "n_shingles",
        F.nullif(component, F.lit(_LAST_ID)).alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def one_of_each_group(docs: DataFrame, width: int = 5) -> DataFrame:
    """The documents less all near-duplicates of a document with a smaller id; columns unchanged.

    Documents with a null id always stay.
    """
    found = near_duplicate_components(docs, width).where(~F.col("kept"))
    gone = free_name(docs, "gone")
    return docs.join(found.select(F.col("doc_id").alias(gone)).distinct(), docs["doc_id"].cast("long") == F.col(gone), "left_anti")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate component of every document, by its word pairs."""
    return near_duplicate_components(documents(spark, base_dir), width=2)
