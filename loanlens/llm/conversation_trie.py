"""Prefixes that conversations share, found with z-fast tries.

A training or serving job that caches what it computed for a prefix of a conversation needs to know which
prefixes recur.  They form a trie: a node is a distinct sequence of first turns, and its members are the
conversations that begin with it.

Turns are first reduced to hashes of the prefix they end, so a node has the same 128-bit name in every
task.  Each task then builds a z-fast trie of its conversations.  Only nodes where conversations part or
end are kept, in a hash table under the prefix at their handle, the two-fattest depth of their edge.  A
conversation finds the edge where it leaves the trie by binary search over such depths, and is inserted
there.  At last the edges are expanded to one row per prefix, and Spark adds up the rows of all tries.  So
a prefix that very many conversations share is one row per trie, not per conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.common import stored

# Longer conversations are cut into stretches of so many turns; a trie takes stretches as it takes conversations.
STRETCH = 256
# A task writes its trie out and begins a new one after so many turns, which bounds its memory.
TRIE_TURNS = 500_000
_KEY = 16  # bytes of a prefix's name


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class ZFastTrie:
    """A compacted trie over paths, each a run of prefix names in `names`."""

    def __init__(self, names: bytes):
        self._names = names
        self._by_handle: dict[bytes, int] = {}
        self._by_first: dict[bytes, int] = {}  # the node whose edge begins with this prefix
        # Per node: its edge covers the items start to extent of the path at `path`, below `parent`.
        self.path: list[int] = []
        self.start: list[int] = []
        self.extent: list[int] = []
        self.parent: list[int] = []

    def _name(self, path: int, length: int) -> bytes:
        """The name of the prefix made of the first `length` items of a path."""
        at = (path + length - 1) * _KEY
        return self._names[at : at + _KEY]

    def _add(self, path: int, start: int, extent: int, parent: int) -> int:
        node = len(self.path)
        self.path.append(path)
        self.start.append(start)
        self.extent.append(extent)
        self.parent.append(parent)
        self._by_handle[self._name(path, two_fattest(start, extent))] = node
        self._by_first[self._name(path, start + 1)] = node
        return node

    def exit_node(self, path: int, length: int) -> tuple[int, int]:
        """The deepest node that the path passes wholly, and the node on whose edge it leaves; -1 for none."""
        low, high, passed = 0, length, -1
        while low < high:
            depth = two_fattest(low, high)
            node = self._by_handle.get(self._name(path, depth))
            if node is None:
                high = depth - 1
                continue
            extent = self.extent[node]
            if extent > length or self._name(path, extent) != self._name(self.path[node], extent):
                return self.parent[node], node
            low, passed = extent, node
        return passed, self._by_first.get(self._name(path, low + 1), -1) if low < length else -1

    def insert(self, path: int, length: int) -> int:
        """Add a path of at least one item and return the node where it ends."""
        passed, left = self.exit_node(path, length)
        common = self.extent[passed] if passed >= 0 else 0
        if left >= 0:
            low, high = common + 1, min(length, self.extent[left])
            while low < high:
                middle = (low + high + 1) // 2
                if self._name(path, middle) == self._name(self.path[left], middle):
                    low = middle
                else:
                    high = middle - 1
            common = low
            passed = self._split(left, common)
        return passed if common == length else self._add(path, common, length, passed)

    def _split(self, node: int, depth: int) -> int:
        """Cut the node's edge at `depth` and return the new node above."""
        path, start, extent = self.path[node], self.start[node], self.extent[node]
        del self._by_handle[self._name(path, two_fattest(start, extent))]
        above = self._add(path, start, depth, self.parent[node])
        self.start[node], self.parent[node] = depth, above
        self._by_handle[self._name(path, two_fattest(depth, extent))] = node
        self._by_first[self._name(path, depth + 1)] = node
        return above


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and stretch, with the prefixes that its turns end.

    Depth 0 is the empty prefix, which every conversation has.  `steps` hold a prefix's depth, name (`a`,
    `b`) and characters; `up_a` and `up_b` name the prefix before the first step.
    """
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.lit(1).alias("kind"),
        "turn",
        F.xxhash64(*texts).alias("a"),
        F.xxhash64(*reversed(texts), F.lit(1)).alias("b"),
        F.char_length(texts[1]).cast("long").alias("n"),
    )
    ids = said.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    roots = ids.distinct().select("conv_id", F.lit(0).alias("kind"), *[F.lit(0).cast("long").alias(c) for c in ("a", "b", "n")])
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("kind", F.col("turn").asc_nulls_first(), "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = said.unionByName(roots, allowMissingColumns=True).withColumn("depth", F.row_number().over(order) - 1)
    # Each turn is hashed with its depth, so the exclusive or of all so far names the sequence.
    named = placed.select(
        "conv_id",
        "depth",
        F.bit_xor(F.xxhash64("depth", "a", "b")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("b", "a", "depth")).over(so_far).alias("b"),
        F.sum("n").over(so_far).alias("chars"),
        (F.count(F.lit(1)).over(whole) - 1).alias("turns"),
        F.sum("n").over(whole).alias("all_chars"),
    ).select("*", *[F.lag(c, 1, 0).over(whole.orderBy("depth")).alias(f"up_{c}") for c in ("a", "b", "chars")])
    return named.groupBy("conv_id", F.floor(F.col("depth") / STRETCH).alias("stretch")).agg(
        F.any_value("turns").alias("turns"),
        F.any_value("all_chars").alias("all_chars"),
        *[F.min_by(f"up_{c}", "depth").alias(f"up_{c}") for c in ("a", "b", "chars")],
        F.sort_array(F.collect_list(F.struct("depth", "a", "b", "chars"))).alias("steps"),  # at most STRETCH
    )


_PREFIX_SCHEMA = (
    "a long, b long, up_a long, up_b long, depth long, up_chars long, n_convs long, conv_id long, turns long, "
    "shared_chars long, owner_shared long, n_leaves long"
)


def _trie_rows(rows: pa.Table) -> pa.RecordBatch:
    """Build the trie of the given paths and expand its edges, with what its members add up to."""
    column = {name: rows.column(name).combine_chunks() for name in rows.column_names}
    steps = column["steps"].flatten()
    step = {name: steps.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i, name in enumerate(("depth", "a", "b", "chars"))}
    lengths = column["steps"].value_lengths().to_numpy()
    first = np.cumsum(lengths) - lengths
    trie = ZFastTrie(np.column_stack([step["a"], step["b"]]).tobytes())
    ends = np.array([trie.insert(p, n) for p, n in zip(first.tolist(), lengths.tolist())])

    path, start, extent, parent = (np.array(x) for x in (trie.path, trie.start, trie.extent, trie.parent))
    ids, turns, shared, leaf = (column[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("conv_id", "turns", "shared", "leaf"))
    n, most_turns, all_shared, leaves = (np.zeros(len(path), dtype=np.int64) for _ in range(4))
    owner = np.full(len(path), len(ids))
    by_id = np.argsort(ids, kind="stable")  # the smallest conversation is the one of lowest rank
    rank = np.empty_like(by_id)
    rank[by_id] = np.arange(len(ids))
    np.add.at(n, ends, 1)
    np.add.at(all_shared, ends, shared)
    np.add.at(leaves, ends, leaf)
    np.maximum.at(most_turns, ends, turns)
    np.minimum.at(owner, ends, rank)
    for node in np.argsort(-extent, kind="stable").tolist():  # children before their parents
        up = parent[node]
        if up >= 0:
            n[up] += n[node]
            all_shared[up] += all_shared[node]
            leaves[up] += leaves[node]
            most_turns[up] = max(most_turns[up], most_turns[node])
            owner[up] = min(owner[up], owner[node])

    sizes = extent - start
    node = np.repeat(np.arange(len(path)), sizes)
    at = np.arange(len(node)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + (path + start)[node]
    begins = np.zeros(len(step["a"]), dtype=bool)
    begins[first] = True
    row = np.searchsorted(first, at, side="right") - 1
    up = {c: np.where(begins[at], column[f"up_{c}"].to_numpy()[row], step[c][at - 1]) for c in ("a", "b", "chars")}
    least = by_id[owner[node]]
    out = [step["a"][at], step["b"][at], up["a"], up["b"], step["depth"][at], up["chars"], n[node], ids[least], most_turns[node]]
    out += [all_shared[node], shared[least], leaves[node]]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in out], names=[c.split()[0] for c in _PREFIX_SCHEMA.split(", ")])


def shared_prefixes(paths: DataFrame) -> DataFrame:
    """One row per distinct prefix of the paths, added up over the tries of all tasks.

    `conv_id` is the smallest member and `turns` the length of the longest; `shared_chars` and `n_leaves` add
    up the members' `shared` and `leaf`, and `owner_shared` is the smallest member's.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns = [], 0
        for batch in batches:
            held.append(batch)
            turns += len(batch.column(batch.schema.get_field_index("steps")).flatten())
            if turns >= TRIE_TURNS:
                yield _trie_rows(pa.Table.from_batches(held))
                held, turns = [], 0
        if turns:
            yield _trie_rows(pa.Table.from_batches(held))

    # All tries agree on what a prefix is, so only sums, the smallest member and the longest one need merging.
    return (
        paths.mapInArrow(run, _PREFIX_SCHEMA)
        .groupBy("a", "b")
        .agg(
            *[F.max(c).alias(c) for c in ("up_a", "up_b", "depth", "up_chars", "turns")],
            F.min_by("owner_shared", "conv_id").alias("owner_shared"),
            F.min("conv_id").alias("conv_id"),
            *[F.sum(c).alias(c) for c in ("n_convs", "shared_chars", "n_leaves")],
        )
    )


def ending_digests(paths: DataFrame) -> DataFrame:
    """`a`, `b` and `ends_sha256` of every prefix that is a whole conversation.

    The digest is over the ids of those conversations in ascending order, joined by commas.  A digest must
    read them in one go, so ids are first packed into long texts over all tasks, and only those meet.
    """
    last = F.element_at("steps", -1)
    ends = paths.where(last["depth"] == F.col("turns")).select(last["a"].alias("a"), last["b"].alias("b"), "conv_id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            a, b, ids = (c.to_numpy() for c in batch.columns)
            cuts = np.flatnonzero(np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]))))
            texts = [",".join(map(str, part.tolist())) for part in np.split(ids, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a[cuts], b[cuts], ids[cuts], texts)], names=["a", "b", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(key: tuple[int, int], running) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"a": key[0], "b": key[1], "ends_sha256": running.hexdigest()}])

        key = running = None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in (0, 1, 3))):
                if (a, b) == key:
                    running.update(f",{ids}".encode())
                    continue
                if key is not None:
                    done.append({"a": key[0], "b": key[1], "ends_sha256": running.hexdigest()})
                key, running = (a, b), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_pylist(done)
        if key is not None:
            yield row(key, running)

    packed = ends.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    packed = packed.mapInArrow(pack, "a long, b long, first long, ids string")
    return packed.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(digest, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations, one row per node.

    `turns` has `conv_id`, `turn`, `role` and `text`; a null role or text counts as empty.  Turns are in the
    order of `turn`, null first, and equal ones in an order that depends on their content alone.  Repeated
    rows are turns of their own; rows without `conv_id` are left out.  `conversations` may name more
    conversations (`conv_id`), which have no turns.  No conversations give no rows.

    A node is the first `depth` turns of `conv_id`, its smallest member.  `saved_tokens` counts the
    characters below the node that need no work if each distinct prefix is worked out once.
    """
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    alone = [F.lit(0).cast("long").alias(c) for c in ("shared", "leaf")]
    prefixes = shared_prefixes(paths.select("*", *alone))
    # A conversation owns the prefixes whose smallest member it is: all from some depth on.  What it says
    # before that depth is shared with a smaller conversation.
    owners = prefixes.groupBy("conv_id").agg(
        F.min_by("up_chars", "depth").alias("shared"), F.max((F.col("turns") == F.col("depth")).cast("long")).alias("leaf")
    )
    owned = paths.join(owners, "conv_id", "left").withColumns(
        {"shared": F.coalesce("shared", "all_chars"), "leaf": F.coalesce("leaf", F.lit(0)).cast("long")}
    )
    nodes = stored(shared_prefixes(owned), "conversation-prefixes")
    children = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    # A node's other members repeat what the smallest one says from here on, up to where they own their prefixes.
    saved = F.col("shared_chars") - F.col("owner_shared") - (F.col("n_convs") - 1) * F.col("up_chars")
    described = nodes.join(children, ["a", "b"], "left").join(ending_digests(paths), ["a", "b"], "left")
    return described.join(parents, ["up_a", "up_b"], "left").select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves",
        saved.alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
