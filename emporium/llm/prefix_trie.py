"""A trie of conversations: which openings they share, and what sharing them would save.

Every distinct opening of ``depth`` turns is a node. Distinct conversations are dealt into shards by
their first turns. A shard packs its turns, numbered densely, into a double array: the child of slot
``s`` by turn ``c`` lies at ``base[s] + c``, and ``check`` there names ``s``. Walking it gives the
figures of all nodes that lie in one shard. Nodes above, such as the root and openings that very many
conversations share, are merged over all shards, and sums then climb them in doubling steps.

An opening's key is the exclusive or of 128-bit hashes of (depth, role, text) of its turns.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import written


SEGMENT_TURNS = 4_096     # longer conversations are cut into rows of so many turns
SHARD_TURNS = 200_000     # turns of distinct conversations in one double array

KEY = ["depth", "a", "b"]
_NODES = ("depth long, a long, b long, parent_a long, parent_b long, conv_id long, parent_conv_id long, "
          "n_convs long, words long, n_children long, n_leaves long, saved_tokens long, upper boolean")


class DoubleArray:
    """Distinct, sorted paths of ids packed into ``base`` and ``check``; slot 0 is the root."""

    def __init__(self, paths: list[list[int]]):
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1)
        self.check[0], self.first_free, self.end = 0, 1, 1
        self.slots = [0]                      # parents come before their children
        waiting = [(0, 0, len(paths), 0)]
        for slot, low, high, depth in waiting:
            while low < high and len(paths[low]) == depth:
                low += 1
            starts = [i for i in range(low, high)
                      if i == low or paths[i][depth] != paths[i - 1][depth]]
            if not starts:
                continue
            ids = np.array([paths[i][depth] for i in starts])
            base = self.base[slot] = self._place(ids)
            self.check[base + ids] = slot
            self.end = max(self.end, base + int(ids[-1]) + 1)
            for i, after in zip(starts, starts[1:] + [high]):
                child = base + paths[i][depth]
                self.slots.append(child)
                waiting.append((child, i, after, depth + 1))
        self.base, self.check = self.base.tolist(), self.check.tolist()

    def _place(self, ids: np.ndarray) -> int:
        """A base at which the slots of all ``ids`` (ascending) are free."""
        span = int(ids[-1] - ids[0]) + 1
        if self.end + span + 64 > len(self.check):
            more = len(self.check) + span + 64
            self.check = np.concatenate([self.check, np.full(more, -1)])
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
        while self.check[self.first_free] >= 0:
            self.first_free += 1
        if len(ids) == 1:
            return self.first_free - int(ids[0])
        if len(ids) <= 64:
            starts = self.first_free + np.flatnonzero(
                self.check[self.first_free:min(self.end, self.first_free + 256)] < 0)
            fits = (self.check[starts[:, None] + (ids - ids[0])] < 0).all(1)
            if fits.any():
                return int(starts[np.argmax(fits)] - ids[0])
        return self.end - int(ids[0])

    def walk(self, path: list[int]) -> Iterator[int]:
        """The slots of the openings of ``path``, from the first turn on."""
        slot = 0
        for turn in path:
            child = self.base[slot] + turn
            if self.check[child] != slot:
                raise KeyError(turn)
            yield child
            slot = child


def _shard_nodes(table: pa.Table) -> pa.Table:
    """The nodes of one shard. Its paths start with the number of their segment's first node."""
    rows = table.to_pylist()
    turn_ids: dict[tuple[int, int, int], int] = {}
    for row in rows:
        start = (row["start_depth"], row["start_a"], row["start_b"])
        row["path"] = [turn_ids.setdefault(turn, len(turn_ids))
                       for turn in [(-1 - start[0], *start[1:]), *zip(
                           range(start[0] + 1, start[0] + 1 + len(row["a"])), row["a"], row["b"])]]
    rows.sort(key=lambda row: row["path"])
    trie = DoubleArray([row["path"] for row in rows])

    nodes: dict[int, dict] = {}
    for row in rows:
        depth, a, b = row["start_depth"], row["start_a"], row["start_b"]
        parent = None
        for place, slot in enumerate(trie.walk(row["path"])):
            words = 0
            if place:
                depth, a, b = depth + 1, a ^ row["a"][place - 1], b ^ row["b"][place - 1]
                words = row["words"][place - 1]
            node = nodes.get(slot)
            if node is None:
                node = nodes[slot] = dict(
                    depth=depth, a=a, b=b, parent_a=parent and parent["a"], parent_b=parent and parent["b"],
                    conv_id=None, parent_conv_id=None, n_convs=0, words=words, n_children=0, n_leaves=0,
                    saved_tokens=0, upper=False)
            if place or not depth:      # a later segment's first node is counted by the one before
                node["n_convs"] += row["n_convs"]
                node["conv_id"] = (row["conv_id"] if node["conv_id"] is None
                                   else min(row["conv_id"], node["conv_id"]))
            node["upper"] |= row["continues"] or place < row["cut"]
            parent = node

    for slot in reversed(trie.slots[1:]):
        node, above = nodes[slot], nodes.get(trie.check[slot])
        if not node["upper"]:
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
            if not above["upper"]:
                node["parent_conv_id"] = above["conv_id"]
    fields = [pa.field(name, pa.bool_() if kind == "boolean" else pa.int64())
              for name, kind in (f.split() for f in _NODES.split(", "))]
    return pa.Table.from_pylist(list(nodes.values()), schema=pa.schema(fields))


def _segments(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turns as arrays of hashes and word counts, up to 4,096 turns a row.

    ``start_*`` is the key of the opening before the row, ``end_*`` that after it, and
    ``continues`` tells whether another row follows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    rows = written(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        # Turns of one conversation are numbered apart in groups, so a long one is no single task.
        F.coalesce(F.expr("cast(turn as long) div 4096"), F.lit(-(1 << 62))).alias("part"),
        F.xxhash64(text, role).alias("a"), F.xxhash64(F.lit("b"), role, text).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")), "trie-turns")
    before = rows.groupBy("conv_id", "part").agg(F.count("*").alias("n")).select(
        "conv_id", "part", F.coalesce(F.sum("n").over(Window.partitionBy("conv_id").orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("turn", "a", "b"))
    depth = F.col("before") + F.col("place")
    deep = rows.withColumn("place", place).join(before, ["conv_id", "part"]).select(
        "conv_id", depth.alias("depth"), F.xxhash64("a", depth).alias("a"),
        F.xxhash64("b", depth).alias("b"), "words")
    members = rows.select("conv_id")
    if conversations is not None:
        members = members.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long")))
    all_turns = deep.unionByName(members.distinct().selectExpr(
        "conv_id", "0L depth", "0L a", "0L b", "0L words"))
    level = F.expr(f"greatest(depth - 1, 0) div {SEGMENT_TURNS}").alias("level")
    segments = all_turns.groupBy("conv_id", level).agg(
        F.array_sort(F.collect_list(F.when(F.col("depth") > 0, F.struct("depth", "a", "b", "words")))
                     ).alias("turns"), F.bit_xor("a").alias("xa"), F.bit_xor("b").alias("xb"))
    in_order = Window.partitionBy("conv_id").orderBy("level")
    until = in_order.rowsBetween(Window.unboundedPreceding, 0)
    return segments.select(
        "conv_id", (F.col("level") * SEGMENT_TURNS).alias("start_depth"),
        F.bit_xor("xa").over(until).alias("end_a"), F.bit_xor("xb").over(until).alias("end_b"),
        F.lead("level").over(in_order).isNotNull().alias("continues"), "turns", "xa", "xb").select(
        "conv_id", "start_depth", F.col("end_a").bitwiseXOR(F.col("xa")).alias("start_a"),
        F.col("end_b").bitwiseXOR(F.col("xb")).alias("start_b"), "end_a", "end_b", "continues",
        (F.col("start_depth") + F.size("turns")).alias("end_depth"),
        *[F.col(f"turns.{name}").alias(name) for name in ("a", "b", "words")])


def _opening(turns: Column | int) -> Column:
    """The key (one half) of a row's first ``turns`` turns."""
    return F.aggregate(F.slice("a", 1, turns), F.col("start_a"), lambda x, y: x.bitwiseXOR(y))


def _shards(segments: DataFrame) -> DataFrame:
    """Distinct rows of turns with ``cut``, the turns that choose their ``shard``.

    One turn suffices unless more than a shard's worth of turns follow it; such groups are dealt by
    two turns, then four, and so on, until every group is small.
    """
    same = ["start_depth", "start_a", "start_b", "end_depth", "end_a", "end_b"]
    paths = written(segments.groupBy(*same).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        F.max("continues").alias("continues"), *[F.first(c).alias(c) for c in ("a", "b", "words")]
        ).withColumn("cut", F.lit(1)), "trie-paths")
    group = ["start_depth", "start_a", "opening"]
    cut = 1
    while True:
        opened = paths.withColumn("opening", _opening(cut))
        large = written(opened.where(F.col("cut") == cut).groupBy(*group).agg(
            F.sum(F.size("a")).alias("turns"), F.count("*").alias("paths")).where(
            (F.col("turns") > SHARD_TURNS) & (F.col("paths") > 1)).select(*group, F.lit(True).alias("large")),
            "trie-openings")
        if large.isEmpty():
            break
        paths = written(opened.join(large, group, "left").withColumn(
            "cut", F.when(F.col("large") & (F.col("cut") == cut), 2 * cut).otherwise(F.col("cut"))
            ).drop("opening", "large"), "trie-paths")
        cut *= 2
    total = paths.agg(F.sum(F.size("a") + 1)).first()[0] or 0
    shards = max(1, math.ceil(2 * total / SHARD_TURNS))
    return paths.withColumn("shard", F.pmod(F.xxhash64(
        "start_depth", "start_a", _opening(F.col("cut"))), F.lit(shards)))


def _merged(upper: DataFrame) -> DataFrame:
    """Nodes above the shards with whole figures: parts summed, then passed up to all ancestors."""
    parts = upper.groupBy(*KEY).agg(
        *[F.max(c).alias(c) for c in ("parent_a", "parent_b", "words")], F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    parts = written(parts, "trie-upper")
    above = parts.where("parent_a is not null").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")
        ).agg(F.count("*").alias("more"))
    nodes = parts.join(above, KEY, "left").withColumn(
        "n_children", F.col("n_children") + F.coalesce("more", F.lit(0))).drop("more").withColumns({
            "n_leaves": F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves")),
            "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words"),
            "to_depth": F.when(F.col("parent_a").isNotNull(), F.col("depth") - 1),
            "to_a": F.col("parent_a"), "to_b": F.col("parent_b")})
    nodes = written(nodes, "trie-upper")
    to = ["to_depth", "to_a", "to_b"]
    while not nodes.where("to_depth is not null").isEmpty():
        # Every node holds the sum of its next 2^k levels and points 2^k levels up.
        gained = nodes.where("to_depth is not null").groupBy(*to).agg(
            F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")).toDF(*KEY, "leaves", "saved")
        further = nodes.select(*[F.col(k).alias(t) for k, t in zip(KEY, to)],
                               *[F.col(t).alias(f"next_{t}") for t in to])
        nodes = written(nodes.join(gained, KEY, "left").join(further, to, "left").withColumns({
            "n_leaves": F.col("n_leaves") + F.coalesce("leaves", F.lit(0)),
            "saved_tokens": F.col("saved_tokens") + F.coalesce("saved", F.lit(0))}).drop(
            "leaves", "saved", *to).withColumnsRenamed({f"next_{t}": t for t in to}), "trie-upper")
    return nodes.drop(*to)


def _running_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per key over its id lists, which arrive sorted by key and place."""
    key, digest = None, None

    def packed(rows):
        return pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [(k, pa.int64()) for k in KEY] + [("ends_sha256", pa.string())]))

    for batch in batches:
        done = []
        for *found, ids in zip(*[batch[name].to_pylist() for name in (*KEY, "ids")]):
            if found == key:
                digest.update(b"," + ids.encode())
                continue
            if key is not None:
                done.append(dict(zip(KEY, key), ends_sha256=digest.hexdigest()))
            key, digest = found, hashlib.sha256(ids.encode())
        yield packed(done)
    if key is not None:
        yield packed([dict(zip(KEY, key), ends_sha256=digest.hexdigest())])


def _ends(segments: DataFrame) -> DataFrame:
    """Per opening that is a whole conversation, a digest of the ids of these conversations.

    Ids are joined in blocks first, so that a group of very many copies streams past as few rows.
    """
    last = segments.where("not continues").selectExpr("end_depth depth", "end_a a", "end_b b", "conv_id")
    return last.groupBy(*KEY, F.expr("conv_id div 4096").alias("block")).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")).repartition(
        *KEY).sortWithinPartitions(*KEY, "block").mapInArrow(
        _running_digests, "depth long, a long, b long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns``, the empty opening included.

    ``turns`` holds ``conv_id`` (integer), ``turn``, ``role`` and ``text``. A conversation's turns go
    by ``turn``, null first; turns of equal number follow each other in a fixed order. Null roles and
    texts count as empty, repeated rows as further turns, rows without ``conv_id`` not at all, and
    further columns play no part. ``conversations`` may add the ``conv_id`` of ones without turns.

    Returns ``conv_id`` (the smallest with this opening), ``depth``, ``parent_conv_id`` (that of the
    opening one turn shorter), ``n_convs``, ``n_children`` (openings one turn longer), ``n_leaves``
    (longest openings below), ``saved_tokens`` (words spared below and here if every opening is kept
    once) and ``ends_sha256`` (digest of the sorted ids of the conversations that end here). Without
    conversations there are no rows.
    """
    segments = written(_segments(turns, conversations), "trie-segments")
    nodes = written(_shards(segments).drop("end_depth", "end_a", "end_b").groupBy("shard").applyInArrow(
        _shard_nodes, _NODES), "trie-nodes")
    upper = _merged(nodes.where("upper").drop("upper", "parent_conv_id"))
    parents = upper.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"),
                           F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.where("not upper").drop("upper")
    whole = below.where("parent_conv_id is not null").unionByName(
        below.where("parent_conv_id is null").drop("parent_conv_id").unionByName(
            upper.select(*[c for c in below.columns if c != "parent_conv_id"])).join(
            parents, ["depth", "parent_a", "parent_b"], "left"))
    return whole.join(_ends(segments), KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
