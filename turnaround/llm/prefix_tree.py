"""Shared beginnings of conversations, as the nodes of a prefix tree packed into double arrays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnaround.scratch import small_side, written

# Turns whose tree one task holds in memory.
SHARD_TURNS = 1_000_000
# A turn in a path: the MD5 digest of its role and text, then the number of its text's code points.
TURN = np.dtype([("digest", "V16"), ("chars", ">u4")])
FREE = -1
NODE_SCHEMA = (
    "node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends binary"
)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's turns, in order, as one binary ``path`` of 20 bytes a turn; texts stay where they are."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", F.concat(digest, F.lpad(F.lower(F.hex(F.length(text))), 8, "0")).alias("code"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("turn"))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(ordered["code"], "")).alias("path"))


class DoubleArray:
    """A tree whose child for code c of the node in slot s is slot base[s] + c, if check there is s.

    Sequences come sorted, as one array of codes and each sequence's first
    place; slot 0 is the root.
    """

    def __init__(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.codes, self.starts, self.lengths = codes, starts, lengths
        size = 2 * len(codes) + int(codes.max(initial=0)) + 2
        self.base, self.check = np.zeros(size, np.int64), np.full(size, FREE)
        self.check[0] = 0
        self.free, self.end = 1, 1
        for _, rows, parents, following in self._levels():
            new = np.append(True, (parents[1:] != parents[:-1]) | (following[1:] != following[:-1]))
            self._place(parents[new], following[new])

    def _levels(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each depth, the sequences that go on from there, their slots and their next codes."""
        rows, slots, depth = np.arange(len(self.starts)), np.zeros(len(self.starts), np.int64), 0
        while len(on := np.flatnonzero(self.lengths[rows] > depth)):
            rows, slots = rows[on], slots[on]
            following = self.codes[self.starts[rows] + depth]
            yield depth, rows, slots, following
            slots, depth = self.base[slots] + following, depth + 1

    def _place(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Give the children of a level's nodes their slots; a parent's children are neighbours here."""
        firsts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        counts = np.diff(np.append(firsts, len(parents)))
        for first, count in zip(firsts[counts > 1], counts[counts > 1], strict=True):
            siblings = codes[first : first + count]
            self._occupy(parents[first], siblings, self._fitting(siblings))
        # A lone child fits into any free slot.
        lone = firsts[counts == 1]
        self._grow(self.end + len(lone))
        slots = self.free + np.flatnonzero(self.check[self.free : self.end + len(lone)] == FREE)[: len(lone)]
        self._occupy(parents[lone], codes[lone], slots - codes[lone])
        taken = np.flatnonzero(self.check[self.free : self.end] == FREE)
        self.free = self.free + int(taken[0]) if len(taken) else self.end

    def _fitting(self, siblings: np.ndarray, tries: int = 16) -> int:
        """A base that puts all siblings into free slots: near the first free ones, or else behind all others."""
        least = int(siblings.min())
        self._grow(self.end + int(siblings.max()) - least + 1)
        for slot in self.free + np.flatnonzero(self.check[self.free : self.end] == FREE)[:tries]:
            wanted = siblings + (slot - least)
            if wanted.max() < len(self.check) and (self.check[wanted] == FREE).all():
                return int(slot) - least
        return self.end - least

    def _occupy(self, parents, codes: np.ndarray, bases) -> None:
        self.base[parents], slots = bases, bases + codes
        self.check[slots] = parents
        self.end = max(self.end, int(slots.max(initial=0)) + 1)

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, FREE))

    def walk(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Follow all sequences at once: depth, the sequences that have it, and the slots they are in there."""
        for depth, rows, slots, following in self._levels():
            reached = self.base[slots] + following
            assert (self.check[reached] == slots).all()
            yield depth + 1, rows, reached


def _common(one: bytes, other: bytes | None) -> int:
    """Number of turns that two paths share at their beginnings; -1 without another path."""
    if other is None:
        return -1
    a, b = (np.frombuffer(path, TURN) for path in (one, other))
    differ = np.flatnonzero(a[: len(b)] != b[: len(a)])
    return int(differ[0]) if len(differ) else min(len(a), len(b))


def shard_nodes(shard: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one shard's tree; ``node`` names those that a neighbouring shard may have as well.

    Rows of this shard have first_id and n; a row before and one behind it give
    the neighbours' nearest paths.  What both count adds up: a node belongs to
    the first shard that has it, for its parent's children and for the one copy
    of its text that is no saving.
    """
    context, shard = shard[shard["n"] == 0], shard[shard["n"] > 0].sort_values("path")
    before, behind = ([*context["path"][context["side"] == side], None][0] for side in (-1, 1))
    paths = shard["path"].tolist()
    lengths = np.array([len(path) // TURN.itemsize for path in paths])
    starts = np.cumsum(lengths) - lengths
    turns = np.frombuffer(b"".join(paths), TURN)
    # Dense ids in the order in which a search by depth meets them, so that siblings get ids close together.
    _, ids = np.unique(turns["digest"], return_inverse=True)
    depths = np.arange(len(turns)) - np.repeat(starts, lengths)
    _, met = np.unique(ids[np.argsort(depths, kind="stable")], return_index=True)
    tree = DoubleArray(np.argsort(np.argsort(met))[ids], starts, lengths)

    size = len(tree.check)
    convs, chars, depth, leaves = (np.zeros(size, np.int64) for _ in range(4))
    first = np.full(size, np.iinfo(np.int64).max)
    counts, firsts, last = shard["n"].to_numpy(), shard["first_id"].to_numpy(), np.zeros(len(paths), np.int64)
    convs[0], first[0] = counts.sum(), firsts.min()
    for level, rows, slots in tree.walk():
        np.add.at(convs, slots, counts[rows])
        np.minimum.at(first, slots, firsts[rows])
        chars[slots], depth[slots], last[rows] = turns["chars"][starts[rows] + level - 1], level, slots

    shared, owned = np.zeros(size, object), np.ones(size, bool)
    with_before, with_behind = _common(paths[0], before), _common(paths[-1], behind)
    for path, row, common in ((paths[0], 0, with_before), (paths[-1], -1, with_behind)):
        digest, slot = hashlib.md5(), 0
        for level in range(common + 1):
            if level:
                slot = tree.base[slot] + tree.codes[starts[row] + level - 1]
                digest.update(path[(level - 1) * TURN.itemsize : level * TURN.itemsize])
            shared[slot] = digest.digest()
            owned[slot] &= row != 0
    nodes = np.flatnonzero(tree.check != FREE)
    nodes = nodes[np.argsort(depth[nodes], kind="stable")]
    children = np.bincount(tree.check[nodes[1:]], minlength=size)
    leaves[nodes] = children[nodes] == 0
    if with_behind == lengths[-1]:  # it goes on in the next shard
        leaves[last[-1]] = 0
    saved = (convs - owned) * chars
    own_children = np.bincount(tree.check[nodes[1:]], weights=owned[nodes[1:]], minlength=size).astype(np.int64)
    for level in np.split(nodes, np.flatnonzero(np.diff(depth[nodes])) + 1)[:0:-1]:
        np.add.at(leaves, tree.check[level], leaves[level])
        np.add.at(saved, tree.check[level], saved[level])
    ends = np.full(size, None, object)
    ends[last] = [hashlib.md5(path).digest() for path in paths]
    parents = tree.check[nodes]
    top = nodes == 0
    return pd.DataFrame({
        "node": [key or None for key in shared[nodes]],
        "parent": [None if root else key or None for key, root in zip(shared[parents], top, strict=True)],
        "conv_id": first[nodes],
        "depth": depth[nodes],
        "parent_conv_id": pd.array(np.where(top, 0, first[parents]), "Int64"),
        "n_convs": convs[nodes],
        "n_children": own_children[nodes],
        "n_leaves": leaves[nodes],
        "saved_tokens": saved[nodes],
        "ends": ends[nodes],
    })


def _ending_digests(paths: DataFrame) -> DataFrame:
    """For each path, the SHA-256 of its conversations' ids, rising and joined by commas.

    Ids are joined in pieces by range, so that one path's many conversations are
    spread out; only the pieces meet, and pass through the hash one by one.
    """
    ranged = paths.select(F.unhex(F.md5("path")).alias("ends"), "conv_id").repartitionByRange("ends", "conv_id")
    pieces = ranged.groupBy("ends", F.spark_partition_id().alias("part")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    pieces = pieces.select("ends", "part", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ends, state = None, None
        for frame in frames:
            done = []
            for key, ids in zip(frame["ends"], frame["ids"], strict=True):
                if key == ends:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((ends, state.hexdigest()))
                ends, state = key, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["ends", "ends_sha256"])
        if state:
            yield pd.DataFrame([(ends, state.hexdigest())], columns=["ends", "ends_sha256"])

    return pieces.repartition("ends").sortWithinPartitions("ends", "part").mapInPandas(digest, "ends binary, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix tree of all conversations: one row for each distinct sequence of first turns.

    ``turns`` has conv_id, turn, role and text, ordered by turn (null first;
    ties by content); a null role or text counts as empty.  ``conversations``
    (conv_id) may name ones without turns; they end at the root.  Turns without a
    conv_id take no part.  Equal conversations are counted before paths are dealt
    to shards by range; each shard packs its tree into a double array, and the
    nodes on the edges of shards are added up afterwards.  Returns conv_id (the
    smallest member), depth, parent_conv_id (null for the root), n_convs,
    n_children, n_leaves, saved_tokens (code points that storing each node's
    text once saves below it) and ends_sha256 (of the ids of the conversations
    that end there).  Without conversations there is no node.
    """
    spark = turns.sparkSession
    paths = written(conversation_paths(turns, conversations), "conversation-paths")
    total = paths.agg(F.sum(F.octet_length("path")) / TURN.itemsize).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(total / SHARD_TURNS))
    distinct = paths.groupBy("path").agg(F.min("conv_id").alias("first_id"), F.count("*").alias("n"))
    ranged = written(distinct.repartitionByRange(shards, "path").withColumn("shard", F.spark_partition_id()), "path-shards")
    # One row a shard.
    edges = ranged.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    order = Window.orderBy("shard")
    edges = edges.select("shard", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("behind"))
    context = edges.select("shard", F.explode(F.array(*(
        F.struct(F.lit(side).alias("side"), F.col(name).alias("path")) for side, name in ((-1, "before"), (1, "behind"))
    ))).alias("edge")).select("shard", "edge.*", F.lit(0).cast("long").alias("n")).where("path is not null")
    rows = ranged.unionByName(context, allowMissingColumns=True)
    nodes = written(rows.groupBy("shard").applyInPandas(shard_nodes, NODE_SCHEMA), "shard-nodes")

    added = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    upper = written(
        nodes.where("node is not null").groupBy("node").agg(
            F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
            *(F.sum(name).alias(name) for name in added), F.max("ends").alias("ends"),
        ),
        "upper-nodes",
    )
    known = small_side(upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("upper_id")), upper.count())
    merged = nodes.where("node is null").unionByName(upper, allowMissingColumns=True).join(known, "parent", "left")
    is_root = F.col("depth") == 0
    return merged.join(_ending_digests(paths), "ends", "left").select(
        "conv_id",
        "depth",
        F.when(~is_root, F.coalesce("upper_id", "parent_conv_id")).alias("parent_conv_id"),
        *added,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
