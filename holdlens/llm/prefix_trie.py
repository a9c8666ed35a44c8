"""Prefix trie of sequences, such as the turns of conversations.

Equal sequences are first counted as one. The others are dealt out by their
first items, so that all that share these lie in one shard; where too many do,
their shard is cut at a longer prefix. Each shard is packed as a double-array
trie: from node ``s`` an item with number ``c`` leads to slot ``base[s] + c``,
whose ``check`` names ``s``. Nodes below the cut are complete in their shard.
The few above it, which many shards share, are added up over all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdlens.llm.tables import Scratch
from holdlens.llm.words import mixed

SHARD_ITEMS = 1 << 14
CHUNK_MEMBERS = 4096
NO_MEMBERS = hashlib.sha256().hexdigest()
STEP = np.array([[0x9E3779B97F4A7C15], [0xD6E8FEB86659FD93]], np.uint64)
NODE = (
    "key1 long, key2 long, parent1 long, parent2 long, depth int, shared boolean, member long, parent_member long,"
    " n_members long, n_children long, n_leaves long, size long, saved long, ends string, above array<struct<key1: long, key2: long>>"
)


class DoubleArrayTrie:
    """A trie over sequences of numbers, given level by level.

    ``items[i, d]`` is item d of sequence i and -1 after its end. ``nodes`` has
    each sequence's slot at every depth, -1 beyond its end.
    """

    def __init__(self, items: np.ndarray):
        width = int(items.max(initial=0)) + 1
        size = 2 * width + 2
        self.base = np.zeros(size, np.int64)
        self.check = np.full(size, -1, np.int64)
        self.check[0] = 0
        self.free = 1
        self.nodes = np.full((len(items), items.shape[1] + 1), -1, np.int64)
        self.nodes[:, 0] = 0
        for depth in range(items.shape[1]):
            rows = np.flatnonzero(items[:, depth] >= 0)
            state, item = self.nodes[rows, depth], items[rows, depth]
            edges = np.unique(np.stack((state, item)), axis=1)
            parents, first, count = np.unique(edges[0], return_index=True, return_counts=True)
            for parent, a, n in zip(parents.tolist(), first.tolist(), count.tolist()):
                self.place(parent, edges[1, a : a + n])
            self.nodes[rows, depth + 1] = self.base[state] + item

    def place(self, parent: int, items: np.ndarray) -> None:
        """Find the first offset at which all slots of a node's children are free."""
        offset = items - items[0]
        start = self.free
        while True:
            if start + offset[-1] >= len(self.check):
                self.base = np.concatenate((self.base, np.zeros_like(self.base)))
                self.check = np.concatenate((self.check, np.full_like(self.check, -1)))
            elif (self.check[start + offset] < 0).all():
                break
            else:
                start += 1
        self.base[parent] = start - items[0]
        self.check[start + offset] = parent
        while self.free < len(self.check) and self.check[self.free] >= 0:
            self.free += 1


def shard_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """All nodes of one shard's sequences, as rows of ``NODE``."""
    lengths = rows["hash1"].map(len).to_numpy()
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    row = np.repeat(np.arange(len(rows)), lengths)
    flat = lambda name: np.concatenate([np.asarray(x, np.int64) for x in rows[name]]) if len(row) else np.zeros(0, np.int64)
    hashes, sizes = np.stack((flat("hash1"), flat("hash2"))).view(np.uint64), flat("size")
    # Items are numbered in the order of their places, so that siblings lie close together.
    order = np.lexsort((hashes[1], hashes[0], place))
    distinct, first, number = np.unique(hashes[:, order], axis=1, return_index=True, return_inverse=True)
    dense = np.empty(distinct.shape[1], np.int64)
    dense[np.argsort(first)] = np.arange(len(first))
    items = np.full((len(rows), int(lengths.max(initial=0))), -1, np.int64)
    items[row[order], place[order]] = dense[number.ravel()]
    trie = DoubleArrayTrie(items)

    slots = np.flatnonzero(trie.check >= 0)
    total = len(trie.check)
    depth, size, above_cut = np.zeros(total, np.int64), np.zeros(total, np.int64), np.zeros(total, bool)
    members, least = np.zeros(total, np.int64), np.full(total, np.iinfo(np.int64).max)
    keys = np.zeros((2, total), np.uint64)
    ends = np.full(total, NO_MEMBERS, object)
    count, member, cut = (rows[c].to_numpy(np.int64) for c in ("n_members", "member", "cut"))
    size_at = np.zeros(items.shape, np.int64)
    size_at[row, place] = sizes
    hash_at = np.zeros((2, *items.shape), np.uint64)
    hash_at[:, row, place] = hashes
    for d in range(trie.nodes.shape[1]):
        here = np.flatnonzero(trie.nodes[:, d] >= 0)
        slot = trie.nodes[here, d]
        np.add.at(members, slot, count[here])
        np.minimum.at(least, slot, member[here])
        depth[slot], above_cut[slot] = d, d < cut[here]
        if d:
            size[slot] = size_at[here, d - 1]
            keys[:, slot] = mixed(keys[:, trie.nodes[here, d - 1]] * STEP + hash_at[:, here, d - 1] + np.uint64(d))
    ends[trie.nodes[np.arange(len(rows)), lengths]] = rows["ends"].to_numpy()
    parent = trie.check
    children = np.bincount(parent[slots[slots > 0]], minlength=total)
    # Of nodes above the cut, only what lies below it is counted here.
    leaves = ((children == 0) & ~above_cut).astype(np.int64)
    saved = np.where(above_cut, 0, (members - 1) * size)
    own_children = np.bincount(parent[slots[(slots > 0) & ~above_cut[slots]]], minlength=total)
    for d in range(items.shape[1], 0, -1):
        level = slots[depth[slots] == d]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    signed = keys.view(np.int64)

    def path(slot: int) -> list[tuple[int, int]]:
        found = [(int(signed[0, slot]), int(signed[1, slot]))]
        while slot:
            slot = int(parent[slot])
            found.append((int(signed[0, slot]), int(signed[1, slot])))
        return found

    return pd.DataFrame(
        {
            "key1": signed[0, slots], "key2": signed[1, slots],
            "parent1": signed[0, parent[slots]], "parent2": signed[1, parent[slots]],
            "depth": depth[slots], "shared": above_cut[slots], "member": least[slots], "parent_member": least[parent[slots]],
            "n_members": members[slots], "n_children": own_children[slots], "n_leaves": leaves[slots],
            "size": size[slots], "saved": saved[slots], "ends": ends[slots],
            "above": [path(s) if above_cut[s] else None for s in slots.tolist()],
        }
    )


def member_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of each group's members as decimal text, ascending and comma-joined.

    ``members`` has ``key1``, ``key2`` and ``member``. Sorted members are first
    joined to pieces of text by many tasks, so that a huge group reaches its
    last task as few rows, which are hashed one after the other.
    """
    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK_MEMBERS):
                part = batch[start : start + CHUNK_MEMBERS]
                groups = part.groupby(["key1", "key2"], sort=False)["member"]
                yield groups.agg(first="min", text=lambda m: ",".join(map(str, m))).reset_index()

    def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, digest = None, None
        for batch in batches:
            done = []
            for a, b, text in zip(batch["key1"], batch["key2"], batch["text"]):
                if (a, b) == key:
                    digest.update(b",")
                else:
                    if key:
                        done.append((*key, digest.hexdigest()))
                    key, digest = (a, b), hashlib.sha256()
                digest.update(text.encode())
            yield pd.DataFrame(done, columns=["key1", "key2", "ends"])
        if key:
            yield pd.DataFrame([(*key, digest.hexdigest())], columns=["key1", "key2", "ends"])

    ranges = members.repartitionByRange("key1", "key2", "member").sortWithinPartitions("key1", "key2", "member")
    pieces = ranges.mapInPandas(joined, "key1 long, key2 long, first long, text string")
    pieces = pieces.repartition("key1", "key2").sortWithinPartitions("key1", "key2", "first")
    return pieces.mapInPandas(digested, "key1 long, key2 long, ends string")


def prefix_key(length: Column | None = None) -> Column:
    hashes = F.col("hash1") if length is None else F.slice("hash1", F.lit(1), length)
    return F.xxhash64(hashes)


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """Every distinct prefix of the sequences, with what lies below it.

    ``sequences`` has ``member`` (a distinct long) and ``items``, an array of
    structs ``hash1``, ``hash2`` (two hashes of the item) and ``size``; an array
    may be empty. Rows without a member or an array take no part. Returns a row
    per node: ``member`` (its smallest), ``depth``, ``parent_member`` (null for
    the root), ``n_members``, ``n_children``, ``n_leaves`` and ``saved`` (sizes
    times further members) of its subtree, and ``ends``, the SHA-256 of the
    members that end there. An empty table gives an empty result.
    """
    scratch = Scratch(sequences.sparkSession, "prefix-trie")
    rows = sequences.where("member IS NOT NULL AND items IS NOT NULL").select(
        "member", "items.hash1", "items.hash2", "items.size"
    )
    rows = scratch.saved(rows.select(F.xxhash64("hash1").alias("key1"), F.xxhash64("hash2", F.lit(1)).alias("key2"), "*"), "sequences")
    keys = ["key1", "key2"]
    # Equal sequences become one; their items are taken from the first member alone.
    counted = rows.groupBy(*keys).agg(F.min("member").alias("member"), F.count("member").alias("n_members"))
    distinct = counted.join(rows.select("member", "hash1", "hash2", "size"), "member")
    distinct = scratch.saved(distinct.join(member_digests(rows.select(*keys, "member")), keys), "distinct")

    length = F.size("hash1") + 1
    cut, left, done = 1, distinct.withColumn("prefix", prefix_key(F.lit(1))), []
    while True:
        heavy = left.groupBy("prefix").agg(F.sum(length).alias("items"), F.max(F.size("hash1")).alias("longest"))
        heavy = scratch.saved(heavy.where((F.col("items") > SHARD_ITEMS) & (F.col("longest") > cut)).select("prefix"), f"heavy-{cut}")
        if heavy.isEmpty():
            done.append(left.withColumn("cut", F.lit(cut)))
            break
        done.append(left.join(heavy, "prefix", "left_anti").withColumn("cut", F.lit(cut)))
        left = left.join(heavy, "prefix", "left_semi")
        cut *= 2
        left = left.withColumn("prefix", prefix_key(F.lit(cut)))
    dealt = done[0]
    for more in done[1:]:
        dealt = dealt.unionByName(more.select(*dealt.columns))
    (total,) = distinct.agg(F.coalesce(F.sum(length), F.lit(0))).first()
    shards = 2 * total // SHARD_ITEMS + 2
    dealt = dealt.withColumn("shard", F.pmod("prefix", F.lit(shards))).select("shard", "cut", "member", "n_members", "ends", "hash1", "hash2", "size")
    nodes = scratch.saved(dealt.groupBy("shard").applyInPandas(lambda part: shard_nodes(part), NODE), "nodes")

    summed = nodes.where("shared").groupBy(*keys, "parent1", "parent2", "depth", "size").agg(
        F.min("member").alias("member"),
        *[F.sum(c).alias(c) for c in ("n_members", "n_children", "n_leaves", "saved")],
        # A sequence lies in one shard, so at most one of the digests isn't that of nothing.
        F.coalesce(F.max(F.when(F.col("ends") != NO_MEMBERS, F.col("ends"))), F.lit(NO_MEMBERS)).alias("ends"),
        F.first("above").alias("above"),
    )
    summed = scratch.saved(summed, "shared")
    parent = {"parent1": "key1", "parent2": "key2"}
    further = summed.where("depth > 0").groupBy("parent1", "parent2").agg(F.count("depth").alias("more")).withColumnsRenamed(parent)
    upper = summed.join(further, keys, "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    own = upper.select(
        F.explode("above").alias("node"),
        F.when(F.col("n_children") == 0, 1).otherwise(0).alias("own_leaves"),
        ((F.col("n_members") - 1) * F.col("size")).alias("own_saved"),
    ).groupBy("node.key1", "node.key2").agg(F.sum("own_leaves").alias("own_leaves"), F.sum("own_saved").alias("own_saved"))
    upper = upper.join(own, keys).withColumns({"n_leaves": F.col("n_leaves") + F.col("own_leaves"), "saved": F.col("saved") + F.col("own_saved")})
    above = summed.select(F.col("key1").alias("parent1"), F.col("key2").alias("parent2"), F.col("member").alias("upper_member"))
    shown = ["depth", "member", "n_members", "n_children", "n_leaves", "saved", "ends"]
    below = nodes.where("NOT shared").select(*shown, "parent1", "parent2", "parent_member")
    both = upper.select(*shown, "parent1", "parent2", F.lit(None).cast("long").alias("parent_member")).unionByName(below)
    return both.join(above, ["parent1", "parent2"], "left").select(
        "member", "depth", F.when(F.col("depth") > 0, F.coalesce("upper_member", "parent_member")).alias("parent_member"),
        "n_members", "n_children", "n_leaves", F.col("saved"), "ends",
    )
