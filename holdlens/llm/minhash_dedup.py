"""Near-duplicate texts by MinHash with tensored banding.

Two small collections of keys are computed per text, each key made of a few
minhashes. Every pair of a key of the first and a key of the second collection
forms the key of one hash table, so 2 m keys serve m^2 tables: for a given
number of tables that takes about the square root of the minhashes that
separate tables would need. Texts that meet in a table are candidates, and
every link is confirmed on the full shingle sets.

All texts that meet in a table are compared, unless links already join them: a
first pass compares each with two others there, a second one the members of
different groups. The second pass rules pairs out by a bound that is never
wrong: each set has a bitmap with the parity of its shingles per bit, and two
bitmaps differ in no more bits than the sets in shingles.

With 2 x 16 keys of 3 minhashes, a pair at a similarity of 0.75 meets in no
table with a chance of 3 in 10,000; at 0.8 it is 3 in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdlens.llm.components import connected_components
from holdlens.llm.tables import Scratch, probably_in
from holdlens.llm.words import Words, chunks, mixed

KEYS = 16
MINHASHES_PER_KEY = 3
PARITY_BITS = 1024
BLOCK = 2048
SKETCH = "id long, n_shingles long, set_a long, set_b long, keys array<long>, parity binary"


def hash_functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd multipliers and offsets of ``count`` hash functions, always the same."""
    seeds = mixed(np.arange(1, 2 * count + 1, dtype=np.uint64))
    return seeds[:count] | np.uint64(1), seeds[count:]


def parities(members: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """A bitmap per set: whether an odd number of its shingles falls on each bit."""
    bits = (mixed(members * np.uint64(7)) >> np.uint64(32)).astype(np.int64) % PARITY_BITS
    cells = np.repeat(np.arange(len(sizes)) * PARITY_BITS, sizes) + bits
    odd = np.bincount(cells, minlength=len(sizes) * PARITY_BITS).astype(np.uint8) & 1
    return [row.tobytes() for row in np.packbits(odd.reshape(-1, PARITY_BITS), axis=1)]


def sketches(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Set size, set fingerprint and both key collections of each text."""
    times, plus = hash_functions(2 * KEYS * MINHASHES_PER_KEY)
    for batch in batches:
        texts, ids = batch["text"].tolist(), batch["id"].to_numpy()
        for a, b in chunks(texts):
            sets = Words(texts[a:b]).shingle_sets(size)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            out = pd.DataFrame({"id": ids[a:b], "n_shingles": sizes, "set_a": 0, "set_b": 0})
            keys = np.zeros((b - a, 2 * KEYS), np.uint64)
            if len(full):
                members = np.concatenate(sets)
                begins = np.cumsum(sizes[full]) - sizes[full]
                for name, step in (("set_a", 3), ("set_b", 5)):
                    out.loc[full, name] = np.add.reduceat(mixed(members * np.uint64(step)), begins).view(np.int64)
                for k in range(len(times)):
                    least = np.minimum.reduceat(members * times[k] + plus[k], begins)
                    column = keys[:, k // MINHASHES_PER_KEY]
                    column[full] = mixed(column[full] + least)
            out["keys"] = list(keys.view(np.int64))
            out["parity"] = parities(np.concatenate(sets), sizes)
            yield out


def confirmed(batches: Iterator[pd.DataFrame], size: int, percent: int) -> Iterator[pd.DataFrame]:
    """Keep the candidate pairs whose full sets are similar enough."""
    for batch in batches:
        known: dict[int, np.ndarray] = {}
        for key, text in (("a", "text_a"), ("b", "text_b")):
            rows = batch[~batch[key].isin(known)].drop_duplicates(key)
            texts, ids = rows[text].tolist(), rows[key].tolist()
            for i, j in chunks(texts):
                known.update(zip(ids[i:j], Words(texts[i:j]).shingle_sets(size)))
        keep = []
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            one, two = known[a], known[b]
            both = len(np.intersect1d(one, two, assume_unique=True))
            keep.append(100 * both >= percent * (len(one) + len(two) - both))
        yield batch.loc[keep, ["a", "b"]]


def near_duplicate_texts(
    df: DataFrame, percent: int = 75, shingle_words: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group texts whose sets of word shingles are at least ``percent`` % similar.

    Returns one row per row of ``df`` with an id: ``id``, ``n_shingles`` and
    ``component`` (the smallest id reachable by links, itself included). Texts
    without words, null among them, have no shingles and link with nothing;
    texts shorter than a shingle are compared as a whole. Rows that repeat an
    id are returned as often as they occur, in one group; one of them stands for
    the id in the search. An empty table gives
    an empty result; other columns of ``df`` are ignored.

    Equal sets are one class before any candidate search.
    """
    scratch = Scratch(df.sparkSession, "near-duplicate-texts")
    docs = df.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    docs = docs.where("id is not null")
    sketched = scratch.saved(docs.mapInPandas(lambda b: sketches(b, shingle_words), SKETCH), "sketches")
    same = ["set_a", "set_b", "n_shingles"]
    kinds = scratch.saved(sketched.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("kind")), "kinds")

    def links(pairs: DataFrame, name: str) -> DataFrame:
        ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        likely = docs.where(probably_in(ends, F.col("id")))
        texts = scratch.saved(likely.join(ends, "id", "left_semi").dropDuplicates(["id"]), f"texts-{name}")
        a, b = (texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
        return pairs.join(b, "b").join(a, "a").mapInPandas(
            lambda rows: confirmed(rows, shingle_words, percent), "a long, b long"
        )

    tables = shared_tables(sketched, kinds, scratch)
    groups = connected_components(links(scratch.saved(end_pairs(tables, scratch), "pairs"), "first"), scratch)
    groups = kinds.join(groups.withColumnRenamed("node", "kind"), "kind", "left")
    groups = scratch.saved(groups.select("kind", F.coalesce("component", "kind").alias("component")), "groups")
    pairs = scratch.saved(pairs_between(tables, groups, sketched, percent, scratch), "pairs-between")
    a, b = (groups.select(F.col("kind").alias(c), F.col("component").alias(f"group_{c}")) for c in "ab")
    between = links(pairs, "second").join(a, "a").join(b, "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
    wider = connected_components(between, Scratch(df.sparkSession, "near-duplicate-groups"))
    wider = wider.select(F.col("node").alias("component"), F.col("component").alias("wider"))
    groups = groups.join(wider, "component", "left").select("kind", F.coalesce("wider", "component").alias("component"))
    found = sketched.select("id", *same).join(kinds, same, "left").join(groups, "kind", "left")
    return found.select("id", "n_shingles", F.coalesce("component", "id").alias("component"))


def shared_tables(sketched: DataFrame, kinds: DataFrame, scratch: Scratch) -> DataFrame:
    """The ``slot`` of each class ``id`` in every table where it may meet another."""
    keys = sketched.join(kinds.select(F.col("kind").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    keys = scratch.saved(keys.select("id", F.posexplode("keys").alias("at", "key")), "keys")
    # A key that no other class has can't complete a pair in any table.
    shared = keys.groupBy("at", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    keys = keys.join(shared, ["at", "key"], "left_semi").groupBy("id").agg(F.collect_list(F.struct("at", "key")).alias("keys"))
    first, second = (F.filter("keys", lambda k: (k["at"] < KEYS) == F.lit(side)) for side in (True, False))
    tables = keys.select("id", F.explode(first).alias("one"), second.alias("second"))
    tables = tables.select("id", "one", F.explode("second").alias("two"))
    return scratch.saved(tables.select("id", F.xxhash64("one", "two").alias("slot")), "tables")


def end_pairs(tables: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs (a, b) of each class with the first and the last one of its slots in a random order."""
    order = F.struct(F.xxhash64("id").alias("rank"), "id")
    ends = tables.groupBy("slot").agg(F.min(order)["id"].alias("low"), F.max(order)["id"].alias("high"))
    ends = scratch.saved(ends.where("low <> high"), "ends")
    met = tables.join(ends, "slot").select("id", F.explode(F.array("low", "high")).alias("other")).where("id <> other")
    return met.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def pairs_between(tables: DataFrame, groups: DataFrame, sketched: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Pairs (a, b) of classes of different groups that share a slot and may be similar enough.

    A large slot is cut into blocks, and every two blocks are compared on their own.
    """
    placed = scratch.saved(tables.join(groups.withColumnRenamed("kind", "id"), "id"), "placed")
    slots = placed.groupBy("slot").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    slots = slots.where("low <> high").select("slot", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    sets = sketched.select("id", "n_shingles", "parity").join(groups.select(F.col("kind").alias("id")), "id", "left_semi")
    rows = placed.join(slots, "slot").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cell = F.xxhash64("slot", F.least("block", "other"), F.greatest("block", "other")).alias("cell")
    rows = rows.select(cell, "id", "component").join(sets.dropDuplicates(["id"]), "id")
    rows = rows.repartition("cell").sortWithinPartitions("cell")
    return rows.mapInPandas(lambda b: possible(b, percent), "a long, b long").distinct()


def possible(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Pairs within each cell whose sizes and parities allow the similarity; rows come by cell."""
    held: list[pd.DataFrame] = []

    def pairs() -> Iterator[pd.DataFrame]:
        rows = pd.concat(held)
        ids, group, sizes = (rows[c].to_numpy() for c in ("id", "component", "n_shingles"))
        bits = np.frombuffer(b"".join(rows["parity"]), np.uint64).reshape(len(rows), -1)
        cuts = np.flatnonzero(np.diff(rows["cell"].to_numpy())) + 1
        found = []
        for start, end in zip([0, *cuts], [*cuts, len(rows)]):
            for k in range(start, end - 1):
                rest = k + 1 + np.flatnonzero(group[k + 1 : end] != group[k])
                # Similar sets differ in at most this share of their sizes' sum.
                most = (100 - percent) * (sizes[k] + sizes[rest])
                rest, most = (x[(100 + percent) * np.abs(sizes[rest] - sizes[k]) <= most] for x in (rest, most))
                apart = np.bitwise_count(bits[rest] ^ bits[k]).sum(axis=1, dtype=np.int64)
                other = ids[rest[(100 + percent) * apart <= most]]
                if len(other):
                    found.append(np.stack((np.minimum(other, ids[k]), np.maximum(other, ids[k])), 1))
        if found:
            yield pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b"])

    for batch in batches:
        if batch.empty:
            continue
        # The last cell may go on in the next batch.
        last = int(np.searchsorted(batch["cell"].to_numpy(), batch["cell"].iloc[-1]))
        if last or (held and held[-1]["cell"].iloc[-1] != batch["cell"].iloc[0]):
            held.append(batch[:last])
            yield from pairs()
            held = []
        held.append(batch[last:])
    if held:
        yield from pairs()
