"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors at a cosine of at least c lie within epsilon = sqrt(2 - 2c) of
each other. Vectors are sorted by the cells of a grid of that width on the
leading principal dimensions and the sorted sequence is cut into intervals.
Pairs of intervals are joined recursively: two intervals whose boxes are
further apart than epsilon are skipped, others are halved until a matrix
product compares them. A task emits counts and a spanning forest of the links
it finds, never the pairs themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdlens.llm.components import connected_components
from holdlens.llm.tables import Scratch
from holdlens.llm.vectors import usable_vectors

GRID_DIMENSIONS = 8
SAMPLE_ROWS = 4096
INTERVAL_ROWS = 8192
LEAF_ROWS = 1024
SLACK = 1e-6


def principal_axes(rows: DataFrame, size: int) -> np.ndarray:
    """Leading principal directions, from a sample of bounded size.

    Any directions give the same links; good ones let more blocks be skipped.
    """
    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).toPandas()
    matrix = np.stack(sample["vector"].to_numpy())
    _, axes = np.linalg.eigh(np.atleast_2d(np.cov(matrix.T)) if len(matrix) > 1 else np.eye(size))
    return axes[:, ::-1][:, :GRID_DIMENSIONS]


class IntervalJoin:
    """Counts and forest of the links between two runs of sorted vectors."""

    def __init__(self, matrix: np.ndarray, copies: np.ndarray, axes: np.ndarray, cosine: float):
        self.copies = copies
        self.exact, self.fast = matrix, matrix.astype(np.float32)
        self.on_axes = matrix @ axes
        self.cosine, self.reach = cosine, float(np.sqrt(max(0.0, 2 - 2 * cosine))) + SLACK
        self.links = np.zeros(len(matrix), np.int64)
        self.parent = np.arange(len(matrix))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def join(self, a: slice, b: slice) -> None:
        x, y = self.on_axes[a], self.on_axes[b]
        gap = np.maximum(0, np.maximum(x.min(0) - y.max(0), y.min(0) - x.max(0)))
        if gap @ gap > self.reach**2:
            return
        if len(x) > LEAF_ROWS or len(y) > LEAF_ROWS:
            if a == b:
                middle = (a.start + a.stop) // 2
                one, two = slice(a.start, middle), slice(middle, a.stop)
                self.join(one, one), self.join(one, two), self.join(two, two)
            else:
                long, short = (a, b) if len(x) >= len(y) else (b, a)
                middle = (long.start + long.stop) // 2
                self.join(slice(long.start, middle), short), self.join(slice(middle, long.stop), short)
            return
        self.compare(a, b)

    def compare(self, a: slice, b: slice) -> None:
        """Screen in single precision, decide in double precision."""
        near = self.fast[a] @ self.fast[b].T >= np.float32(self.cosine - 1e-4)
        if a == b:
            np.fill_diagonal(near, False)
        rows = np.flatnonzero(near.any(axis=1))
        if not len(rows):
            return
        near = near[rows] & (self.exact[a][rows] @ self.exact[b].T >= self.cosine)
        self.links[a.start + rows] += near @ self.copies[b]
        if a != b:
            self.links[b] += self.copies[a.start + rows] @ near
        for row, linked in zip(a.start + rows, near):
            others = b.start + np.flatnonzero(linked)
            for other in others[self.parent[others] != self.parent[row]]:
                one, two = self.root(row), self.root(other)
                self.parent[max(one, two)] = min(one, two)


def near_duplicate_vectors(
    df: DataFrame, cosine: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and find their groups.

    Returns one row per id: ``id``, ``n_links`` (other vectors linked
    directly) and ``component`` (the smallest id reachable by links, itself
    included). Equal vectors are compared once and counted as often as they
    occur. Vectors that are null, empty, zero or hold a null or non-finite
    component, and vectors of another length, link with nothing. An empty
    table gives an empty result. Rows that repeat an id count once.
    """
    scratch = Scratch(df.sparkSession, "near-duplicate-vectors")
    largest = F.array_max(F.transform("vector", F.abs))
    rows = usable_vectors(df, id_column, vector_column).where(largest > 0)
    # Scaling by the largest component first keeps the squares finite.
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x / largest))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    rows = scratch.saved(rows.withColumn("vector", F.transform("vector", lambda x: x / norm)), "unit")
    kinds = rows.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    kinds = scratch.saved(kinds, "distinct")
    sizes = [r[0] for r in kinds.select(F.size("vector")).distinct().collect()]
    counts, forests = [], []
    for size in sizes:
        found = joined(kinds.where(F.size("vector") == size), size, cosine, scratch)
        counts.append(found.where("other is null").select("id", "links"))
        forests.append(found.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    ids = df.select(F.col(id_column).cast("long").alias("id")).where("id is not null").distinct()
    if not sizes:
        return ids.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    links, forest = counts[0], forests[0]
    for more, trees in zip(counts[1:], forests[1:]):
        links, forest = links.unionByName(more), forest.unionByName(trees)
    groups = connected_components(forest, scratch)
    per_kind = kinds.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(
        groups.withColumnRenamed("node", "id"), "id", "left"
    )
    per_kind = per_kind.select(
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    )
    linked = rows.join(scratch.saved(per_kind, "groups"), "vector").select("id", "n_links", "component")
    return ids.join(linked, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component")
    )


def joined(kinds: DataFrame, size: int, cosine: float, scratch: Scratch) -> DataFrame:
    """Join one length of vectors: rows (id, links) and forest rows (id, other)."""
    axes = principal_axes(kinds, size)
    width = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + SLACK
    dot = lambda axis: F.aggregate(
        F.zip_with("vector", F.array(*map(F.lit, map(float, axis))), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x
    )
    cells = F.array(*[F.floor(dot(axis) / width) for axis in axes.T])
    n = max(1, -(-kinds.count() // INTERVAL_ROWS))
    ordered = kinds.withColumn("cells", cells).repartitionByRange(n, "cells", "id")
    ordered = scratch.saved(ordered.withColumn("part", F.spark_partition_id()), f"ordered-{size}")
    # Every interval meets itself and each other interval in one group of bounded size.
    low, high = F.least("part", "with"), F.greatest("part", "with")
    pairs = ordered.withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).select(
        low.alias("one"), high.alias("two"), "part", "cells", "id", "copies", "vector"
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(cells=rows["cells"].map(tuple)).sort_values(["part", "cells", "id"], ignore_index=True)
        copies, ids = rows["copies"].to_numpy(), rows["id"].to_numpy()
        work = IntervalJoin(np.stack(rows["vector"].to_numpy()), copies, axes, cosine)
        cut = int((rows["part"] == rows["one"]).sum())
        if cut == len(rows) and rows["one"][0] == rows["two"][0]:
            work.join(slice(0, cut), slice(0, cut))
        elif 0 < cut < len(rows):
            work.join(slice(0, cut), slice(cut, len(rows)))
        roots = np.array([work.root(x) for x in range(len(rows))])
        linked, inner = np.flatnonzero(work.links), np.flatnonzero(roots != np.arange(len(rows)))
        counts = pd.DataFrame({"id": ids[linked], "links": work.links[linked], "other": None})
        trees = pd.DataFrame({"id": ids[inner], "links": 0, "other": ids[roots[inner]]})
        return pd.concat([counts.astype({"other": "Int64"}), trees.astype({"other": "Int64"})])

    return scratch.saved(pairs.groupBy("one", "two").applyInPandas(compare, "id long, links long, other long"), f"found-{size}")
