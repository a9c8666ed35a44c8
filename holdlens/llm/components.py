"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdlens.llm.tables import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Give every node that has a link the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``; null ends, loops and repeated
    links change nothing. Returns ``node`` and ``component``, one row per node.

    Each round merges every node into the neighbour that comes first in a
    random order and keeps the links between merged nodes. A chain shrinks by
    a constant factor and a star disappears in two rounds, so the number of
    rounds grows with the logarithm of the longest chain. Every step is an
    aggregate or an equi-join; no neighbour list is ever gathered.
    """
    left = scratch.saved(
        links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct(), "links-0"
    )
    steps: list[DataFrame] = []
    while not left.isEmpty():
        k = len(steps)
        ends = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("id"))
        first = ends.groupBy("a").agg(F.min(order("b")).alias("near"))
        step = scratch.saved(
            first.select(F.col("a").alias("node"), F.least(order("a"), "near")["id"].alias("into")), f"step-{k}"
        )
        a, b = (step.select(F.col("node").alias(c), F.col("into").alias(f"{c}2")) for c in "ab")
        merged = left.join(a, "a").join(b, "b").where("a2 <> b2")
        merged = merged.select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
        left = scratch.saved(merged.distinct(), f"links-{k + 1}")
        steps.append(step)
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[0]
    for step in steps[1:]:
        further = step.select(F.col("node").alias("into"), F.col("into").alias("next"))
        found = found.join(further, "into", "left").select("node", F.coalesce("next", "into").alias("into"))
    found = scratch.saved(found, "roots")
    least = scratch.saved(found.groupBy("into").agg(F.min("node").alias("component")), "least")
    return found.join(least, "into").select("node", "component")
