"""Exact top-k search by inner product, as tiled matrix products.

A bounded block of queries is broadcast at a time and meets every candidate
once. In each task the candidates arrive in shards; queries are cut into
tiles, one matrix product scores a tile against a shard, and only each
query's k best entries leave it. The short lists of one task are merged in
the task, then in two levels across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdlens.llm.vectors import matrices, usable_vectors

TILE_QUERIES = 1024
SHARD_ROWS = 4096
BLOCK_QUERIES = 65_536
MERGE_FAN_IN = 32


def best_of_tile(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Column positions of each row's k best scores and a mask of real entries.

    ``ids`` must ascend, so that among equal scores the smaller column is the
    smaller id. ``own`` holds each query's id, which never matches itself.
    """
    free = ids[None, :] != own[:, None]
    width = scores.shape[1]
    if k < width:
        kth = -np.partition(np.where(free, -scores, np.inf), k - 1, axis=1)[:, k - 1 : k]
        above = free & (scores > kth)
        ties = free & (scores == kth)
        keep = above | (ties & (np.cumsum(ties, axis=1) <= k - above.sum(axis=1, keepdims=True)))
    else:
        keep = free
    return np.nonzero(keep)


def top_k_search(
    candidates: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Each query's k candidates with the greatest inner product.

    Both inputs have the id and vector columns; a candidate with the query's
    own id is left out. Equal scores go to the smaller id. Returns
    ``query_id``, ``rank`` (from 1), the candidate's ``id`` and ``score``
    (double); fewer than k rows when there are fewer candidates of the same
    length, none for an empty table. Vectors that are null, empty or hold a
    null or non-finite component take no part. Products of whole numbers are
    exact while their sums stay below 2^53.
    """
    spark = candidates.sparkSession
    wanted = usable_vectors(queries, id_column, vector_column)
    rows = usable_vectors(candidates, id_column, vector_column)
    blocks = -(-wanted.count() // BLOCK_QUERIES)
    block = F.pmod(F.xxhash64("id"), F.lit(max(1, blocks)))
    lists = []
    for number in range(blocks):
        # The ids are hashed into blocks, so one block holds about BLOCK_QUERIES rows.
        held = wanted.where(block == number).toPandas()
        tiles = []
        for ids, matrix in matrices(held):
            order = np.argsort(ids)
            for at in range(0, len(ids), TILE_QUERIES):
                part = order[at : at + TILE_QUERIES]
                tiles.append((ids[part], matrix[part]))
        shared = spark.sparkContext.broadcast(tiles)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            best: dict[int, pd.DataFrame] = {}
            for batch in batches:
                for ids, matrix in matrices(batch):
                    order = np.argsort(ids)
                    for at in range(0, len(ids), SHARD_ROWS):
                        part = order[at : at + SHARD_ROWS]
                        for t, (own, tile) in enumerate(shared.value):
                            if tile.shape[1] == matrix.shape[1]:
                                scores = tile @ matrix[part].T
                                q, c = best_of_tile(scores, ids[part], own, k)
                                new = pd.DataFrame({"query_id": own[q], "id": ids[part][c], "score": scores[q, c]})
                                best[t] = merged(best.get(t), new, k)
            yield from best.values()

        lists.append(rows.mapInPandas(search, "query_id long, id long, score double"))
    if not lists:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    found = reduce(DataFrame.unionByName, lists)
    order = [F.desc("score"), F.asc("id")]
    part = F.pmod(F.xxhash64("id"), F.lit(MERGE_FAN_IN))
    for keys in (["query_id", "part"], ["query_id"]):
        ranked = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        found = found.withColumn("part", part).withColumn("rank", ranked).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "id", "score")


def merged(old: pd.DataFrame | None, new: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows per query of two short lists."""
    rows = new if old is None else pd.concat([old, new])
    rows = rows.sort_values(["query_id", "score", "id"], ascending=[True, False, True])
    return rows[rows.groupby("query_id").cumcount() < k]
