"""Ranked search of texts by shared terms, over trees of documents.

Only terms of the queries count, so each document is kept as its query terms
with their frequencies, commonest term first. Sorted like that, documents that
begin alike lie together and form a tree (an FP-tree of documents). Each node
knows the greatest frequency of every term and the smallest length below it.
That bounds the score of all its documents, and a query goes depth first into
the most promising branches until no other can reach its worst kept score.

Every task builds trees over a few thousand documents at a time and carries
each query's best scores from tree to tree; the short lists of all tasks are
merged by rank. Queries are worked through in blocks of bounded size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import heappush, heappushpop

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdlens.llm.tables import Scratch

# Bytes between terms: ASCII other than digits and letters. A-Z become a-z.
TO_TERMS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
BLOCK_QUERIES = 4096
TREE_DOCUMENTS = 4096
LEAF_DOCUMENTS = 32
TREE_DEPTH = 24


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8; a null text has none."""
    return text.encode("utf-8", "replace").translate(TO_TERMS).split() if text else []


def part_scores(weight: np.ndarray, tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds to a score: it grows with ``tf`` and falls with ``m``."""
    return weight * ((1_000_000_000 * tf) // np.maximum(1000 * tf + 20 * m, 1))


class DocumentTree:
    """Documents as paths of terms from the commonest to the rarest.

    ``rows`` hold (document, term, tf) sorted by document and term; terms are
    numbered by how common they are.
    """

    def __init__(self, ids: np.ndarray, m: np.ndarray, counts: np.ndarray, term: np.ndarray, tf: np.ndarray, n_terms: int):
        document = np.repeat(np.arange(len(ids)), counts)
        place = np.arange(len(term)) - np.repeat(np.cumsum(counts) - counts, counts)
        near = place < TREE_DEPTH
        paths = np.full((len(ids), TREE_DEPTH), -1, np.int64)
        paths[document[near], place[near]] = term[near]
        order = np.lexsort(paths.T[::-1])
        position = np.empty_like(order)
        position[order] = np.arange(len(order))
        self.ids, self.m, self.paths, self.width = ids[order], m[order], paths[order], n_terms
        codes = position[document] * n_terms + term
        by_code = np.argsort(codes)
        self.codes, self.tf = codes[by_code], tf[by_code]
        self.children: list[list[int]] = []
        self.ranges: list[tuple[int, int]] = []
        self.grow(0, len(ids), 0)
        # Leaves take their maxima from their documents, the nodes above from their children.
        self.greatest = np.zeros((len(self.ranges), n_terms), np.int64)
        self.least_m = np.zeros(len(self.ranges), np.int64)
        starts = np.searchsorted(self.codes, np.array(self.ranges, np.int64) * n_terms)
        for node in reversed(range(len(self.ranges))):
            low, high = self.ranges[node]
            self.least_m[node] = self.m[low:high].min()
            if self.children[node]:
                self.greatest[node] = self.greatest[self.children[node]].max(axis=0)
            else:
                a, b = starts[node]
                np.maximum.at(self.greatest[node], self.codes[a:b] % n_terms, self.tf[a:b])

    def grow(self, low: int, high: int, depth: int) -> int:
        """Add the node of documents ``low`` to ``high``, which share ``depth`` terms."""
        node = len(self.ranges)
        self.ranges.append((low, high))
        self.children.append([])
        if high - low <= LEAF_DOCUMENTS:
            return node
        while depth < TREE_DEPTH and self.paths[low, depth] == self.paths[high - 1, depth]:
            depth += 1
        if depth == TREE_DEPTH:
            return node
        column = self.paths[low:high, depth]
        cuts = (np.flatnonzero(column[1:] != column[:-1]) + 1 + low).tolist()
        # Neighbouring small branches share a node.
        begin = low
        for cut, after in zip([*cuts, high], [*cuts[1:], high, high]):
            if cut == high or after - begin > LEAF_DOCUMENTS:
                self.children[node].append(self.grow(begin, cut, depth))
                begin = cut
        return node

    def search(self, query: np.ndarray, weight: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
        """Put this tree's documents among the ``k`` best (score, -id) of a query."""
        bounds = part_scores(weight, self.greatest[:, query], self.least_m[:, None]).sum(axis=1)
        open_ = [0]
        while open_:
            node = open_.pop()
            if bounds[node] == 0 or len(best) == k and bounds[node] < best[0][0]:
                continue
            if self.children[node]:
                open_ += sorted(self.children[node], key=bounds.__getitem__)
                continue
            low, high = self.ranges[node]
            wanted = np.arange(low, high)[:, None] * self.width + query
            at = np.minimum(np.searchsorted(self.codes, wanted), len(self.codes) - 1)
            tf = np.where(self.codes[at] == wanted, self.tf[at], 0)
            scores = part_scores(weight, tf, self.m[low:high, None]).sum(axis=1)
            for k_ in np.flatnonzero(scores >= (best[0][0] if len(best) == k else 1)).tolist():
                entry = int(scores[k_]), -int(self.ids[low + k_])
                heappush(best, entry) if len(best) < k else heappushpop(best, entry)


def query_terms(queries: DataFrame, id_column: str, text_column: str) -> Iterator[dict[int, set[bytes]]]:
    """The queries in blocks, each an id with its distinct terms."""
    block: dict[int, set[bytes]] = {}
    rows = queries.where(F.col(id_column).isNotNull()).select(id_column, text_column).orderBy(id_column)
    for query, text in rows.toLocalIterator():
        if query not in block and len(block) == BLOCK_QUERIES:
            yield block
            block = {}
        block.setdefault(query, set()).update(terms(text))
    yield block


def ranked_search(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
    query_text_column: str = "text",
) -> DataFrame:
    """The ``k`` best documents of every query, over all terms of whole texts.

    A term's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))`` and a
    document's score sums ``weight * (10^9 tf div (1000 tf + 20 m))`` over the
    query's distinct terms, with ``m = 50 + 50 n N div L``: n its terms, N and L
    the documents with terms and all their terms. Statistics cover all
    documents. Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``;
    equal scores are ranked by ascending id and scores of 0 are left out.

    Ids are integers. Documents without an id or without a text take no part,
    and neither do queries without one; rows that repeat a document's id are
    ranked each for itself, and those that repeat a query's id are one query of
    all their terms. Empty tables give an empty result, and other columns are
    ignored.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "ranked-search")
    docs = documents.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    results = []
    for number, block in enumerate(query_terms(queries, query_id_column, query_text_column)):
        names = sorted(set().union(*block.values()))
        shared = spark.sparkContext.broadcast({name: k for k, name in enumerate(names)})

        def restrict(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            place = shared.value.get
            for batch in batches:
                rows = []
                for id_, text in zip(batch["id"], batch["text"]):
                    found = terms(text)
                    counts = Counter(map(place, found))
                    counts.pop(None, None)
                    rows.append((id_, len(found), np.fromiter(counts.keys(), np.int32), np.fromiter(counts.values(), np.int32)))
                yield pd.DataFrame(rows, columns=["id", "n", "terms", "tfs"])

        vectors = scratch.saved(docs.mapInPandas(restrict, "id long, n long, terms array<int>, tfs array<int>").where("n > 0"), f"vectors-{number}")
        n_docs, n_terms = vectors.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
        df = np.zeros(len(names), np.int64)
        for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            df[term] = count
        common = np.argsort(-df, kind="stable")
        order = np.empty_like(common)
        order[common] = np.arange(len(common))
        weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df[common] + 1))).astype(np.int64)
        asked = {q: np.sort(order[[shared.value[t] for t in found]]) for q, found in block.items() if found}
        plan = spark.sparkContext.broadcast((order, weight, asked))

        def search(batches: Iterator[pd.DataFrame], plan=plan, n_docs=n_docs, n_terms=n_terms) -> Iterator[pd.DataFrame]:
            order, weight, asked = plan.value
            best: dict[int, list[tuple[int, int]]] = {query: [] for query in asked}
            for batch in batches:
                for start in range(0, len(batch), TREE_DOCUMENTS):
                    part = batch[start : start + TREE_DOCUMENTS]
                    counts = part["terms"].map(len).to_numpy()
                    if not counts.sum():
                        continue
                    document = np.repeat(np.arange(len(part)), counts)
                    term, tf = order[np.concatenate(part["terms"].tolist())], np.concatenate(part["tfs"].tolist()).astype(np.int64)
                    sort = np.lexsort((term, document))
                    m = np.array([50 + 50 * n * n_docs // n_terms for n in part["n"].tolist()], np.int64)
                    tree = DocumentTree(part["id"].to_numpy(), m, counts, term[sort], tf[sort], len(order))
                    for query, wanted in asked.items():
                        tree.search(wanted, weight[wanted], best[query], k)
            rows = [(query, -id_, score) for query, found in best.items() for score, id_ in found]
            yield pd.DataFrame(rows, columns=["query_id", "id", "score"]).astype("int64")

        results.append(scratch.saved(vectors.select("id", "n", "terms", "tfs").mapInPandas(search, "query_id long, id long, score long"), f"best-{number}"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
