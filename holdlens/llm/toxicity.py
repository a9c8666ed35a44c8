"""Toxicity by the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over all words of the
examples. Words that mark toxic examples weigh more, and so do beginnings of
words that do, so that inflected and composed forms are recognised. The examples
lie in an inverted index with block maxima, written as shards of bounded size.
A search skips the blocks that cannot hold one of a text's nearest examples, and
merges the best of all shards.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyarrow import parquet
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdlens.llm.tables import Scratch, gathered
from holdlens.llm.warc import opened
from holdlens.llm.words import Words, chunks, mixed

SAMPLE_ROWS = 30_000
SAMPLE_BYTES = 256 << 20
SHARD_BYTES = 32 << 20
SHARDS_HELD = 4
BLOCK = 32
ROUNDING = 1e-5
PREFIXES = (4, 5, 6)
LEAST_GAIN = 12.0
LEAST_LIFT = 5.0
NEIGHBOURS = 16
MARK_WEIGHT = 10.0
COMMON_SHARE = 0.08
TEXTS_AT_ONCE = 64
CLOSEST = 0.05
PRIOR_VOTES = 0.5
EVIDENCE = "array<struct<id: long, cosine: double, toxic: int>>"


def term_hashes(words: Words) -> list[np.ndarray]:
    """Per kind of term its hash at every word; kinds never share a hash."""
    return [words.hashes(), *(mixed(words.hashes(prefix) + np.uint64(prefix)) for prefix in PREFIXES)]


@dataclass
class Vocabulary:
    terms: np.ndarray  # ascending

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.terms >> np.uint64(44)] = True

    def counts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, occurrences) of the vocabulary's terms in some texts."""
        words = Words(texts)
        found = []
        for hashes in term_hashes(words):
            at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
            term = np.minimum(np.searchsorted(self.terms, hashes[at]), max(0, len(self.terms) - 1))
            real = self.terms[term] == hashes[at] if len(at) else np.zeros(0, bool)
            text = np.searchsorted(words.first, at[real], "right") - 1
            found.append(text * len(self.terms) + term[real])
        cells, times = np.unique(np.concatenate(found), return_counts=True)
        size = max(1, len(self.terms))
        return cells // size, cells % size, times


def unit(idf: np.ndarray, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
    """TF-IDF weights of a text's terms, scaled to length 1."""
    raw = (1 + np.log(times)) * idf[terms]
    return (raw / np.sqrt(raw @ raw)).astype(np.float32)


@dataclass
class Shard:
    """An inverted index of some examples, which lie in blocks of similar ones.

    Terms that many examples hold are rows of a matrix, with each block's
    greatest weight of the term beside it. All other terms have postings.
    """

    ids: np.ndarray
    labels: np.ndarray
    bounds: np.ndarray  # of each term's postings
    examples: np.ndarray
    values: np.ndarray
    column: np.ndarray  # by term: its row in the matrix, or -1

    @cached_property
    def common(self) -> np.ndarray:
        """Weights by common term, block and place; made where it is used, not stored."""
        blocks = -(-len(self.ids) // BLOCK)
        matrix = np.zeros((self.column.max(initial=-1) + 1, blocks * BLOCK), np.float32)
        for term in np.flatnonzero(self.column >= 0):
            part = slice(self.bounds[term], self.bounds[term + 1])
            matrix[self.column[term], self.examples[part]] = self.values[part]
        return matrix.reshape(len(matrix), blocks, BLOCK)

    @cached_property
    def peaks(self) -> np.ndarray:
        return self.common.max(axis=2, initial=0)

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], floors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each text's nearest examples and their cosines, ties included.

        ``vectors`` are terms and weights. Examples whose cosine is below the
        text's floor may be missing. The postings give the rare terms' part of
        all cosines, and so a floor. A block is skipped if its greatest common
        weights lift it to the floor of none of the texts.
        """
        dense = np.zeros((len(vectors), len(self.common)), np.float32)
        partial = np.zeros((len(vectors), self.common.shape[1] * BLOCK), np.float32)
        for row, part, (terms, weights) in zip(dense, partial, vectors):
            column = self.column[terms]
            row[column[column >= 0]] = weights[column >= 0]
            rare = terms[column < 0]
            starts = self.bounds[rare]
            sizes = self.bounds[rare + 1] - starts
            at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            part += np.bincount(self.examples[at], self.values[at] * np.repeat(weights[column < 0], sizes), len(part))
        if partial.shape[1] > NEIGHBOURS:
            floors = np.maximum(floors, np.partition(partial, -NEIGHBOURS)[:, -NEIGHBOURS])
        floors = floors[:, None] - ROUNDING
        partial = partial.reshape(len(vectors), -1, BLOCK)
        blocks = np.flatnonzero((partial.max(axis=2) + dense @ self.peaks >= floors).any(axis=0))
        common = self.common if len(blocks) == self.common.shape[1] else self.common[:, blocks]
        scores = dense @ common.reshape(len(common), len(blocks) * BLOCK) + partial[:, blocks].reshape(len(vectors), -1)
        if scores.shape[1] > NEIGHBOURS:
            floors = np.maximum(floors, np.partition(scores, -NEIGHBOURS)[:, -NEIGHBOURS, None] - ROUNDING)
        for row, found in zip(scores, (scores >= floors) & (scores > 0)):
            at = np.flatnonzero(found)
            yield blocks[at // BLOCK] * BLOCK + at % BLOCK, row[at].round(6)


def build_shard(idf: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]]) -> Shard:
    """Index examples given as terms and occurrences; each has a term at least.

    Examples with the same weightiest term become neighbours, so that blocks
    hold similar texts.
    """
    weights = [unit(idf, terms, times) for terms, times in vectors]
    order = np.lexsort((ids, [terms[w.argmax()] for (terms, _), w in zip(vectors, weights)]))
    example = np.repeat(np.arange(len(ids), dtype=np.int32), [len(weights[k]) for k in order])
    term = np.concatenate([vectors[k][0] for k in order])
    weight = np.concatenate([weights[k] for k in order])
    by_term = np.argsort(term, kind="stable")
    often = np.bincount(term, minlength=len(idf))
    column = np.full(len(idf), -1, np.int32)
    common = np.flatnonzero(often > COMMON_SHARE * len(ids))
    column[common] = np.arange(len(common))
    bounds = np.concatenate(([0], np.cumsum(often)))
    return Shard(ids[order], labels[order], bounds, example[by_term], weight[by_term], column)


@lru_cache(maxsize=SHARDS_HELD)
def read_shard(folder: str, number: int) -> Shard:
    store, path = opened(f"{folder}/shard={number}")
    data = parquet.read_table(path, filesystem=store, partitioning=None)["data"][0].as_py()
    return pickle.loads(data)


@dataclass
class ExampleIndex:
    """Labelled examples in shards, which every task reads from a shared folder."""

    vocabulary: Vocabulary
    idf: np.ndarray
    base: float
    folder: str
    shards: list[int]

    def judge(self, texts: list[str | None]) -> tuple[np.ndarray, list[list[dict]]]:
        """Scores and evidence. A neighbour's vote grows steeply with its cosine,
        so a copy outvotes all others. A text that shares no term with any
        example has the rate of toxic examples, and no evidence."""
        scores, evidence = np.full(len(texts), self.base), [[] for _ in texts]
        owners, vectors = [], []
        for start, end in chunks(texts):
            text, term, times = self.vocabulary.counts(texts[start:end])
            cuts = np.flatnonzero(np.diff(text, prepend=-1, append=-1))
            for a, b in zip(cuts[:-1], cuts[1:]):
                owners.append(start + text[a])
                vectors.append((term[a:b].astype(np.int32), unit(self.idf, term[a:b], times[a:b])))
        best = [(np.zeros(0), np.zeros(0, np.int64), np.zeros(0)) for _ in vectors]
        floors = np.zeros(len(vectors))
        for number in self.shards:
            shard = read_shard(self.folder, number)
            for start in range(0, len(vectors), TEXTS_AT_ONCE):
                part = slice(start, start + TEXTS_AT_ONCE)
                for k, (at, cosines) in enumerate(shard.nearest(vectors[part], floors[part]), start):
                    found = [np.concatenate(x) for x in zip(best[k], (cosines, shard.ids[at], shard.labels[at]))]
                    order = np.lexsort((found[1], -found[0]))[:NEIGHBOURS]
                    best[k] = tuple(x[order] for x in found)
                    if len(order) == NEIGHBOURS:
                        floors[k] = best[k][0][-1]
        for owner, (cosines, ids, labels) in zip(owners, best):
            cosines = cosines.clip(0, 1)
            votes = cosines**2 / (1 + CLOSEST - cosines**2)
            scores[owner] = (PRIOR_VOTES * self.base + votes @ labels) / (PRIOR_VOTES + votes.sum())
            near = zip(ids.tolist(), cosines.tolist(), labels.tolist())
            evidence[owner] = [{"id": i, "cosine": c, "toxic": int(y)} for i, c, y in near]
        return scores, evidence


def train(
    df: DataFrame, labels: DataFrame, label_column: str, id_column: str = "doc_id", text_column: str = "text",
    sample_rows: int = SAMPLE_ROWS, sample_bytes: int = SAMPLE_BYTES,
) -> ExampleIndex:
    """Choose terms and index examples from a bounded sample of the labelled texts.

    The sample has at most ``sample_rows`` rows and about ``sample_bytes`` of
    text. Labels are 1 and 0; rows with another label or none teach nothing. Of
    examples with the same label and the same set of five-word shingles one
    stays. All their words are terms. A term weighs more if toxic examples hold
    it more often than chance explains. Document frequencies are counted over
    all of ``df``. Without toxic examples, or with an empty table, every text
    has a low score or one of 0.5. Other columns are ignored.
    """
    scratch = Scratch(df.sparkSession, "toxicity")
    docs = df.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    known = labels.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("label"))
    known = known.where("label in (0, 1)").orderBy(F.xxhash64("id"), "label").limit(sample_rows)

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            sets = [sha256(s.tobytes()).digest() for a, b in chunks(texts) for s in Words(texts[a:b]).shingle_sets(5)]
            yield batch.assign(shingles=sets, size=[len(t or "") for t in texts])

    examples = docs.join(F.broadcast(known), "id").mapInPandas(marked, "id long, text string, label int, shingles binary, size long")
    examples = scratch.saved(examples.dropDuplicates(["shingles", "label"]), "examples")
    size = examples.agg(F.sum("size")).first()[0] or 0
    if size > sample_bytes:
        examples = examples.where(F.pmod(F.xxhash64("id", "label"), F.lit(size)) < sample_bytes)
    shard = F.pmod(F.xxhash64("id"), F.lit(1 + min(size, sample_bytes) // SHARD_BYTES)).cast("int")
    examples = examples.select("id", "text", "label", shard.alias("shard"))

    def tallied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, labels = batch["text"].tolist(), batch["label"].to_numpy()
            for a, b in chunks(texts):
                words = Words(texts[a:b])
                kinds, bounds = term_hashes(words), list(zip(words.first[:-1], words.first[1:]))
                for label in np.unique(labels[a:b]).tolist():
                    rows = np.flatnonzero(labels[a:b] == label)
                    held = [np.unique(np.concatenate([k[slice(*bounds[r])] for k in kinds])) for r in rows]
                    terms, n = np.unique(np.concatenate(held), return_counts=True)
                    word = np.isin(terms, kinds[0]).astype(int)
                    yield pd.DataFrame({"term": terms.view(np.int64), "word": word, "toxic": n * label, "clean": n * (1 - label)})

    size = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    terms = examples.select("text", "label").mapInPandas(tallied, "term long, word long, toxic long, clean long")
    terms = terms.groupBy("term").agg(F.max("word").alias("word"), F.sum("toxic").alias("a"), F.sum("clean").alias("b"))
    share = toxic / max(1, toxic + clean)
    log = lambda n, p: F.when(n > 0, n * F.log(n / ((F.col("a") + F.col("b")) * F.lit(p)))).otherwise(0.0)
    gain = 2 * (log(F.col("a"), max(share, 1e-9)) + log(F.col("b"), max(1 - share, 1e-9)))
    lift = F.col("a") * (clean + 1) > LEAST_LIFT * (F.col("b") + 0.5) * (toxic + 1)
    marks = (lift & (gain > LEAST_GAIN)).cast("long").alias("marks")
    chosen, marks = gathered(terms.select("term", "word", marks).where("word = 1 or marks = 1").select("term", "marks"))
    order = np.argsort(chosen.view(np.uint64))
    vocabulary, marks = Vocabulary(chosen.view(np.uint64)[order]), marks[order]

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, texts_seen = np.zeros(len(vocabulary.terms), np.int64), 0
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in chunks(texts):
                total += np.bincount(vocabulary.counts(texts[a:b])[1], minlength=len(total))
            texts_seen += len(texts)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"term": np.concatenate(([-1], held)), "n": np.concatenate(([texts_seen], total[held]))})

    seen = docs.select("text").mapInPandas(present, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    term, n = gathered(seen)
    held = np.zeros(len(vocabulary.terms) + 1)
    held[term + 1] = n
    idf = (np.log((held[0] + 1) / (held[1:] + 1)) + 1) * np.where(marks == 1, MARK_WEIGHT, 1.0)

    def indexed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        texts, kept, vectors = rows["text"].tolist(), [], []
        for a, b in chunks(texts):
            text, term, n = vocabulary.counts(texts[a:b])
            cuts = np.flatnonzero(np.diff(text, prepend=-1, append=-1))
            kept += (a + text[cuts[:-1]]).tolist()
            vectors += [(term[i:j].astype(np.int32), n[i:j]) for i, j in zip(cuts[:-1], cuts[1:])]
        if not kept:
            return pd.DataFrame({"shard": [], "data": []})
        built = build_shard(idf, rows["id"].to_numpy(np.int64)[kept], rows["label"].to_numpy(np.float64)[kept], vectors)
        return pd.DataFrame({"shard": rows["shard"][:1], "data": [pickle.dumps(built)]})

    folder = f"{scratch.folder}/index"
    examples.groupBy("shard").applyInPandas(indexed, "shard int, data binary").write.partitionBy("shard").parquet(folder)
    shards = df.sparkSession.read.schema("data binary, shard int").parquet(folder).select("shard").distinct().collect()
    return ExampleIndex(vocabulary, idf, (toxic + 0.5) / (toxic + clean + 1), folder, sorted(r["shard"] for r in shards))


def toxicity(index: ExampleIndex, spark, text: Column) -> Column:
    """``score`` (0 to 1) and ``evidence`` (nearest examples) of a text column.

    Null and empty texts are scored as texts without any term.
    """
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf(f"score double, evidence {EVIDENCE}")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            texts = texts.tolist()
            scores, evidence = shared.value.judge(texts)
            yield pd.DataFrame({"score": scores, "evidence": evidence})

    return judged(text.cast("string"))
