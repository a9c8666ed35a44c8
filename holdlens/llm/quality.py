"""Text quality by a generalised additive model with pairwise interactions.

Numeric features of a text are cut into bins. Boosting visits the features in
turn; each visit fits a shallow tree on one feature's bins to the current
errors and adds it to that feature's lookup table. Pairs of features that
still explain errors then get tables of their own. A score is the sum of a
few table entries, so every text's score can be traced to its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdlens.llm.words import Words, chunks

SAMPLE_ROWS = 30_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
RATE = 0.2
LEAST_ROWS = 5
WINDOW_WORDS = 64

FEATURES = (
    "log_words", "word_bytes", "longest_word", "upper", "digits", "symbols", "bars", "lines", "other_bytes",
    "distinct", "top_word", "repeated", "again", "repeated_shingles", "upper_window", "symbol_window", "repeat_window",
)
# Byte classes that are counted, each a test on the byte's value.
_BYTE = np.arange(256)
CLASSES = {
    "upper": (_BYTE >= 65) & (_BYTE <= 90),
    "digits": (_BYTE >= 48) & (_BYTE <= 57),
    "symbols": np.isin(_BYTE, list(b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{}~")),
    "bars": _BYTE == ord("|"),
    "lines": _BYTE == ord("\n"),
    "other_bytes": _BYTE >= 128,
}


def text_features(texts: list[str | None]) -> np.ndarray:
    """A row of FEATURES for each text; null counts as empty."""
    words = Words(texts)
    raw = np.frombuffer("\n".join(t or "" for t in texts).encode("utf-8", "replace") + b"\n", np.uint8)
    hashes, a, b = words.hashes(), words.first[:-1], words.first[1:]
    count, size = b - a, np.maximum(1, words.last - np.concatenate(([0], words.last[:-1] + 1)))
    per = lambda total, n: total / np.maximum(1, n)
    out = {"log_words": np.log1p(count)}
    sums = {name: np.concatenate(([0], np.cumsum(table[raw]))) for name, table in CLASSES.items()}
    begins = words.last - size + (words.last - np.concatenate(([0], words.last[:-1] + 1)) < 1)
    for name, total in sums.items():
        out[name] = (total[words.last] - total[begins]) / size
    lengths = words.ends - words.starts
    cumulated = np.concatenate(([0], np.cumsum(lengths)))
    out["word_bytes"] = per(cumulated[b] - cumulated[a], count)
    same = np.concatenate((hashes[1:] == hashes[:-1], [False]))[: len(hashes)]
    again = np.concatenate((hashes[2:] == hashes[:-2], [False, False]))[: len(hashes)]
    repeats = {name: np.concatenate(([0], np.cumsum(x))) for name, x in (("repeated", same), ("again", again))}
    for name, total in repeats.items():
        out[name] = per(total[b] - total[a], count)
    shingles = hashes.copy()
    for k in range(1, 3):
        shingles[:-k] = shingles[:-k] * np.uint64(0x9E3779B97F4A7C15) + hashes[k:]
    rest = {c: np.zeros(len(texts)) for c in ("distinct", "top_word", "repeated_shingles", "longest_word", "upper_window", "symbol_window", "repeat_window")}
    for k, (i, j) in enumerate(zip(a.tolist(), b.tolist())):
        if i == j:
            continue
        _, n = np.unique(hashes[i:j], return_counts=True)
        rest["distinct"][k], rest["top_word"][k] = len(n) / (j - i), n.max() / (j - i)
        runs = shingles[i : max(i + 1, j - 2)]
        rest["repeated_shingles"][k] = 1 - len(np.unique(runs)) / len(runs)
        rest["longest_word"][k] = np.log1p(lengths[i:j].max())
        # The worst stretch of a text shows junk that the whole text dilutes.
        cuts = np.arange(i, j, WINDOW_WORDS)
        stops = np.minimum(cuts + WINDOW_WORDS, j)
        if len(cuts) > 1:
            cuts[-1] = j - WINDOW_WORDS
        x, y = words.starts[cuts], words.ends[stops - 1]
        rest["upper_window"][k] = ((sums["upper"][y] - sums["upper"][x]) / (y - x)).max()
        rest["symbol_window"][k] = ((sums["symbols"][y] - sums["symbols"][x]) / (y - x)).max()
        rest["repeat_window"][k] = ((repeats["repeated"][stops] - repeats["repeated"][cuts]) / (stops - cuts)).max()
    out |= rest
    return np.column_stack([out[name] for name in FEATURES]).astype(np.float64)


def best_split(gain: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[float, int]:
    """Gain and position of the best cut of ordered bins into two leaves."""
    g, w, n = np.cumsum(gain), np.cumsum(weight), np.cumsum(rows)
    left, right = g[:-1] ** 2 / (w[:-1] + 1), (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
    value = left + right - g[-1] ** 2 / (w[-1] + 1)
    value[(n[:-1] < LEAST_ROWS) | (n[-1] - n[:-1] < LEAST_ROWS)] = -1
    return (float(value.max()), int(value.argmax()) + 1) if len(value) else (-1.0, 0)


def shallow_tree(gain: np.ndarray, weight: np.ndarray, rows: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values per bin of a tree of the given depth."""
    value, cut = best_split(gain, weight, rows) if depth else (-1.0, 0)
    if value <= 0:
        return np.full(len(gain), gain.sum() / (weight.sum() + 1))
    parts = (slice(0, cut), slice(cut, None))
    return np.concatenate([shallow_tree(gain[p], weight[p], rows[p], depth - 1) for p in parts])


def pair_tree(gain: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of a tree that cuts one feature, then the other."""
    found = (-1.0, np.zeros_like(gain))
    for turned in (False, True):
        g, w, n = (x.T if turned else x for x in (gain, weight, rows))
        value, cut = best_split(g.sum(1), w.sum(1), n.sum(1))
        if value <= 0:
            continue
        table = np.empty_like(g)
        for part in (slice(0, cut), slice(cut, None)):
            more, at = best_split(g[part].sum(0), w[part].sum(0), n[part].sum(0))
            sides = (slice(0, at), slice(at, None)) if more > 0 else (slice(None),)
            value += max(0.0, more)
            for side in sides:
                table[part, side] = g[part, side].sum() / (w[part, side].sum() + 1)
        if value > found[0]:
            found = value, table.T if turned else table
    return found


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; the log-odds are their sum."""

    start: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x, "right") for e, x in zip(self.edges, features.T)])

    def scores(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        odds = self.start + self.tables[np.arange(len(self.tables)), bins].sum(axis=1)
        coarse = bins * PAIR_BINS // BINS
        for (i, j), table in self.pairs.items():
            odds = odds + table[coarse[:, i], coarse[:, j]]
        return 1 / (1 + np.exp(-odds))


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost the tables cyclically, first of single features, then of pairs."""
    rate = (labels.sum() + 1) / (len(labels) + 2)
    width = features.shape[1]
    cuts = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.quantile(x, cuts) if len(x) else np.zeros(BINS - 1) for x in features.T]
    model = AdditiveModel(float(np.log(rate / (1 - rate))), edges, np.zeros((width, BINS)), {})
    if not 0 < labels.sum() < len(labels):
        return model
    bins = model.bins(features)
    coarse = bins * PAIR_BINS // BINS
    odds = np.full(len(labels), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return labels - p, p * (1 - p)

    def summed(cell: np.ndarray, size: int) -> list[np.ndarray]:
        return [np.bincount(cell, x, size) for x in (*slopes(), np.ones(len(labels)))]

    for _ in range(ROUNDS):
        for k in range(width):
            step = RATE * shallow_tree(*summed(bins[:, k], BINS))
            model.tables[k] += step
            odds += step[bins[:, k]]
    cells = {pair: coarse[:, pair[0]] * PAIR_BINS + coarse[:, pair[1]] for pair in combinations(range(width), 2)}
    square = lambda pair: [x.reshape(PAIR_BINS, PAIR_BINS) for x in summed(cells[pair], PAIR_BINS**2)]
    chosen = sorted(cells, key=lambda pair: -pair_tree(*square(pair))[0])[:PAIRS]
    model.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in chosen}
    for _ in range(ROUNDS // 2):
        for pair in chosen:
            step = RATE * pair_tree(*square(pair))[1]
            model.pairs[pair] += step
            odds += step.ravel()[cells[pair]]
    return model


def features_of(texts: list[str | None]) -> np.ndarray:
    parts = [text_features(texts[a:b]) for a, b in chunks(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, len(FEATURES)))


def train(
    df: DataFrame, labels: DataFrame, label_column: str, id_column: str = "doc_id", text_column: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> AdditiveModel:
    """Learn from the labelled texts, or from a sample of about ``sample_rows``.

    Labels are 1 and 0; rows with another label or none teach nothing. With
    one kind of label, or no labels, every text gets the same score.
    """
    known = labels.select(F.col(id_column), F.col(label_column).cast("int").alias("label")).where("label in (0, 1)")
    known = known.orderBy(F.xxhash64(id_column), "label").limit(sample_rows)
    rows = df.select(id_column, F.col(text_column).cast("string").alias("text")).join(F.broadcast(known), id_column)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "features": list(features_of(batch["text"].tolist()))})

    found = rows.select("text", "label").mapInPandas(measured, "label int, features array<double>").toPandas()
    features = np.stack(found["features"].to_numpy()) if len(found) else np.zeros((0, len(FEATURES)))
    order = np.lexsort((*features.T, found["label"])) if len(found) else []
    return fit(features[order], found["label"].to_numpy(np.float64)[order])


def quality(model: AdditiveModel, spark, text: Column) -> Column:
    """Score of a text column, from 0 to 1; null and empty texts are scored too."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(features_of(texts.tolist())))

    return score(text.cast("string"))
