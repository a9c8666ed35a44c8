"""Byte-level BPE encoding and decoding from a file of merge ranks.

A text is cut by a split pattern and every match is merged on its own. A
segment tree over the byte positions of a match holds the rank of each live
pair; its root is the leftmost pair of the lowest rank. A merge changes three
leaves, so a match of n bytes takes O(n log n) steps however long it is. The
trees of many matches of about the same length are rows of one array and make
their merges together.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdlens.llm.encoding import PartEncoder

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
BLOCK_NODES = 1 << 18
NO_PAIR = 1 << 62


def rank_file(name: str, folder: str | None = None) -> str:
    """Content of a rank file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="ascii") as file:
        return file.read()


class PairTrees:
    """Leftmost minimum of the pair ranks over the positions of each match.

    A leaf holds ``rank * width + position``, so the smaller number is the lower
    rank and, among equal ranks, the position further left. ``width`` is a power
    of two; node k of a row has the children 2k and 2k + 1.
    """

    def __init__(self, ranks: np.ndarray):
        rows, self.width = ranks.shape
        self.nodes = np.full((rows, 2 * self.width), NO_PAIR)
        self.nodes[:, self.width :] = self.leaves(ranks, np.arange(self.width))
        level = self.width
        while level > 1:
            below = self.nodes[:, level : 2 * level]
            level //= 2
            self.nodes[:, level : 2 * level] = np.minimum(below[:, ::2], below[:, 1::2])

    def leaves(self, ranks: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return np.where(ranks < NO_PAIR, ranks * self.width + positions, NO_PAIR)

    def first(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rows that still have a pair, its position and its rank."""
        least = self.nodes[rows, 1]
        live = least < NO_PAIR
        return rows[live], least[live] % self.width, least[live] // self.width

    def update(self, rows: np.ndarray, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Set some leaves of each row and the nodes above them."""
        flat, row = self.nodes.reshape(-1), rows[:, None] * (2 * self.width)
        at = positions + self.width
        flat[row + at] = self.leaves(ranks, positions)
        for _ in range(self.width.bit_length() - 1):
            at = at >> 1
            child = row + 2 * at
            flat[row + at] = np.minimum(flat[child], flat[child + 1])


class ByteBpe(PartEncoder):
    def __init__(self, content: str):
        super().__init__()
        lines = (line.split() for line in content.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.whole = {token: np.array([rank], "<u4").tobytes() for token, rank in ranks.items()}
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)])
        # Every way to put a token together from two others, as one sorted number each.
        self.end = max(self.tokens) + 1
        halves = (
            (ranks[token[:k]] * self.end + ranks[token[k:]], rank)
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        )
        self.pairs, self.merged = np.array([*sorted(halves), (NO_PAIR, NO_PAIR)]).T.copy()

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank, and so the id, of the token that two tokens merge into."""
        pair = np.where((left < self.end) & (right < self.end), left * self.end + right, NO_PAIR)
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], NO_PAIR)

    def merge(self, matches: list[bytes], width: int) -> list[bytes]:
        """The ids of matches of at most ``width`` bytes."""
        sizes = np.fromiter(map(len, matches), np.int64, len(matches))
        inside = np.arange(width) < sizes[:, None]
        # The last column stands for what lies before the first and after the last byte.
        token = np.full((len(matches), width + 1), self.end)
        token[:, :-1][inside] = self.of_byte[np.frombuffer(b"".join(matches), np.uint8)]
        after = np.tile(np.arange(1, width + 2), (len(matches), 1))
        before = np.tile(np.arange(-1, width), (len(matches), 1))
        live = inside.copy()
        trees = PairTrees(self.rank(token[:, :-1], token[:, 1:]))
        rows = np.arange(len(matches))
        while True:
            rows, at, new = trees.first(rows)
            if not len(rows):
                break
            gone = after[rows, at]
            stop = after[rows, gone]
            token[rows, at], after[rows, at], before[rows, stop], live[rows, gone] = new, stop, at, False
            left = before[rows, at]
            ranks = self.rank(np.stack([new, token[rows, left]], 1), np.stack([token[rows, stop], new], 1))
            none = np.full((len(rows), 1), NO_PAIR)
            # Without a token to the left, the leaf of the pair that is gone is set twice.
            places = np.stack([at, np.where(left < 0, gone, left), gone], 1)
            trees.update(rows, places, np.hstack([ranks, none]))
        ids, ends = token[:, :-1][live].astype("<u4"), np.cumsum(live.sum(axis=1)).tolist()
        return [ids[a:b].tobytes() for a, b in zip([0, *ends], ends)]

    def encode_parts(self, parts: list[bytes]) -> list[bytes]:
        """The ids of each part; its matches of the split pattern are merged apart."""
        matches = [[match.encode() for match in self.split(part.decode())] for part in parts]
        by_width: dict[int, list[bytes]] = {}
        for match in {match for some in matches for match in some if match not in self.whole}:
            by_width.setdefault(1 << (len(match) - 1).bit_length(), []).append(match)
        known: dict[bytes, bytes] = {}
        for width, some in by_width.items():
            rows = max(1, BLOCK_NODES // width)
            for k in range(0, len(some), rows):
                known.update(zip(some[k : k + rows], self.merge(some[k : k + rows], width)))
        return [b"".join([self.whole.get(match) or known[match] for match in some]) for some in matches]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def byte_bpe(content: str) -> ByteBpe:
    """One coder per worker process and file, kept between tasks."""
    return ByteBpe(content)


def encode_texts(df: DataFrame, ranks: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text: ``id`` and ``ids``, one row per row of ``df``.

    ``ranks`` is the content of a rank file. ``ids`` holds little-endian
    unsigned 32-bit integers, none for a null or empty text. Names of special
    tokens in a text are ordinary text. Other columns are ignored.
    """
    content = df.sparkSession.sparkContext.broadcast(ranks)

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = byte_bpe(content.value)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "ids": list(coder.encode(batch["text"]))})

    docs = df.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(encoded, f"id {kind}, ids binary")


def decode_ids(df: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded``, the bytes of each row's ``ids``; null ids give null."""
    content = df.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = byte_bpe(content.value)
        for batch in batches:
            yield batch.map(coder.decode, na_action="ignore")

    return df.withColumn("decoded", decoded("ids"))
