"""Pack tokenised documents into training sequences of even cost.

A document of n tokens costs its sequence n for the layers that work token by
token and n^2 for attention within the document. Documents of a group are
taken from the costliest down, each into the cheapest sequence that has room.
What fits nowhere whole is cut to fill the gaps, so only the end of a
partition leaves an open sequence; it is cut to lengths that are powers of
two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdlens.llm.encoding import text_encoder

GROUP_SEQUENCES = 512
ATTENTION_SHARE = 1 / 4096
SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    doc: object
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        head, tail = self.ids[: 4 * length], self.ids[4 * length :]
        return self._replace(ids=head), self._replace(ids=tail, start=self.start + length)


def cost(length: int) -> float:
    """Linear plus quadratic cost of a piece."""
    return length + ATTENTION_SHARE * length * length


def capacities(tokens: int, size: int, last: bool) -> list[int]:
    """Lengths of the sequences of a group; only the last group has short ones."""
    full, rest = divmod(tokens, size)
    return [size] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if last and rest >> bit & 1]


def pack_group(pieces: list[Piece], rooms: list[int]) -> tuple[list[list[Piece]], list[Piece]]:
    """Fill sequences of the given lengths; also return what is left over.

    The cheapest sequence with room gets the next costliest piece. Pieces that
    fit nowhere are cut, again into the cheapest sequence first.
    """
    filled: list[list[Piece]] = [[] for _ in rooms]
    room = list(rooms)
    open_ = [(0.0, k) for k in range(len(rooms))]
    heapify(open_)
    waiting: list[Piece] = []
    for piece in sorted(pieces, key=lambda p: -p.length):
        passed = []
        while open_ and room[open_[0][1]] < piece.length:
            passed.append(heappop(open_))
        if open_:
            spent, k = heappop(open_)
            filled[k].append(piece)
            room[k] -= piece.length
            if room[k]:
                heappush(open_, (spent + cost(piece.length), k))
        else:
            waiting.append(piece)
        for entry in passed:
            heappush(open_, entry)
    left = []
    for piece in waiting:
        while piece.length and open_:
            spent, k = heappop(open_)
            head, piece = piece.cut(min(room[k], piece.length))
            filled[k].append(head)
            room[k] -= head.length
            if room[k]:
                heappush(open_, (spent + cost(head.length), k))
        if piece.length:
            left.append(piece)
    return filled, left


def pack_texts(
    df: DataFrame, tokenizer: str, end_id: int, size: int = 2048, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every whole text, append ``end_id`` and pack all ids.

    Returns a row per piece: the document's id under ``id_column``, ``start``
    (ids of the document before the piece), ``length``, ``ids`` (little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset``
    in the sequence. Each id of each row lies in one piece. A null or empty
    text has the end id alone; rows that repeat an id are packed separately;
    an empty table gives no pieces. Other columns are ignored.

    Each partition is packed where it is read, in groups of GROUP_SEQUENCES
    sequences, so no text is shuffled and memory does not depend on the size of
    the partition. A partition that is computed again gives the same pieces.
    """
    content = df.sparkSession.sparkContext.broadcast(tokenizer)
    end = end_id.to_bytes(4, "little")

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(content.value)
        number = TaskContext.get().partitionId() << 40
        held: list[Piece] = []
        tokens = 0

        def group(last: bool) -> pd.DataFrame:
            nonlocal number, held, tokens
            filled, held = pack_group(held, capacities(tokens, size, last))
            rows = []
            for sequence in filled:
                offset = 0
                for p in sequence:
                    rows.append((p.doc, p.start, p.length, p.ids, p.doc_tokens, number, offset))
                    offset += p.length
                number += 1
            tokens = sum(p.length for p in held)
            return pd.DataFrame(rows, columns=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for doc, ids in zip(batch["id"], encoder.encode(batch["text"])):
                ids += end
                piece = Piece(doc, 0, ids, len(ids) // 4)
                while piece.length:
                    head, piece = piece.cut(size)
                    held.append(head)
                    tokens += head.length
                    if tokens >= GROUP_SEQUENCES * size:
                        yield group(last=False)
        if held:
            yield group(last=True)

    docs = df.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(packed, f"id {kind}, {SCHEMA}").withColumnRenamed("id", id_column)
