"""Token-id files in Simple-8b coding.

A 64-bit word has a selector in its upper 4 bits and 60 bits of payload, which
hold as many ids as fit at the selector's width. An id of more than 60 bits is
escaped: selector 0, then the id in a word of its own. Coding starts anew every
BLOCK ids and the offset of each block's first word is kept, so that many
blocks are coded and decoded at once and any id can be reached alone.

A file is a Parquet table with a row per chunk of consecutive documents:

``segment``, ``chunk``  position in the file order
``doc_ids``, ``sizes``  the documents and their numbers of ids
``n_ids``               ids in the chunk
``offsets``             first word of each block
``words``               the code words, little-endian
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdlens.llm.encoding import text_encoder

BLOCK = 1024
CHUNK_IDS = 1 << 20
# Ids per word and their width in bits, by selector; selector 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
SCHEMA = "segment int, chunk int, doc_ids array<long>, sizes array<long>, n_ids long, offsets array<long>, words binary"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code words of some ids and the offset of each block's first word."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros((blocks, BLOCK + int(COUNTS.max())), np.uint64)
    flat = np.zeros(blocks * BLOCK, np.uint64)
    flat[: len(ids)] = ids
    padded[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    # The densest selector whose next ids all fit; past its end a block has zeros.
    best = np.zeros((blocks, BLOCK), np.int8)
    for selector in range(len(COUNTS) - 1, 0, -1):
        count, width = int(COUNTS[selector]), np.uint64(WIDTHS[selector])
        wide = np.zeros((blocks, padded.shape[1] + 1), np.int16)
        np.cumsum(padded >> width != 0, axis=1, out=wide[:, 1:])
        best[wide[:, count : count + BLOCK] == wide[:, :BLOCK]] = selector
    ends = np.full(blocks, BLOCK)
    if blocks:
        ends[-1] = len(ids) - (blocks - 1) * BLOCK
    at, row, taken = np.zeros(blocks, np.int64), np.arange(blocks), []
    while len(row):
        selector = best[row, at]
        taken.append((row, at, selector))
        at = at + COUNTS[selector]
        more = at < ends[row]
        row, at = row[more], at[more]
    if not taken:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    row, at, selector = (np.concatenate(x) for x in zip(*taken))
    order = np.lexsort((at, row))
    row, at, selector = row[order], at[order], selector[order].astype(np.int64)
    place = np.arange(len(row)) + np.cumsum(selector == 0) - (selector == 0)
    words = np.zeros(len(row) + int((selector == 0).sum()), np.uint64)
    for kind in np.unique(selector):
        rows = np.flatnonzero(selector == kind)
        if kind == 0:
            words[place[rows] + 1] = padded[row[rows], at[rows]]
            continue
        word = np.full(len(rows), kind << 60, np.uint64)
        for k in range(COUNTS[kind]):
            word |= padded[row[rows], at[rows] + k] << np.uint64(k * WIDTHS[kind])
        words[place[rows]] = word
    return words, place[np.searchsorted(row, np.arange(blocks))]


def unpack(words: np.ndarray, offsets: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids of some code words; all words of a selector are decoded at once."""
    out = np.zeros(len(offsets) * BLOCK + int(COUNTS.max()), np.uint64)
    if not len(words):
        return out[:0]
    selector = (words >> np.uint64(60)).astype(np.int64)
    # An escaped id follows its escape and is no code word, whatever it looks like.
    raw = np.zeros(len(words), bool)
    for at in np.flatnonzero(selector == 0).tolist():
        if not raw[at]:
            raw[at + 1] = True
    counts = np.where(raw, 0, COUNTS[selector.clip(0, len(COUNTS) - 1)])
    before = np.cumsum(counts) - counts
    block = np.searchsorted(offsets, np.arange(len(words)), "right") - 1
    start = before - before[offsets][block] + block * BLOCK
    end = np.minimum((block + 1) * BLOCK, n_ids)
    for kind in np.unique(selector[~raw]):
        rows = np.flatnonzero((selector == kind) & ~raw)
        if kind == 0:
            out[start[rows]] = words[rows + 1]
            continue
        mask = np.uint64((1 << int(WIDTHS[kind])) - 1)
        for k in range(COUNTS[kind]):
            real = rows[start[rows] + k < end[rows]]
            out[start[real] + k] = (words[real] >> np.uint64(k * WIDTHS[kind])) & mask
    return out[:n_ids]


def write_token_file(
    df: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every whole text, append ``end_id`` and write the ids in id order.

    ``tokenizer`` is the content of a tokenizer file. A null or empty text has
    the end id alone. Rows without an id come first, rows that repeat one
    follow each other. Other columns are ignored. ``path`` must not exist.
    """
    spark = df.sparkSession
    content = spark.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(content.value)
        held: list[tuple[int, bytes]] = []
        size = chunk = segment = 0

        def row() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(x for _, x in held), "<u4")
            words, offsets = pack(ids)
            docs = pd.array([None if pd.isna(doc) else int(doc) for doc, _ in held], "Int64")
            one = {"segment": segment, "chunk": chunk, "doc_ids": [list(docs)], "sizes": [[len(x) // 4 for _, x in held]]}
            return pd.DataFrame(one | {"n_ids": len(ids), "offsets": [offsets], "words": [words.astype("<u8").tobytes()]})

        for batch in batches:
            for segment, doc, ids in zip(batch["segment"], batch["id"], encoder.encode(batch["text"])):
                held.append((doc, ids + end))
                size += len(held[-1][1]) // 4
                if size >= CHUNK_IDS:
                    yield row()
                    held, size, chunk = [], 0, chunk + 1
        if held:
            yield row()

    docs = df.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.repartitionByRange(parts, "id").sortWithinPartitions("id")
    ordered.select("id", "text", F.spark_partition_id().alias("segment")).mapInPandas(coded, SCHEMA).write.parquet(path)


def read_token_file(spark, path: str) -> DataFrame:
    """The documents of a token file: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` holds the ids as
    little-endian unsigned 32-bit integers.
    """
    rows = spark.read.schema(SCHEMA).parquet(path)
    sizes = rows.select("segment", "chunk", "n_ids")
    before = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per segment, as many as the file was written in partitions.
    segments = sizes.groupBy("segment").agg(F.sum("n_ids").alias("n_ids"))
    segments = segments.select("segment", before(Window.orderBy("segment")).alias("ahead"))
    inside = before(Window.partitionBy("segment").orderBy("chunk")).alias("inside")
    starts = sizes.select("segment", "chunk", inside).join(segments, "segment")
    starts = starts.select("segment", "chunk", (F.col("inside") + F.col("ahead")).alias("at"))

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, docs, sizes, n_ids, offsets, words in batch.itertuples(index=False):
                ids = unpack(np.frombuffer(words, "<u8"), np.asarray(offsets), n_ids).astype("<u4")
                ends = np.cumsum(sizes)
                begins = ends - sizes
                parts = [ids[a:b].tobytes() for a, b in zip(begins.tolist(), ends.tolist())]
                yield pd.DataFrame({"doc_id": pd.array(docs, "Int64"), "start": at + begins, "ids": parts})

    columns = ["at", "doc_ids", "sizes", "n_ids", "offsets", "words"]
    return rows.join(starts, ["segment", "chunk"]).select(*columns).mapInPandas(decoded, "doc_id long, start long, ids binary")
