"""Text scoring with a probabilistic suffix tree over words.

The tokens of a text are its lower-cased words and then one end. The root of
the tree predicts a token from add-one smoothed counts. Below it stand
contexts of one and more preceding tokens. The tree grows by one token of
context at a time, from all sequences that occur LEAST_COUNT times. A context
stays if its next tokens diverge from those of the context one token shorter
by more than chance, and its distribution is smoothed towards the shorter
context's. A token is scored in the state of the longest context that stayed.

Every level of the tree is a table. What a context and a next token change in
the log probability is stored with their sequences, so the score of a text is
the sum over all sequences of up to DEPTH + 1 tokens in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdlens.llm.tables import Scratch, gathered
from holdlens.llm.words import Words, chunks, mixed

DEPTH = 3
LEAST_COUNT = 4
COMMON_BITS = 20
SIEVE_BITS = 21
HELD_ROWS = 2_000_000
CHANCE = 2.0
END = np.uint64(0)  # stands for the end of a text among the hashes of words
STEP = np.uint64(0xA24BAED4963EE407)


def token_stream(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """An end, then the tokens of every text; and the positions of the texts' ends."""
    texts = np.arange(1, len(words.first))
    return np.concatenate(([END], np.insert(words.hashes(), words.first[1:], END))), words.first[1:] + texts


def found_in(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Position of each wanted key among ascending ``keys``, -1 if absent."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def joined(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Key of a sequence from those of it without its last and its first token."""
    return mixed((context + np.uint64(1)) * STEP + suffix)


def release_shuffles(spark) -> None:
    """Let Spark delete the shuffle files of finished steps, which it does once
    the driver's JVM has collected their handles."""
    spark.sparkContext._jvm.System.gc()


def sieve(keys: DataFrame) -> np.ndarray:
    """Bitmap of the column ``key``, of 2^SIEVE_BITS words at most."""
    size = min(SIEVE_BITS, max(10, (keys.count() // 4).bit_length()))
    bit = lambda shift: F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {shift}) & 63 as int))")
    word = F.shiftrightunsigned("key", 64 - size).alias("word")
    words, bits = gathered(keys.groupBy(word).agg(F.bit_or(bit(0).bitwiseOR(bit(6))).alias("bits")))
    bitmap = np.zeros(1 << size, np.uint64)
    bitmap[words] = bits.view(np.uint64)
    return bitmap


def passes(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in a sieve; False is certain."""
    one, low = np.uint64(1), np.uint64(63)
    bits = one << (keys & low) | one << (keys >> np.uint64(6) & low)
    return bitmap[keys >> np.uint64(65 - len(bitmap).bit_length())] & bits == bits


def longer(stream: np.ndarray, at: np.ndarray, keys: np.ndarray, first: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences one token longer than those with ``keys`` that end at ``at``.

    Returns where they end and the keys of their contexts and suffixes. What
    came before the last text's end is no context, only that end itself is.
    """
    next_to = np.flatnonzero(at[1:] == at[:-1] + 1)
    if not first:
        next_to = next_to[stream[at[next_to]] != END]
    return at[next_to + 1], keys[next_to], keys[next_to + 1]


def tallied(found: Iterator[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pd.DataFrame]:
    """Counts of the rows of a task, summed before they leave it.

    The first array of each tuple tells rows apart, the last ones are named.
    """
    held: list[tuple[np.ndarray, ...]] = []

    def summed() -> tuple[np.ndarray, ...]:
        columns = [np.concatenate(x) for x in zip(*held)]
        order = np.argsort(columns[0])
        keys = columns[0][order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        return *(c[order[first]] for c in columns[:-1]), np.add.reduceat(columns[-1][order], first)

    def rows(columns: tuple[np.ndarray, ...]) -> pd.DataFrame:
        named = columns[-1 - len(names) : -1]
        return pd.DataFrame({name: c.view(np.int64) for name, c in zip(names, named)} | {"n": columns[-1]})

    for columns in found:
        if len(columns[0]):
            _, first, counts = np.unique(columns[0], return_index=True, return_counts=True)
            held.append((*(c[first] for c in columns), counts))
        if sum(len(x[0]) for x in held) > HELD_ROWS:
            held = [summed()]
            if len(held[0][0]) > HELD_ROWS // 2:
                yield rows(held[0])
                held = []
    if held:
        yield rows(summed())


def streams_of(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    for batch in batches:
        texts = batch["text"].tolist()
        for a, b in chunks(texts):
            yield token_stream(Words(texts[a:b]))[0]


def longest(stream: np.ndarray, sieves: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, contexts and suffixes of the sequences one token longer than the
    last sieve's, whose contexts and suffixes may be frequent."""
    at, keys = np.arange(len(stream)), stream
    for depth, bitmap in enumerate(sieves):
        maybe = np.flatnonzero(passes(bitmap, keys))
        at, context, suffix = longer(stream, at[maybe], keys[maybe], depth == 0)
        keys = joined(context, suffix)
    return keys, context, suffix


def next_level(found: DataFrame, above: DataFrame, scratch: Scratch, depth: int) -> tuple[DataFrame, DataFrame]:
    """The level of the frequent sequences ``found``, and the contexts that stay.

    A level has ``key``, ``n``, ``chance`` (of the last token after the others)
    and ``gain`` (what the sequence adds to the log10 probability). ``gain`` of
    a context is added for any next token.
    """
    shorter = above.select(F.col("key").alias("suffix"), F.col("chance").alias("shorter"))
    rows = scratch.saved(found.join(shorter, "suffix"), f"sequences-{depth}")
    n, total, kinds = F.col("n"), F.col("total"), F.col("kinds")
    told = F.sum(n * (F.log(n) - F.log("shorter")))
    after = rows.groupBy("context").agg(F.sum("n").alias("followed"), F.count("*").alias("kinds"), told.alias("told"))
    after = after.join(above.select(F.col("key").alias("context"), n.alias("total")), "context")
    after = after.where(2 * (F.col("told") - F.col("followed") * F.log(total)) > CHANCE * kinds)
    # What is not stored of a context's next tokens is left to the shorter one.
    backoff = (total - F.col("followed") + kinds) / (total + kinds)
    stays = scratch.saved(after.select("context", "total", (total + kinds).alias("size"), backoff.alias("backoff")), f"contexts-{depth}")
    own = n / F.col("size") + F.col("backoff") * F.col("shorter")
    gain = F.log10(own / F.col("shorter") / F.col("backoff"))
    level = rows.join(stays, "context", "left").select(
        "key", "n", F.coalesce(own, "shorter").alias("chance"), F.coalesce(gain, F.lit(0.0)).alias("gain")
    )
    contexts = stays.select(F.col("context").alias("key"), F.col("total").alias("n"), F.log10("backoff").alias("gain"))
    return scratch.saved(level, f"level-{depth}"), contexts


def train(df: DataFrame, scratch: Scratch, text_column: str = "text") -> tuple[DataFrame, int, int]:
    """The suffix tree of a corpus, its number of tokens and of distinct ones.

    The tree has a row per token and per longer sequence that changes a score:
    ``key``, ``n`` (occurrences), ``known`` (1 for a token), ``base`` (log10 of
    n + 1 for a token) and ``gain``. Every sequence that occurs LEAST_COUNT
    times is in it, however large the corpus is. Sieves only spare counting
    sequences that can't be frequent.
    """
    spark = df.sparkSession
    texts = df.select(F.col(text_column).cast("string").alias("text"))
    words = texts.mapInPandas(lambda b: tallied(((s[1:],) for s in streams_of(b)), ["key"]), "key long, n long")
    words = scratch.saved(words.groupBy("key").agg(F.sum("n").alias("n")), "tokens")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = F.col("n") >= LEAST_COUNT
    level = words.where(frequent).withColumn("chance", (F.col("n") + 1) / F.lit(float(tokens + distinct + 1)))
    gains, sieves = [], []

    @F.pandas_udf("long")
    def key(context: pd.Series, suffix: pd.Series) -> pd.Series:
        return pd.Series(joined(*(x.to_numpy(np.int64).view(np.uint64) for x in (context, suffix))).view(np.int64))

    for depth in range(1, DEPTH + 1):
        sieves.append(sieve(level))
        shared = spark.sparkContext.broadcast(list(sieves))

        def counted(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            return tallied((longest(s, shared.value) for s in streams_of(batches)), ["context", "suffix"])

        found = texts.mapInPandas(counted, "context long, suffix long, n long")
        found = found.groupBy("context", "suffix").agg(F.sum("n").alias("n")).where(frequent)
        level, contexts = next_level(found.withColumn("key", key("context", "suffix")), level, scratch, depth)
        gains += [level.select("key", "n", "gain").where("gain <> 0"), contexts]
        shared.destroy()
        release_shuffles(spark)
    tree = words.select("key", "n", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("base"), F.lit(0.0).alias("gain"))
    for rows in gains:
        tree = tree.unionByName(rows.select("key", "n", F.lit(0).alias("known"), F.lit(0.0).alias("base"), "gain"))
    sums = [F.sum(c).alias(c) for c in ("known", "base", "gain")]
    return scratch.saved(tree.groupBy("key").agg(F.max("n").alias("n"), *sums), "tree"), tokens, distinct


@dataclass
class Common:
    """The most common rows of a tree by ascending key, and a sieve of all
    sequences that change a score."""

    keys: np.ndarray
    values: np.ndarray  # known, base and gain
    bitmap: np.ndarray


def common_part(tree: DataFrame, tokens: int) -> Common:
    """Rows that make up one in 2^COMMON_BITS tokens: no more than 2^COMMON_BITS of a length."""
    rows = tree.where(F.col("n") * (1 << COMMON_BITS) > tokens)
    keys, *values = gathered(rows.select("key", "known", "base", "gain"))
    order = np.argsort(keys.view(np.uint64))
    return Common(keys.view(np.uint64)[order], np.stack(values, 1)[order].astype(np.float64), sieve(tree.where("gain <> 0")))


def scored(batches: Iterator[pd.DataFrame], common: Common) -> Iterator[pd.DataFrame]:
    """Sums over each text's common sequences, and the others, which have to be joined."""
    for batch in batches:
        ids, texts = batch["id"].to_numpy(), batch["text"].tolist()
        for a, b in chunks(texts):
            stream, ends = token_stream(Words(texts[a:b]))
            sums, rare = np.zeros((3, b - a)), []
            at, keys = np.arange(len(stream)), stream
            for depth in range(DEPTH + 1):
                if depth:
                    at, context, suffix = longer(stream, at, keys, depth == 1)
                    keys = joined(context, suffix)
                # An end counts once: as the last token and as the first context.
                wanted = np.flatnonzero(passes(common.bitmap, keys)) if depth else np.arange(1, len(stream))
                text, sought = np.searchsorted(ends, at[wanted]), keys[wanted]
                row = found_in(common.keys, sought)
                hit = row >= 0
                for total, values in zip(sums, common.values.T):
                    total += np.bincount(text[hit], values[row[hit]], b - a)
                rare.append((text[~hit], sought[~hit]))
            text, sought = (np.concatenate(x) for x in zip(*rare))
            sought = sought[np.argsort(text, kind="stable")].view(np.int64)
            parts = np.split(sought, np.cumsum(np.bincount(text, minlength=b - a))[:-1])
            out = {"id": ids[a:b], "n_tokens": np.diff(ends, prepend=0), "known": sums[0].astype(int), "base": sums[1], "gain": sums[2]}
            yield pd.DataFrame(out | {"rare": parts})


def score_texts(df: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text of ``df`` with a suffix tree learnt from ``training``.

    Returns one row per id: ``id``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that occur in the training texts), ``train_tokens``,
    ``base_score`` (log10 probability at the root of the tree) and ``score``
    (log10 probability in the tree). Null and blank texts have the end alone.
    Rows without an id are left out; one row stands for an id that repeats.
    Without training texts every token has the probability 1. Other columns
    are ignored.

    Common sequences, a bounded number, are looked up in each task; all others
    are joined with the tree.
    """
    spark = df.sparkSession
    scratch = Scratch(spark, "suffix-tree")
    tree, tokens, distinct = train(training, scratch, text_column)
    shared = spark.sparkContext.broadcast(common_part(tree, tokens))
    docs = df.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = "id long, n_tokens long, known long, base double, gain double, rare array<long>"
    rows = docs.where("id is not null").mapInPandas(lambda b: scored(b, shared.value), schema)
    rows = scratch.saved(rows.withColumn("row", F.monotonically_increasing_id()), "scored")
    release_shuffles(spark)
    names = ["known", "base", "gain"]
    rare = rows.select("row", F.explode("rare").alias("key")).join(tree.select("key", *names), "key")
    rare = rare.groupBy("row").agg(*(F.sum(c).alias(f"more_{c}") for c in names))
    one = rows.groupBy("id").agg(F.min(F.struct("row", "n_tokens", *names)).alias("one")).select("id", "one.*")
    known, base, gain = (F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in names)
    base = base - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))
    return one.join(rare, "row", "left").select(
        "id",
        "n_tokens",
        known.alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + gain).alias("score"),
    )
