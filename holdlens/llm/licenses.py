"""License notices in texts, found by votes for diagonals; all in Spark SQL functions.

Every pair of neighbouring words of every text is looked up among those of the
notices. A hit votes for a diagonal: the place in the text where that notice
would start. A notice copied word by word gives all its votes to one diagonal;
a word put in or left out moves the rest to a neighbouring one. So near
diagonals are merged, and a label counts where enough of a notice is covered.

The notices are a parameter of a few lines, so they are broadcast. Texts are
never shuffled; what leaves a task is one row per diagonal with a vote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Phrases that label a text wherever their words stand consecutively.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]
# Notices that are also recognised when a few of their words differ.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "licensed under a creative commons attribution license"),
    ("gpl", "licensed under the gnu general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "released under the mit license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything but digits, lower-case letters and characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LEAST_COVER = 0.75
# Words that may be put in or left out before a diagonal counts as another place.
DRIFT = 3


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; a null text has none."""
    folded = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(folded, BETWEEN_WORDS), "")


def pairs(found: Column) -> Column:
    """Each word with the next one, as an array of structs ``a`` and ``b``."""
    return F.arrays_zip(F.slice(found, F.lit(1), F.greatest(F.size(found) - 1, F.lit(0))).alias("a"), F.slice(found, 2, 2**31 - 1).alias("b"))


def find_licenses(
    df: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Labels of the phrases and notices in every whole text.

    ``phrases`` and ``notices`` are pairs of a label and at least two words.
    Returns a row per row of ``df``: its id under ``id_column``, ``n_words``,
    ``n_base`` (places of phrases), ``first_word`` and ``last_word`` (the
    smallest and greatest word at which one starts, from 0, or null),
    ``base_labels``, ``labels`` (with those of notices) and ``score``, the
    greatest part of a phrase or notice that was found.

    A null or empty text has no words and no labels. Rows that repeat an id or
    have none are judged each by its own text. An empty table gives an empty
    result, and other columns are ignored.
    """
    spark = df.sparkSession
    known = spark.createDataFrame(
        [(k, k < len(phrases), label, text) for k, (label, text) in enumerate([*phrases, *notices])],
        "notice int, exact boolean, label string, wording string",
    ).withColumn("known", words(F.col("wording")))
    known = known.select("notice", "exact", "label", (F.size("known") - 1).alias("n_pairs"), F.posexplode(pairs(F.col("known"))))
    known = known.select("notice", "exact", "label", "n_pairs", F.col("pos").alias("place"), F.xxhash64("col.a", "col.b").alias("hash"), "col.a", "col.b")

    texts = df.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"), words(F.col(text_column)).alias("words"))
    grams = texts.select("id", "version", F.posexplode(pairs(F.col("words")))).select(
        "id", "version", "pos", F.xxhash64("col.a", "col.b").alias("hash"), F.col("col.a").alias("own_a"), F.col("col.b").alias("own_b")
    )
    # The words are compared too, so that equal hashes of other words don't vote.
    votes = grams.join(F.broadcast(known), "hash").where("own_a = a AND own_b = b")
    text, place = ["id", "version"], ["id", "version", "notice"]
    diagonals = votes.groupBy(*place, "exact", "label", "n_pairs", (F.col("pos") - F.col("place")).alias("start")).agg(
        F.collect_set("place").alias("places")
    )
    along = Window.partitionBy(*place).orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(along) > DRIFT, F.lit(True))
    spots = diagonals.withColumn("apart", apart.cast("int")).withColumn("spot", F.sum("apart").over(along))
    spots = spots.groupBy(*place, "exact", "label", "n_pairs", "spot").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("covered"),
        F.sum(F.when(F.size("places") == F.col("n_pairs"), 1).otherwise(0)).alias("whole"),
        F.min(F.when(F.size("places") == F.col("n_pairs"), F.col("start"))).alias("first"),
        F.max(F.when(F.size("places") == F.col("n_pairs"), F.col("start"))).alias("last"),
    )
    cover = F.when(F.col("exact"), (F.col("whole") > 0).cast("double")).otherwise(F.col("covered") / F.col("n_pairs"))
    spots = spots.withColumn("cover", cover).where(F.col("cover") >= LEAST_COVER)
    base = lambda column: F.when(F.col("exact"), F.col(column))
    listed = lambda column: F.concat_ws(",", F.array_sort(F.collect_set(column)))
    judged = spots.groupBy(*text).agg(
        F.sum(base("whole")).alias("n_base"),
        F.min(base("first")).alias("first_word"),
        F.max(base("last")).alias("last_word"),
        listed(base("label")).alias("base_labels"),
        listed(F.col("label")).alias("labels"),
        F.max("cover").alias("score"),
    ).withColumnsRenamed({"id": "found_id", "version": "found_version"})
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("version") == F.col("found_version"))
    counted = texts.select("id", "version", F.size("words").cast("long").alias("n_words"))
    return counted.join(judged, same, "left").select(
        F.col("id").alias(id_column),
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"),
        F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
