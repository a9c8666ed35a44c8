"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents
that the step before kept and the folder of the tables, and returns a
DataFrame: the filters return the rows they keep with all their columns, the
last step returns the packed pieces. ``run`` applies all of them and writes
every result before the next step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdlens.llm import minhash_dedup, packing, quality, toxicity
from holdlens.llm.encoding import tokenizer_file
from holdlens.llm.jobs import END_ID, fold, table
from holdlens.llm.tables import Scratch

TOXIC = 0.7
GOOD = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose nearest labelled examples aren't toxic."""
    index = toxicity.train(docs, table(spark, data_dir, "labels").where(fold(3) != 1), "toxic")
    return docs.where(toxicity.toxicity(index, spark, F.col("text"))["score"] < TOXIC)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the quality model scores as good."""
    model = quality.train(docs, table(spark, data_dir, "labels").where(fold(3) != 1), "quality")
    return docs.where(quality.quality(model, spark, F.col("text")) >= GOOD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    groups = minhash_dedup.near_duplicate_texts(docs)
    copies = groups.where("id <> component").select(F.col("id").alias("doc_id")).distinct()
    row = F.coalesce(F.col("doc_id"), -1 - F.monotonically_increasing_id())
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns, row.alias("__row"))
    return kept.dropDuplicates(["__row"]).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and pack their tokens into training sequences."""
    return packing.pack_texts(docs, tokenizer_file("byte_bpe_50k.json"), END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.saved(stage(spark, docs, data_dir), name)
    return docs
