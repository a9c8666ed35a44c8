"""Jobs over the tables ``documents``, ``labels``, ``embeddings``, ``pages``,
``benchmark`` and ``conversations``.

Each job applies one operator to its whole table and reports a row per input
row, with digests where the operator's own results are texts, ids or files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdlens.llm import byte_bpe, licenses, minhash_dedup, packing, prefix_trie, quality, ranked_search, suffix_tree
from holdlens.llm import token_files, topk, toxicity, vector_dedup, warc
from holdlens.llm.encoding import tokenizer_file
from holdlens.llm.tables import Scratch

END_ID = 1


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(folds: int, column: str = "doc_id") -> Column:
    """A row's fold, from the CRC-32 of its id as text; it never changes."""
    return F.crc32(F.encode(F.col(column).cast("string"), "UTF-8")) % folds


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of every 50th vector, on components in steps of 1/256."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    scaled = F.transform("embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(x * 256).cast("double")))
    vectors = vectors.withColumn("embedding", scaled)
    found = topk.top_k_search(vectors, vectors.where("vec_id % 50 = 0"), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def near_duplicate_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors linked by a cosine of at least 0.95."""
    found = vector_dedup.near_duplicate_vectors(table(spark, data_dir, "embeddings"), cosine=0.95)
    return found.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )


def text_likelihood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every text, learnt from six sevenths of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = suffix_tree.score_texts(docs, docs.where(fold(7) != 2)).withColumnRenamed("id", "doc_id")
    return found.withColumn("held_out", fold(7) == 2)


def token_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as one token file and describe what it holds."""
    path = f"{Scratch(spark, 'token-files').folder}/documents"
    token_files.write_token_file(table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_files.read_token_file(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose word shingles are at least 75 % similar."""
    found = minhash_dedup.near_duplicate_texts(table(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )


def byte_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again and give digests of both."""
    ranks = byte_bpe.rank_file("byte_bpe_50k.tiktoken")
    found = byte_bpe.decode_ids(byte_bpe.encode_texts(table(spark, data_dir, "documents"), ranks), ranks)
    return found.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return piece_digests(packing.pack_texts(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), END_ID))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def web_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, each payload once, and describe the records read back."""
    path = f"{Scratch(spark, 'web-archives').folder}/pages"
    warc.register(spark)
    warc.archive_records(table(spark, data_dir, "pages")).write.format("warc").mode("append").save(path)
    number = lambda c: F.substring_index(c, ":", -1).cast("long")
    return spark.read.format("warc").load(path).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = quality.train(docs, labels.where(fold(3) != 1), "quality")
    scored = docs.select("doc_id", (fold(3) == 1).alias("held_out"), quality.quality(model, spark, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document with its nearest labelled examples."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    index = toxicity.train(docs, labels.where(fold(3) != 1), "toxic")
    judged = docs.select("doc_id", (fold(3) == 1).alias("held_out"), toxicity.toxicity(index, spark, F.col("text")).alias("found"))
    return judged.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.7).cast("int").alias("predicted"), "found.evidence"
    )


def license_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.find_licenses(table(spark, data_dir, "documents"))


def ranked_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    found = ranked_search.ranked_search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), k=50)
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def branched_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that begin with the same turns as their family's first one.

    Ids are in families of five. Of each conversation the first 0 to 8 turns, a
    number fixed by its id, give way to those of the family's first (to all of
    them if it has fewer, to none if it doesn't exist). Turns are in order of
    ``turn``, null first, then of role and text; a null role or text is empty.
    Returns ``member``, the id, and ``items``, the turns as hashes and sizes,
    for every id that isn't null. Other columns are ignored.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    turns = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("member"), "turn", empty("role"), empty("text"))
    place = F.row_number().over(Window.partitionBy("member").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    turns = turns.select(
        "member",
        place.alias("place"),
        F.xxhash64("role", "text").alias("hash1"),
        F.xxhash64("text", "role", F.lit(1)).alias("hash2"),
        F.octet_length("text").cast("long").alias("size"),
    )
    replaced = fold(9, "member")
    ids = turns.where("place = 1").select("member")
    lent = turns.where("member % 5 = 0 AND place <= 8").withColumn("member", F.explode(F.sequence("member", F.col("member") + 4)))
    lent = lent.where(F.col("place") <= replaced).join(ids, "member", "left_semi")
    rows = turns.where(F.col("place") > replaced).unionByName(lent).unionByName(ids, allowMissingColumns=True)
    turn = F.when(F.col("place").isNotNull(), F.struct("place", "hash1", "hash2", "size"))
    return rows.groupBy("member").agg(F.sort_array(F.collect_list(turn)).alias("items"))


def conversation_trie_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct beginning of the branched conversations, with what follows it."""
    found = prefix_trie.prefix_trie(branched_conversations(table(spark, data_dir, "conversations")))
    return found.select(
        F.col("member").alias("conv_id"),
        F.col("depth").cast("long").alias("depth"),
        F.col("parent_member").alias("parent_conv_id"),
        F.col("n_members").alias("n_convs"),
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.col("ends").alias("ends_sha256"),
    )
