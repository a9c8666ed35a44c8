"""Text operators against brute force, library results and round trips.

All texts and labels here are made up for the tests.
"""

import base64
import itertools
import random

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from holdlens.llm import byte_bpe, encoding, minhash_dedup, packing, quality, suffix_tree, token_files, toxicity
from holdlens.llm.encoding import TextEncoder, tokenizer_file

ODD_TEXTS = [None, "", " ", "\n\t ", "one", "two  blanks   three    four ", " lead", "a\tb \tc\n\n d", "x" * 3000,
             "it's <|endoftext|> we'll", "Élan naïve 日本語 ١٢٣ 🙂🙂", "a b c\u0085d\x1ce", "THE the The", "word " * 5000]

# The split pattern as the library's engine writes it.
LIBRARY_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(["ta", "ri", "mon", "el", "sup", "o"], k=pick.randint(1, 4))) for _ in range(words))


def documents(spark, texts, clash=True):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    names = ["id", "ids", "score", "label", "start", "component", "key"] if clash else []
    return rows.withColumns({name: F.lit("clash") for name in names})


def test_encoder_gives_the_ids_of_the_whole_text():
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        content = tokenizer_file(name)
        whole = Tokenizer.from_str(content)
        whole.encode_special_tokens = True
        own = TextEncoder(content)
        for text in [*ODD_TEXTS, prose(1, 400)]:
            expected = whole.encode(text or "", add_special_tokens=False).ids
            assert np.frombuffer(*own.encode([text]), "<u4").tolist() == expected


def test_encoder_gives_the_same_ids_when_its_cache_turns_over(monkeypatch):
    content = tokenizer_file("byte_bpe_50k.json")
    texts = [prose(seed, 60) for seed in range(8)] * 2
    expected = [ids for text in texts for ids in TextEncoder(content).encode([text])]
    monkeypatch.setattr(encoding, "CACHE_PARTS", 10)
    small = TextEncoder(content)
    assert [ids for text in texts for ids in small.encode([text])] == expected


def test_cuts_never_change_ids():
    """Random mixes of blanks, line feeds, punctuation and letters, made up for the test."""
    pick = random.Random(3)
    signs = [*"  \n\n\t.'',a  \n\n\t.'',asStéÀ×÷ßB09<#-漢İΣё😀가", "'s", "'ll", "\r\n", "<|endoftext|>"]
    signs += [chr(code) for code in (0x85, 0xA0, 0x301, 0x338, 0x2003, 0x3000)]
    texts = ["".join(pick.choice(signs) for _ in range(pick.randint(0, 14))) for _ in range(20_000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        own = TextEncoder(tokenizer_file(name))
        expected = [found.ids for found in own.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in own.encode(texts)] == expected
    ranks = byte_bpe.ByteBpe(byte_bpe.rank_file("byte_bpe_50k.tiktoken"))
    table = {token: rank for rank, token in ranks.tokens.items()}
    library = tiktoken.Encoding("test", pat_str=LIBRARY_PATTERN, mergeable_ranks=table, special_tokens={})
    assert [np.frombuffer(ids, "<u4").tolist() for ids in ranks.encode(texts)] == library.encode_ordinary_batch(texts)


def test_byte_bpe_matches_the_library_and_decodes(spark):
    ranks = byte_bpe.rank_file("byte_bpe_50k.tiktoken")
    table = {base64.b64decode(a): int(b) for a, b in map(str.split, ranks.splitlines())}
    library = tiktoken.Encoding("test", pat_str=LIBRARY_PATTERN, mergeable_ranks=table, special_tokens={})
    texts = [*ODD_TEXTS, prose(2, 300), "aaaaaaaabaaaaaaab" * 40]
    found = byte_bpe.decode_ids(byte_bpe.encode_texts(documents(spark, texts), ranks), ranks).collect()
    assert len(found) == len(texts)
    for row in found:
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(texts[int(row["id"])] or "")
        assert bytes(row["decoded"]).decode() == (texts[int(row["id"])] or "")


def test_simple8b_round_trip():
    pick = np.random.default_rng(3)
    for size in (0, 1, 59, 1023, 1024, 1025, 5000):
        for top in (1, 2, 50_000, 1 << 40, (1 << 64) - 1):
            ids = pick.integers(0, top, size, dtype=np.uint64, endpoint=True)
            ids[pick.random(size) < 0.5] = 0
            words, offsets = token_files.pack(ids)
            assert (token_files.unpack(words, offsets, size) == ids).all()
    assert len(token_files.pack(np.ones(600, np.uint64))[0]) == 10


def test_token_file_keeps_order_and_ids(spark, scratch):
    texts = [*ODD_TEXTS, prose(4, 50)]
    content = tokenizer_file("word_bpe_49k.json")
    token_files.write_token_file(documents(spark, texts).repartition(5), f"{scratch}/ids", content, 1)
    rows = sorted(token_files.read_token_file(spark, f"{scratch}/ids").collect())
    at, coder = 0, TextEncoder(content)
    for doc, row in enumerate(rows):
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["doc_id"], row["start"]) == (doc, at)
        assert ids == [*np.frombuffer(*coder.encode([texts[doc]]), "<u4").tolist(), 1]
        at += len(ids)
    token_files.write_token_file(documents(spark, texts).limit(0), f"{scratch}/none", content, 1)
    assert token_files.read_token_file(spark, f"{scratch}/none").count() == 0


def test_packing_places_every_id_once(spark):
    texts = [*ODD_TEXTS, *(prose(k, 40 * k) for k in range(40))]
    pieces = packing.pack_texts(documents(spark, texts), tokenizer_file("byte_bpe_50k.json"), 1, size=256).toPandas()
    coder = TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    for doc, rows in pieces.groupby("doc_id"):
        rows = rows.sort_values("start")
        assert b"".join(rows["ids"]) == b"".join(coder.encode([texts[doc]])) + b"\1\0\0\0"
        assert (rows["start"] == rows["length"].cumsum() - rows["length"]).all()
    assert set(pieces["doc_id"]) == set(range(len(texts)))
    for _, rows in pieces.groupby("sequence_id"):
        rows, total = rows.sort_values("offset"), rows["length"].sum()
        assert (rows["offset"] == rows["length"].cumsum() - rows["length"]).all()
        assert total <= 256 and total & (total - 1) == 0


def test_packing_gives_the_cheapest_sequence_the_next_piece():
    pieces = [packing.Piece(k, 0, bytes(4 * n), n) for k, n in enumerate([60, 50, 40, 30, 20])]
    filled, left = packing.pack_group(pieces, [100, 100])
    assert [[p.length for p in sequence] for sequence in filled] == [[60, 30, 10], [50, 40, 10]]
    assert not left


def near_duplicates_by_force(texts):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                one, two = sorted((group[a], group[b]))
                group = [one if g == two else g for g in group]
    return [(k, len(sets[k]), group[k]) for k in range(len(texts))]


def test_near_duplicate_texts_match_brute_force(spark):
    pick, texts = random.Random(5), list(ODD_TEXTS)
    for seed in range(25):
        words = prose(seed, 120).split()
        for edits in range(seed % 6):
            copy = list(words)
            for _ in range(edits):
                copy[pick.randrange(len(copy))] = "edited"
            texts.append("  ".join(copy).upper())
    texts += [prose(99, 30)] * 20 + ["one"]
    rows = minhash_dedup.near_duplicate_texts(documents(spark, texts)).collect()
    assert sorted(map(tuple, rows)) == near_duplicates_by_force(texts)
    assert minhash_dedup.near_duplicate_texts(documents(spark, texts).limit(0)).count() == 0


def test_near_duplicate_texts_compare_all_of_a_large_group(spark):
    """Made-up variants of one text, most of them less similar than asked for."""
    pick, base, texts = random.Random(6), prose(50, 124).split(), []
    for k in range(300):
        copy = list(base)
        for at in pick.sample(range(12), pick.randint(3, 6)):
            copy[10 * at + pick.randrange(3)] = f"edit{pick.randrange(3)}"
        texts.append(" ".join(copy))
    rows = minhash_dedup.near_duplicate_texts(documents(spark, texts)).collect()
    assert sorted(map(tuple, rows)) == near_duplicates_by_force(texts)


def test_suffix_tree_counts_and_predicts(spark):
    texts = [*ODD_TEXTS, *(prose(k, 60) for k in range(30)), *[prose(7, 60)] * 10]
    docs = documents(spark, texts)
    rows = {r["id"]: r for r in suffix_tree.score_texts(docs, docs.where("doc_id <> 4")).collect()}
    counts: dict[bytes, int] = {}
    split = [(text or "").encode().lower().split() + [b""] for text in texts]
    for k, words in enumerate(split):
        for word in words if k != 4 else []:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for k, words in enumerate(split):
        expected = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words)
        assert rows[k]["base_score"] == pytest.approx(expected)
        assert (rows[k]["n_tokens"], rows[k]["train_tokens"]) == (len(words), total)
        assert rows[k]["n_known"] == sum(w in counts for w in words)
    assert rows[len(texts) - 1]["score"] > 0.5 * rows[len(texts) - 1]["base_score"]
    assert suffix_tree.score_texts(docs, docs.limit(0)).where("score = 0").count() == len(texts)


def test_suffix_tree_states_are_distributions(spark):
    """A text ends or goes on: with too many ends the chances of all texts would exceed 1."""
    pick = np.random.default_rng(1)
    tokens = pick.choice(["|", "a", "b", "c"], 4000, p=[0.7, 0.15, 0.1, 0.05])
    tokens[2::3] = "a"
    training = documents(spark, " ".join(tokens).split("|"))
    texts = [" ".join(x) for n in range(8) for x in itertools.product("abc", repeat=n)]
    scores = suffix_tree.score_texts(documents(spark, texts), training).toPandas()["score"]
    assert 0.98 < (10**scores).sum() < 1.0001


def test_suffix_tree_knows_rare_sequences_of_a_large_corpus(spark):
    filler = spark.range(50).select(F.repeat(F.lit("filler "), 100_000).alias("text"))
    phrase = "seldom seen phrase"
    training = filler.unionByName(documents(spark, [phrase] * suffix_tree.LEAST_COUNT).select("text"))
    row = suffix_tree.score_texts(documents(spark, [phrase]), training).first()
    assert row["train_tokens"] > 5_000_000
    # The words' own chances are below one in a million; each is likely after the one before it.
    assert row["score"] > row["base_score"] + 10


def labelled(spark, count, mark):
    pick = random.Random(8)
    texts, labels = [], []
    for k in range(count):
        words, bad = prose(1000 + k, 80).split(), k % 4 == 0
        labels.append((k, int(bad)))
        texts.append(mark(words, pick) if bad else " ".join(words))
    return documents(spark, texts + ODD_TEXTS), spark.createDataFrame([*labels, (1, None), (None, 1)], "doc_id long, mark int")


def held_out_errors(rows, wrong):
    return sum(wrong(r) for r in rows if r["doc_id"] < 400 and r["doc_id"] % 3 == 1)


def test_toxicity_finds_held_out_texts(spark):
    def insult(words, pick):  # made-up insults
        for _ in range(3):
            words[pick.randrange(len(words))] = pick.choice(["grumblor", "snarkfool", "vileworm."])
        return " ".join(words)

    docs, labels = labelled(spark, 400, insult)
    index = toxicity.train(docs, labels.where("doc_id % 3 <> 1 or doc_id is null"), "mark")
    rows = docs.withColumn("found", toxicity.toxicity(index, spark, F.col("text"))).collect()
    assert held_out_errors(rows, lambda r: (r["found"]["score"] >= 0.7) != (r["doc_id"] % 4 == 0)) == 0
    assert all(r["found"]["evidence"] for r in rows if r["doc_id"] < 400 and r["doc_id"] % 4 == 0)
    assert all(r["found"]["score"] < 0.7 for r in rows if r["doc_id"] >= 400)
    none = toxicity.train(docs, labels.limit(0), "mark")
    assert len({r[0] for r in docs.select(toxicity.toxicity(none, spark, F.col("text"))["score"]).collect()}) == 1
    assert toxicity.train(docs.limit(0), labels, "mark").judge(["a"])[0][0] == 0.5


def test_toxicity_finds_a_copy_of_an_example_without_marking_words(spark):
    texts = [prose(k, 80) for k in range(60)]  # made up, and so are the labels
    labels = spark.createDataFrame([(k, int(k == 7)) for k in range(60)], "doc_id long, mark int")
    scores, evidence = toxicity.train(documents(spark, texts), labels, "mark").judge([texts[7], texts[8]])
    assert scores[0] >= 0.7 > scores[1]
    assert [near[0]["id"] for near in evidence] == [7, 8]


def test_block_max_search_equals_full_comparison():
    pick = np.random.default_rng(2)
    idf = pick.random(400) + 0.5
    terms = [np.sort(pick.choice(400, pick.integers(1, 40), replace=False, p=np.arange(1, 401) / 80200)) for _ in range(3000)]
    vectors = [(t, pick.integers(1, 5, len(t))) for t in terms]
    full = np.zeros((3000, 400))
    for row, (t, n) in zip(full, vectors):
        row[t] = toxicity.unit(idf, t, n)
    shard = toxicity.build_shard(idf, np.arange(3000), np.ones(3000), vectors)
    queries = [(t, toxicity.unit(idf, t, n)) for t, n in vectors[:100]]
    for (t, weights), (_, found) in zip(queries, shard.nearest(queries, np.zeros(100))):
        assert np.allclose(np.sort(found)[::-1][:16], np.sort(full[:, t] @ weights)[::-1][:16], atol=2e-6)


def test_quality_finds_held_out_texts(spark):
    docs, labels = labelled(spark, 400, lambda words, pick: " ".join(w.upper() + "!!" for w in words))
    model = quality.train(docs, labels.where("doc_id % 3 <> 1 or doc_id is null"), "mark")
    rows = docs.withColumn("bad", quality.quality(model, spark, F.col("text"))).collect()
    assert held_out_errors(rows, lambda r: (r["bad"] >= 0.5) != (r["doc_id"] % 4 == 0)) == 0
    assert all(0 <= r["bad"] <= 1 for r in rows)
    none = quality.train(docs.limit(0), labels, "mark")
    assert docs.select(quality.quality(none, spark, F.col("text")).alias("s")).where("s = 0.5").count() == len(rows)


def test_quality_model_learns_an_interaction():
    pick = np.random.default_rng(4)
    x = pick.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x[:3000], y[:3000])
    assert ((model.scores(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.95


def test_pipeline_keeps_clean_documents(spark, scratch):
    texts = [prose(k, 80) for k in range(60)]
    texts += [texts[0]] * 5
    docs = spark.createDataFrame([(k, t, "en", "made-up", len(t)) for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch)
        assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == list(range(60))
    assert corpus_pipeline.run(spark, scratch).select("doc_id").distinct().count() == 60
