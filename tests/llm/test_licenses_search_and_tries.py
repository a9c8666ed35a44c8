"""License scan, ranked search and prefix tries against brute force.

All texts and conversations here are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from holdlens.llm import licenses, prefix_trie, ranked_search
from holdlens.llm.jobs import branched_conversations

FOLD = str.maketrans(licenses.UPPER, licenses.LOWER)
NAMES = ["id", "words", "score", "rank", "term", "hash", "start", "member", "version", "n_words", "label"]


def found_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))


def documents(spark, rows):
    """Rows of id and text with further columns whose names the operators use themselves."""
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({n: F.lit("clash") for n in NAMES})


LICENSE_TEXTS = [
    (1, "Some words. ALL RIGHTS\nRESERVED."), (2, "cc by cc-by CC BY 4.0"), (3, "all rights are reserved"), (4, None), (5, ""),
    (6, "GNU General Public License, and again: general public license!"), (7, "all"), (8, "no " * 20_000 + "cc by"),
    (9, "Released under the good MIT License"), (10, "released under a contract with MIT"), (11, "the K cc byé"),
    (1, "Some words. ALL RIGHTS\nRESERVED."), (1, "another text of the same id, cc by"), (None, "all rights reserved"), (12, "..."),
]


def test_license_phrases_equal_a_plain_scan(spark):
    expected = []
    for doc, text in LICENSE_TEXTS:
        words, starts, labels = found_words(text), [], set()
        for label, phrase in licenses.PHRASES:
            phrase = phrase.split()
            at = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
            starts += at
            labels |= {label} if at else set()
        expected.append((doc, len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))))
    found = licenses.find_licenses(documents(spark, LICENSE_TEXTS))
    rows = [tuple(r) for r in found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)
    assert licenses.find_licenses(documents(spark, [])).count() == 0


def test_license_notices_may_differ_by_a_word(spark):
    (row,) = licenses.find_licenses(documents(spark, [(10, "released under a contract with MIT")])).collect()
    assert (row.labels, row.score) == ("", 0.0)
    notice = licenses.NOTICES[4][1].split()
    changed = " ".join([*notice[:8], "kindly", *notice[8:]])
    (row,) = licenses.find_licenses(documents(spark, [(1, changed)])).collect()
    assert row.labels == "mit" and row.base_labels == "" and 0.75 <= row.score < 1


def plain_ranking(docs, items, k):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
    held = [(doc, terms(text)) for doc, text in docs if doc is not None]
    held = [(doc, len(t), Counter(t)) for doc, t in held if t]
    n, total = len(held), sum(size for _, size, _ in held)
    df = Counter(t for _, _, counts in held for t in counts)
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(terms(text))
    rows = []
    for item, wanted in asked.items():
        scores = []
        for doc, size, counts in held:
            m = 50 + (50 * size * n) // total
            parts = [
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * counts[t]) // (1000 * counts[t] + 20 * m))
                for t in wanted if t in counts
            ]
            if sum(parts) > 0:
                scores.append((-sum(parts), doc))
        rows += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


def test_ranked_search_equals_scoring_every_document(spark, monkeypatch):
    pick = random.Random(5)
    vocabulary = [f"w{k}" for k in range(60)]
    texts = [" ".join(pick.choices(vocabulary, [1 / (k + 1) for k in range(60)], k=pick.randint(1, 40))) for _ in range(400)]
    docs = [*enumerate(texts), *((1000 + k, texts[0]) for k in range(80)), (2000, None), (2001, " .,"), (2002, "w1 " * 9000), (7, texts[9])]
    items = [(1, "W1, w2; w59"), (2, texts[0]), (3, None), (4, "unknown"), (5, " ".join(vocabulary)), (2, "w7")]
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("query_id", F.lit("clash"))
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 2)
    found = ranked_search.ranked_search(documents(spark, docs).repartition(3), asked, k=10)
    assert sorted(tuple(r) for r in found.collect()) == plain_ranking(docs, items, 10)
    assert ranked_search.ranked_search(documents(spark, []), asked).count() == 0
    assert ranked_search.ranked_search(documents(spark, docs), asked.limit(0)).count() == 0


def test_document_tree_skips_branches_and_keeps_the_best():
    pick = random.Random(3)
    rows = [sorted({pick.randint(0, 30) for _ in range(pick.randint(1, 12))}) for _ in range(900)]
    counts = np.array([len(r) for r in rows])
    term, tf = np.concatenate(rows), np.array([pick.randint(1, 9) for _ in range(counts.sum())])
    m = np.array([50 + pick.randint(0, 200) for _ in rows])
    tree = ranked_search.DocumentTree(np.arange(900), m, counts, term, tf, 31)
    assert len(tree.ranges) > 20
    begin = np.cumsum(counts) - counts
    for query in ([0, 3, 9], [30], [1, 2, 4, 8, 16]):
        weight = np.array([100 * (q + 1) for q in query])
        scores = []
        for d, terms in enumerate(rows):
            held = dict(zip(terms, tf[begin[d] :].tolist()))
            s = sum(int(w) * ((10**9 * held[q]) // (1000 * held[q] + 20 * int(m[d]))) for q, w in zip(query, weight) if q in held)
            scores += [(s, -d)] if s else []
        best = []
        tree.search(np.array(query), weight, best, 7)
        assert sorted(best, reverse=True) == sorted(scores, reverse=True)[:7]


def plain_trie(sequences):
    """Every prefix with its members, from sequences of (text, size)."""
    members = defaultdict(list)
    for member, items in sequences.items():
        for d in range(len(items) + 1):
            members[items[:d]].append((member, d == len(items)))
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for prefix, held in members.items():
        for d in range(len(prefix) + 1):
            saved[prefix[:d]] += (len(held) - 1) * prefix[-1][1] if prefix else 0
            leaves[prefix[:d]] += children[prefix] == 0
    ends = lambda held: hashlib.sha256(",".join(map(str, sorted(m for m, end in held if end))).encode()).hexdigest()
    return sorted(
        (min(held)[0], len(p), min(members[p[:-1]])[0] if p else -1, len(held), children[p], leaves[p], saved[p], ends(held))
        for p, held in members.items()
    )


def trie_rows(found):
    columns = ["member", "depth", "parent_member", "n_members", "n_children", "n_leaves", "saved", "ends"]
    return sorted(tuple(-1 if v is None else v for v in row) for row in found.select(*columns).collect())


def test_conversation_trie_equals_plain_prefixes(spark, monkeypatch):
    pick = random.Random(11)
    rows = []
    for conv in [*range(40), 61, 62, 100]:
        for turn in range(pick.randint(1, 12)):
            rows.append((conv, turn, "user", f"t{pick.randint(0, 2)}"))
    rows += [(200 + k, t, "user", "same") for k in range(30) for t in range(5)]
    rows += [(conv, 0, "user", "lone") for conv in (401, 402, 403, 406, 407)]
    rows += [(300, None, None, None), (300, 2, "user", "é" * 500), (300, 2, "user", "é" * 500), (None, 1, "user", "no id")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = turns.withColumns({n: F.lit("clash") for n in ["member", "place", "hash1", "size", "items"]})

    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [row[2:] for row in sorted(held)] for conv, held in own.items()}
    sequences = {}
    for conv, held in own.items():
        replaced = zlib.crc32(str(conv).encode()) % 9
        whole = own.get(conv - conv % 5, [])[:replaced] + held[replaced:]
        sequences[conv] = tuple((turn, len(turn[1].encode())) for turn in whole)
    expected = plain_trie(sequences)
    assert () in sequences.values()
    for limit in (1 << 14, 12):
        monkeypatch.setattr(prefix_trie, "SHARD_ITEMS", limit)
        assert trie_rows(prefix_trie.prefix_trie(branched_conversations(turns))) == expected
    assert prefix_trie.prefix_trie(branched_conversations(turns.limit(0))).count() == 0
