"""Vector operators against brute force, and web archives there and back.

All vectors and pages here are made up for the tests.
"""

import hashlib

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, IsNull

from holdlens.llm import topk, vector_dedup, warc
from holdlens.llm.components import connected_components
from holdlens.llm.tables import Scratch

BAD = [None, [], [float("nan")] * 8, [float("inf")] * 8, [None] * 8]


def vectors(spark, rows):
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    return frame.withColumns({name: F.lit("clash") for name in ("id", "vector", "score", "part", "rank", "links")})


def test_top_k_matches_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 60)
    pick = np.random.default_rng(0)
    rows = pick.integers(-3, 4, (500, 8)).astype(float)
    rows[100:150] = rows[0]
    frame = vectors(spark, [*rows.tolist(), *BAD])
    found = topk.top_k_search(frame, frame.where("vec_id % 5 = 0"), k=7).collect()
    expected = []
    for q in range(0, 500, 5):
        scores = rows @ rows[q]
        order = [k for k in np.lexsort((np.arange(500), -scores)) if k != q][:7]
        expected += [(q, rank + 1, k, scores[k]) for rank, k in enumerate(order)]
    assert sorted(map(tuple, found)) == expected
    assert topk.top_k_search(frame, frame.limit(0)).count() == 0
    assert topk.top_k_search(frame.where("vec_id < 3"), frame.where("vec_id = 0"), k=7).count() == 2


def test_near_duplicate_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "INTERVAL_ROWS", 150)
    monkeypatch.setattr(vector_dedup, "LEAF_ROWS", 20)
    pick = np.random.default_rng(1)
    centres = pick.normal(size=(60, 8))
    rows = np.concatenate([centres[pick.integers(0, 60, 500)] + 0.12 * pick.normal(size=(500, 8)), np.tile(centres[0], (40, 1))])
    rows *= pick.uniform(0.1, 10, (540, 1))
    frame = vectors(spark, [*rows.tolist(), [0.0] * 8, *BAD])
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    group = np.arange(540)
    for _ in range(540):
        lower = np.where(near, group[None, :], 540).min(axis=1)
        if (lower >= group).all():
            break
        group = np.minimum(group, lower)
    expected = [(k, int(near[k].sum()), int(group[k])) for k in range(540)] + [(k, 0, k) for k in range(540, 546)]
    assert sorted(map(tuple, vector_dedup.near_duplicate_vectors(frame).collect())) == expected
    assert vector_dedup.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(200, 400)] + [(5, 5), (3, None)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test-components")).collect()
    assert dict(map(tuple, rows)) == {k: 100 for k in range(100, 161)} | {k: 7 for k in [7, *range(200, 400)]}


def test_archives_return_all_pages(spark, scratch):
    long = "<p>made up page</p>" * 20
    pages = [None, "", "short", "short", long, long, long + "é", "a\r\n\r\nWARC/1.1\r\n" * 30, long]
    frame = spark.createDataFrame([(k, f"http://example.test/{k}", t) for k, t in enumerate(pages)], "page_id long, url string, html string")
    frame = frame.withColumns({name: F.lit("clash") for name in ("payload", "digest", "first")})
    warc.register(spark)
    warc.archive_records(frame).write.format("warc").mode("append").save(f"{scratch}/pages")
    read = spark.read.format("warc").load(f"{scratch}/pages")
    rows = {int(r["record_id"].rsplit(":")[-1]): r for r in read.collect()}
    assert len(rows) == len(pages)
    for k, text in enumerate(pages):
        payload = (text or "").encode()
        copy = k in (5, 8)
        assert rows[k]["payload_digest"] == "sha256:" + hashlib.sha256(payload).hexdigest()
        assert (rows[k]["payload_bytes"], rows[k]["target_uri"]) == (len(payload), f"http://example.test/{k}")
        assert (rows[k]["record_type"], rows[k]["refers_to"]) == (("revisit", "urn:record:4") if copy else ("response", None))
        assert rows[k]["payload"] is None if copy else bytes(rows[k]["payload"]) == payload
    revisits = read.where("record_type = 'revisit' and target_uri like 'http://example.test/%'")
    assert revisits.count() == 2
    reader = warc.WarcReader({"path": f"{scratch}/pages"})
    conditions = [EqualTo(("record_type",), "revisit"), IsNull(("date",)), EqualTo(("payload_bytes",), 5)]
    assert list(reader.pushFilters(conditions)) == conditions[1:] and reader.wanted == conditions[:1]
    assert sum(len(list(reader.read(part))) for part in reader.partitions()) == 2
    bare = spark.read.format("warc").option("payload", "false").load(f"{scratch}/pages")
    assert bare.where("payload is not null").count() == 0 and bare.agg(F.sum("payload_bytes")).first()[0] == sum(len((t or "").encode()) for t in pages)
