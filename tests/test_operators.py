"""Operators on small hand-made rows, including odd ones, against brute force."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from holdlens.operators.asof import asof_join
from holdlens.plans import intraday
from holdlens.sources import schemas


def ts(h, m=0, s=0, day=2):
    return dt.datetime(2026, 3, day, h, m, s)


def test_asof_ties_nulls_strict_and_earlier_buckets(spark):
    left = spark.createDataFrame(
        [("A", ts(10, 0, 0)), ("A", ts(10, 0, 1)), ("A", ts(13, 0)), ("B", ts(9)), ("C", ts(10)), ("A", ts(10, 0, 0))],
        "k string, t timestamp",
    )
    right = spark.createDataFrame(
        [
            ("A", ts(10, 0, 0), 1, 1.0),
            ("A", ts(10, 0, 0), 2, 2.0),  # same time, higher seq wins
            ("A", ts(10, 0, 1), 3, None),  # a NULL price is still a match
            ("B", ts(9, 0, 1), 4, 9.0),  # one second after: not used
            ("C", ts(8, 30, day=1), 5, 7.0),  # a day earlier, another bucket
        ],
        "k string, qt timestamp, seq int, price double",
    )
    out = asof_join(left, right, ["k"], "t", "qt", ["price"], ["seq"]).select(
        "k", "t", F.col("asof.price").alias("p"), F.col("asof.qt").alias("qt")
    )
    got = sorted((r.k, r.t, r.p) for r in out.collect())
    assert got == sorted([
        ("A", ts(10, 0, 0), 2.0), ("A", ts(10, 0, 0), 2.0), ("A", ts(10, 0, 1), None),
        ("A", ts(13, 0), None), ("B", ts(9), None), ("C", ts(10), 7.0),
    ])
    strict = asof_join(left, right, ["k"], "t", "qt", ["price"], ["seq"], strict=True).select(
        "k", "t", F.col("asof.price").alias("p")
    )
    got = {(r.k, r.t): r.p for r in strict.collect()}
    assert got[("A", ts(10, 0, 1))] == 2.0
    assert got[("A", ts(10, 0, 0))] is None


@pytest.mark.parametrize("strict", [False, True])
def test_asof_shares_out_large_buckets(spark, strict):
    """Rows made up for the test: one key has many rows in an hour, and its newest price may be hours old."""
    rows = [("HOT", ts(10, s // 9, s), s % 7) for s in range(50)] + [("HOT", ts(12), 1), ("B", ts(9), 2), (None, ts(9), 3), ("B", None, 4)]
    quotes = [("HOT", ts(8, 30), 1, 0.5), ("HOT", ts(9, 59), 3, None), *[("HOT", ts(10, s // 9, s), s, float(s)) for s in range(9, 50, 4)]]
    left = spark.createDataFrame(rows, "k string, t timestamp, n int").withColumn("share", F.hash("n"))
    right = spark.createDataFrame(quotes, "k string, qt timestamp, seq int, price double")
    found = asof_join(left, right, ["k"], "t", "qt", ["price"], ["seq"], strict=strict, spread="share", part_rows=10)
    assert found.columns == ["k", "t", "n", "asof"]
    expected = []
    for k, t, n in rows:
        before = [(q[1], q[3]) for q in quotes if t and q[0] == k and (q[1] < t or q[1] == t and not strict)]
        expected.append((k, t, n, max(before, key=lambda q: q[0]) if before else None))
    assert sorted(((r.k, r.t, r.n, r.asof and tuple(r.asof)) for r in found.collect()), key=str) == sorted(expected, key=str)


def test_valuation_sorts_a_quote_once_and_works_the_history_out_once(spark):
    """The history was computed for each use of its times, and quotes were joined to them before they were sorted."""
    rows = lambda schema: spark.createDataFrame([], schema)
    movements = intraday.position_movements(rows(schemas.OPENING_POSITIONS), rows(schemas.TRADES))
    valued = intraday.asof_valuation(intraday.position_history(movements), rows(schemas.QUOTES), movements)
    plan = valued._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [max(") == 1
    assert "Join Inner" not in plan


def test_frames_equal_brute_force_minutes(spark):
    # Made-up segments of two accounts, with NULL values, equal values and a
    # segment crossing an hour border.
    rows = [
        (1, "X", ts(9, 31), ts(10, 5), 100.0),
        (1, "Y", ts(9, 40), ts(11, 0), None),
        (1, "Z", ts(10, 0), ts(10, 2), 100.0),
        (1, "Z", ts(10, 3), ts(10, 59), -5.0),
        (2, "X", ts(23, 58), ts(0, 0, day=3), 7.0),
    ]
    segs = spark.createDataFrame(
        rows, "account_id int, instrument_id string, first_minute timestamp, last_minute timestamp, value double"
    )
    ranked = intraday.ranked_frames(intraday.report_frames(segs))
    mmv = {(r.account_id, r.minute_ts): (r.market_value, r.priced_positions)
           for r in intraday.minute_market_value(ranked).collect()}
    top = {(r.account_id, r.minute_ts, r.rank): r.instrument_id
           for r in intraday.minute_top_positions(ranked, 2).collect()}
    expected_mv, expected_top = {}, {}
    for a in (1, 2):
        minutes = {}
        for acc, inst, first, last, v in rows:
            if acc != a:
                continue
            t = first
            while t <= last:
                minutes.setdefault(t + dt.timedelta(minutes=1), []).append((inst, v))
                t += dt.timedelta(minutes=1)
        for label, items in minutes.items():
            vals = [v for _, v in items if v is not None]
            expected_mv[(a, label)] = (sum(vals) if vals else None, len(vals))
            order = sorted(items, key=lambda iv: (iv[1] is None, -(iv[1] or 0), iv[0]))
            for r, (inst, _) in enumerate(order[:2], start=1):
                expected_top[(a, label, r)] = inst
    assert mmv == expected_mv
    assert top == expected_top


def test_frames_collect_no_lists_of_minutes(spark):
    """Lists of an account's borders were built and sorted again for each of its positions."""
    segs = spark.createDataFrame([], "account_id int, instrument_id string, first_minute timestamp, last_minute timestamp, value double")
    plan = intraday.report_frames(segs)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and "collect_" not in plan and "lambda" not in plan


def test_only_large_accounts_are_shared_out(spark):
    """Each border of every account was copied to all parts, though few accounts need more than one task."""
    # Made-up positions that open one minute after another and close within the hour.
    rows = [(a, f"I{i}", ts(10, i), ts(10, 40 + i % 7), None if i == 3 else float(i % 5)) for a in (1, 2) for i in range(12)]
    segs = spark.createDataFrame(
        rows, "account_id int, instrument_id string, first_minute timestamp, last_minute timestamp, value double"
    )
    trades = spark.createDataFrame([(1,), (2,), (2,), (None,), (None,)], "account_id int")
    framed = intraday.report_frames(segs, large=intraday.large_accounts(trades, rows=1))
    parts = {a: {r.part for r in framed.where(F.col("account_id") == a).collect()} for a in (1, 2)}
    assert parts[1] == {0} and len(parts[2]) > 1
    top = lambda f: sorted(map(str, intraday.ranked_frames(f, 4).collect()))
    assert top(framed) == top(intraday.report_frames(segs))
