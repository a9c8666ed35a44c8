"""Writing jobs over two inputs, and edges of the day. All rows are made up."""

import pytest

from holdlens.plans import intraday, quality, reconcile
from holdlens.streaming.common import stream_output, stream_path
from tests import samples


def tables_of(spark, folder, account, **more):
    day = "2026-03-02"
    rows = {
        "opening_positions": [(account, "100001.XQA", "Long", 100)],
        "holdings": [(account, "100001.XQA ", "Long", 100, day), (account, "100001.XQA", "Long", 100, day)],
        "quotes": [("100001.XQA", 20.0, f"{day} 09:31:00", day, 1)],
        "trades": [(account, "O1", "100001.XQA", "Long", "Open", 20.0, 50, f"{day} 10:00:00")],
    }
    return samples.write_tables(spark, folder, **(rows | more))


def test_trade_just_before_midnight_counts_for_its_day(spark, scratch):
    late = [(1, "O1", "100001.XQA", "Long", "Open", 20.0, 100, "2026-03-02 23:59:30")]
    folder = tables_of(spark, scratch, 1, opening_positions=[], trades=late)
    rows = reconcile.daily_intraday_crosscheck_job(spark, folder).collect()
    assert [(r["dt"], r["intraday_market_value"]) for r in rows] == [("2026-03-02", 2000.0)]


def test_empty_feeds_count_zero(spark, scratch):
    rows = quality.feed_quality_report_job(spark, samples.write_tables(spark, scratch)).collect()
    assert [tuple(r) for r in rows] == [("trades", 0, 0, 0, 0, 0), ("quotes", 0, 0, 0, 0, 0)]


def test_stream_folders_do_not_depend_on_the_working_directory(spark, tmp_path, monkeypatch):
    before = stream_output(spark, "s", "hdfs://store/data")
    monkeypatch.chdir(tmp_path)
    assert stream_output(spark, "s", "hdfs://store/data") == before
    (tmp_path / "trades.parquet").touch()
    (tmp_path / "trades.parquet.bak").touch()
    assert [p.name for p in tmp_path.glob(stream_path(str(tmp_path), "trades").rsplit("/", 1)[1])] == ["trades.parquet"]


def test_hourly_sums_need_no_frames(spark, scratch):
    plan = intraday.hourly_market_value_job(spark, tables_of(spark, scratch, 1))._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" not in plan and "collect_set" not in plan
