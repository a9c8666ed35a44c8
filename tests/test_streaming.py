"""Streams against their batch forms: split input, late rows, restart."""

import os
import shutil
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdlens.plans import intraday
from holdlens.sources import schemas
from holdlens.sources.ingest import typed_trades
from holdlens.streaming import intraday as streaming
from holdlens.streaming import positions, scans
from tests.conftest import data_root
from tests.helpers import assert_same_rows
from tests.samples import write_split


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Every stateful step opens a store per partition, which small tables don't need."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _copy_table(src: str, dst: str, name: str) -> None:
    source, target = os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet")
    if os.path.isdir(source):
        shutil.copytree(source, target)
    else:
        shutil.copy(source, target)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def split_dir(spark, tmp_path_factory):
    src = os.path.join(data_root(), "sf0.001")
    folder = str(tmp_path_factory.mktemp("split"))
    for name in ("trades", "quotes"):
        write_split(spark, src, folder, name, 4)
    _copy_table(src, folder, "opening_positions")
    return folder


def test_trades_scan_split(spark, split_dir, tmp_path):
    out = scans.stream_trades_scan_job(spark, split_dir, output=str(tmp_path), max_files_per_trigger=1)
    raw = spark.read.parquet(os.path.join(split_dir, "trades.parquet"))
    _same(out, typed_trades(raw))


def test_net_positions_split_and_late_rows_kept(spark, split_dir, tmp_path):
    out = positions.stream_net_positions_job(spark, split_dir, output=str(tmp_path), max_files_per_trigger=1)
    _same(out, intraday.net_positions_job(spark, split_dir))


def test_upsert_split_equals_net_positions(spark, split_dir, tmp_path):
    out = positions.current_positions_upsert_job(spark, split_dir, output=str(tmp_path), max_files_per_trigger=1)
    _same(out, intraday.net_positions_job(spark, split_dir))


def _alike(a, b):
    """Equal rows; doubles may differ by the order in which they were added."""
    a = a.toPandas()
    assert_same_rows(a, b.toPandas()[a.columns])


@pytest.fixture(scope="module")
def ordered_dir(spark, tmp_path_factory):
    """The small feeds in order of time, as four files each: nothing is late."""
    src = os.path.join(data_root(), "sf0.001")
    by_time, folder = (str(tmp_path_factory.mktemp(name)) for name in ("by-time", "ordered"))
    for name in ("trades", "quotes"):
        pq.write_table(pq.read_table(os.path.join(src, f"{name}.parquet")).sort_by("ts"), os.path.join(by_time, f"{name}.parquet"))
        write_split(spark, by_time, folder, name, 4)
    _copy_table(src, folder, "opening_positions")
    return folder


@pytest.mark.parametrize(
    "name, batch",
    [
        ("asof_valuation", intraday.asof_valuation_job),
        ("minute_snapshots", intraday.minute_snapshots_job),
        ("minute_market_value", intraday.minute_market_value_job),
        ("minute_top_positions", intraday.minute_top_positions_job),
        ("interval_join", intraday.interval_join_job),
        ("hourly_market_value", intraday.hourly_market_value_job),
    ],
)
def test_whole_feed_at_once_equals_batch(spark, name, batch, tmp_path):
    d = os.path.join(data_root(), "sf0.001")
    _alike(getattr(streaming, f"stream_{name}_job")(spark, d, output=str(tmp_path)), batch(spark, d))


def test_split_feeds_in_order_equal_batch(spark, ordered_dir, tmp_path):
    found = streaming.stream_hourly_metrics_job(spark, ordered_dir, output=str(tmp_path), max_files_per_trigger=1)
    _alike(found, intraday.intraday_hourly_reports(spark, ordered_dir))
    assert streaming.late_rows(spark, str(tmp_path)).count() == 0


def test_restart_has_no_lost_or_repeated_rows(spark, ordered_dir, tmp_path):
    partial = str(tmp_path / "input")
    os.makedirs(partial)
    _copy_table(ordered_dir, partial, "opening_positions")
    for name in ("trades", "quotes"):
        os.makedirs(os.path.join(partial, f"{name}.parquet"))

    def add(k0, k1):
        for name in ("trades", "quotes"):
            for file in sorted(os.listdir(os.path.join(ordered_dir, f"{name}.parquet")))[k0:k1]:
                shutil.copy(os.path.join(ordered_dir, f"{name}.parquet", file), os.path.join(partial, f"{name}.parquet", file))

    out = str(tmp_path / "out")
    add(0, 2)
    first = streaming.stream_hourly_metrics_job(spark, partial, output=out, input_ended=False)
    written = spark.createDataFrame(first.collect(), first.schema)
    add(2, 4)
    restarted = streaming.stream_hourly_metrics_job(spark, partial, output=out)
    _alike(restarted, intraday.intraday_hourly_reports(spark, ordered_dir))
    assert written.count() > 0 and written.exceptAll(restarted).count() == 0


def _feed(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.RAW[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def _trade(account, instrument, volume, ts):
    return account, "O1", instrument, "Long", "Open", 5.0, volume, ts


def _quote(instrument, price, ts, seq):
    return instrument, price, ts, "2026-03-02", seq


def test_late_rows_are_dropped_and_counted(spark, tmp_path):
    """Rows made up for the test: five seconds behind is in time, more is late."""
    folder, out = str(tmp_path), str(tmp_path / "out")
    _feed(spark, folder, "opening_positions", [])
    run = lambda ended: streaming.stream_asof_valuation_job(spark, folder, output=out, input_ended=ended)
    _feed(spark, folder, "trades", [_trade(1, "A", 100, "2026-03-02 10:00:00"), _trade(1, "A", 1, None)])
    _feed(spark, folder, "quotes", [_quote("A", 2.0, "2026-03-02 09:59:00", 1), _quote("B", 7.0, "2026-03-02 10:00:00", 2)])
    assert run(False).count() == 0
    _feed(spark, folder, "trades", [_trade(2, "A", 10, "2026-03-02 09:59:55"), _trade(2, "A", 50, "2026-03-02 10:30:00")])
    _feed(spark, folder, "quotes", [_quote("B", 8.0, "2026-03-02 10:30:00", 4)])
    assert [r.volume for r in run(False).orderBy("change_ts").collect()] == [10, 100]
    _feed(spark, folder, "trades", [_trade(2, "A", 7, "2026-03-02 10:00:01"), _trade(2, "A", 5, "2026-03-02 11:00:00")])
    _feed(spark, folder, "quotes", [_quote("A", 9.0, "2026-03-02 10:00:01", 5), _quote("A", 3.0, "2026-03-02 11:00:00", 6)])
    found = [(r.account_id, r.volume, r.value) for r in run(True).orderBy("change_ts").collect()]
    assert found == [(2, 10, 20.0), (1, 100, 200.0), (2, 60, 120.0), (2, 65, 195.0)]
    assert sum(r.dropped for r in streaming.late_rows(spark, out).collect()) == 2


def test_heartbeat_moves_a_quiet_feed_on(spark, tmp_path):
    """Rows made up for the test: one fill, then only quotes."""
    folder, out = str(tmp_path), str(tmp_path / "out")
    _feed(spark, folder, "opening_positions", [(3, "A", "Long", 10)])
    _feed(spark, folder, "trades", [_trade(1, "A", 100, "2026-03-02 10:00:00")])
    _feed(spark, folder, "quotes", [_quote("A", 2.0, "2026-03-02 09:00:00", 1), _quote("A", 3.0, "2026-03-02 12:00:00", 2)])
    run = lambda: streaming.stream_hourly_market_value_job(spark, folder, output=out, input_ended=False)
    assert [r.hour_end.hour for r in run().collect()] == [10]
    streaming.heartbeat(spark, out, datetime(2026, 3, 2, 11, 30, tzinfo=timezone.utc))
    # Account 3 is priced from 09:31, account 1 from 10:01; labels are a minute later.
    expected = {(3, 10): 20.0 * 28, (3, 11): 20.0 * 60, (1, 11): 200.0 * 58}
    assert {(r.account_id, r.hour_end.hour): r.hourly_market_value for r in run().collect()} == expected


def test_results_of_other_sessions_are_kept_apart(spark, tmp_path):
    """Rows made up for the test: the same opening position on two session dates."""
    folder = str(tmp_path)
    _feed(spark, folder, "opening_positions", [(3, "A", "Long", 10)])
    _feed(spark, folder, "trades", [])
    _feed(spark, folder, "quotes", [])
    for day in ("2026-02-27", "2026-03-02"):
        found = positions.stream_net_positions_job(spark, folder, session_date=day).collect()
        assert [str(r.last_ts.date()) for r in found] == [day]
        found = streaming.stream_asof_valuation_job(spark, folder, session_date=day).collect()
        assert [str(r.change_ts.date()) for r in found] == [day]


@pytest.mark.parametrize("plan", [streaming.position_minutes, streaming.account_frames, streaming.hourly_reports])
def test_results_leave_the_step_that_holds_the_positions(spark, tmp_path, plan):
    """Two steps keep state. No quote, frame or list of positions is kept in a store of its own on the way."""
    streaming.heartbeat(spark, str(tmp_path), datetime(2026, 3, 2, tzinfo=timezone.utc))
    stream = plan(streaming.valued_changes(spark, os.path.join(data_root(), "sf0.001"), str(tmp_path)))
    steps = stream._jdf.queryExecution().analyzed().toString()
    assert steps.count("TransformWithState") == 2 and "Aggregate" not in steps
