"""Hand-worked results on the small samples."""

import datetime as dt

import pytest

from holdlens.plans import daily, intraday
from tests.samples import (
    DAILY_HOLDINGS,
    DAILY_QUOTES,
    INTRADAY_OPENING,
    INTRADAY_QUOTES,
    INTRADAY_TRADES,
    write_tables,
)

SESSION = "2025-05-09"


@pytest.fixture(scope="module")
def daily_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("daily")), holdings=DAILY_HOLDINGS, quotes=DAILY_QUOTES)


@pytest.fixture(scope="module")
def intraday_dir(spark, tmp_path_factory):
    return write_tables(
        spark,
        str(tmp_path_factory.mktemp("intraday")),
        opening_positions=INTRADAY_OPENING,
        trades=INTRADAY_TRADES,
        quotes=INTRADAY_QUOTES,
    )


@pytest.mark.parametrize("n,weight", [(1, 10000 / 13900), (2, 12400 / 13900), (3, 1.0), (10, 1.0)])
def test_daily_weight(spark, daily_dir, n, weight):
    [row] = daily.daily_report(spark, daily_dir, n).collect()
    assert row.market_value == pytest.approx(13900)
    assert row.top_n_weight == pytest.approx(weight)


def test_daily_scaling_prices_keeps_weight(spark, daily_dir, tmp_path):
    scaled = [(i, p * 3.5, t, d, s) for i, p, t, d, s in DAILY_QUOTES]
    other = write_tables(spark, str(tmp_path), holdings=DAILY_HOLDINGS, quotes=scaled)
    [a] = daily.daily_report(spark, daily_dir).collect()
    [b] = daily.daily_report(spark, other).collect()
    assert b.top_n_weight == pytest.approx(a.top_n_weight)
    assert b.market_value == pytest.approx(a.market_value * 3.5)


def test_final_positions_equal_daily_holdings(spark, intraday_dir):
    net = {r.instrument_id: r.net_volume for r in intraday.net_positions_job(spark, intraday_dir, SESSION).collect()}
    assert net == {h[1]: h[3] for h in DAILY_HOLDINGS}


def test_snapshot_count(spark, intraday_dir):
    assert intraday.minute_snapshots_job(spark, intraday_dir, SESSION).count() == 3 * 870 + 775


def _hour(h, day=9):
    return dt.datetime(2025, 5, day, h) if h < 24 else dt.datetime(2025, 5, day + 1, h - 24)


def test_hourly_reports_default(spark, intraday_dir):
    rows = {r.hour_end: r for r in intraday.intraday_hourly_reports(spark, intraday_dir, SESSION).collect()}
    assert len(rows) == 16
    assert rows[_hour(10)].hourly_market_value is None and rows[_hour(10)].hourly_top_n_weight is None
    assert rows[_hour(11)].hourly_market_value == pytest.approx(628250)
    assert rows[_hour(11)].hourly_top_n_weight == pytest.approx(1.0)
    assert rows[_hour(12)].hourly_market_value == pytest.approx(874200)
    assert rows[_hour(12)].hourly_top_n_weight == pytest.approx(60 / 224)
    for h in range(13, 25):
        assert rows[_hour(h)].hourly_market_value == pytest.approx(894000)
        assert rows[_hour(h)].hourly_top_n_weight == pytest.approx(0.25)
    assert rows[_hour(25)].hourly_market_value == pytest.approx(29800)


def test_hourly_top2_weight(spark, intraday_dir):
    rows = {r.hour_end: r for r in intraday.intraday_hourly_reports(spark, intraday_dir, SESSION, n=2).collect()}
    assert rows[_hour(12)].hourly_top_n_weight == pytest.approx(0.463258, abs=1e-6)
    assert rows[_hour(14)].hourly_top_n_weight == pytest.approx(0.449664, abs=1e-6)


def test_hourly_reports_aligned(spark, intraday_dir):
    rows = {r.hour_end: r for r in intraday.hourly_reports_aligned_job(spark, intraday_dir, SESSION).collect()}
    assert len(rows) == 15
    assert rows[_hour(11)].hourly_market_value == pytest.approx(650250)
    assert rows[_hour(12)].hourly_market_value == pytest.approx(882000)
    assert rows[_hour(12)].hourly_top_n_weight == pytest.approx(0.260870, abs=1e-6)
    assert rows[_hour(24)].hourly_market_value == pytest.approx(894000)


def test_hourly_average_market_value(spark, intraday_dir):
    rows = {r.hour_end: r for r in intraday.hourly_average_market_value_job(spark, intraday_dir, SESSION).collect()}
    assert rows[_hour(13)].avg_market_value == pytest.approx(14900)
