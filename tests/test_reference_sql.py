"""Every job against its SQL statement (a different computation in DuckDB),
on the small tables and on the copy with nulls, repeats and odd rows."""

import os

import pytest

from holdlens.plans import daily, daily_sql, intraday, intraday_sql
from holdlens.plans import quality, quality_sql, reconcile, reconcile_sql, risk, risk_sql
from holdlens.sources import ingest, ingest_sql
from holdlens.streaming import positions, positions_sql, scans
from tests.conftest import data_root
from tests.helpers import compare_with_sql

CASES = {
    "daily_concentration": (daily.daily_report, daily_sql.DAILY_CONCENTRATION_SQL),
    "latest_prices": (daily.latest_prices_job, daily_sql.LATEST_PRICES_SQL),
    "position_values": (daily.position_values_job, daily_sql.POSITION_VALUES_SQL),
    "account_totals": (daily.account_totals_job, daily_sql.ACCOUNT_TOTALS_SQL),
    "top_positions": (daily.top_positions_job, daily_sql.TOP_POSITIONS_SQL),
    "daily_top_n_sweep": (daily.daily_top_n_sweep_job, daily_sql.DAILY_TOP_N_SWEEP_SQL),
    "signed_daily_concentration": (daily.signed_daily_concentration_job, daily_sql.SIGNED_DAILY_CONCENTRATION_SQL),
    "unpriced_holdings": (daily.unpriced_holdings_job, daily_sql.UNPRICED_HOLDINGS_SQL),
    "instrument_exposure": (daily.instrument_exposure_job, daily_sql.INSTRUMENT_EXPOSURE_SQL),
    "concentration_changes": (daily.concentration_changes_job, daily_sql.CONCENTRATION_CHANGES_SQL),
    "position_movements": (intraday.position_movements_job, intraday_sql.POSITION_MOVEMENTS_SQL),
    "net_positions": (intraday.net_positions_job, intraday_sql.NET_POSITIONS_SQL),
    "position_history": (intraday.position_history_job, intraday_sql.POSITION_HISTORY_SQL),
    "asof_valuation": (intraday.asof_valuation_job, intraday_sql.ASOF_VALUATION_SQL),
    "minute_snapshots": (intraday.minute_snapshots_job, intraday_sql.MINUTE_SNAPSHOTS_SQL),
    "minute_market_value": (intraday.minute_market_value_job, intraday_sql.MINUTE_MARKET_VALUE_SQL),
    "minute_top_positions": (intraday.minute_top_positions_job, intraday_sql.MINUTE_TOP_POSITIONS_SQL),
    "instrument_weights": (intraday.instrument_weights_job, intraday_sql.INSTRUMENT_WEIGHTS_SQL),
    "interval_join": (intraday.interval_join_job, intraday_sql.INTERVAL_JOIN_SQL),
    "minute_concentration": (intraday.minute_concentration_job, intraday_sql.MINUTE_CONCENTRATION_SQL),
    "hourly_weight": (intraday.hourly_weight_job, intraday_sql.HOURLY_WEIGHT_SQL),
    "hourly_market_value": (intraday.hourly_market_value_job, intraday_sql.HOURLY_MARKET_VALUE_SQL),
    "intraday_hourly_reports": (intraday.intraday_hourly_reports, intraday_sql.INTRADAY_HOURLY_REPORTS_SQL),
    "hourly_reports_aligned": (intraday.hourly_reports_aligned_job, intraday_sql.HOURLY_REPORTS_ALIGNED_SQL),
    "hourly_concentration": (intraday.hourly_concentration_job, intraday_sql.HOURLY_CONCENTRATION_SQL),
    "hourly_average_market_value": (
        intraday.hourly_average_market_value_job,
        intraday_sql.HOURLY_AVERAGE_MARKET_VALUE_SQL,
    ),
    "sliding_hourly_market_value": (
        intraday.sliding_hourly_market_value_job,
        intraday_sql.SLIDING_HOURLY_MARKET_VALUE_SQL,
    ),
    "quote_revalued_market_value": (
        intraday.quote_revalued_market_value_job,
        intraday_sql.QUOTE_REVALUED_MARKET_VALUE_SQL,
    ),
    "hourly_quote_revalued_market_value": (
        intraday.hourly_quote_revalued_market_value_job,
        intraday_sql.HOURLY_QUOTE_REVALUED_MARKET_VALUE_SQL,
    ),
    "holdings_roll_forward": (reconcile.holdings_roll_forward_job, reconcile_sql.HOLDINGS_ROLL_FORWARD_SQL),
    "position_reconciliation": (reconcile.position_reconciliation_job, reconcile_sql.POSITION_RECONCILIATION_SQL),
    "daily_intraday_crosscheck": (reconcile.daily_intraday_crosscheck_job, reconcile_sql.DAILY_INTRADAY_CROSSCHECK_SQL),
    "feed_quality_report": (quality.feed_quality_report_job, quality_sql.FEED_QUALITY_REPORT_SQL),
    "historical_value_at_risk": (risk.historical_value_at_risk_job, risk_sql.HISTORICAL_VALUE_AT_RISK_SQL),
    "quote_lateness": (quality.quote_lateness_job, quality_sql.QUOTE_LATENESS_SQL),
    "stream_latest_prices": (positions.stream_latest_prices_job, positions_sql.LATEST_QUOTES_SQL),
    "stream_quotes_scan": (scans.stream_quotes_scan_job, ingest_sql.QUOTES_INGEST_SQL),
    "quotes_ingest": (ingest.quotes_ingest_job, ingest_sql.QUOTES_INGEST_SQL),
    "holdings_ingest": (ingest.holdings_ingest_job, ingest_sql.HOLDINGS_INGEST_SQL),
}

# The intraday minute grid is large on the odd copy; keep that set to the
# jobs whose output is per position, account-day or hour.
ODD_SKIP = {"minute_snapshots", "minute_top_positions", "instrument_weights", "interval_join"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, name):
    job, sql = CASES[name]
    d = os.path.join(data_root(), "sf0.001")
    compare_with_sql(job(spark, d), d, sql)


@pytest.mark.parametrize("name", sorted(set(CASES) - ODD_SKIP))
def test_odd_tables(spark, name):
    d = os.path.join(data_root(), "odd")
    if not os.path.isdir(d):
        pytest.skip("no odd tables")
    job, sql = CASES[name]
    compare_with_sql(job(spark, d), d, sql)


def test_trades_ingest(spark):
    d = os.path.join(data_root(), "sf0.001")
    df = ingest.trades_ingest_job(spark, d)
    sql = ingest_sql.TRADES_INGEST_SQL.replace(
        "CAST(strptime(ts, '%Y-%m-%d %H:%M:%S') AS DATE) AS trade_date",
        "strftime(strptime(ts, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') AS trade_date",
    )
    compare_with_sql(df.withColumn("trade_date", df.trade_date.cast("string")), d, sql)


def test_quote_lateness_is_carried_between_blocks(spark, monkeypatch):
    d = os.path.join(data_root(), "sf0.001")
    monkeypatch.setattr(quality, "BLOCK_MESSAGES", 50)
    compare_with_sql(quality.quote_lateness_job(spark, d), d, quality_sql.QUOTE_LATENESS_SQL)
