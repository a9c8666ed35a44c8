"""Table writes (partition replacement, idempotent reruns, CSV round trip)
and plan shape (pushdown, no cartesian products, no Python in batch plans)."""

import os
import re
from datetime import datetime

import pytest

from holdlens.plans import daily, intraday, reconcile
from holdlens.sources import ingest, schemas, tables
from tests.conftest import data_root
from tests.samples import  write_tables


def _small():
    return os.path.join(data_root(), "sf0.001")


def test_day_rerun_replaces_only_that_day(spark, tmp_path):
    out = str(tmp_path / "report")
    full = daily.daily_concentration_job(spark, _small(), output=out).toPandas()
    day = daily.daily_concentration_day_job(spark, _small(), day="2026-03-04", output=out).toPandas()
    again = daily.daily_concentration_day_job(spark, _small(), day="2026-03-04", output=out).toPandas()
    after = daily.read_report(spark, out).toPandas()
    key = ["dt", "account_id"]
    assert len(day) == len(again) == len(full[full.dt == "2026-03-04"])
    assert after.sort_values(key).reset_index(drop=True).equals(full.sort_values(key).reset_index(drop=True))


def test_holdings_landing_is_idempotent(spark, tmp_path):
    out = str(tmp_path / "holdings")
    first = ingest.holdings_ingest_job(spark, _small(), output=out).count()
    second = ingest.holdings_ingest_job(spark, _small(), output=out).count()
    assert first == second == spark.read.parquet(os.path.join(_small(), "holdings.parquet")).count()


def test_landing_counts_add_up(spark, tmp_path):
    out = str(tmp_path / "trades")
    typed = ingest.trades_ingest_job(spark, _small(), output=out).count()
    bad = spark.read.parquet(f"{out}/quarantine").count()
    assert typed + bad == spark.read.parquet(os.path.join(_small(), "trades.parquet")).count()
    reasons = {r.reason for r in spark.read.parquet(f"{out}/quarantine").select("reason").distinct().collect()}
    assert reasons and all(reasons)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans(spark):
    jobs = [
        daily.daily_report(spark, _small()),
        intraday.hourly_weight_job(spark, _small()),
        intraday.interval_join_job(spark, _small()),
        reconcile.position_reconciliation_job(spark, _small()),
    ]
    for df in jobs:
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_day_report_reads_only_its_day(spark):
    plan = _plan(daily.daily_report(spark, _small(), day="2026-03-04"))
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt,2026-03-04)" in plan or "EqualTo(dt,2026-03-04)" in plan


def test_daily_top_n_is_limited_before_the_shuffle(spark):
    plan = _plan(daily.daily_report(spark, _small()))
    assert "WindowGroupLimit" in plan


def test_hot_accounts_and_instruments_are_spread_over_tasks(spark):
    """Nothing but merged rows is dealt by account and window, or by instrument and time, alone."""
    dealt = re.findall(r"hashpartitioning\(([^)]*)\)", re.sub(r"#\d+L?", "", _plan(intraday.hourly_weight_job(spark, _small()))))
    keys = [tuple(k for k in d.split(", ") if not k.isdigit()) for d in dealt]
    assert ("account_id", "window_end", "part") in keys
    assert ("instrument_id", "bucket", "__b") in keys
    assert keys.count(("account_id", "window_end")) == 1


def test_valuation_where_one_instrument_has_most_rows(spark):
    """Rows made up for the test: 300 accounts trade one instrument within two minutes."""
    at = lambda s: datetime(2026, 3, 2, 10, s // 60, s % 60)
    changes = [(a, "HOT", at(a % 120), a) for a in range(300)] + [(1, "B", at(5), 7), (2, "C", at(5), 7)]
    quotes = [("HOT", float(k), str(at(s)), "2026-03-02", k) for k, s in enumerate(sorted([*range(3, 120, 2)] * 3))]
    quotes.append(("B", 9.0, "2026-02-27 15:00:00", "2026-02-27", 1000))
    history = spark.createDataFrame(changes, "account_id int, instrument_id string, change_ts timestamp, volume long")
    found = intraday.asof_valuation(history, spark.createDataFrame(quotes, schemas.QUOTES))
    expected = set()
    for account, instrument, ts, volume in changes:
        before = [(q[2], q[4], q[1]) for q in quotes if q[0] == instrument and q[2] <= str(ts)]
        expected.add((account, instrument, volume, max(before)[2] if before else None))
    assert {(r.account_id, r.instrument_id, r.volume, r.price) for r in found.collect()} == expected


@pytest.mark.parametrize("job", [intraday.hourly_quote_revalued_market_value_job, intraday.quote_revalued_market_value_job])
def test_repriced_positions_are_added_up_where_they_are_priced(spark, job):
    """A row per position and price is never sorted or cut into frames: that took most of the disk."""
    frame = job(spark, os.path.join(data_root(), "sf0.001"))
    plan = frame._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan[: plan.index("Join")]
