"""Plain SQL (DuckDB dialect) stating the results of roll-forward, reconciliation and the
daily/intraday cross-check. Session date 2026-03-02."""

from holdlens.plans.daily_sql import DAILY_CONCENTRATION_SQL
from holdlens.plans.intraday_sql import _SNAPSHOTS, _VALUED

_ROLLED = _VALUED + """,
days AS (
    SELECT CAST(g.d AS DATE) AS d
    FROM generate_series(TIMESTAMP '2026-03-02',
                         (SELECT max(CAST(ts AS DATE)) FROM tr)::TIMESTAMP, INTERVAL 1 DAY) AS g(d)
),
rolled AS (
    SELECT strftime(days.d, '%Y-%m-%d') AS dt, mv.account_id, mv.instrument_id,
           CAST(sum(mv.signed_volume) AS BIGINT) AS eod_volume
    FROM mv JOIN days ON CAST(mv.ts AS DATE) <= days.d
    GROUP BY days.d, mv.account_id, mv.instrument_id
)
"""

HOLDINGS_ROLL_FORWARD_SQL = _ROLLED + "SELECT dt, account_id, instrument_id, eod_volume FROM rolled"

POSITION_RECONCILIATION_SQL = _ROLLED + """,
reported AS (
    SELECT dt, account_id, instrument_id,
           CAST(sum(CASE WHEN direction = 'Short' THEN -coalesce(volume, 0) ELSE coalesce(volume, 0) END) AS BIGINT)
           AS reported_volume
    FROM holdings WHERE account_id IS NOT NULL AND instrument_id IS NOT NULL
    GROUP BY ALL
),
computed AS (
    SELECT dt, account_id, instrument_id, coalesce(eod_volume, 0) AS computed_volume
    FROM rolled WHERE dt IN (SELECT dt FROM holdings)
),
both_sides AS (
    SELECT coalesce(r.dt, c.dt) AS dt, coalesce(r.account_id, c.account_id) AS account_id,
           coalesce(r.instrument_id, c.instrument_id) AS instrument_id,
           CAST(coalesce(r.reported_volume, 0) AS BIGINT) AS reported_volume,
           CAST(coalesce(c.computed_volume, 0) AS BIGINT) AS computed_volume
    FROM reported r FULL OUTER JOIN computed c
      ON r.dt = c.dt AND r.account_id = c.account_id AND r.instrument_id = c.instrument_id
)
SELECT dt, account_id, instrument_id, reported_volume, computed_volume,
       reported_volume - computed_volume AS difference
FROM both_sides WHERE reported_volume <> computed_volume
"""

DAILY_INTRADAY_CROSSCHECK_SQL = _SNAPSHOTS + """,
dly AS (""" + DAILY_CONCENTRATION_SQL + """),
intra AS (
    SELECT strftime(minute_ts - INTERVAL 1 DAY, '%Y-%m-%d') AS dt, account_id, market_value
    FROM mmv WHERE minute_ts = date_trunc('day', minute_ts) + INTERVAL 1 MINUTE
)
SELECT coalesce(d.dt, i.dt) AS dt, coalesce(d.account_id, i.account_id) AS account_id,
       d.market_value AS daily_market_value, i.market_value AS intraday_market_value,
       d.market_value - i.market_value AS difference
FROM dly d FULL OUTER JOIN intra i ON d.dt = i.dt AND d.account_id = i.account_id
"""
