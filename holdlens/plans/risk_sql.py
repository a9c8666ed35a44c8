"""Plain SQL (DuckDB dialect) stating the results of the risk jobs.

Over views named holdings and quotes. It looks up both prices of every
instrument and hour by ``ASOF JOIN``, where the Spark job compares neighbouring
hours.
"""

from holdlens.plans.daily_sql import _PRICED

HISTORICAL_VALUE_AT_RISK_SQL = _PRICED + r""",
usable AS (
    SELECT instrument_id, strptime(ts, '%Y-%m-%d %H:%M:%S') AS quoted, arg_max(last_price, seq) AS price
    FROM quotes
    WHERE regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND instrument_id IS NOT NULL AND last_price > 0
    GROUP BY ALL
),
hours AS (SELECT DISTINCT date_trunc('hour', quoted) AS hour FROM usable),
grid AS (
    SELECT instrument_id, hour, hour + INTERVAL 1 HOUR AS hour_end
    FROM (SELECT DISTINCT instrument_id FROM usable), hours
),
moves AS (
    SELECT g.instrument_id, g.hour, coalesce(e.price / s.price - 1, 0) AS move
    FROM grid g
    ASOF LEFT JOIN usable s ON s.instrument_id = g.instrument_id AND s.quoted < g.hour
    ASOF LEFT JOIN usable e ON e.instrument_id = g.instrument_id AND e.quoted < g.hour_end
),
valued AS (
    SELECT dt, account_id, instrument_id, CASE WHEN direction = 'Short' THEN -value ELSE value END AS value
    FROM pv WHERE account_id IS NOT NULL AND value IS NOT NULL
),
losses AS (
    SELECT v.dt, v.account_id, h.hour, -sum(v.value * coalesce(m.move, 0)) AS loss
    FROM valued v
    JOIN hours h ON strftime(h.hour, '%Y-%m-%d') <= v.dt
    LEFT JOIN moves m ON m.instrument_id = v.instrument_id AND m.hour = h.hour
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dt, account_id ORDER BY loss) AS place,
           count(*) OVER (PARTITION BY dt, account_id) AS scenarios
    FROM losses
)
SELECT dt, account_id, scenarios,
       max(loss) FILTER (WHERE place = (95 * scenarios + 99) // 100) AS value_at_risk,
       max(loss) AS worst_loss
FROM ranked GROUP BY dt, account_id, scenarios
"""
