"""Plain SQL (DuckDB dialect) stating the results of the daily queries.

Each constant states what one query returns, over views named after the
input tables (holdings, quotes). They rank with window functions where the
Spark jobs aggregate, so a test comparing both checks two different
computations of the same result.
"""

# Quotes with a valid time, the last one per (dt, instrument), and the
# holdings valued at it.
_PRICED = r"""
WITH q AS (
    SELECT instrument_id, last_price, strptime(ts, '%Y-%m-%d %H:%M:%S') AS ts, dt, seq
    FROM quotes
    WHERE regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND instrument_id IS NOT NULL
),
lp AS (
    SELECT dt, instrument_id, last_price, ts, seq FROM (
        SELECT *, row_number() OVER (PARTITION BY dt, instrument_id ORDER BY ts DESC, seq DESC) AS rn
        FROM q
    ) WHERE rn = 1
),
pv AS (
    SELECT h.dt, h.account_id, h.instrument_id, h.direction, h.volume, lp.last_price,
           h.volume * lp.last_price AS value
    FROM holdings h JOIN lp ON h.dt = lp.dt AND h.instrument_id = lp.instrument_id
)
"""

LATEST_PRICES_SQL = _PRICED + "SELECT dt, instrument_id, last_price, ts, seq FROM lp"

POSITION_VALUES_SQL = _PRICED + "SELECT dt, account_id, instrument_id, volume, last_price, value FROM pv"

UNPRICED_HOLDINGS_SQL = _PRICED + """
SELECT h.dt, h.account_id, h.instrument_id, h.direction, h.volume
FROM holdings h
WHERE NOT EXISTS (SELECT 1 FROM lp WHERE lp.dt = h.dt AND lp.instrument_id = h.instrument_id)
"""

ACCOUNT_TOTALS_SQL = _PRICED + "SELECT dt, account_id, sum(value) AS market_value FROM pv GROUP BY dt, account_id"

TOP_POSITIONS_SQL = _PRICED + """
SELECT dt, account_id, rank, instrument_id, value FROM (
    SELECT dt, account_id, instrument_id, value,
           CAST(row_number() OVER (PARTITION BY dt, account_id
                                   ORDER BY value DESC NULLS LAST, instrument_id) AS INTEGER) AS rank
    FROM pv
) WHERE rank <= 2
"""

_RANKED = """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dt, account_id
                                 ORDER BY value DESC NULLS LAST, instrument_id) AS rk
    FROM pv WHERE account_id IS NOT NULL
)
"""

DAILY_CONCENTRATION_SQL = _PRICED + _RANKED + """
SELECT dt, account_id,
       sum(value) FILTER (WHERE rk <= 2) / nullif(sum(value), 0) AS top_n_weight,
       sum(value) AS market_value
FROM ranked GROUP BY dt, account_id
"""

DAILY_CONCENTRATION_DAY_SQL = _PRICED + _RANKED + """
SELECT dt, account_id,
       sum(value) FILTER (WHERE rk <= 2) / nullif(sum(value), 0) AS top_n_weight,
       sum(value) AS market_value
FROM ranked WHERE dt = '2026-03-04' GROUP BY dt, account_id
"""

DAILY_TOP_N_SWEEP_SQL = _PRICED + _RANKED + """
SELECT r.dt, r.account_id, CAST(n.n AS INTEGER) AS n,
       sum(r.value) FILTER (WHERE r.rk <= n.n) / nullif(sum(r.value), 0) AS top_n_weight
FROM ranked r, range(1, 11) AS n(n)
GROUP BY r.dt, r.account_id, n.n
"""

SIGNED_DAILY_CONCENTRATION_SQL = _PRICED + """,
signed AS (
    SELECT dt, account_id, instrument_id,
           CASE WHEN direction = 'Short' THEN -value ELSE value END AS value
    FROM pv WHERE account_id IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dt, account_id
                                 ORDER BY value DESC NULLS LAST, instrument_id) AS rk
    FROM signed
)
SELECT dt, account_id,
       sum(value) FILTER (WHERE rk <= 2) / nullif(sum(value), 0) AS top_n_weight,
       sum(value) AS market_value
FROM ranked GROUP BY dt, account_id
"""

INSTRUMENT_EXPOSURE_SQL = _PRICED + """
SELECT dt, instrument_id, sum(value) AS total_value, CAST(sum(volume) AS BIGINT) AS total_volume,
       CAST(count(DISTINCT account_id) AS BIGINT) AS holders
FROM pv GROUP BY dt, instrument_id
"""

_REPORT = _PRICED + _RANKED + """,
report AS (
    SELECT dt, account_id,
           sum(value) FILTER (WHERE rk <= 2) / nullif(sum(value), 0) AS top_n_weight,
           sum(value) AS market_value
    FROM ranked GROUP BY dt, account_id
)
"""

CONCENTRATION_CHANGES_SQL = _REPORT + """
SELECT c.account_id, c.dt, p.dt AS prev_dt,
       c.top_n_weight - p.top_n_weight AS weight_change,
       c.market_value - p.market_value AS value_change
FROM report c
JOIN report p ON p.account_id = c.account_id
 AND p.dt = (SELECT max(x.dt) FROM report x WHERE x.account_id = c.account_id AND x.dt < c.dt)
"""
