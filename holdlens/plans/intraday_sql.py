"""Plain SQL (DuckDB dialect) stating the results of the intraday queries.

Over views named opening_positions, trades and quotes. Unlike the Spark
jobs, which keep snapshots as segments and frames, these build the full
minute grid with ``generate_series`` and value it with ``ASOF JOIN``, so a
test comparing both checks two different computations.
Session date 2026-03-02, opening time 09:30:00, N = 10.
"""

# Movements, position history, as-of valuation.
_VALUED = r"""
WITH tr AS (
    SELECT account_id, instrument_id, direction, trade_volume,
           strptime(ts, '%Y-%m-%d %H:%M:%S') AS ts
    FROM trades
    WHERE regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
movements AS (
    SELECT account_id, instrument_id, TIMESTAMP '2026-03-02 09:30:00' AS ts,
           volume AS signed_volume, 'opening' AS source
    FROM opening_positions
    UNION ALL
    SELECT account_id, instrument_id, ts,
           CASE WHEN direction = 'Long' THEN trade_volume
                WHEN direction = 'Short' THEN -trade_volume ELSE 0 END,
           'trade'
    FROM tr
),
mv AS (SELECT * FROM movements WHERE account_id IS NOT NULL AND instrument_id IS NOT NULL),
ordered AS (
    SELECT *, max(ts) OVER (PARTITION BY account_id, instrument_id
                            ORDER BY CASE WHEN source = 'opening' THEN 0 ELSE 1 END, ts
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS change_ts
    FROM mv
),
deltas AS (
    SELECT account_id, instrument_id, change_ts, sum(signed_volume) AS d
    FROM ordered GROUP BY account_id, instrument_id, change_ts
),
hist AS (
    SELECT account_id, instrument_id, change_ts,
           CAST(sum(d) OVER (PARTITION BY account_id, instrument_id ORDER BY change_ts
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS volume
    FROM deltas
),
qv AS (
    SELECT instrument_id, last_price, strptime(ts, '%Y-%m-%d %H:%M:%S') AS ts, seq
    FROM quotes
    WHERE regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND instrument_id IS NOT NULL
),
qd AS (
    SELECT instrument_id, ts, last_price FROM (
        SELECT *, row_number() OVER (PARTITION BY instrument_id, ts ORDER BY seq DESC) AS rn FROM qv
    ) WHERE rn = 1
),
val AS (
    SELECT h.account_id, h.instrument_id, h.change_ts, h.volume, q.last_price AS price,
           h.volume * q.last_price AS value
    FROM hist h ASOF LEFT JOIN qd q
      ON h.instrument_id = q.instrument_id AND h.change_ts >= q.ts
)
"""

# The full minute grid of snapshots: per position and day with a change,
# every minute T in (first change, next midnight], valued at the latest
# non-NULL valuation of that day before T.
_SNAPSHOTS = _VALUED + """,
firsts AS (
    SELECT account_id, instrument_id, date_trunc('day', change_ts) AS day, min(change_ts) AS fc
    FROM val GROUP BY ALL
),
grid AS (
    SELECT f.account_id, f.instrument_id, f.day, g.t AS snapshot_time
    FROM firsts f,
         generate_series(date_trunc('minute', f.fc) + INTERVAL 1 MINUTE,
                         f.day + INTERVAL 1 DAY, INTERVAL 1 MINUTE) AS g(t)
),
priced AS (
    SELECT account_id, instrument_id, date_trunc('day', change_ts) AS day, change_ts, value
    FROM val WHERE value IS NOT NULL
),
snap AS (
    SELECT g.account_id, g.instrument_id, g.snapshot_time, p.value AS snapshot_value
    FROM grid g ASOF LEFT JOIN priced p
      ON g.account_id = p.account_id AND g.instrument_id = p.instrument_id
     AND g.day = p.day AND g.snapshot_time > p.change_ts
),
labelled AS (
    SELECT account_id, instrument_id, snapshot_time + INTERVAL 1 MINUTE AS minute_ts, snapshot_value
    FROM snap
),
mmv AS (
    SELECT account_id, minute_ts, sum(snapshot_value) AS market_value,
           CAST(count(snapshot_value) AS BIGINT) AS priced_positions
    FROM labelled GROUP BY account_id, minute_ts
),
top AS (
    SELECT * FROM (
        SELECT account_id, minute_ts, instrument_id, snapshot_value,
               CAST(row_number() OVER (PARTITION BY account_id, minute_ts
                                       ORDER BY snapshot_value DESC NULLS LAST, instrument_id) AS INTEGER) AS rank
        FROM labelled
    ) WHERE rank <= 10
),
weights AS (
    SELECT t.account_id, t.minute_ts, t.instrument_id, t.rank, t.snapshot_value,
           t.snapshot_value / nullif(m.market_value, 0) AS weight
    FROM top t JOIN mmv m ON t.account_id = m.account_id AND t.minute_ts = m.minute_ts
)
"""

POSITION_MOVEMENTS_SQL = _VALUED + """
SELECT account_id, instrument_id, ts, CAST(signed_volume AS INTEGER) AS signed_volume, source FROM mv
"""

NET_POSITIONS_SQL = _VALUED + """
SELECT account_id, instrument_id, CAST(sum(signed_volume) AS BIGINT) AS net_volume, max(ts) AS last_ts
FROM mv GROUP BY account_id, instrument_id
"""

POSITION_HISTORY_SQL = _VALUED + "SELECT account_id, instrument_id, change_ts, volume FROM hist"

ASOF_VALUATION_SQL = _VALUED + "SELECT account_id, instrument_id, change_ts, volume, price, value FROM val"

MINUTE_SNAPSHOTS_SQL = _SNAPSHOTS + "SELECT account_id, instrument_id, snapshot_time, snapshot_value FROM snap"

MINUTE_MARKET_VALUE_SQL = _SNAPSHOTS + "SELECT account_id, minute_ts, market_value, priced_positions FROM mmv"

MINUTE_TOP_POSITIONS_SQL = _SNAPSHOTS + "SELECT account_id, minute_ts, rank, instrument_id, snapshot_value FROM top"

INSTRUMENT_WEIGHTS_SQL = _SNAPSHOTS + "SELECT account_id, minute_ts, instrument_id, weight FROM weights"

MINUTE_CONCENTRATION_SQL = _SNAPSHOTS + """
SELECT m.account_id, m.minute_ts,
       (SELECT sum(t.snapshot_value) FROM top t
         WHERE t.account_id = m.account_id AND t.minute_ts = m.minute_ts) / nullif(m.market_value, 0)
       AS concentration
FROM mmv m
"""

INTERVAL_JOIN_SQL = _SNAPSHOTS + """
SELECT t.account_id, t.minute_ts AS top_minute_ts, t.rank, t.instrument_id, t.snapshot_value,
       m.minute_ts AS mv_minute_ts, m.market_value
FROM top t JOIN mmv m
  ON t.account_id = m.account_id
 AND m.minute_ts BETWEEN t.minute_ts - INTERVAL 1 SECOND AND t.minute_ts + INTERVAL 1 SECOND
"""

HOURLY_WEIGHT_SQL = _SNAPSHOTS + """
SELECT account_id, date_trunc('hour', minute_ts) + INTERVAL 1 HOUR AS hour_end,
       avg(weight) AS hourly_top_n_weight
FROM weights GROUP BY ALL
"""

HOURLY_MARKET_VALUE_SQL = _SNAPSHOTS + """
SELECT account_id, date_trunc('hour', minute_ts) + INTERVAL 1 HOUR AS hour_end,
       sum(market_value) AS hourly_market_value
FROM mmv GROUP BY ALL
"""

INTRADAY_HOURLY_REPORTS_SQL = _SNAPSHOTS + """
SELECT m.account_id, m.hour_end, w.hourly_top_n_weight, m.hourly_market_value
FROM (SELECT account_id, date_trunc('hour', minute_ts) + INTERVAL 1 HOUR AS hour_end,
             sum(market_value) AS hourly_market_value
      FROM mmv GROUP BY ALL) m
LEFT JOIN (SELECT account_id, date_trunc('hour', minute_ts) + INTERVAL 1 HOUR AS hour_end,
                  avg(weight) AS hourly_top_n_weight
           FROM weights GROUP BY ALL) w
  ON m.account_id = w.account_id AND m.hour_end = w.hour_end
"""

HOURLY_REPORTS_ALIGNED_SQL = _SNAPSHOTS + """
SELECT m.account_id, m.hour_end, w.hourly_top_n_weight, m.hourly_market_value
FROM (SELECT account_id, date_trunc('hour', minute_ts - INTERVAL 2 MINUTE) + INTERVAL 1 HOUR AS hour_end,
             sum(market_value) AS hourly_market_value
      FROM mmv GROUP BY ALL) m
LEFT JOIN (SELECT account_id, date_trunc('hour', minute_ts - INTERVAL 2 MINUTE) + INTERVAL 1 HOUR AS hour_end,
                  avg(weight) AS hourly_top_n_weight
           FROM weights GROUP BY ALL) w
  ON m.account_id = w.account_id AND m.hour_end = w.hour_end
"""

HOURLY_CONCENTRATION_SQL = _SNAPSHOTS + """,
conc AS (
    SELECT m.account_id, m.minute_ts,
           (SELECT sum(t.snapshot_value) FROM top t
             WHERE t.account_id = m.account_id AND t.minute_ts = m.minute_ts) / nullif(m.market_value, 0)
           AS concentration
    FROM mmv m
)
SELECT account_id, date_trunc('hour', minute_ts) + INTERVAL 1 HOUR AS hour_end,
       avg(concentration) AS hourly_concentration
FROM conc GROUP BY ALL
"""

HOURLY_AVERAGE_MARKET_VALUE_SQL = _SNAPSHOTS + """
SELECT account_id, date_trunc('hour', minute_ts) + INTERVAL 1 HOUR AS hour_end,
       avg(market_value) AS avg_market_value
FROM mmv GROUP BY ALL
"""

SLIDING_HOURLY_MARKET_VALUE_SQL = _SNAPSHOTS + """
SELECT m.account_id, e.window_end, sum(m.market_value) AS rolling_market_value
FROM mmv m,
     LATERAL (SELECT time_bucket(INTERVAL 15 MINUTE, m.minute_ts) + INTERVAL 15 MINUTE * k AS window_end
              FROM range(1, 5) AS r(k)) e
GROUP BY m.account_id, e.window_end
"""

# Every snapshot minute repriced: volume of the latest change before T,
# price of the newest quote before T (any day).
_REVALUED = _SNAPSHOTS + """,
qs AS (
    SELECT instrument_id, ts, last_price FROM (
        SELECT *, row_number() OVER (PARTITION BY instrument_id, ts ORDER BY seq DESC) AS rn FROM qv
    ) WHERE rn = 1
),
gv AS (
    SELECT g.account_id, g.instrument_id, g.snapshot_time, h.volume
    FROM grid g ASOF LEFT JOIN hist h
      ON g.account_id = h.account_id AND g.instrument_id = h.instrument_id
     AND g.snapshot_time > h.change_ts
),
gp AS (
    SELECT v.account_id, v.snapshot_time, v.volume * q.last_price AS value
    FROM gv v ASOF LEFT JOIN qs q
      ON v.instrument_id = q.instrument_id AND v.snapshot_time > q.ts
),
rmv AS (
    SELECT account_id, snapshot_time + INTERVAL 1 MINUTE AS minute_ts, sum(value) AS market_value
    FROM gp GROUP BY ALL
)
"""

QUOTE_REVALUED_MARKET_VALUE_SQL = _REVALUED + "SELECT account_id, minute_ts, market_value FROM rmv"

HOURLY_QUOTE_REVALUED_MARKET_VALUE_SQL = _REVALUED + """
SELECT account_id, date_trunc('hour', minute_ts) + INTERVAL 1 HOUR AS hour_end,
       sum(market_value) AS hourly_market_value
FROM rmv GROUP BY ALL
"""
