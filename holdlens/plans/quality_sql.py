"""Plain SQL (DuckDB dialect) stating the results of the feed quality jobs."""

_VALID_TS = r"""(regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"""

FEED_QUALITY_REPORT_SQL = f"""
SELECT 'trades' AS source,
       CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE ts IS NULL OR NOT {_VALID_TS}) AS BIGINT) AS invalid_ts_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trades)) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE instrument_id IS NULL OR account_id IS NULL) AS BIGINT) AS null_key_rows,
       CAST(count(*) FILTER (WHERE trade_volume IS NULL) AS BIGINT) AS null_value_rows
FROM trades
UNION ALL
SELECT 'quotes',
       CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE ts IS NULL OR NOT {_VALID_TS}) AS BIGINT),
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM quotes)) AS BIGINT),
       CAST(count(*) FILTER (WHERE instrument_id IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE last_price IS NULL) AS BIGINT)
FROM quotes
"""

QUOTE_LATENESS_SQL = f"""
WITH messages AS (
  SELECT DISTINCT instrument_id, seq, epoch(strptime(ts, '%Y-%m-%d %H:%M:%S')) AS quoted
  FROM quotes WHERE instrument_id IS NOT NULL AND {_VALID_TS}
), lags AS (
  SELECT instrument_id, greatest(coalesce(
    max(quoted) OVER (PARTITION BY instrument_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - quoted, 0), 0) AS lag
  FROM messages
)
SELECT instrument_id, count(*) AS messages, count(*) FILTER (WHERE lag > 0) AS out_of_order,
       count(*) FILTER (WHERE lag > 5) AS late_messages, CAST(max(lag) AS BIGINT) AS max_lag_seconds
FROM lags GROUP BY instrument_id
"""
