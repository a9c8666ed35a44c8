"""Plain SQL (DuckDB dialect) stating the final state of the price stream."""

LATEST_QUOTES_SQL = r"""
SELECT instrument_id, last_price, strptime(ts, '%Y-%m-%d %H:%M:%S') AS ts, seq
FROM quotes
WHERE instrument_id IS NOT NULL AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY instrument_id ORDER BY strptime(ts, '%Y-%m-%d %H:%M:%S') DESC, seq DESC) = 1
"""
