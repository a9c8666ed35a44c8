"""Plain SQL (DuckDB dialect) stating the results of the landing jobs."""

_VALID_TS = r"""regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL"""

TRADES_INGEST_SQL = f"""
SELECT account_id, order_id, instrument_id, direction, offset_flag, trade_price, trade_volume,
       strptime(ts, '%Y-%m-%d %H:%M:%S') AS ts,
       CAST(strptime(ts, '%Y-%m-%d %H:%M:%S') AS DATE) AS trade_date
FROM trades WHERE {_VALID_TS}
"""

QUOTES_INGEST_SQL = f"""
SELECT instrument_id, last_price, strptime(ts, '%Y-%m-%d %H:%M:%S') AS ts, dt, seq
FROM quotes WHERE {_VALID_TS}
"""

HOLDINGS_INGEST_SQL = "SELECT account_id, instrument_id, direction, volume, dt FROM holdings"
