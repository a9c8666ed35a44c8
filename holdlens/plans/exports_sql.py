"""Plain SQL (DuckDB dialect) stating what readers of the CSV deliveries get."""

from holdlens.plans.intraday_sql import INTRADAY_HOURLY_REPORTS_SQL

REPORT_CSV_EXPORT_SQL = (
    "SELECT account_id, strftime(hour_end, '%Y-%m-%d %H:%M:%S') AS hour_end, hourly_top_n_weight, "
    "hourly_market_value, strftime(hour_end, '%Y-%m-%d') AS dt FROM ("
    + INTRADAY_HOURLY_REPORTS_SQL
    + ")"
)

TRADES_CSV_SQL = "SELECT * FROM trades"

QUOTES_CSV_SQL = "SELECT * FROM quotes"
