"""Declared schemas of the raw tables and of the typed (landed) tables.

Every reader binds one of these; nothing is inferred. Times arrive as
``yyyy-MM-dd HH:mm:ss`` text and are parsed once, on landing.
"""

from pyspark.sql import types as T

OPENING_POSITIONS = T.StructType(
    [
        T.StructField("account_id", T.IntegerType()),
        T.StructField("instrument_id", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("volume", T.IntegerType()),
    ]
)

TRADES = T.StructType(
    [
        T.StructField("account_id", T.IntegerType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("instrument_id", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("offset_flag", T.StringType()),
        T.StructField("trade_price", T.DoubleType()),
        T.StructField("trade_volume", T.IntegerType()),
        T.StructField("ts", T.StringType()),
    ]
)

QUOTES = T.StructType(
    [
        T.StructField("instrument_id", T.StringType()),
        T.StructField("last_price", T.DoubleType()),
        T.StructField("ts", T.StringType()),
        T.StructField("dt", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)

HOLDINGS = T.StructType(
    [
        T.StructField("account_id", T.IntegerType()),
        T.StructField("instrument_id", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("volume", T.IntegerType()),
        T.StructField("dt", T.StringType()),
    ]
)

RAW = {
    "opening_positions": OPENING_POSITIONS,
    "trades": TRADES,
    "quotes": QUOTES,
    "holdings": HOLDINGS,
}

# Typed trades after landing: ts parsed, trade_date derived from it.
TYPED_TRADES = T.StructType(
    [f for f in TRADES.fields if f.name != "ts"]
    + [T.StructField("ts", T.TimestampType()), T.StructField("trade_date", T.DateType())]
)

# Typed quotes after landing: ts parsed; dt stays the day folder text.
TYPED_QUOTES = T.StructType(
    [
        T.StructField("instrument_id", T.StringType()),
        T.StructField("last_price", T.DoubleType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("dt", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)

# The hourly report as written to CSV: times as text, partitioned by day.
HOURLY_REPORT_CSV = T.StructType(
    [
        T.StructField("account_id", T.IntegerType()),
        T.StructField("hour_end", T.StringType()),
        T.StructField("hourly_top_n_weight", T.DoubleType()),
        T.StructField("hourly_market_value", T.DoubleType()),
        T.StructField("dt", T.StringType()),
    ]
)

# The daily report table, partitioned by dt (read back as text).
DAILY_REPORT = T.StructType(
    [
        T.StructField("account_id", T.IntegerType()),
        T.StructField("top_n_weight", T.DoubleType()),
        T.StructField("market_value", T.DoubleType()),
        T.StructField("dt", T.StringType()),
    ]
)
