"""Quality of the feeds: unusable and repeated rows, and how late quotes arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdlens.functions import parse_time
from holdlens.sources import tables

# Feed sequence numbers of one instrument that a task looks through at once.
BLOCK_MESSAGES = 1 << 16
STREAM_DELAY_SECONDS = 5


def feed_quality(df: DataFrame, source: str, key_cols: list[str], value_col: str) -> DataFrame:
    """Exact counts for one feed.

    ``repeated_rows`` counts every copy of a row beyond the first, where
    NULL equals NULL; it is a grouping on all columns, pre-aggregated on the
    map side, so only distinct rows are shuffled.
    """
    null_key = F.lit(False)
    for c in key_cols:
        null_key = null_key | F.col(c).isNull()
    per_row = df.groupBy(*df.columns).agg(
        F.count(F.lit(1)).alias("copies"),
    ).select(
        "copies",
        parse_time("ts").isNull().alias("bad_ts"),
        null_key.alias("null_key"),
        F.col(value_col).isNull().alias("null_value"),
    )

    def total(count) -> Column:
        return F.coalesce(F.sum(count), F.lit(0)).cast("long")  # an empty feed counts 0

    def count_if(flag: str):
        return total(F.when(F.col(flag), F.col("copies")).otherwise(0))

    return per_row.agg(
        total(F.col("copies")).alias("total_rows"),
        count_if("bad_ts").alias("invalid_ts_rows"),
        total(F.col("copies") - 1).alias("repeated_rows"),
        count_if("null_key").alias("null_key_rows"),
        count_if("null_value").alias("null_value_rows"),
    ).select(F.lit(source).alias("source"), "*")


def feed_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = feed_quality(tables.trades(spark, data_dir), "trades", ["instrument_id", "account_id"], "trade_volume")
    quotes = feed_quality(tables.quotes(spark, data_dir), "quotes", ["instrument_id"], "last_price")
    return trades.unionByName(quotes)


def quote_lateness(quotes: DataFrame, delay_seconds: int = STREAM_DELAY_SECONDS) -> DataFrame:
    """How far each instrument's quotes arrive behind newer ones.

    A message's lag is the time by which the newest earlier message of its
    instrument is ahead of it. Messages more than ``delay_seconds`` behind are
    those a stream with that watermark may lose. Repeated messages count once.

    The newest time so far is found within blocks of the feed and carried from
    block to block, so a widely quoted instrument is spread over tasks.
    """
    block = F.floor(F.col("seq") / F.lit(BLOCK_MESSAGES))
    messages = tables.valid_quotes(quotes).where("instrument_id IS NOT NULL").select(
        "instrument_id", "seq", F.unix_seconds("ts").alias("at"), block.alias("block")
    ).distinct()
    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    newest = messages.groupBy("instrument_id", "block").agg(F.max("at").alias("newest")).select(
        "instrument_id", "block", F.max("newest").over(before("instrument_id", "block")).alias("carried")
    )
    within = messages.withColumn("within", F.max("at").over(before("instrument_id", "block", "seq")))
    lag = F.greatest(F.col("within"), F.col("carried")) - F.col("at")
    lags = within.join(newest, ["instrument_id", "block"]).withColumn("lag", F.greatest(F.coalesce(lag, F.lit(0)), F.lit(0)))
    return lags.groupBy("instrument_id").agg(
        F.count("lag").alias("messages"),
        F.count_if(F.col("lag") > 0).alias("out_of_order"),
        F.count_if(F.col("lag") > delay_seconds).alias("late_messages"),
        F.max("lag").alias("max_lag_seconds"),
    )


def quote_lateness_job(spark: SparkSession, data_dir: str, delay_seconds: int = STREAM_DELAY_SECONDS) -> DataFrame:
    return quote_lateness(tables.quotes(spark, data_dir), delay_seconds)
