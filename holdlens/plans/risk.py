"""What accounts could lose, judged by replaying past price moves.

Every clock hour with quotes is a scenario: each instrument moves as it did in
that hour. An account's loss in a scenario is what its holdings of the day
would have lost. The value at risk is a high percentile of these losses.

Plan shape: quotes shrink to one closing price per instrument and hour, and
these to one list of moves per instrument. Holdings are joined with the lists,
and losses are summed per account and hour before they are shuffled, so a
widely held instrument or a large account sends few rows. An account's list of
losses has one number per hour of history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdlens.plans.daily import latest_prices, valued_holdings
from holdlens.sources import tables

CONFIDENCE = 95


def hourly_moves(quotes: DataFrame) -> DataFrame:
    """Relative price change of each instrument in each hour in which it was quoted.

    An hour's price is its last one above 0, a tie going to the higher seq. The
    first hour of an instrument has no move (0).
    """
    priced = tables.valid_quotes(quotes).where("instrument_id IS NOT NULL AND last_price > 0")
    closing = priced.groupBy("instrument_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.max(F.struct("ts", "seq", "last_price"))["last_price"].alias("price")
    )
    before = F.lag("price").over(Window.partitionBy("instrument_id").orderBy("hour"))
    return closing.select("instrument_id", "hour", F.coalesce(F.col("price") / before - 1, F.lit(0.0)).alias("move"))


def scenario_counts(days: DataFrame, moves: DataFrame) -> DataFrame:
    """Number of hours with a quote up to the end of each ``dt`` of ``days``."""
    hours = moves.select("hour").distinct().groupBy(F.date_format("hour", "yyyy-MM-dd").alias("dt")).agg(F.count("*").alias("n"))
    both = hours.unionByName(days.select("dt", F.lit(0).cast("long").alias("n"))).groupBy("dt").agg(F.sum("n").alias("n"))
    # One row per day of history, so the window without partitions stays small.
    counted = both.select("dt", F.sum("n").over(Window.orderBy("dt")).alias("scenarios"))
    return counted.where("scenarios > 0")


def historical_value_at_risk(holdings: DataFrame, quotes: DataFrame, confidence: int = CONFIDENCE) -> DataFrame:
    """Loss that ``confidence`` percent of the hourly scenarios don't exceed, and the worst.

    Per day and account with a valued holding. Short holdings gain when prices
    fall; repeated holdings count separately. Hours after the day aren't used.
    An instrument that wasn't quoted in an hour doesn't move in it. A negative
    loss is a gain.
    """
    moves = hourly_moves(quotes)
    lists = moves.groupBy("instrument_id").agg(
        F.collect_list(F.struct(F.date_format("hour", "yyyy-MM-dd").alias("day"), "hour", "move")).alias("moves")
    )
    values = valued_holdings(holdings, latest_prices(quotes), signed=True).where("account_id IS NOT NULL AND value IS NOT NULL")
    values = values.groupBy("dt", "account_id", "instrument_id").agg(F.sum("value").alias("value"))
    replayed = values.join(lists, "instrument_id", "left").select(
        "dt", "account_id", "value", F.explode_outer(F.filter("moves", lambda m: m["day"] <= F.col("dt"))).alias("m")
    )
    losses = replayed.groupBy("dt", "account_id", "m.hour").agg((-F.sum(F.col("value") * F.col("m.move"))).alias("loss"))
    # Hours in which nothing held moved are losses of 0.
    listed = losses.groupBy("dt", "account_id").agg(F.collect_list(F.when(F.col("hour").isNotNull(), F.col("loss"))).alias("losses"))
    listed = listed.join(scenario_counts(values.select("dt").distinct(), moves), "dt")
    still = F.array_repeat(F.lit(0.0), (F.col("scenarios") - F.size("losses")).cast("int"))
    rank = F.ceil(F.col("scenarios") * confidence / F.lit(100)).cast("int")
    ranked = listed.withColumn("losses", F.sort_array(F.concat("losses", still)))
    return ranked.select(
        "dt",
        "account_id",
        "scenarios",
        F.element_at("losses", rank).alias("value_at_risk"),
        F.element_at("losses", -1).alias("worst_loss"),
    )


def historical_value_at_risk_job(spark: SparkSession, data_dir: str, confidence: int = CONFIDENCE) -> DataFrame:
    return historical_value_at_risk(tables.holdings(spark, data_dir), tables.quotes(spark, data_dir), confidence)
