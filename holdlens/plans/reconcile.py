"""Roll positions forward to each day end and reconcile them with reports.

* ``holdings_roll_forward``: end-of-day volume per position and day, from
  opening positions through the trades.
* ``position_reconciliation``: breaks between reported holdings and the
  rolled-forward volumes.
* ``daily_intraday_crosscheck``: each account's daily market value next to
  its intraday market value at the end of the same day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdlens.plans import daily, intraday
from holdlens.sources import tables


def roll_forward(movements: DataFrame, session_date: str, last_day) -> DataFrame:
    """End-of-day volume per position for every day from its first movement.

    Movements are summed per position and day (a partial aggregate), then a
    running sum over days gives each day's closing volume, and each value
    is repeated for the days until the position's next movement day.
    """
    first_day = F.to_date(F.lit(session_date))
    day = F.greatest(F.to_date("ts"), first_day)
    daily_delta = movements.groupBy("account_id", "instrument_id", day.alias("day")).agg(
        F.sum("signed_volume").alias("delta")
    )
    pos = Window.partitionBy("account_id", "instrument_id").orderBy("day")
    running = daily_delta.select(
        "account_id",
        "instrument_id",
        "day",
        F.sum("delta").over(pos.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("eod_volume"),
        F.coalesce(F.date_sub(F.lead("day").over(pos), 1), F.lit(last_day).cast("date")).alias("until"),
    )
    return running.withColumn("d", F.explode(F.sequence("day", "until"))).select(
        F.date_format("d", "yyyy-MM-dd").alias("dt"),
        "account_id",
        "instrument_id",
        F.col("eod_volume").cast("long").alias("eod_volume"),
    )


def last_trade_day(trades_raw: DataFrame, session_date: str):
    """The last date of a valid trade time (a single scalar), at least the session date."""
    row = tables.valid_trades(trades_raw).agg(F.max("trade_date").alias("d")).first()
    last = row["d"] if row is not None else None
    return str(last) if last is not None and str(last) > session_date else session_date


def holdings_roll_forward_job(
    spark: SparkSession, data_dir: str, session_date: str = intraday.SESSION_DATE
) -> DataFrame:
    trades_raw = tables.trades(spark, data_dir)
    mv = intraday.position_movements(tables.opening_positions(spark, data_dir), trades_raw, session_date)
    return roll_forward(mv, session_date, last_trade_day(trades_raw, session_date))


def reconcile(holdings: DataFrame, rolled: DataFrame) -> DataFrame:
    """Breaks between reported and computed end-of-day volumes.

    Reported volume is signed by direction ('Short' exactly is negative),
    NULL volumes count 0; absent sides count 0. Only days present in the
    holdings are compared, and rows without account or instrument are left
    out.
    """
    keys = ["dt", "account_id", "instrument_id"]
    h = holdings.where(F.col("account_id").isNotNull() & F.col("instrument_id").isNotNull())
    vol = F.coalesce(F.col("volume"), F.lit(0)).cast("long")
    reported = h.groupBy(*keys).agg(
        F.sum(F.when(F.col("direction") == "Short", -vol).otherwise(vol)).alias("reported_volume")
    )
    days = holdings.select("dt").distinct()
    computed = rolled.join(days, on="dt", how="left_semi").select(
        *keys, F.coalesce(F.col("eod_volume"), F.lit(0)).alias("computed_volume")
    )
    both = reported.join(computed, on=keys, how="full_outer").select(
        *keys,
        F.coalesce(F.col("reported_volume"), F.lit(0)).cast("long").alias("reported_volume"),
        F.coalesce(F.col("computed_volume"), F.lit(0)).cast("long").alias("computed_volume"),
    )
    return both.withColumn("difference", F.col("reported_volume") - F.col("computed_volume")).where(
        F.col("difference") != 0
    )


def position_reconciliation_job(
    spark: SparkSession, data_dir: str, session_date: str = intraday.SESSION_DATE
) -> DataFrame:
    return reconcile(tables.holdings(spark, data_dir), holdings_roll_forward_job(spark, data_dir, session_date))


def day_end_market_value(ranked_frames: DataFrame) -> DataFrame:
    """Intraday market value at the snapshot taken at midnight ending each day.

    That snapshot is labelled ``dt + 1 day 00:01``. A frame holds at most one
    such label, so the value is read off the frames without expanding them
    to minutes. The first label of a day is 00:02, so two minutes before a
    frame's first label lies in the day the frame belongs to.
    """
    per_frame = ranked_frames.where(F.col("rank") == 1)
    label = F.date_trunc("day", F.col("frame_start") - F.expr("INTERVAL 2 MINUTES")) + F.expr(
        "INTERVAL 1 DAY 1 MINUTE"
    )
    last = F.col("frame_start") + F.make_dt_interval(mins=F.col("frame_minutes") - 1)
    return (
        per_frame.withColumn("label", label)
        .where(F.col("label") <= last)
        .select(
            F.date_format(F.col("label") - F.expr("INTERVAL 1 DAY"), "yyyy-MM-dd").alias("dt"),
            "account_id",
            F.col("market_value").alias("intraday_market_value"),
        )
    )


def daily_intraday_crosscheck_job(
    spark: SparkSession, data_dir: str, session_date: str = intraday.SESSION_DATE
) -> DataFrame:
    report = daily.daily_report(spark, data_dir).select(
        "dt", "account_id", F.col("market_value").alias("daily_market_value")
    )
    intraday_end = day_end_market_value(intraday._ranked(spark, data_dir, session_date))
    both = report.join(intraday_end, on=["dt", "account_id"], how="full_outer")
    return both.select(
        "dt",
        "account_id",
        "daily_market_value",
        "intraday_market_value",
        (F.col("daily_market_value") - F.col("intraday_market_value")).alias("difference"),
    )
