"""Intraday pipeline in batch: positions, as-of valuation, minute snapshots,
per-minute and hourly account metrics.

Flow::

    opening + trades      -> movements -> position history (running net volume)
    history + quotes      -> as-of valuation (change-triggered)
    valuations            -> per-day snapshot segments (cumulating windows)
    segments              -> report frames per (account, window)
    frames                -> minute market value, top-N, weights, concentration
    frames                -> hourly weight and hourly market value

Snapshots stay compact (one segment per change) until a result needs one
row per minute. Hourly results never expand to minutes: each frame counts
with its length in minutes.

Snapshot minutes are labelled ``minute_ts = snapshot_time + 1 minute`` and
hours tumble over the labels, [H - 60 min, H); the aligned reports use the
snapshot time itself, (H - 60 min, H].
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdlens.functions import at_time_of_day, safe_ratio, signed_volume
from holdlens.operators.asof import asof_join
from holdlens.operators.interval import interval_join
from holdlens.operators.cumulate import day_segments, interval_minutes, one_minute, expand_minutes, frame_rows, frames, window_pieces
from holdlens.session import input_dir
from holdlens.sources import tables
from holdlens.sources.ingest import quarantine

SESSION_DATE = "2026-03-02"
OPENING_TIME = "09:30:00"
TOP_N = 10
REPORT_MINUTES = 60
# Minutes added to a snapshot time to get the report time: the snapshot of
# minute T is labelled T + 1 minute, and the aligned report reads T itself
# against windows (H - 60, H], i.e. T - 1 minute against [H - 60, H).
LABEL_SHIFT = 1
ALIGNED_SHIFT = -1
MINUTE = 60_000_000
# Accounts with more trades are spread over so many parts.
LARGE_ACCOUNT, ACCOUNT_PARTS = 50_000, 4


# ------------------------------------------------------------ positions


def position_movements(
    opening: DataFrame,
    trades: DataFrame,
    session_date: str = SESSION_DATE,
    opening_time: str = OPENING_TIME,
) -> DataFrame:
    """One log of signed movements: opening rows, then every valid trade.

    Opening rows are bought at ``session_date opening_time`` (direction
    ignored); trades sign their volume by direction. Rows without an account
    or instrument are dropped; repeats are kept.
    """
    opened = opening.select(
        "account_id",
        "instrument_id",
        at_time_of_day(session_date, opening_time).alias("ts"),
        F.col("volume").cast("int").alias("signed_volume"),
        F.lit("opening").alias("source"),
    )
    traded = tables.valid_trades(trades).select(
        "account_id",
        "instrument_id",
        "ts",
        signed_volume("direction", "trade_volume").alias("signed_volume"),
        F.lit("trade").alias("source"),
    )
    return opened.unionByName(traded).where(
        F.col("account_id").isNotNull() & F.col("instrument_id").isNotNull()
    )


def net_positions(movements: DataFrame) -> DataFrame:
    """Final net volume and last movement time per (account, instrument)."""
    return movements.groupBy("account_id", "instrument_id").agg(
        F.sum("signed_volume").alias("net_volume"), F.max("ts").alias("last_ts")
    )


def position_history(movements: DataFrame) -> DataFrame:
    """Running net volume after each distinct change time of each position.

    Opening rows come first, so a trade timed before a position's opening
    row changes it at the opening time; otherwise a movement changes the
    position at its own time. Movements sharing a change time collapse into
    one revision. Movements are summed per position and time before any
    window sees them, partially before the shuffle.
    """
    movements = movements.groupBy("account_id", "instrument_id", "source", "ts").agg(
        F.sum("signed_volume").alias("signed_volume")
    )
    pos = Window.partitionBy("account_id", "instrument_id")
    opened_at = F.max(F.when(F.col("source") == "opening", F.col("ts"))).over(pos)
    changes = movements.withColumn("change_ts", F.greatest(F.col("ts"), opened_at))
    deltas = changes.groupBy("account_id", "instrument_id", "change_ts").agg(
        F.sum("signed_volume").alias("delta")
    )
    running = pos.orderBy("change_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return deltas.select(
        "account_id",
        "instrument_id",
        "change_ts",
        F.sum("delta").over(running).alias("volume"),
    )


# ------------------------------------------------------------ valuation


def asof_valuation(history: DataFrame, quotes: DataFrame, movements: DataFrame | None = None) -> DataFrame:
    """Value each position change at the newest quote at or before it.

    ``quotes`` are raw quotes; only valid times count and the day folder is
    ignored. A tie on time goes to the higher seq. Later quotes never revalue
    an earlier change. The changes of a widely held instrument are spread over
    tasks by hour and account. ``movements``, the rows that ``history`` was made
    of, tell where changes lie without working the history out a second time.
    """
    if movements is not None:
        movements = movements.withColumnRenamed("ts", "change_ts")
    valid = tables.valid_quotes(quotes).select("instrument_id", "ts", "seq", "last_price")
    matched = asof_join(
        history.withColumn("bucket", F.hash("account_id")),
        valid,
        by=["instrument_id"],
        left_time="change_ts",
        right_time="ts",
        right_cols=["last_price"],
        right_order=["seq"],
        spread="bucket",
        asked=movements,
    )
    price = F.col("asof.last_price")
    return matched.select(
        "account_id",
        "instrument_id",
        "change_ts",
        F.col("volume").cast("long").alias("volume"),
        price.alias("price"),
        (F.col("volume") * price).alias("value"),
    )


def snapshot_segments(valuations: DataFrame) -> DataFrame:
    """Per position and day: stretches of snapshot minutes with one value.

    The snapshot of minute T is the latest non-NULL valuation of the day
    before T, NULL while there is none.
    """
    return day_segments(
        valuations, ["account_id", "instrument_id"], "change_ts", "value", carry_non_null=True
    )


def minute_snapshots(segments: DataFrame) -> DataFrame:
    """One row per position and snapshot minute."""
    return expand_minutes(segments, "first_minute", "last_minute", "snapshot_time").select(
        "account_id", "instrument_id", "snapshot_time", F.col("value").alias("snapshot_value")
    )


# ------------------------------------------------------------ frames


def large_accounts(trades: DataFrame, rows: int = LARGE_ACCOUNT) -> DataFrame:
    """Accounts with more than ``rows`` trades, whose frames are shared out among tasks."""
    return trades.groupBy("account_id").count().where(F.col("count") > rows).select("account_id")


def report_frames(
    segments: DataFrame,
    shift_minutes: int = LABEL_SHIFT,
    window_minutes: int = REPORT_MINUTES,
    large: DataFrame | None = None,
) -> DataFrame:
    """Frames of each account per report window, kept with the positions.

    Segments move to report time (snapshot minute + ``shift_minutes``) and are
    cut at window borders. The positions of the accounts in ``large`` (of all,
    if it is missing) are spread over several parts with the same frames, so no
    task holds a whole large account and window. Columns: account_id,
    window_end, part, instrument_id, value, first_minute and last_minute (of
    the window), window_minutes, borders.
    """
    shift = interval_minutes(shift_minutes)
    moved = segments.select(
        "account_id",
        "instrument_id",
        "value",
        (F.col("first_minute") + shift).alias("first_minute"),
        (F.col("last_minute") + shift).alias("last_minute"),
    )
    parts = F.lit(ACCOUNT_PARTS)
    if large is not None:
        moved = moved.join(F.broadcast(large.withColumn("large", F.lit(True))), on="account_id", how="left")
        parts = F.when(F.col("large"), parts).otherwise(1)
    pieces = window_pieces(moved, "first_minute", "last_minute", window_minutes)
    framed = frames(
        pieces, ["account_id", "window_end"], "first_minute", "last_minute", "instrument_id", window_minutes, parts=parts
    )
    return framed.drop("large").withColumn("window_minutes", F.lit(window_minutes))


def top_frames(framed: DataFrame, n: int = TOP_N) -> DataFrame:
    """Each frame with its market value, priced count and ``n`` largest values in the array ``top``.

    The positions of an account's part are sorted by value once for the whole
    window, and each frame picks from that list those that it has. Only these
    rows meet those of other parts to be ranked over the account.
    """
    frame = ["account_id", "window_end", "frame_start", "frame_minutes"]
    # Ascending order puts the largest value first, missing values last and equal values by instrument.
    entry = {"unpriced": F.col("value").isNull(), "order": -F.col("value"), "instrument_id": F.col("instrument_id"), "value": F.col("value")}
    piece = F.struct(*[c.alias(name) for name, c in entry.items()], "first_minute", "last_minute")
    held = framed.groupBy("account_id", "window_end", "part", "borders", "window_minutes").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    active = F.filter("pieces", lambda p: (p["first_minute"] <= F.col("__f")) & (p["last_minute"] >= F.col("__f")))
    offered = _frame_rows(held, F.lit(0), F.col("window_minutes") - 1).select(*frame, active.alias("active")).select(
        *frame,
        F.aggregate("active", F.lit(0.0), lambda total, p: total + F.coalesce(p["value"], F.lit(0.0))).alias("part_value"),
        F.size(F.filter("active", lambda p: ~p["unpriced"])).cast("long").alias("part_priced"),
        F.transform(F.slice("active", 1, n), lambda p: F.struct(*[p[name].alias(name) for name in entry])).alias("top"),
    )
    return offered.groupBy(*frame).agg(
        F.sum(F.when(F.col("part_priced") > 0, F.col("part_value"))).alias("market_value"),
        F.sum("part_priced").alias("priced_positions"),
        F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, n).alias("top"),
    ).where(F.size("top") > 0)


def _frame_rows(framed: DataFrame, first: Column | str = "first_minute", last: Column | str = "last_minute") -> DataFrame:
    start = F.unix_micros("window_end") - F.col("window_minutes").cast("long") * MINUTE
    return frame_rows(framed, first, last, start)


def ranked_frames(framed: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` largest values of each frame: :func:`top_frames` with a row per frame and rank."""
    frame = ["account_id", "window_end", "frame_start", "frame_minutes", "market_value", "priced_positions"]
    return top_frames(framed, n).select(*frame, F.posexplode("top").alias("place", "entry")).select(
        *frame, (F.col("place") + 1).alias("rank"), "entry.instrument_id", "entry.value"
    )


def _frame_minutes(df: DataFrame) -> DataFrame:
    last = F.col("frame_start") + F.make_dt_interval(mins=F.col("frame_minutes") - 1)
    return df.withColumn(
        "minute_ts", F.explode(F.sequence(F.col("frame_start"), last, one_minute()))
    )


def frame_top(ranked: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top-n rows of each frame with their per-instrument weight."""
    return ranked.where(F.col("rank") <= n).withColumn(
        "weight", safe_ratio("value", "market_value")
    )


def frame_concentration(ranked: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per frame: market value and the share of it in the n largest values."""
    return ranked.groupBy(
        "account_id", "window_end", "frame_start", "frame_minutes", "market_value"
    ).agg(F.sum(F.when(F.col("rank") <= n, F.col("value"))).alias("top_value")).withColumn(
        "concentration", safe_ratio("top_value", "market_value")
    )


# ------------------------------------------------------------ minute results


def frame_market_value(frame_rows: DataFrame) -> DataFrame:
    """Market value and priced positions of each frame, as a partial aggregate."""
    return frame_rows.groupBy("account_id", "window_end", "frame_start", "frame_minutes").agg(
        F.sum("value").alias("market_value"), F.count("value").alias("priced_positions")
    )


def minute_market_value(frame_rows: DataFrame) -> DataFrame:
    return _frame_minutes(frame_market_value(frame_rows)).select(
        "account_id", "minute_ts", "market_value", F.col("priced_positions").cast("long")
    )


def minute_top_positions(ranked: DataFrame, n: int = TOP_N) -> DataFrame:
    return _frame_minutes(ranked.where(F.col("rank") <= n)).select(
        "account_id", "minute_ts", F.col("rank").cast("int"), "instrument_id", F.col("value").alias("snapshot_value")
    )


def instrument_weights(ranked: DataFrame, n: int = TOP_N) -> DataFrame:
    return _frame_minutes(frame_top(ranked, n)).select("account_id", "minute_ts", "instrument_id", "weight")


def minute_concentration(ranked: DataFrame, n: int = TOP_N) -> DataFrame:
    return _frame_minutes(frame_concentration(ranked, n)).select("account_id", "minute_ts", "concentration")


# ------------------------------------------------------------ window results


def _weighted_avg(value, minutes="frame_minutes"):
    v = F.col(value) if isinstance(value, str) else value
    return safe_ratio(
        F.sum(v * F.col(minutes)), F.sum(F.when(v.isNotNull(), F.col(minutes)))
    )


def hourly_reports(ranked: DataFrame, n: int = TOP_N) -> DataFrame:
    """Hourly average per-instrument top-n weight and summed market value.

    Every weight row counts once per minute it covers (not an average of
    minute averages); the market value is the sum of per-minute levels.
    """
    top = frame_top(ranked, n)
    return top.groupBy("account_id", "window_end").agg(
        _weighted_avg("weight").alias("hourly_top_n_weight"),
        F.sum(F.when(F.col("rank") == 1, F.col("market_value") * F.col("frame_minutes"))).alias(
            "hourly_market_value"
        ),
    ).withColumnRenamed("window_end", "hour_end")


def hourly_concentration(ranked: DataFrame, n: int = TOP_N) -> DataFrame:
    conc = frame_concentration(ranked, n)
    return conc.groupBy("account_id", "window_end").agg(
        _weighted_avg("concentration").alias("hourly_concentration")
    ).withColumnRenamed("window_end", "hour_end")


def window_market_value(
    segments: DataFrame, shift_minutes: int = LABEL_SHIFT, window_minutes: int = REPORT_MINUTES
) -> DataFrame:
    """Sum of per-minute market values per account and window.

    The sum over minutes and positions is that of value times minutes over the
    segments cut at window borders: one partial aggregate, without frames, so
    an account's whole window never meets in one task.
    """
    shift = interval_minutes(shift_minutes)
    moved = segments.select(
        "account_id", "value", (F.col("first_minute") + shift).alias("first"), (F.col("last_minute") + shift).alias("last")
    )
    minutes = (F.unix_micros("last") - F.unix_micros("first")) / F.lit(60_000_000) + 1
    return window_pieces(moved, "first", "last", window_minutes).groupBy("account_id", "window_end").agg(
        F.sum(F.col("value") * minutes).alias("market_value")
    )


def hourly_market_value(segments: DataFrame) -> DataFrame:
    return window_market_value(segments).select(
        "account_id", F.col("window_end").alias("hour_end"), F.col("market_value").alias("hourly_market_value")
    )


def hourly_average_market_value(frame_rows: DataFrame) -> DataFrame:
    return frame_market_value(frame_rows).groupBy("account_id", "window_end").agg(
        _weighted_avg("market_value").alias("avg_market_value")
    ).withColumnRenamed("window_end", "hour_end")


def sliding_market_value(
    segments: DataFrame, size_minutes: int = 60, slide_minutes: int = 15
) -> DataFrame:
    """Sum of per-minute market values over sliding windows.

    Minutes are summed per slide-sized tumbling window first, then each slide window adds to the ``size / slide``
    sliding windows that contain it.
    """
    if size_minutes % slide_minutes:
        raise ValueError("the window size must be a multiple of the slide")
    per_slide = window_market_value(segments, LABEL_SHIFT, slide_minutes).withColumnRenamed("market_value", "slide_value")
    k = size_minutes // slide_minutes
    ends = F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda i: F.col("window_end") + F.make_dt_interval(mins=i * slide_minutes),
    )
    return (
        per_slide.withColumn("window_end", F.explode(ends))
        .groupBy("account_id", "window_end")
        .agg(F.sum("slide_value").alias("rolling_market_value"))
    )


# ------------------------------------------------------------ jobs


def _valuations(spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE) -> DataFrame:
    mv = position_movements(
        tables.opening_positions(spark, data_dir), tables.trades(spark, data_dir), session_date
    )
    return asof_valuation(position_history(mv), tables.quotes(spark, data_dir), mv)


def _segments(spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE) -> DataFrame:
    return snapshot_segments(_valuations(spark, data_dir, session_date))


def _framed(spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE, shift: int = LABEL_SHIFT) -> DataFrame:
    large = large_accounts(tables.trades(spark, data_dir))
    return report_frames(_segments(spark, data_dir, session_date), shift, large=large)


def _ranked(spark, data_dir, session_date=SESSION_DATE, n=TOP_N, shift=LABEL_SHIFT):
    return ranked_frames(_framed(spark, data_dir, session_date, shift), n)


def position_movements_job(spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE) -> DataFrame:
    return position_movements(
        tables.opening_positions(spark, data_dir), tables.trades(spark, data_dir), session_date
    )


def net_positions_job(spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE) -> DataFrame:
    return net_positions(position_movements_job(spark, data_dir, session_date))


def position_history_job(spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE) -> DataFrame:
    return position_history(position_movements_job(spark, data_dir, session_date))


def asof_valuation_job(spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE) -> DataFrame:
    return _valuations(spark, data_dir, session_date)


def minute_snapshots_job(spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE) -> DataFrame:
    return minute_snapshots(_segments(spark, data_dir, session_date))


def minute_market_value_job(spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE) -> DataFrame:
    return minute_market_value(_frame_rows(_framed(spark, data_dir, session_date)))


def minute_top_positions_job(
    spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE, n: int = TOP_N
) -> DataFrame:
    return minute_top_positions(_ranked(spark, data_dir, session_date, n), n)


def instrument_weights_job(
    spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE, n: int = TOP_N
) -> DataFrame:
    return instrument_weights(_ranked(spark, data_dir, session_date, n), n)


def minute_concentration_job(
    spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE, n: int = TOP_N
) -> DataFrame:
    return minute_concentration(_ranked(spark, data_dir, session_date, n), n)


def hourly_weight_job(spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE, n: int = TOP_N) -> DataFrame:
    return hourly_reports(_ranked(spark, data_dir, session_date, n), n).select(
        "account_id", "hour_end", "hourly_top_n_weight"
    )


def hourly_market_value_job(spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE) -> DataFrame:
    return hourly_market_value(_segments(spark, data_dir, session_date))


def hourly_reports_aligned_job(
    spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE, n: int = TOP_N
) -> DataFrame:
    return hourly_reports(_ranked(spark, data_dir, session_date, n, ALIGNED_SHIFT), n)


def hourly_concentration_job(
    spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE, n: int = TOP_N
) -> DataFrame:
    return hourly_concentration(_ranked(spark, data_dir, session_date, n), n)


def hourly_average_market_value_job(
    spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE
) -> DataFrame:
    return hourly_average_market_value(_frame_rows(_framed(spark, data_dir, session_date)))


def sliding_hourly_market_value_job(
    spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE, size: int = 60, slide: int = 15
) -> DataFrame:
    return sliding_market_value(_segments(spark, data_dir, session_date), size, slide)


def interval_join_job(
    spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE, n: int = TOP_N, tolerance_seconds: int = 1
) -> DataFrame:
    """Top positions paired with the account's market values within the tolerance.

    Both sides come from the same frames, which are written once, and are
    joined as frames; ranks and minutes are written out behind the join.
    """
    output = input_dir(spark, "reports/interval_join", data_dir, session_date, n)
    top_frames(_framed(spark, data_dir, session_date), n).write.mode("overwrite").parquet(f"{output}/frames")
    written = spark.read.parquet(f"{output}/frames")
    value = written.select(
        "account_id", F.col("frame_start").alias("mv_minute_ts"), F.col("frame_minutes").alias("mv_minutes"), "market_value"
    )
    top = written.select(
        "account_id", F.col("frame_start").alias("top_minute_ts"), F.col("frame_minutes").alias("top_minutes"), "top"
    )
    pairs = interval_join(
        value, top, ["account_id"], "mv_minute_ts", "top_minute_ts", tolerance_seconds,
        bucket_seconds=REPORT_MINUTES * 60, left_minutes="mv_minutes", right_minutes="top_minutes",
    )
    return pairs.select("*", F.posexplode("top").alias("place", "entry")).select(
        "account_id", "top_minute_ts", (F.col("place") + 1).alias("rank"), "entry.instrument_id",
        F.col("entry.value").alias("snapshot_value"), "mv_minute_ts", "market_value",
    )


def intraday_hourly_reports(spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE, n: int = TOP_N) -> DataFrame:
    """Hourly weight and market value per account as one DataFrame."""
    return hourly_reports(_ranked(spark, data_dir, session_date, n), n)


def intraday_hourly_reports_job(
    spark: SparkSession,
    data_dir: str,
    session_date: str = SESSION_DATE,
    n: int = TOP_N,
    output: str | None = None,
) -> DataFrame:
    """Backfill the intraday job: quarantine bad feed rows, write both reports.

    The two hourly metrics come from one aggregation over shared frames,
    written once; the weight and market value outputs are then split from
    the written table. Trades and quotes whose ts does not parse are written
    to ``<output>/quarantine``. Returns the combined report.
    """
    output = output or input_dir(spark, "reports/intraday", data_dir)
    quarantine(tables.trades(spark, data_dir)).write.mode("overwrite").parquet(f"{output}/quarantine/trades")
    quarantine(tables.quotes(spark, data_dir)).write.mode("overwrite").parquet(f"{output}/quarantine/quotes")
    intraday_hourly_reports(spark, data_dir, session_date, n).write.mode("overwrite").parquet(f"{output}/hourly_reports")
    combined = spark.read.parquet(f"{output}/hourly_reports")
    combined.select("account_id", "hour_end", "hourly_top_n_weight").write.mode("overwrite").parquet(
        f"{output}/hourly_weight"
    )
    combined.select("account_id", "hour_end", "hourly_market_value").write.mode("overwrite").parquet(
        f"{output}/hourly_market_value"
    )
    return combined.select("account_id", "hour_end", "hourly_top_n_weight", "hourly_market_value")


# ------------------------------------------------------------ repricing at quotes


def price_stretches(hours: DataFrame, quotes: DataFrame) -> DataFrame:
    """Stretches of minute labels with one newest price, for each instrument and hour of ``hours``.

    The price of a label is that of the newest quote before its snapshot
    minute, of any day (ties to the higher seq), NULL while there is none. The
    stretches of an hour leave no gap. Columns: instrument_id, window_end,
    price_from, price_until, price.
    """
    shift, hour = interval_minutes(LABEL_SHIFT), interval_minutes(REPORT_MINUTES)
    valid = tables.valid_quotes(quotes).select("instrument_id", "ts", "seq", "last_price")
    start = asof_join(
        hours.withColumn("minute", F.col("window_end") - hour - shift), valid, by=["instrument_id"],
        left_time="minute", right_time="ts", right_cols=["last_price"], right_order=["seq"], strict=True,
    ).select(
        "instrument_id", "window_end", (F.col("window_end") - hour).alias("price_from"), F.col("asof.last_price").alias("price")
    )
    # A quote counts from the snapshot minute after it.
    label = F.date_trunc("minute", "ts") + one_minute() + shift
    changed = valid.groupBy("instrument_id", label.alias("price_from")).agg(
        F.max(F.struct("ts", "seq", "last_price")).alias("quote")
    ).select(
        "instrument_id",
        (F.date_trunc("hour", "price_from") + hour).alias("window_end"),
        "price_from",
        F.col("quote.last_price").alias("price"),
    ).where(F.col("price_from") > F.col("window_end") - hour)
    following = F.lead("price_from").over(Window.partitionBy("instrument_id", "window_end").orderBy("price_from"))
    return start.unionByName(changed).withColumn("price_until", F.coalesce(following, F.col("window_end")) - one_minute())


def quote_revalued_segments(history: DataFrame, quotes: DataFrame) -> DataFrame:
    """Snapshot segments valued at volume times the latest quote before each minute.

    The rows are those of the minute snapshots; the volume is the latest
    change before T and the price the newest quote with ts < T (ties to the
    higher seq). Volume segments are cut at the hours of their labels and
    joined to the price stretches of the same instrument and hour, at most 60
    per piece. No row of the result is shuffled before it is added up.
    """
    shift = interval_minutes(LABEL_SHIFT)
    volumes = day_segments(history, ["account_id", "instrument_id"], "change_ts", "volume", carry_non_null=False)
    labelled = volumes.select(
        "account_id", "instrument_id", F.col("value").alias("volume"),
        (F.col("first_minute") + shift).alias("first"), (F.col("last_minute") + shift).alias("last"),
    )
    pieces = window_pieces(labelled, "first", "last", REPORT_MINUTES)
    prices = price_stretches(pieces.select("instrument_id", "window_end").distinct(), quotes)
    overlap = (F.col("price_from") <= F.col("last")) & (F.col("price_until") >= F.col("first"))
    return pieces.join(prices, on=["instrument_id", "window_end"]).where(overlap).select(
        "account_id",
        "instrument_id",
        (F.greatest("first", "price_from") - shift).alias("first_minute"),
        (F.least("last", "price_until") - shift).alias("last_minute"),
        (F.col("volume") * F.col("price")).alias("value"),
    )


def summed_minutes(segments: DataFrame) -> DataFrame:
    """Market value of each account and minute label, added up where the segments lie.

    Segments whose values change nearly every minute have no long frames to
    gain from: they are sent to their account and hour as they are, and
    their minutes exist only inside the aggregation there.
    """
    shift = interval_minutes(LABEL_SHIFT)
    moved = segments.select(
        "account_id", (F.col("first_minute") + shift).alias("first"), (F.col("last_minute") + shift).alias("last"), "value"
    )
    placed = window_pieces(moved, "first", "last", REPORT_MINUTES).repartition("account_id", "window_end")
    return expand_minutes(placed, "first", "last", "minute_ts").groupBy("account_id", "window_end", "minute_ts").agg(
        F.sum("value").alias("market_value")
    ).select("account_id", "minute_ts", "market_value")


def quote_revalued_market_value_job(
    spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE
) -> DataFrame:
    history = position_history(position_movements_job(spark, data_dir, session_date))
    segs = quote_revalued_segments(history, tables.quotes(spark, data_dir))
    return summed_minutes(segs)


def hourly_quote_revalued_market_value_job(
    spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE
) -> DataFrame:
    history = position_history(position_movements_job(spark, data_dir, session_date))
    return hourly_market_value(quote_revalued_segments(history, tables.quotes(spark, data_dir)))
