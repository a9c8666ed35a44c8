"""The intraday job on the trade and quote feeds, as keyed state that Spark keeps.

Two stateful steps, each of which passes a row on once, when the watermark says
that nothing earlier can come::

    quotes, trades -> position changes with their value, by instrument
    changes        -> finished minutes or hours, by account

Both feeds have a watermark of five seconds. Spark drops and counts the rows
behind it, and the slower feed decides how far the reports are; a heartbeat
moves a quiet feed on. Opening positions are the initial state. All state lies
in Spark's store below the checkpoint and results are written per micro-batch
with a partition overwrite, so a restart neither loses nor repeats a row.
Results by the minute are written as stretches of minutes in which nothing
changes; a row per minute is made when they are read.

A run reads what is there and stops. If the caller says that the input has
ended, a last heartbeat closes all open windows; rows that come after it are
late. Otherwise the windows stay open for the next run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdlens.functions import at_time_of_day, parse_time, signed_volume
from holdlens.operators.interval import join_stretches, pairs_of_stretches
from holdlens.plans import intraday as I
from holdlens.sources import tables
from holdlens.streaming.common import read_batches, read_stream, run_to_end, stream_output, write_batch
from holdlens.streaming.minutes import FRAME, HOUR, MARKET_VALUE, SEGMENT, TOP, AccountFrames, FinishedMinutes, HourlyReports
from holdlens.streaming.valuation import VALUATION, ValueChanges

# Spark also drops rows exactly at the watermark; the extra millisecond keeps those of whole seconds.
WATERMARK_DELAY = "5001 milliseconds"
# Keys that instruments, positions or accounts are dealt to. A running stream can't change it.
KEYS = 256
END_OF_INPUT = datetime(2200, 1, 1, tzinfo=timezone.utc)
HEARTBEAT = T.StructType([T.StructField("ts", T.TimestampType())])
# The store that timers need; it saves a micro-batch's changes, not the whole state.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


# ------------------------------------------------------------ feeds


def heartbeat(spark: SparkSession, output: str, at: datetime) -> None:
    """Tell the stream below ``output`` that both feeds are complete up to ``at``."""
    spark.createDataFrame([(at,)], HEARTBEAT).coalesce(1).write.mode("append").parquet(f"{output}/heartbeats")


def _watermarked(rows: DataFrame, output: str) -> DataFrame:
    beats = rows.sparkSession.readStream.schema(HEARTBEAT).parquet(f"{output}/heartbeats")
    return rows.unionByName(beats, allowMissingColumns=True).withWatermark("ts", WATERMARK_DELAY)


def _key(*columns: str) -> Column:
    return F.pmod(F.hash(*columns), F.lit(KEYS)).alias("key")


def valued_changes(
    spark: SparkSession, data_dir: str, output: str, session_date: str = I.SESSION_DATE, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of position changes, each at the newest quote at or before it."""
    feeds = []
    for name, columns in (
        ("quotes", ["seq", F.col("last_price").alias("price")]),
        ("trades", ["account_id", signed_volume("direction", "trade_volume").alias("volume")]),
    ):
        rows = read_stream(spark, data_dir, name, max_files_per_trigger).withColumn("ts", parse_time("ts"))
        rows = rows.where("ts IS NOT NULL AND instrument_id IS NOT NULL" + " AND account_id IS NOT NULL" * (name == "trades"))
        feeds.append(_watermarked(rows.select("instrument_id", "ts", *columns), output))
    rows = feeds[0].unionByName(feeds[1], allowMissingColumns=True)
    rows = rows.select(_key("instrument_id"), "ts", "instrument_id", F.unix_micros("ts").alias("at"), "account_id", "volume", "seq", "price")
    opening = tables.opening_positions(spark, data_dir).where("account_id IS NOT NULL AND instrument_id IS NOT NULL")
    opening = opening.select(_key("instrument_id"), "instrument_id", "account_id", "volume")
    (opened,) = spark.range(1).select(F.unix_micros(at_time_of_day(session_date, I.OPENING_TIME))).first()
    return rows.groupBy("key").transformWithStateInPandas(
        ValueChanges(opened), VALUATION, "append", "eventTime",
        initialState=opening.groupBy("key"), eventTimeColumnName="change_ts",
    )


# ------------------------------------------------------------ minutes and hours


def finished(changes: DataFrame, step: FinishedMinutes, schema: str, *keys: str) -> DataFrame:
    """Results of ``step`` on the position changes, dealt by ``keys``."""
    rows = changes.select(
        _key(*keys), "account_id", "instrument_id", "change_ts", F.unix_micros("change_ts").alias("at"), "value"
    )
    return rows.groupBy("key").transformWithStateInPandas(step, schema, "append", "eventTime")


def position_minutes(changes: DataFrame) -> DataFrame:
    """Stream of stretches of finished minutes of every position."""
    return finished(changes, FinishedMinutes(), SEGMENT, "account_id", "instrument_id")


def account_frames(changes: DataFrame, n: int = 0) -> DataFrame:
    """Stream of accounts' market values, with a row for each of their ``n`` largest positions."""
    return finished(changes, AccountFrames(n), FRAME if n else MARKET_VALUE, "account_id")


def hourly_reports(changes: DataFrame, n: int = I.TOP_N) -> DataFrame:
    """Stream of finished hours: average weight of the ``n`` largest positions and summed market value."""
    return finished(changes, HourlyReports(n), HOUR, "account_id")


def by_minute(stretches: DataFrame, time: str = "minute_ts", shift: int = I.LABEL_SHIFT) -> DataFrame:
    """A row per minute of each stretch, labelled ``shift`` minutes later."""
    moved = stretches.withColumns({c: F.col(c) + I.interval_minutes(shift) for c in ("first_minute", "last_minute")})
    return I.expand_minutes(moved, "first_minute", "last_minute", time)


# ------------------------------------------------------------ runs


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Session settings that a query takes over when it starts."""
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_stream(stream: DataFrame, output: str, sinks: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
    """Process the available input and write each micro-batch to all ``sinks``.

    A micro-batch is computed once and, where it has several sinks, kept while
    they are written. The rows that Spark dropped as late are counted in the
    table ``late``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if len(sinks) > 1:
            batch = batch.persist()
        for name, shaped in sinks.items():
            write_batch(shaped(batch), f"{output}/{name}", batch_id)
        if len(sinks) > 1:
            batch.unpersist()

    spark = stream.sparkSession
    with _settings(spark, STATE_STORE):
        query = (
            stream.writeStream.queryName("intraday_" + "_".join(sinks))
            .foreachBatch(write)
            .outputMode("append")
            .option("checkpointLocation", f"{output}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    run_to_end(query)
    for progress in query.recentProgress:
        late = sum(step["numRowsDroppedByWatermark"] for step in progress["stateOperators"])
        if late:
            write_batch(spark.createDataFrame([(late,)], LATE), f"{output}/late", progress["batchId"])


LATE = T.StructType([T.StructField("dropped", T.LongType())])


def late_rows(spark: SparkSession, output: str) -> DataFrame:
    """Number of rows dropped as late per micro-batch that dropped any."""
    return read_batches(spark, f"{output}/late", LATE)


def _run(
    spark: SparkSession,
    data_dir: str,
    name: str,
    plan: Callable[[DataFrame], DataFrame],
    sinks: dict[str, Callable[[DataFrame], DataFrame]],
    session_date: str,
    output: str | None,
    max_files_per_trigger: int | None,
    input_ended: bool,
) -> str:
    output = output or stream_output(spark, name, data_dir, session_date)
    spark.createDataFrame([], HEARTBEAT).write.mode("append").parquet(f"{output}/heartbeats")
    stream = plan(valued_changes(spark, data_dir, output, session_date, max_files_per_trigger))
    # Input that is read at once can bring the last heartbeat along; otherwise it would make later files late.
    if max_files_per_trigger or not input_ended:
        run_stream(stream, output, sinks)
    if input_ended:
        heartbeat(spark, output, END_OF_INPUT)
        run_stream(stream, output, sinks)
    return output


def _read(spark: SparkSession, output: str, name: str, schema: str) -> DataFrame:
    return read_batches(spark, f"{output}/{name}", T.StructType.fromDDL(schema)).drop("batch_id")


WEIGHT = "account_id int, hour_end timestamp, hourly_top_n_weight double"
VALUE = "account_id int, hour_end timestamp, hourly_market_value double"


def _columns(schema: str) -> Callable[[DataFrame], DataFrame]:
    wanted = T.StructType.fromDDL(schema)
    return lambda rows: rows.select(*[F.col(f.name).cast(f.dataType) for f in wanted])


def stream_asof_valuation_job(spark, data_dir, session_date=I.SESSION_DATE, output=None, max_files_per_trigger=None, input_ended=True):
    """Every position change at the newest quote at or before it."""
    output = _run(
        spark, data_dir, "asof_valuation", lambda changes: changes, {"valuations": _columns(VALUATION)},
        session_date, output, max_files_per_trigger, input_ended,
    )
    return _read(spark, output, "valuations", VALUATION)


def stream_minute_snapshots_job(spark, data_dir, session_date=I.SESSION_DATE, output=None, max_files_per_trigger=None, input_ended=True):
    """Every position's value at every finished minute."""
    output = _run(
        spark, data_dir, "minute_snapshots", position_minutes, {"snapshots": _columns(SEGMENT)},
        session_date, output, max_files_per_trigger, input_ended,
    )
    return I.minute_snapshots(_read(spark, output, "snapshots", SEGMENT))


def stream_minute_market_value_job(
    spark, data_dir, session_date=I.SESSION_DATE, output=None, max_files_per_trigger=None, input_ended=True
):
    """Every account's market value at every finished minute."""
    output = _run(
        spark, data_dir, "minute_market_value", account_frames, {"market_value": _columns(MARKET_VALUE)},
        session_date, output, max_files_per_trigger, input_ended,
    )
    minutes = by_minute(_read(spark, output, "market_value", MARKET_VALUE))
    return minutes.select("account_id", "minute_ts", "market_value", "priced_positions")


def stream_minute_top_positions_job(
    spark, data_dir, session_date=I.SESSION_DATE, output=None, max_files_per_trigger=None, input_ended=True
):
    """Every account's largest positions at every finished minute."""
    output = _run(
        spark, data_dir, "minute_top_positions", lambda changes: account_frames(changes, I.TOP_N), {"top": _columns(TOP)},
        session_date, output, max_files_per_trigger, input_ended,
    )
    return by_minute(_read(spark, output, "top", TOP)).select(
        "account_id", "minute_ts", "rank", "instrument_id", F.col("value").alias("snapshot_value")
    )


def _whole_frames(rows: DataFrame) -> DataFrame:
    """One row per frame, with its largest positions as an array."""
    return rows.groupBy("account_id", "first_minute", "last_minute").agg(
        F.first("market_value").alias("market_value"), F.sort_array(F.collect_list(F.struct("rank", "instrument_id", "value"))).alias("top")
    )


FRAME_TOP = (
    "account_id int, first_minute timestamp, last_minute timestamp, market_value double,"
    " top array<struct<rank: int, instrument_id: string, value: double>>"
)


def stream_interval_join_job(
    spark, data_dir, session_date=I.SESSION_DATE, output=None, max_files_per_trigger=None, input_ended=True, tolerance_seconds=1
):
    """Largest positions joined to the account's market values within the tolerance.

    The intraday stream writes both sides; a second stream reads them as they
    grow and joins them as stretches of minutes. Its join keeps a stretch only
    until the watermark has left its range.
    """
    output = output or stream_output(spark, "interval_join", data_dir, session_date, tolerance_seconds)
    _run(
        spark, data_dir, "interval_join", lambda changes: account_frames(changes, I.TOP_N),
        {"frames": lambda rows: _columns(FRAME_TOP)(_whole_frames(rows))}, session_date, output, max_files_per_trigger, input_ended,
    )

    def side(name: str, column: str) -> DataFrame:
        rows = spark.readStream.schema(FRAME_TOP).parquet(f"{output}/frames").withWatermark("first_minute", WATERMARK_DELAY)
        minutes = (F.unix_micros("last_minute") - F.unix_micros("first_minute")) / F.lit(60_000_000) + 1
        label = F.col("first_minute") + I.interval_minutes(I.LABEL_SHIFT)
        return rows.select(
            "account_id", column, F.col("first_minute").alias(f"{name}_from"), label.alias(f"{name}_minute_ts"), minutes.alias(f"{name}_minutes")
        )

    met = join_stretches(
        side("mv", "market_value"), side("top", "top"), ["account_id"], "mv_minute_ts", "top_minute_ts", tolerance_seconds,
        max(I.REPORT_MINUTES * 60, tolerance_seconds), "mv_minutes", "top_minutes",
    )
    # No stretch is longer than a report's hour.
    reach = F.make_dt_interval(mins=F.lit(I.REPORT_MINUTES), secs=F.lit(tolerance_seconds))
    met = met.where(F.col("mv_from").between(F.col("top_from") - reach, F.col("top_from") + reach)).drop("mv_from", "top_from")
    run_stream(met, f"{output}/joined", {"stretches": lambda rows: rows})
    met = read_batches(spark, f"{output}/joined/stretches", met.schema)
    return pairs_of_stretches(met, "mv_minute_ts", "top_minute_ts", tolerance_seconds).select("*", F.inline("top")).select(
        "account_id", "top_minute_ts", "rank", "instrument_id", F.col("value").alias("snapshot_value"), "mv_minute_ts", "market_value"
    )


def _hours(spark, data_dir, name, sinks, session_date, output, max_files_per_trigger, input_ended, n=I.TOP_N):
    return _run(
        spark, data_dir, name, lambda changes: hourly_reports(changes, n),
        {sink: _columns(schema) for sink, schema in sinks.items()}, session_date, output, max_files_per_trigger, input_ended,
    )


def stream_hourly_metrics_job(spark, data_dir, session_date=I.SESSION_DATE, output=None, max_files_per_trigger=None, input_ended=True):
    """Both hourly metrics from one query, written to two sinks."""
    sinks = {"hourly_weight": WEIGHT, "hourly_market_value": VALUE}
    output = _hours(spark, data_dir, "hourly_metrics", sinks, session_date, output, max_files_per_trigger, input_ended)
    weight, value = (_read(spark, output, sink, schema) for sink, schema in sinks.items())
    return value.join(weight, on=["account_id", "hour_end"], how="full_outer").select(
        "account_id", "hour_end", "hourly_top_n_weight", "hourly_market_value"
    )


def stream_hourly_weight_job(spark, data_dir, session_date=I.SESSION_DATE, output=None, max_files_per_trigger=None, input_ended=True):
    """Hourly average weight of each account's largest positions."""
    sinks = {"hourly_weight": WEIGHT}
    output = _hours(spark, data_dir, "hourly_weight", sinks, session_date, output, max_files_per_trigger, input_ended)
    return _read(spark, output, "hourly_weight", WEIGHT)


def stream_hourly_market_value_job(
    spark, data_dir, session_date=I.SESSION_DATE, output=None, max_files_per_trigger=None, input_ended=True
):
    """Hourly sum of each account's market values per minute."""
    sinks = {"hourly_market_value": VALUE}
    output = _hours(spark, data_dir, "hourly_market_value", sinks, session_date, output, max_files_per_trigger, input_ended, n=0)
    return _read(spark, output, "hourly_market_value", VALUE)
