"""Keyed running state on the streams: net positions and newest prices.

* ``stream_net_positions``: a streaming aggregation (update mode) over the
  opening positions and the trade stream; state never expires and no row is
  dropped for lateness. Each micro-batch's updated rows are appended to an
  update log; the newest update per key is the current position.
* ``stream_latest_prices``: the newest quote per instrument, a streaming
  ``max`` over (ts, seq), so a quote that arrives after a newer one never
  replaces it.
* ``current_positions_upsert``: a keyed table of net positions maintained by
  ``foreachBatch``: each micro-batch's trades are aggregated per key and
  merged into the previous version of the table, written as a new version
  named after the batch. A replayed batch rewrites the same version from the
  same base, so it never double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdlens.functions import at_time_of_day, parse_time, signed_volume
from holdlens.plans.intraday import OPENING_TIME, SESSION_DATE, net_positions, position_movements
from holdlens.sources import tables
from holdlens.streaming.common import _exists, read_batches, read_stream, run_to_end, stream_output, write_batch

NET_POSITION = T.StructType(
    [
        T.StructField("account_id", T.IntegerType()),
        T.StructField("instrument_id", T.StringType()),
        T.StructField("net_volume", T.LongType()),
        T.StructField("last_ts", T.TimestampType()),
    ]
)

LATEST_PRICE = T.StructType(
    [
        T.StructField("instrument_id", T.StringType()),
        T.StructField("last_price", T.DoubleType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)


def _trade_movements(trades: DataFrame) -> DataFrame:
    """Signed movements of valid trades (works on streams and tables)."""
    parsed = trades.withColumn("ts", parse_time("ts")).where(F.col("ts").isNotNull())
    return parsed.where(F.col("account_id").isNotNull() & F.col("instrument_id").isNotNull()).select(
        "account_id", "instrument_id", "ts", signed_volume("direction", "trade_volume").alias("signed_volume")
    )


def _opening_movements(opening: DataFrame, session_date: str) -> DataFrame:
    return opening.where(F.col("account_id").isNotNull() & F.col("instrument_id").isNotNull()).select(
        "account_id",
        "instrument_id",
        at_time_of_day(session_date, OPENING_TIME).alias("ts"),
        F.col("volume").cast("int").alias("signed_volume"),
    )


def latest_per_key(updates: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """The row of the newest micro-batch per key in an update log."""
    newest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("batch_id"))
    return updates.groupBy(*keys).agg(newest.alias("r")).select(*keys, *[F.col(f"r.{c}") for c in cols])


def stream_net_positions_job(
    spark: SparkSession,
    data_dir: str,
    session_date: str = SESSION_DATE,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    output = output or stream_output(spark, "net_positions", data_dir, session_date)
    opening = _opening_movements(read_stream(spark, data_dir, "opening_positions"), session_date)
    trades = _trade_movements(read_stream(spark, data_dir, "trades", max_files_per_trigger))
    running = opening.unionByName(trades).groupBy("account_id", "instrument_id").agg(
        F.sum("signed_volume").alias("net_volume"), F.max("ts").alias("last_ts")
    )
    query = (
        running.writeStream.queryName("net_positions")
        .outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, f"{output}/updates", batch_id))
        .option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    updates = read_batches(spark, f"{output}/updates", NET_POSITION)
    return latest_per_key(updates, ["account_id", "instrument_id"], ["net_volume", "last_ts"])


def stream_latest_prices_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    output = output or stream_output(spark, "latest_prices", data_dir)
    quotes = read_stream(spark, data_dir, "quotes", max_files_per_trigger)
    valid = quotes.withColumn("ts", parse_time("ts")).where(
        F.col("ts").isNotNull() & F.col("instrument_id").isNotNull()
    )
    newest = valid.groupBy("instrument_id").agg(F.max(F.struct("ts", "seq", "last_price")).alias("q")).select(
        "instrument_id", "q.last_price", "q.ts", "q.seq"
    )
    query = (
        newest.writeStream.queryName("latest_prices")
        .outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, f"{output}/updates", batch_id))
        .option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    updates = read_batches(spark, f"{output}/updates", LATEST_PRICE)
    return updates.groupBy("instrument_id").agg(F.max(F.struct("ts", "seq", "last_price")).alias("q")).select(
        "instrument_id", "q.last_price", "q.ts", "q.seq"
    )


# ------------------------------------------------------------ keyed upsert table


def _versions(spark: SparkSession, table: str) -> list[int]:
    """Committed versions of a versioned table (folders with a _SUCCESS marker)."""
    if not _exists(spark, table):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name[2:]))
    return sorted(found)


def read_current_positions(spark: SparkSession, table: str) -> DataFrame:
    """The newest committed version of the current-positions table."""
    versions = _versions(spark, table)
    if not versions:
        return spark.createDataFrame([], NET_POSITION)
    return spark.read.schema(NET_POSITION).parquet(f"{table}/v={versions[-1]}")


def upsert_positions(current: DataFrame, batch_moves: DataFrame) -> DataFrame:
    """Merge one micro-batch of movements into the table by key.

    Touched keys get their sums and times combined; new keys are inserted;
    untouched keys pass through. Nothing is deleted.
    """
    keys = ["account_id", "instrument_id"]
    delta = batch_moves.groupBy(*keys).agg(
        F.sum("signed_volume").alias("d_volume"), F.max("ts").alias("d_ts")
    )
    merged = current.join(delta, on=keys, how="full_outer")
    volume = F.when(F.col("d_volume").isNull(), F.col("net_volume")).when(
        F.col("net_volume").isNull(), F.col("d_volume")
    ).otherwise(F.col("net_volume") + F.col("d_volume"))
    return merged.select(
        *keys,
        volume.cast("long").alias("net_volume"),
        F.greatest(F.col("last_ts"), F.col("d_ts")).alias("last_ts"),
    )


def current_positions_upsert_job(
    spark: SparkSession,
    data_dir: str,
    session_date: str = SESSION_DATE,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain current net positions from the trade stream, batch by batch.

    Version ``-1`` is the table initialised from the opening positions. Each
    micro-batch N reads the newest version below N and writes version N;
    a replay of N overwrites version N from the same base.
    """
    table = output or stream_output(spark, "current_positions", data_dir, session_date)
    if -1 not in _versions(spark, table):
        opening = position_movements(tables.opening_positions(spark, data_dir), tables.trades(spark, data_dir).limit(0), session_date)
        net_positions(opening).write.mode("overwrite").parquet(f"{table}/v=-1")

    def merge(batch: DataFrame, batch_id: int) -> None:
        base_version = max(v for v in _versions(spark, table) if v < batch_id)
        base = spark.read.schema(NET_POSITION).parquet(f"{table}/v={base_version}")
        updated = upsert_positions(base, _trade_movements(batch))
        updated.write.mode("overwrite").parquet(f"{table}/v={batch_id}")

    query = (
        read_stream(spark, data_dir, "trades", max_files_per_trigger)
        .writeStream.queryName("current_positions_upsert")
        .foreachBatch(merge)
        .option("checkpointLocation", f"{table}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return read_current_positions(spark, table)
