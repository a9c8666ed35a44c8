"""Landing the raw feeds: parse times, quarantine what does not parse, write
typed tables partitioned by day.

Every input row goes either to the typed table or to the quarantine (raw
row plus a reason), so the two counts add up to the input count. Repeated
rows are kept: the feeds have no key, and a repeat is not an error here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdlens.functions import invalid_time_reason
from holdlens.session import input_dir
from holdlens.sources import schemas, tables
from holdlens.sources.writers import write_partitioned


def quarantine(raw: DataFrame, time_col: str = "ts") -> DataFrame:
    """Rows whose time does not parse: the raw row as a struct and a reason."""
    reason = invalid_time_reason(time_col)
    return raw.where(reason.isNotNull()).select(
        F.struct(*[F.col(c) for c in raw.columns]).alias("raw"), reason.alias("reason")
    )


def typed_trades(raw: DataFrame) -> DataFrame:
    return tables.valid_trades(raw).select(*[f.name for f in schemas.TYPED_TRADES.fields])


def typed_quotes(raw: DataFrame) -> DataFrame:
    return tables.valid_quotes(raw).select(*[f.name for f in schemas.TYPED_QUOTES.fields])


def trades_ingest_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Land trades: typed rows partitioned by trade_date, bad times quarantined."""
    output = output or input_dir(spark, "landing/trades", data_dir)
    raw = tables.trades(spark, data_dir)
    write_partitioned(typed_trades(raw), f"{output}/typed", ["trade_date"], mode="overwrite_all")
    quarantine(raw).write.mode("overwrite").parquet(f"{output}/quarantine")
    return spark.read.schema(schemas.TYPED_TRADES).parquet(f"{output}/typed").select(
        *[f.name for f in schemas.TYPED_TRADES.fields]
    )


def quotes_ingest_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Land quotes: typed rows partitioned by their day folder, bad times quarantined."""
    output = output or input_dir(spark, "landing/quotes", data_dir)
    raw = tables.quotes(spark, data_dir)
    write_partitioned(typed_quotes(raw), f"{output}/typed", ["dt"], mode="overwrite_all")
    quarantine(raw).write.mode("overwrite").parquet(f"{output}/quarantine")
    return tables.with_day_text(spark.read.schema(schemas.TYPED_QUOTES).parquet(f"{output}/typed")).select(
        *[f.name for f in schemas.TYPED_QUOTES.fields]
    )


def land_holdings(delivery: DataFrame, output: str) -> None:
    """Replace exactly the dt partitions present in ``delivery``."""
    write_partitioned(delivery, output, ["dt"], mode="replace_partitions")


def holdings_ingest_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Land daily holdings partitioned by dt; a redelivered day replaces its folder.

    Rows pass unchanged (no validation); rerunning gives the same table. Days
    of earlier deliveries stay in it; the delivered days are returned.
    """
    output = output or input_dir(spark, "landing/holdings", data_dir)
    delivery = tables.holdings(spark, data_dir)
    land_holdings(delivery, output)
    landed = tables.with_day_text(spark.read.schema(schemas.HOLDINGS).parquet(output))
    return landed.join(delivery.select("dt").distinct(), "dt", "left_semi").select(*schemas.HOLDINGS.fieldNames())
