"""Daily concentration report and the queries around it.

For every business day ``dt`` of the holdings: value each holding at its
instrument's last quote in that day's folder, then per account take the
market value (sum of values) and the share of it held in the N largest
positions. Related views: the prices used, valued and unpriced holdings,
account totals, top positions, a sweep over N, a signed variant, firm-wide
exposure, day-over-day changes and weight percentiles.

Plan shape: the last quote per (dt, instrument) is a partial aggregate; the
holdings join it on (dt, instrument) (AQE broadcasts the price table only
when its measured size is small). Totals are a partial aggregate; top-N is a
``row_number`` filter that Catalyst turns into a partial ``WindowGroupLimit``
before the shuffle, so a very large account never ships all its holdings to
one task. The two small per-account results are then joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdlens.functions import safe_ratio
from holdlens.operators.topn import top_n
from holdlens.session import input_dir
from holdlens.sources import schemas, tables
from holdlens.sources.writers import write_partitioned

DEFAULT_N = 2


# ---------------------------------------------------------------- operators


def latest_prices(quotes: DataFrame) -> DataFrame:
    """Last quote of each instrument in each day folder.

    Only quotes with a valid ts and an instrument count. The greatest ts
    wins, a tie goes to the higher seq; repeated deliveries are identical.
    The chosen row's price is kept even when NULL or 0.
    """
    valid = tables.valid_quotes(quotes).where(F.col("instrument_id").isNotNull())
    return valid.groupBy("dt", "instrument_id").agg(
        F.max(F.struct("ts", "seq", "last_price")).alias("q")
    ).select("dt", "instrument_id", "q.last_price", "q.ts", "q.seq")


def valued_holdings(holdings: DataFrame, prices: DataFrame, signed: bool = False) -> DataFrame:
    """Holdings joined to the same day's last price, with value = volume * price.

    Holdings without a price that day drop out; repeated holdings stay
    separate rows. With ``signed`` a holding whose direction is exactly
    'Short' counts negative.
    """
    p = prices.select("dt", "instrument_id", "last_price")
    joined = holdings.join(p, on=["dt", "instrument_id"], how="inner")
    value = F.col("volume") * F.col("last_price")
    if signed:
        value = F.when(F.col("direction") == "Short", -value).otherwise(value)
    return joined.select(
        "dt", "account_id", "instrument_id", "direction", "volume", "last_price", value.alias("value")
    )


def position_values(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    return valued_holdings(holdings, prices).drop("direction")


def unpriced_holdings(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Holdings with no last price in their day folder (they leave the report)."""
    keys = prices.select("dt", "instrument_id")
    return holdings.join(keys, on=["dt", "instrument_id"], how="left_anti").select(
        "dt", "account_id", "instrument_id", "direction", "volume"
    )


def account_totals(values: DataFrame) -> DataFrame:
    """Market value per (dt, account): sum of non-NULL values, NULL if none."""
    return values.groupBy("dt", "account_id").agg(F.sum("value").alias("market_value"))


def top_positions(values: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The n largest valued holdings per (dt, account), NULLs last, ties by instrument."""
    return top_n(values, ["dt", "account_id"], "value", "instrument_id", n).select(
        "dt", "account_id", "rank", "instrument_id", "value"
    )


def concentration(values: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """top_n_weight and market_value per (dt, account) with a non-NULL account."""
    values = values.where(F.col("account_id").isNotNull())
    totals = account_totals(values)
    tops = top_positions(values, n).groupBy("dt", "account_id").agg(F.sum("value").alias("top_value"))
    return totals.join(tops, on=["dt", "account_id"], how="inner").select(
        "dt",
        "account_id",
        safe_ratio("top_value", "market_value").alias("top_n_weight"),
        "market_value",
    )


def top_n_sweep(values: DataFrame, max_n: int = 10) -> DataFrame:
    """top_n_weight for every n in 1..max_n per (dt, account).

    A holding ranked r adds its value to every n >= r, so accounts with
    fewer holdings still get all n rows.
    """
    values = values.where(F.col("account_id").isNotNull())
    totals = account_totals(values)
    tops = top_positions(values, max_n).withColumn(
        "n", F.explode(F.sequence(F.col("rank"), F.lit(max_n)))
    )
    sums = tops.groupBy("dt", "account_id", "n").agg(F.sum("value").alias("top_value"))
    return sums.join(totals, on=["dt", "account_id"], how="inner").select(
        "dt",
        "account_id",
        F.col("n").cast("int").alias("n"),
        safe_ratio("top_value", "market_value").alias("top_n_weight"),
    )


def instrument_exposure(values: DataFrame) -> DataFrame:
    """Firm-wide value, volume and number of holders per (dt, instrument)."""
    return values.groupBy("dt", "instrument_id").agg(
        F.sum("value").alias("total_value"),
        F.sum("volume").cast("long").alias("total_volume"),
        F.countDistinct("account_id").cast("long").alias("holders"),
    )


def concentration_changes(report: DataFrame) -> DataFrame:
    """Day-over-day change per account against its previous reported day."""
    w = Window.partitionBy("account_id").orderBy("dt")
    prev = report.select(
        "account_id",
        "dt",
        F.lag("dt").over(w).alias("prev_dt"),
        (F.col("top_n_weight") - F.lag("top_n_weight").over(w)).alias("weight_change"),
        (F.col("market_value") - F.lag("market_value").over(w)).alias("value_change"),
    )
    return prev.where(F.col("prev_dt").isNotNull())


def weight_percentiles(report: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: number of accounts with a weight and its p50, p90, p99.

    ``percentile_approx`` returns values taken from the data; with the
    default accuracy its rank error is at most n / accuracy.
    """
    pct = F.percentile_approx("top_n_weight", [0.5, 0.9, 0.99], accuracy)
    return (
        report.where(F.col("top_n_weight").isNotNull())
        .groupBy("dt")
        .agg(F.count(F.lit(1)).alias("accounts"), pct.alias("p"))
        .select("dt", "accounts", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"))
    )


# --------------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, data_dir: str, day: str | None = None):
    h = tables.holdings(spark, data_dir)
    q = tables.quotes(spark, data_dir)
    if day is not None:
        h = h.where(F.col("dt") == day)
        q = q.where(F.col("dt") == day)
    return h, latest_prices(q)


def latest_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_prices(tables.quotes(spark, data_dir))


def position_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return position_values(*_inputs(spark, data_dir))


def unpriced_holdings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpriced_holdings(*_inputs(spark, data_dir))


def account_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_totals(position_values(*_inputs(spark, data_dir)))


def top_positions_job(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    return top_positions(position_values(*_inputs(spark, data_dir)), n)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the written daily report table (dt as text)."""
    return (
        spark.read.schema(schemas.DAILY_REPORT)
        .parquet(path)
        .select("dt", "account_id", "top_n_weight", "market_value")
    )


def daily_report(spark: SparkSession, data_dir: str, n: int = DEFAULT_N, day: str | None = None) -> DataFrame:
    """The daily report as a DataFrame, for every day or for one day folder."""
    return concentration(position_values(*_inputs(spark, data_dir, day)), n)


def daily_concentration_job(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_N, output: str | None = None
) -> DataFrame:
    """Daily report for every business day, written partitioned by dt.

    Returns the written report.
    """
    output = output or input_dir(spark, "reports/daily_concentration", data_dir)
    write_partitioned(daily_report(spark, data_dir, n), output, ["dt"], mode="overwrite_all")
    return read_report(spark, output)


def daily_concentration_day_job(
    spark: SparkSession,
    data_dir: str,
    day: str = "2026-03-04",
    n: int = DEFAULT_N,
    output: str | None = None,
) -> DataFrame:
    """(Re)run the daily report for one day and replace only that partition.

    Only the ``dt = day`` folders are read (a partition filter on
    partitioned inputs, a pushed-down filter on flat ones). Rerunning is
    idempotent; other days of the report table are untouched.
    """
    output = output or input_dir(spark, "reports/daily_concentration", data_dir)
    report = daily_report(spark, data_dir, n, day=day)
    write_partitioned(report, output, ["dt"], mode="replace_partitions")
    return read_report(spark, output).where(F.col("dt") == day)


def daily_top_n_sweep_job(spark: SparkSession, data_dir: str, max_n: int = 10) -> DataFrame:
    return top_n_sweep(position_values(*_inputs(spark, data_dir)), max_n)


def signed_daily_concentration_job(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    h, p = _inputs(spark, data_dir)
    return concentration(valued_holdings(h, p, signed=True), n)


def instrument_exposure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return instrument_exposure(position_values(*_inputs(spark, data_dir)))


def concentration_changes_job(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    return concentration_changes(daily_report(spark, data_dir, n))


def weight_percentiles_job(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    return weight_percentiles(daily_report(spark, data_dir, n))
