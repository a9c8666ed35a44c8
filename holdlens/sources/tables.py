"""Readers for the four input tables, always with a declared schema.

A table lives at ``<data_dir>/<name>.parquet`` (one file or a folder of
files, possibly partitioned ``dt=...``) or, for CSV deliveries, in a
headerless CSV folder. Column selection and filters applied downstream are
pushed into the scan by Catalyst.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdlens.functions import parse_time
from holdlens.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw input table by name with its declared schema."""
    return spark.read.schema(schemas.RAW[name]).parquet(table_path(data_dir, name))


def with_day_text(df: DataFrame) -> DataFrame:
    """``dt`` as it was written: Spark reads the folder of an empty text as NULL, and a day is never NULL."""
    return df.withColumn("dt", F.when(F.col("dt").isNotNull(), F.col("dt")).otherwise(""))


def read_csv_table(spark: SparkSession, path: str, name: str, partitioned: bool = False) -> DataFrame:
    """Read a headerless CSV delivery of a raw table with its declared schema.

    With ``partitioned=True`` the files sit below ``dt=...`` folders and ``dt``
    comes from the folder name, read as text. Malformed lines fail the read.
    A field without anything in it is NULL, a pair of quotes is empty text. Text
    may hold line breaks, so a file is read by one task: deliver many files.
    """
    reader = spark.read.schema(schemas.RAW[name]).options(
        header="false",
        mode="FAILFAST",
        multiLine="true",
        lineSep="\n",
        escape='"',
        # Spark takes a text equal to this for NULL, so it is one that no delivery can hold;
        # left empty, a missing field would be empty text.
        nullValue=uuid.uuid4().hex,
    )
    if partitioned:
        return with_day_text(reader.csv(path)).select(*schemas.RAW[name].names)
    return reader.option("recursiveFileLookup", "true").csv(path).select(*schemas.RAW[name].names)


def opening_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "opening_positions")


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trades")


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quotes")


def holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdings")


def valid_trades(trades_df: DataFrame) -> DataFrame:
    """Trades whose ts parses, with ts as TIMESTAMP and trade_date added."""
    parsed = trades_df.withColumn("ts", parse_time("ts"))
    return parsed.where(F.col("ts").isNotNull()).withColumn("trade_date", F.to_date("ts"))


def valid_quotes(quotes_df: DataFrame) -> DataFrame:
    """Quotes whose ts parses, with ts as TIMESTAMP; dt stays the folder text."""
    parsed = quotes_df.withColumn("ts", parse_time("ts"))
    return parsed.where(F.col("ts").isNotNull())
