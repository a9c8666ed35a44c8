"""Stream sources, idempotent micro-batch sinks and run helpers.

Every sink here writes micro-batch ``N`` into its own ``batch_id=N``
partition with a dynamic partition overwrite. A micro-batch that Spark
replays after a failure (its offsets are in the checkpoint, its commit is
not) rewrites the same partition, so outputs have no lost and no repeated
rows across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from holdlens.session import input_dir
from holdlens.sources import schemas


def stream_output(spark: SparkSession, name: str, data_dir: str, *settings: object) -> str:
    """Default output and checkpoint folder of a stream over ``data_dir``.

    It is stable, so a rerun resumes from its checkpoint, and it differs per
    input folder and ``settings``, so a stream over other inputs or with other
    parameters never reuses its state.
    """
    return input_dir(spark, f"streams/{name}", data_dir, *settings)


def stream_path(data_dir: str, name: str) -> str:
    """Path a file stream reads for table ``name``: a folder, or a glob that one file alone matches."""
    path = os.path.join(data_dir, f"{name}.parquet")
    if "://" not in path and os.path.isfile(path):
        return path[:-1] + "[t]"
    return path


def read_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A raw input table as a stream, with its declared schema."""
    reader = spark.readStream.schema(schemas.RAW[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(data_dir, name))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into ``path/batch_id=<id>``, replacing a replay."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything written by :func:`write_batch`, with its ``batch_id``."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not _exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")
