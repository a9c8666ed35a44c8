"""Feed scans as streams: declared schema, parsed times, quarantine sink.

One query per feed; each micro-batch writes its valid rows to the typed
sink and its unparseable rows (raw row plus reason) to the quarantine sink.
No row is dropped for lateness here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdlens.sources import schemas
from holdlens.sources.ingest import quarantine, typed_quotes, typed_trades
from holdlens.streaming.common import read_batches, stream_output, read_stream, run_to_end, write_batch


def _scan(spark, data_dir, name, typed, typed_schema, output, max_files_per_trigger):
    output = output or stream_output(spark, f"{name}_scan", data_dir)

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(typed(batch), f"{output}/typed", batch_id)
        write_batch(quarantine(batch), f"{output}/quarantine", batch_id)
        batch.unpersist()

    query = (
        read_stream(spark, data_dir, name, max_files_per_trigger)
        .writeStream.queryName(f"{name}_scan")
        .foreachBatch(land)
        .option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return read_batches(spark, f"{output}/typed", typed_schema).drop("batch_id")


def stream_trades_scan_job(
    spark: SparkSession, data_dir: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    return _scan(spark, data_dir, "trades", typed_trades, schemas.TYPED_TRADES, output, max_files_per_trigger)


def stream_quotes_scan_job(
    spark: SparkSession, data_dir: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    return _scan(spark, data_dir, "quotes", typed_quotes, schemas.TYPED_QUOTES, output, max_files_per_trigger)
