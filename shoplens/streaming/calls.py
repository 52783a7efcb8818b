"""Continuous call ingestion into the bucketed call store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import calls as ops
from shoplens.sinks.batchlog import BatchLog
from shoplens.sources.calls import call_record_parse
from shoplens.streaming.runner import run_until_done


def ingested_calls(spark: SparkSession, store: str) -> DataFrame:
    """All ingested calls, each once. Filters on month and bucket reach the scan."""
    rows = BatchLog(spark, store, ops.STORE_SCHEMA).rows()
    return rows.select("bucket", "month", "caller", "call_time", "callee", "flag", "duration").distinct()


def call_stream_ingest(spark: SparkSession, line_stream: DataFrame, store: str, checkpoint: str,
                       trigger: str | None = None) -> DataFrame:
    """Parse call lines, add callee mirrors and store them by month and bucket.

    A batch writes its own folder and reads no stored calls. Calls that come again
    in a later batch collapse when the store is read, and a replayed batch
    replaces its folder."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        ops.write_call_store(ops.call_store_rows(batch), f"{store}/batch_id={batch_id}")

    run_until_done(ops.call_mirror(call_record_parse(line_stream)), checkpoint, handler=handle, output_mode="append",
                   trigger=trigger)
    return ingested_calls(spark, store)
