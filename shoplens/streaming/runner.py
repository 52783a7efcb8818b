"""Running streaming queries, logging micro-batch results, reloading lookups."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.sinks.batchlog import BatchLog

#: Micro-batches after which logged counts are folded into one row per key.
FOLD_EVERY = 100


def start(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None] | None = None,
          output_mode: str = "update", sink_path: str | None = None, available_now: bool = True,
          processing_time: str | None = None):
    """Start a query with a checkpoint: either ``foreachBatch(handler)`` or a
    Parquet file sink at ``sink_path`` (append only). ``available_now``
    processes what is there and stops; otherwise it runs on a timer."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if handler is not None:
        writer = writer.outputMode(output_mode).foreachBatch(handler)
    else:
        writer = writer.outputMode("append").format("parquet").option("path", sink_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "5 seconds")
    return writer.start()


def run_until_done(stream: DataFrame, checkpoint: str, trigger: str | None = None, **kwargs) -> None:
    """Run a query: with no ``trigger`` process what is available and return;
    with a processing-time ``trigger`` (e.g. "5 seconds") run until stopped."""
    if trigger is not None:
        kwargs.update(available_now=False, processing_time=trigger)
    query = start(stream, checkpoint, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_counts(stream: DataFrame, checkpoint: str, log: BatchLog, keys: list[str], value: str,
               count: Callable[[DataFrame], DataFrame], trigger: str | None = None,
               fold_every: int = FOLD_EVERY) -> DataFrame:
    """Log ``count`` of every micro-batch and return the sum of ``value`` per key."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % fold_every == 0:
            log.fold(keys, value, batch_id)
        log.write(count(batch).select(*keys, value), batch_id)
    run_until_done(stream, checkpoint, handler=handle, output_mode="append", trigger=trigger)
    return log.totals(keys, value)


class ReloadingTable:
    """A small lookup table re-read once it is older than ``max_age`` seconds."""

    def __init__(self, spark: SparkSession, path: str, max_age: float = 10.0, fmt: str = "parquet"):
        self.spark, self.path, self.max_age, self.fmt = spark, path, max_age, fmt
        self.loaded_at, self.value = 0.0, None

    def get(self) -> DataFrame:
        if self.value is None or time.monotonic() - self.loaded_at >= self.max_age:
            if self.value is not None:
                self.value.unpersist()
            self.value = self.spark.read.format(self.fmt).load(self.path).cache()
            self.loaded_at = time.monotonic()
        return self.value
