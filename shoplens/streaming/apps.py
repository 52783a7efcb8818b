"""Continuous fan-out of mobile upload records to per-kind topics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.operators.apps import topic_fanout
from shoplens.sources.apps import envelope_records


def topic_fanout_stream(envelope_stream: DataFrame, out: str, checkpoint: str,
                        kafka_options: dict | None = None):
    """Serialise every record of arriving envelopes and deliver it to
    ``topic_app_<kind>`` keyed by device: to Kafka when ``kafka_options``
    (bootstrap servers etc.) are given, otherwise to one folder per topic.
    Returns the running query."""
    records = topic_fanout(envelope_records(envelope_stream.select("received_ms", "body")))
    if kafka_options:
        writer = (records.selectExpr("topic", "device_id AS key", "value").writeStream.format("kafka")
                  .options(**kafka_options))
    else:
        writer = records.writeStream.format("parquet").partitionBy("topic").option("path", out)
    return writer.option("checkpointLocation", checkpoint).start()
