"""Live service-log monitoring: record stream, level and keyword windows,
and the metric series store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import monitoring as ops
from shoplens.sinks.batchlog import BatchLog
from shoplens.sinks.versioned import VersionedTable
from shoplens.sources.service_logs import has_level, record_lines, service_log_records
from shoplens.streaming.runner import ReloadingTable, run_counts, run_until_done

RECORD_SCHEMA = "host string, service string, line_no bigint, log_ts timestamp, level string, info string"


def service_log_stream(spark: SparkSession, line_stream: DataFrame, out: str, trigger: str | None = None) -> DataFrame:
    """Well-formed JSON records appended to Parquet files; the checkpoint makes
    a restart neither lose nor repeat lines."""
    run_until_done(service_log_records(line_stream), f"{out}/_checkpoint", sink_path=f"{out}/records",
                   trigger=trigger)
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{out}/records")


def log_level_window_counts(spark: SparkSession, line_stream: DataFrame, out: str,
                            size: str = "15 seconds", slide: str = "5 seconds", trigger: str | None = None) -> DataFrame:
    """Sliding counts per host and level, current after every batch. Each batch
    logs its own counts, so late records still count in their windows."""
    log = BatchLog(spark, f"{out}/level_counts", "window_start timestamp, window_end timestamp, host string, "
                                                 "level string, record_count bigint")
    return run_counts(service_log_records(line_stream), f"{out}/_checkpoint", log,
                      ["window_start", "window_end", "host", "level"], "record_count",
                      lambda batch: ops.level_window_counts(batch, size, slide), trigger)


def alert_keyword_counts(spark: SparkSession, line_stream: DataFrame, keywords_path: str, out: str,
                         size: str = "15 seconds", slide: str = "5 seconds", max_age: float = 10.0,
                         trigger: str | None = None) -> DataFrame:
    """Sliding counts per host of messages containing each alert keyword. The
    keyword table (one ``keyword`` column) is re-read once it is ``max_age``
    seconds old; each batch logs its partial counts, which readers sum."""
    keywords = ReloadingTable(spark, keywords_path, max_age)
    log = BatchLog(spark, f"{out}/keyword_counts", "window_start timestamp, window_end timestamp, host string, "
                                                   "keyword string, match_count bigint")

    def prepare(batch: DataFrame) -> DataFrame:
        words = [r.keyword for r in keywords.get().collect()]
        return ops.keyword_window_counts(batch, words, size, slide)
    return run_counts(service_log_records(line_stream), f"{out}/_checkpoint", log,
                      ["window_start", "window_end", "host", "keyword"], "match_count", prepare, trigger)


def metric_series_sink(spark: SparkSession, line_stream: DataFrame, out: str, keywords: list[str] | None = None,
                       size: str = "15 seconds", slide: str = "5 seconds",
                       trigger: str | None = None) -> DataFrame:
    """Level and keyword window counts as one series keyed by (measurement,
    time, host, tag): every batch logs its partial counts (a replay rewrites
    its own folder) and the series is their sum per key."""
    words = ops.ALERT_KEYWORDS if keywords is None else keywords
    log = BatchLog(spark, f"{out}/series", "measurement string, time timestamp, host string, tag string, "
                                           "value bigint")

    def prepare(batch: DataFrame) -> DataFrame:
        return ops.metric_series(ops.level_window_counts(batch, size, slide),
                                 ops.keyword_window_counts(batch, words, size, slide))
    return run_counts(service_log_records(line_stream), f"{out}/_checkpoint", log,
                      ["measurement", "time", "host", "tag"], "value", prepare, trigger)


def complete_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with ``known`` and ``complete``, without lines that were dealt with.

    From line 1 (or the first ``known`` line) up to the first missing one, a file
    is ``known``. Of this part, lines before the last opener are ``complete``: no
    line can still join their records.
    """
    file = ["host", "service"]
    known = lines.groupBy(*file).agg(F.min(F.when(F.col("known") | (F.col("line_no") == 1), F.col("line_no"))).alias("start"))
    follower = lines.select(*file, (F.col("line_no") - 1).alias("line_no"))
    stop = (lines.join(follower, [*file, "line_no"], "left_anti").join(known, file).where(F.col("line_no") >= F.col("start"))
            .groupBy(*file).agg(F.min("start").alias("start"), F.min("line_no").alias("stop")))
    within = lines.join(stop, file, "left")
    last = (within.where(has_level(F.col("line")) & F.col("line_no").between(F.col("start"), F.col("stop")))
            .groupBy(*file).agg(F.max("line_no").alias("last")))
    return within.join(last, file, "left").where(F.col("start").isNull() | (F.col("line_no") >= F.col("start"))).select(
        *file, "line_no", "line", F.coalesce(F.col("line_no") <= F.col("stop"), F.lit(False)).alias("known"),
        F.coalesce(F.col("line_no") < F.col("last"), F.lit(False)).alias("complete"))


def assemble_records(spark: SparkSession, line_stream: DataFrame, out: str, trigger: str | None = None) -> DataFrame:
    """Records of several lines, put together while their lines arrive:
    ``host, service, line_no, lines``, each file's last record included.

    A record is stored once the next one has begun and no line before that is
    missing. Until then its lines are carried to the next batch, so a batch costs
    its own lines and the few that wait. Lines may arrive in any order and more than
    once; they are numbered from 1 within a file. Behind a line that never comes,
    a file's lines go on waiting; they are returned as records all the same.
    """
    records = BatchLog(spark, f"{out}/records", "host string, service string, line_no bigint, lines array<string>")
    waiting = VersionedTable(spark, f"{out}/waiting_lines")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines, before = batch.withColumn("known", F.lit(False)), waiting.read_before(batch_id)
        if before is not None:
            lines = before.unionByName(lines)
        lines = lines.groupBy("host", "service", "line_no").agg(F.first("line").alias("line"), F.max("known").alias("known")).persist()
        sorted_out = complete_lines(lines).persist()
        records.write(record_lines(sorted_out.where("complete")), batch_id)
        waiting.write(sorted_out.where("not complete").drop("complete"), batch_id)
        sorted_out.unpersist()
        lines.unpersist()

    run_until_done(line_stream.select("host", "service", "line_no", "line"), f"{out}/_checkpoint", handler=handle,
                   output_mode="append", trigger=trigger)
    done, last = records.rows().drop("batch_id"), waiting.read()
    return done if last is None else done.unionByName(record_lines(last))
