"""Live ad-click statistics on a stream of click lines.

Every job reads ``arrival_ts, line`` rows as a stream, parses them, and logs
each micro-batch's own counts (``sinks.batchlog``), which readers add up. No
state is held and no watermark is set, so a click counts however late it comes
and a click dated in the future costs no other click. Replaying a batch after a
failure rewrites its folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import ads as ops
from shoplens.sinks.batchlog import BatchLog
from shoplens.sources.ads import CLICK_COLUMNS, parse_ad_clicks
from shoplens.streaming.runner import FOLD_EVERY, run_counts, run_until_done

CLICK_SCHEMA = "arrival_ts timestamp, event_ts timestamp, province string, city string, user_id bigint, ad_id bigint"
USER_COUNTS_SCHEMA = "user_id bigint, ad_id bigint, click_count bigint, day string"
GEO_COUNTS_SCHEMA = "province string, city string, ad_id bigint, click_count bigint, day string"
PROVINCE_COUNTS_SCHEMA = "province string, ad_id bigint, click_count bigint, day string"
TREND_SCHEMA = "hour string, minute string, ad_id bigint, click_count bigint, date string"
BANS_SCHEMA = "user_id bigint, banned_at timestamp"


def ad_click_stream(spark: SparkSession, log_stream: DataFrame, out: str, trigger: str | None = None) -> DataFrame:
    """Parsed clicks appended to Parquet files; the checkpoint makes a
    restarted stream neither lose nor repeat lines. Returns the files read."""
    run_until_done(parse_ad_clicks(log_stream), f"{out}/_checkpoint", sink_path=f"{out}/clicks",
                   trigger=trigger)
    return spark.read.schema(CLICK_SCHEMA).parquet(f"{out}/clicks").select(*CLICK_COLUMNS)


def _counted(spark: SparkSession, log_stream: DataFrame, out: str, name: str, schema: str, day: str,
             count: Callable[[DataFrame], DataFrame], trigger: str | None) -> DataFrame:
    """Log ``count`` of every batch's clicks and return the totals per key."""
    log = BatchLog(spark, f"{out}/{name}", schema, [day])
    columns = [c.split()[0] for c in schema.split(", ")]
    return run_counts(parse_ad_clicks(log_stream), f"{out}/_checkpoint", log, [c for c in columns if c != "click_count"],
                      "click_count", count, trigger)


def user_ad_daily_counts(spark: SparkSession, log_stream: DataFrame, out: str, trigger: str | None = None) -> DataFrame:
    """Running clicks per event day, user and ad."""
    totals = _counted(spark, log_stream, out, "user_ad_counts", USER_COUNTS_SCHEMA, "day", ops.user_ad_daily_counts, trigger)
    return totals.select("day", "user_id", "ad_id", "click_count")


def geo_ad_running_counts(spark: SparkSession, log_stream: DataFrame, out: str, trigger: str | None = None) -> DataFrame:
    """Running clicks per day, province, city and ad."""
    totals = _counted(spark, log_stream, out, "geo_counts", GEO_COUNTS_SCHEMA, "day", ops.geo_ad_counts, trigger)
    return totals.select("day", "province", "city", "ad_id", "click_count")


def province_top_ads(spark: SparkSession, log_stream: DataFrame, out: str, n: int = 3,
                     trigger: str | None = None) -> DataFrame:
    """Top ``n`` ads per day and province. Every micro-batch adds its counts to the
    running ones and ranks the ads of the groups that it touched anew. The stored
    ranking keeps each group's newest list as a whole."""
    keys = ["day", "province", "ad_id"]
    counts, top = BatchLog(spark, f"{out}/province_counts", PROVINCE_COUNTS_SCHEMA, ["day"]), province_ranking(spark, out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % FOLD_EVERY == 0:
            counts.fold(keys, "click_count", batch_id)
        counts.write(ops.province_ad_counts(ops.geo_ad_counts(batch)), batch_id)
        touched = counts.rows(batch_id + 1, F.col("batch_id") == batch_id).select("day", "province").distinct()
        days = [r["day"] for r in touched.select("day").distinct().collect()]
        totals = counts.totals(keys, "click_count", batch_id + 1, F.col("day").isin(days))
        top.write(ops.province_top_ads(totals.join(touched, ["day", "province"], "left_semi"), n), batch_id)

    run_until_done(parse_ad_clicks(log_stream), f"{out}/_checkpoint", handler=handle, output_mode="append", trigger=trigger)
    return top.latest_groups(["day", "province"]).select("day", "province", "rank", "ad_id", "click_count")


def province_ranking(spark: SparkSession, out: str) -> BatchLog:
    """The stored ranking; ``latest_groups(["day", "province"])`` is the current one."""
    return BatchLog(spark, f"{out}/province_top", "province string, rank int, ad_id bigint, click_count bigint, day string", ["day"])


def ad_click_trend(spark: SparkSession, log_stream: DataFrame, out: str, horizon_minutes: int = 60,
                   trigger: str | None = None) -> DataFrame:
    """Per-minute clicks per ad by event time; a click counts if it arrives
    within ``horizon_minutes`` of the end of its minute."""
    totals = _counted(spark, log_stream, out, "trend", TREND_SCHEMA, "date",
                      lambda clicks: ops.ad_click_trend(clicks, horizon_minutes), trigger)
    return totals.select("date", "hour", "minute", "ad_id", "click_count")


def dynamic_blacklist(spark: SparkSession, log_stream: DataFrame, out: str, threshold: int = 100,
                      trigger: str | None = None) -> DataFrame:
    """Ban users whose clicks on one ad in one day exceed ``threshold``; later
    clicks of banned users are ignored and bans never expire.

    Arrival minutes are the logical batches, in order. Each micro-batch logs its
    counts and its new bans, and builds on those of earlier batches only, so a
    replayed batch changes nothing."""
    counts = BatchLog(spark, f"{out}/counts", USER_COUNTS_SCHEMA, ["day"])
    bans = BatchLog(spark, f"{out}/blacklist", BANS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % FOLD_EVERY == 0:
            counts.fold(["day", "user_id", "ad_id"], "click_count", batch_id)
            bans.fold_rows(lambda rows: rows, batch_id)
        before = bans.partial_rows(batch_id)
        days = [r["day"] for r in batch.select(ops.event_day().alias("day")).distinct().collect()]
        prior = counts.totals(["day", "user_id", "ad_id"], "click_count", before=batch_id, where=F.col("day").isin(days))
        counted, banned = ops.blacklist_step(batch, prior, before, threshold, delta=True)
        counts.write(counted, batch_id)
        bans.write(banned.join(before.select("user_id"), "user_id", "left_anti"), batch_id)

    run_until_done(parse_ad_clicks(log_stream), f"{out}/_checkpoint", handler=handle, output_mode="append", trigger=trigger)
    return bans.partial_rows()


def blacklist_filter(spark: SparkSession, log_stream: DataFrame, blacklist_path: str, out: str,
                     trigger: str | None = None) -> DataFrame:
    """Drop clicks of blacklisted users; the blacklist is re-read for every
    micro-batch. Each batch's output is written under its batch id, so a
    replay replaces rather than duplicates it."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        current = spark.read.parquet(blacklist_path)
        ops.blacklist_filter(batch, current).write.mode("overwrite").parquet(f"{out}/clicks/batch={batch_id}")
    run_until_done(parse_ad_clicks(log_stream), f"{out}/_checkpoint", handler=handle, output_mode="append",
                   trigger=trigger)
    return spark.read.schema(CLICK_SCHEMA).parquet(f"{out}/clicks").select(*CLICK_COLUMNS)
