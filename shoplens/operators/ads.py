"""Ad-click statistics on batch frames; the streaming jobs apply them per
micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.ads import AD_CLICKS_SQL


def event_day(ts: str = "event_ts") -> F.Column:
    return F.date_format(ts, "yyyyMMdd")


def user_ad_daily_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per UTC event day, user and ad (every delivery counted)."""
    return (clicks.groupBy(event_day().alias("day"), "user_id", "ad_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def static_blacklist(clicks: DataFrame, threshold: int = 100) -> DataFrame:
    """Users with more than ``threshold`` clicks on one ad within one day."""
    return (user_ad_daily_counts(clicks).where(F.col("click_count") > threshold)
            .select("user_id").distinct())


def blacklist_filter(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Drop clicks of blacklisted users (an anti join; no columns added)."""
    return clicks.join(blacklist.select("user_id"), "user_id", "left_anti").select(*clicks.columns)


def geo_ad_counts(clicks: DataFrame) -> DataFrame:
    return (clicks.groupBy(event_day().alias("day"), "province", "city", "ad_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def province_ad_counts(geo_counts: DataFrame) -> DataFrame:
    return geo_counts.groupBy("day", "province", "ad_id").agg(F.sum("click_count").cast("bigint").alias("click_count"))


def province_top_ads(per_province: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` busiest ads per day and province, ties by ad id, from
    ``day, province, ad_id, click_count``."""
    w = Window.partitionBy("day", "province").orderBy(F.col("click_count").desc(), F.col("ad_id"))
    return (per_province.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("day", "province", F.col("rank").cast("int").alias("rank"), "ad_id", "click_count"))


def trend_eligible(clicks: DataFrame, horizon_minutes: int = 60) -> DataFrame:
    """Clicks that still count for their event minute: they arrived before
    ``horizon_minutes`` after the end of that minute."""
    minute = F.date_trunc("minute", "event_ts")
    limit = minute + F.make_dt_interval(mins=F.lit(horizon_minutes + 1))
    return clicks.withColumn("minute_ts", minute).where(F.col("arrival_ts") < limit)


def trend_labels(df: DataFrame, minute_col: str = "minute_ts") -> DataFrame:
    return df.select(F.date_format(minute_col, "yyyyMMdd").alias("date"), F.date_format(minute_col, "HH").alias("hour"),
                     F.date_format(minute_col, "mm").alias("minute"), "ad_id", "click_count")


def ad_click_trend(clicks: DataFrame, horizon_minutes: int = 60) -> DataFrame:
    """Clicks per event minute and ad among those arriving within the horizon."""
    counted = (trend_eligible(clicks, horizon_minutes).groupBy("minute_ts", "ad_id")
               .agg(F.count(F.lit(1)).alias("click_count")))
    return trend_labels(counted)


def blacklist_step(clicks: DataFrame, counts: DataFrame | None, bans: DataFrame | None,
                   threshold: int = 100, delta: bool = False) -> tuple[DataFrame, DataFrame]:
    """Advance the dynamic blacklist over ``clicks``, whose arrival minutes are
    the logical batches, in order.

    Clicks of users banned before are dropped. A user is banned after the
    first minute in which some (day, user, ad) count, including earlier
    batches, exceeds ``threshold``; later clicks of that user are ignored.
    Returns the new (counts, bans), or with ``delta`` only this batch's
    kept-click counts; ``banned_at`` is the start of the minute after which
    the ban was made. Clicks are first reduced to counts per
    (day, user, ad, minute), so a hot user costs a few rows per minute.
    """
    spark = clicks.sparkSession
    if counts is None:
        counts = spark.createDataFrame([], "day string, user_id long, ad_id long, click_count long")
    if bans is None:
        bans = spark.createDataFrame([], "user_id long, banned_at timestamp")
    kept = clicks.join(bans.select("user_id"), "user_id", "left_anti")
    per_minute = (kept.groupBy(event_day().alias("day"), "user_id", "ad_id",
                               F.date_trunc("minute", "arrival_ts").alias("minute"))
                  .agg(F.count(F.lit(1)).alias("n")))
    prior = counts.select("day", "user_id", "ad_id", F.col("click_count").alias("prior"))
    running = per_minute.join(prior, ["day", "user_id", "ad_id"], "left").withColumn(
        "total", F.coalesce(F.col("prior"), F.lit(0)) + F.sum("n").over(
            Window.partitionBy("day", "user_id", "ad_id").orderBy("minute")
            .rowsBetween(Window.unboundedPreceding, 0)))
    new_bans = (running.where(F.col("total") > threshold).groupBy("user_id")
                .agg(F.min("minute").alias("banned_at")))
    counted = (running.join(new_bans, "user_id", "left")
               .where(F.col("banned_at").isNull() | (F.col("minute") <= F.col("banned_at")))
               .groupBy("day", "user_id", "ad_id").agg(F.sum("n").alias("n")))
    if delta:
        return (counted.select("day", "user_id", "ad_id", F.col("n").cast("bigint").alias("click_count")),
                bans.unionByName(new_bans.select("user_id", "banned_at")))
    merged = (counts.join(counted, ["day", "user_id", "ad_id"], "full")
              .select("day", "user_id", "ad_id",
                      (F.coalesce(F.col("click_count"), F.lit(0)) + F.coalesce(F.col("n"), F.lit(0)))
                      .cast("bigint").alias("click_count")))
    return merged, bans.unionByName(new_bans.select("user_id", "banned_at"))


USER_AD_DAILY_COUNTS_SQL = f"""
SELECT strftime(event_ts, '%Y%m%d') AS day, user_id, ad_id, count(*) AS click_count
FROM ({AD_CLICKS_SQL}) GROUP BY 1, 2, 3
"""

BLACKLIST_FILTER_SQL = f"""
WITH c AS ({AD_CLICKS_SQL}),
b AS (SELECT DISTINCT user_id FROM c GROUP BY strftime(event_ts, '%Y%m%d'), user_id, ad_id HAVING count(*) > 100)
SELECT * FROM c WHERE user_id NOT IN (SELECT user_id FROM b)
"""

GEO_AD_RUNNING_COUNTS_SQL = f"""
SELECT strftime(event_ts, '%Y%m%d') AS day, province, city, ad_id, count(*) AS click_count
FROM ({AD_CLICKS_SQL}) GROUP BY 1, 2, 3, 4
"""

PROVINCE_TOP_ADS_SQL = f"""
SELECT day, province, CAST(row_number() OVER (PARTITION BY day, province ORDER BY click_count DESC, ad_id) AS INTEGER) AS rank,
       ad_id, click_count
FROM (SELECT strftime(event_ts, '%Y%m%d') AS day, province, ad_id, count(*) AS click_count
      FROM ({AD_CLICKS_SQL}) GROUP BY 1, 2, 3)
QUALIFY rank <= 3
"""

AD_CLICK_TREND_SQL = f"""
SELECT strftime(m, '%Y%m%d') AS date, strftime(m, '%H') AS hour, strftime(m, '%M') AS minute, ad_id, count(*) AS click_count
FROM (SELECT *, date_trunc('minute', event_ts) AS m FROM ({AD_CLICKS_SQL}))
WHERE arrival_ts < m + INTERVAL 61 MINUTE
GROUP BY 1, 2, 3, 4
"""

AD_CLICK_STREAM_SQL = AD_CLICKS_SQL
