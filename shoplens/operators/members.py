"""What is known of each shop member, from all sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import is_blank
from shoplens.sources.ads import AD_CLICKS_SQL
from shoplens.sources.calls import CALL_RECORD_PARSE_SQL


def shop_activity(actions: DataFrame) -> DataFrame:
    """Sessions, product clicks, payments and last day per user; summed per session
    first, so that a very active user is many small groups."""
    clicked = F.col("click_product_id") != -1
    sessions = actions.groupBy("user_id", "session_id").agg(
        F.count_if(clicked).alias("clicks"), F.count_if(~is_blank(F.col("pay_product_ids"))).alias("payments"), F.max("date").alias("last_day"))
    return sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"), F.sum("clicks").alias("clicks"),
                                           F.sum("payments").alias("payments"), F.max("last_day").alias("last_day"))


def calls_per_phone(calls: DataFrame) -> DataFrame:
    """Different calls a phone took part in; a call to oneself counts once."""
    different = calls.select("caller", "callee", "call_time", "duration").distinct()
    return different.select(F.explode(F.array_distinct(F.array("caller", "callee"))).alias("phone")).groupBy("phone").agg(
        F.count(F.lit(1)).alias("calls"))


def member_profiles(users: DataFrame, actions: DataFrame, ratings: DataFrame, ad_clicks: DataFrame, calls: DataFrame) -> DataFrame:
    """One row per member. Each source is counted per member before it is joined.
    Counts are 0 where nothing is found; ``last_day`` and ``mean_score`` are NULL."""
    members = users.groupBy("user_id").agg(F.first("phone", ignorenulls=True).alias("phone"))
    rated = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("ratings"), F.avg("score").alias("mean_score"))
    clicked = ad_clicks.groupBy("user_id").agg(F.count(F.lit(1)).alias("ad_clicks"))
    joined = (members.join(shop_activity(actions), "user_id", "left").join(rated, "user_id", "left")
              .join(clicked, "user_id", "left").join(calls_per_phone(calls), "phone", "left"))
    return joined.na.fill(0, ["sessions", "clicks", "payments", "ratings", "ad_clicks", "calls"]).select(
        "user_id", "sessions", "clicks", "payments", "last_day", "ratings", "mean_score", "ad_clicks", "calls")


MEMBER_PROFILES_SQL = f"""
WITH u AS (SELECT DISTINCT user_id, phone FROM user_info),
c AS (SELECT DISTINCT caller, callee, call_time, duration FROM ({CALL_RECORD_PARSE_SQL})),
p AS (SELECT phone, count(*) AS calls
      FROM (SELECT caller AS phone FROM c UNION ALL SELECT callee FROM c WHERE callee <> caller) GROUP BY 1),
s AS (SELECT user_id, count(DISTINCT session_id) AS sessions, count(*) FILTER (click_product_id <> -1) AS clicks,
             count(*) FILTER (trim(pay_product_ids) <> '') AS payments, max(date) AS last_day FROM visit_actions GROUP BY 1),
r AS (SELECT user_id, count(*) AS ratings, avg(score) AS mean_score FROM product_ratings GROUP BY 1),
a AS (SELECT user_id, count(*) AS ad_clicks FROM ({AD_CLICKS_SQL}) GROUP BY 1)
SELECT u.user_id, coalesce(sessions, 0), coalesce(clicks, 0), coalesce(payments, 0), last_day, coalesce(ratings, 0), mean_score,
       coalesce(ad_clicks, 0), coalesce(calls, 0)
FROM u LEFT JOIN s USING (user_id) LEFT JOIN r USING (user_id) LEFT JOIN a USING (user_id) LEFT JOIN p USING (phone)
"""
