"""Payments credited to the ad that the buyer clicked last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.asof import latest_before
from shoplens.sources.ads import AD_CLICKS_SQL

DAY_MS = 86_400_000


def last_clicked_ad(clicks: DataFrame, payments: DataFrame, max_age_ms: int = DAY_MS) -> DataFrame:
    """``user_id, ad_id, payments``: payments at each moment with the ad of the
    user's latest click that is at most ``max_age_ms`` older, or NULL.

    ``clicks`` has ``user_id, ms, ad_id``, ``payments`` has ``user_id, ms``. Of
    clicks in the same millisecond the smallest ad counts.
    """
    marks = clicks.groupBy("user_id", "ms").agg(F.min("ad_id").alias("mark"))
    paid = payments.groupBy("user_id", "ms").agg(F.count(F.lit(1)).alias("payments"))
    fresh = F.col("ms") - F.col("latest.ms") <= max_age_ms
    return latest_before(paid, marks, "user_id").select("user_id", F.when(fresh, F.col("latest.mark")).alias("ad_id"), "payments")


def ad_attribution(spark: SparkSession, clicks: DataFrame, payments: DataFrame) -> DataFrame:
    """Clicks, payments and payers per clicked ad, and one row with a NULL ad for
    the payments that no ad led to."""
    zero = F.lit(0).cast("bigint")
    clicked = clicks.groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks")).select("ad_id", "clicks", zero.alias("payments"), zero.alias("payers"))
    buyers = last_clicked_ad(clicks, payments).groupBy("ad_id", "user_id").agg(F.sum("payments").alias("payments"))
    bought = buyers.groupBy("ad_id").agg(F.sum("payments").alias("payments"), F.count(F.lit(1)).alias("payers")).select(
        "ad_id", zero.alias("clicks"), "payments", "payers")
    no_ad = spark.range(1).select(F.lit(None).cast("bigint").alias("ad_id"), *[zero.alias(c) for c in ("clicks", "payments", "payers")])
    return clicked.unionByName(bought).unionByName(no_ad).groupBy("ad_id").agg(
        *[F.sum(c).alias(c) for c in ("clicks", "payments", "payers")])


AD_ATTRIBUTION_SQL = f"""
WITH c AS (SELECT epoch_ms(event_ts) AS ms, user_id, ad_id FROM ({AD_CLICKS_SQL})),
k AS (SELECT user_id, ms, min(ad_id) AS ad_id FROM c GROUP BY ALL),
p AS (
  SELECT user_id, epoch_ms(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS ms FROM visit_actions
  WHERE trim(pay_product_ids) <> '' AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), a AS (
  SELECT p.user_id, CASE WHEN p.ms - k.ms <= 86400000 THEN k.ad_id END AS ad_id
  FROM p ASOF LEFT JOIN k ON p.user_id = k.user_id AND p.ms >= k.ms
), ads AS (SELECT ad_id, count(*) AS clicks FROM c GROUP BY 1 UNION ALL SELECT NULL, 0)
SELECT ads.ad_id, ads.clicks, count(a.user_id) AS payments, count(DISTINCT a.user_id) AS payers
FROM ads LEFT JOIN a ON ads.ad_id IS NOT DISTINCT FROM a.ad_id GROUP BY ALL
"""
