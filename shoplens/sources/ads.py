"""Ad-click lines ``epoch_ms province city user_id ad_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import as_long, fields

CLICK_COLUMNS = ["arrival_ts", "event_ts", "province", "city", "user_id", "ad_id"]


def parse_ad_clicks(log: DataFrame) -> DataFrame:
    """Valid clicks: exactly five non-empty single-space fields with integer
    milliseconds, user and ad. Works on batch and streaming frames."""
    parts = fields(F.col("line"), " ")
    staged = log.select(
        "arrival_ts", F.size(parts).alias("n"),
        F.exists(parts, lambda p: p == "").alias("has_empty"),
        as_long(F.get(parts, 0)).alias("ms"), F.get(parts, 1).alias("province"), F.get(parts, 2).alias("city"),
        as_long(F.get(parts, 3)).alias("user_id"), as_long(F.get(parts, 4)).alias("ad_id"))
    valid = ((F.col("n") == 5) & ~F.col("has_empty") & F.col("ms").isNotNull()
             & F.col("user_id").isNotNull() & F.col("ad_id").isNotNull())
    return staged.where(valid).select("arrival_ts", F.timestamp_millis("ms").alias("event_ts"),
                                      "province", "city", "user_id", "ad_id")


AD_CLICKS_SQL = """
  SELECT arrival_ts, make_timestamp(CAST(p[1] AS BIGINT) * 1000) AS event_ts, p[2] AS province, p[3] AS city,
         CAST(p[4] AS BIGINT) AS user_id, CAST(p[5] AS BIGINT) AS ad_id
  FROM (SELECT arrival_ts, string_split(line, ' ') AS p FROM ad_click_log)
  WHERE len(p) = 5 AND NOT list_contains(p, '') AND regexp_full_match(p[1], '[+-]?[0-9]+')
    AND regexp_full_match(p[4], '[+-]?[0-9]+') AND regexp_full_match(p[5], '[+-]?[0-9]+')
"""
