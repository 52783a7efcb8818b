"""CDN reports per domain: response times and the volume that is billed."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.text import as_long
from shoplens.sources.access import CDN_ACCEPTED_SQL, cdn_outcomes

SLOT_SECONDS = 300
#: Share of the month's busiest five-minute slots that is not billed, in percent.
FREE_PERCENT = 5
BILL = "domain string, requests bigint, total_bytes bigint, peak_bytes bigint, billed_bytes bigint"


def _requests(lines: DataFrame) -> DataFrame:
    """Accepted lines with their time, domain, use time and response size."""
    parts = F.col("parts")
    return cdn_outcomes(lines).where(F.col("reject_reason").isNull()).select(
        "ts", F.lower(F.substring_index(F.get(parts, 10), ":", 1)).alias("domain"),
        as_long(F.get(parts, 5)).alias("use_time"), as_long(F.get(parts, 19)).alias("bytes"))


def response_times(lines: DataFrame, percents: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """Exact percentiles of the use time per UTC day and domain; lines without a
    readable use time do not count.

    Requests are first counted per use time, so that a busy domain reaches the
    ranking as one row for each different time and not for each request.
    """
    counts = (_requests(lines).where(F.col("use_time").isNotNull())
              .groupBy(F.to_date("ts").alias("day"), "domain", "use_time").agg(F.count(F.lit(1)).alias("n")))
    domain_day = Window.partitionBy("day", "domain")
    ranked = counts.select("*", F.sum("n").over(domain_day.orderBy("use_time")).alias("so_far"),
                           F.sum("n").over(domain_day).alias("total"))

    def percentile(p: int) -> Column:
        return F.min(F.when(F.col("so_far") * 100 >= F.col("total") * p, F.col("use_time"))).alias(f"p{p}")

    return ranked.groupBy("day", "domain").agg(F.sum("n").alias("requests"), *[percentile(p) for p in percents])


def bandwidth_bill(lines: DataFrame, month: str) -> DataFrame:
    """Traffic per domain in a UTC month (``yyyy-MM``): requests, bytes, the largest
    five-minute volume, and the largest one left when the busiest 5 % of the
    month's slots are set aside, by which bandwidth is billed. Slots without a
    request have volume 0."""
    first = dt.date.fromisoformat(f"{month}-01")
    slots = calendar.monthrange(first.year, first.month)[1] * 86_400 // SLOT_SECONDS
    billed = slots * FREE_PERCENT // 100 + 1
    volumes = (_requests(lines).where(F.trunc("ts", "month") == F.lit(first))
               .groupBy("domain", F.floor(F.unix_seconds("ts") / SLOT_SECONDS).alias("slot"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("volume")))
    # A domain has at most one volume for each slot of the month.
    used = volumes.groupBy("domain").agg(F.sum("n").alias("requests"), F.sum("volume").alias("total_bytes"),
                                         F.collect_list("volume").alias("used"))
    idle = F.array_repeat(F.lit(0).cast("bigint"), F.lit(slots) - F.size("used"))
    ordered = used.withColumn("ordered", F.sort_array(F.concat("used", idle), asc=False))
    return ordered.select("domain", "requests", "total_bytes", F.get("ordered", 0).alias("peak_bytes"),
                          F.get("ordered", billed - 1).alias("billed_bytes"))


RESPONSE_TIMES_SQL = f"""
WITH r AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day, lower(split_part(f[11], ':', 1)) AS domain, CAST(f[6] AS BIGINT) AS t
  FROM ({CDN_ACCEPTED_SQL}) WHERE regexp_full_match(f[6], '[+-]?[0-9]+')
)
SELECT day, domain, count(*) AS requests, quantile_disc(t, 0.5) AS p50, quantile_disc(t, 0.95) AS p95, quantile_disc(t, 0.99) AS p99
FROM r GROUP BY day, domain
"""

BANDWIDTH_BILL_SQL = f"""
WITH r AS (
  SELECT lower(split_part(f[11], ':', 1)) AS domain, epoch(ts) // 300 AS slot, CAST(f[20] AS BIGINT) AS bytes
  FROM ({CDN_ACCEPTED_SQL}) WHERE ts >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-04-01 00:00:00+00'
), v AS (SELECT domain, slot, count(*) AS n, sum(bytes) AS volume FROM r GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY domain ORDER BY volume DESC) AS place FROM v)
SELECT domain, CAST(sum(n) AS BIGINT) AS requests, CAST(sum(volume) AS BIGINT) AS total_bytes,
       CAST(max(volume) AS BIGINT) AS peak_bytes, CAST(coalesce(max(volume) FILTER (place = 447), 0) AS BIGINT) AS billed_bytes
FROM k GROUP BY domain
"""
