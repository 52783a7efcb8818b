"""Web visits as mergeable parts.

A part holds what is known of a visit from some of its events: first and last
time, landing page, and the smallest and largest page address, which are equal if
the visitor saw one page only. Parts of one visit may come from different batches
and in any order; merging them gives the same visit as reading all events at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Idle time in ms after which the next event starts a new visit.
GAP_MS = 360_000
VISIT = "visitor string, start_ms bigint, end_ms bigint, landing struct<ms:bigint,page:string>, low_page string, high_page string"


def merge_visits(parts: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Parts of one visitor that lie at most ``gap_ms`` apart become one."""
    in_order = Window.partitionBy("visitor").orderBy("start_ms")
    last = F.max("end_ms").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("start_ms") - F.col("last") > gap_ms, 1).otherwise(0)
    numbered = parts.withColumn("last", last).withColumn("visit", F.sum(starts).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("visitor", "visit").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.min("landing").alias("landing"),
        F.min("low_page").alias("low_page"), F.max("high_page").alias("high_page")).drop("visit")


def visits_of(events: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Visits in ``events(visitor, event_ms, page)``; ``page`` is NULL for events
    other than page views. Events within a time slot as long as the gap belong
    together in any case. They are aggregated before the shuffle, so that a
    visitor with very many events costs a row for each slot."""
    page = F.col("page").isNotNull()
    slots = events.groupBy("visitor", F.floor(F.col("event_ms") / gap_ms).alias("slot")).agg(
        F.min("event_ms").alias("start_ms"), F.max("event_ms").alias("end_ms"),
        F.min(F.when(page, F.struct(F.col("event_ms").alias("ms"), "page"))).alias("landing"),
        F.min("page").alias("low_page"), F.max("page").alias("high_page"))
    return merge_visits(slots.drop("slot"), gap_ms)


def landing_pages(visits: DataFrame) -> DataFrame:
    """Visits per landing page, those with a single page, and their total length."""
    return visits.groupBy(F.col("landing.page").alias("landing_page")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("low_page") == F.col("high_page")).alias("bounces"),
        F.sum(F.col("end_ms") - F.col("start_ms")).alias("total_ms"))
