"""Exact numbers of active visitors from stored days.

Every visitor has a number, and a day's visitors are bitmaps over these numbers,
one for each 32,768 of them. Weeks and months are built by merging the bitmaps of
their days, without reading the events again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.times import week_start

DAY_VISITORS = "day date, platform string, bucket bigint, visitors binary"


def day_visitors(events: DataFrame, numbers: DataFrame) -> DataFrame:
    """``DAY_VISITORS`` of ``events(day, platform, visitor)``. ``numbers(id,
    visitor)`` knows every visitor."""
    met = events.distinct().join(numbers, "visitor")
    return met.groupBy("day", "platform", F.bitmap_bucket_number("id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("visitors"))


def visitors_to_date(days: DataFrame) -> DataFrame:
    """Distinct visitors of each day, of its week (from Monday) and of its month, up
    to and including the day; per platform, and with a NULL platform for all.

    A day may be stored in several parts. Merged day by day, each bitmap shows how
    many visitors the day adds to its week and month; these numbers add up.
    """
    every = days.unionByName(days.withColumn("platform", F.lit(None).cast("string")))
    merged = every.groupBy("day", "platform", "bucket").agg(F.bitmap_or_agg("visitors").alias("visitors"))
    merged = merged.withColumns({"week": week_start(F.col("day")), "month": F.trunc("day", "month")})

    def added(period: str) -> Column:
        in_order = Window.partitionBy("platform", "bucket", period).orderBy("day")
        return F.col(f"in_{period}") - F.coalesce(F.lag(f"in_{period}").over(in_order), F.lit(0))

    def so_far(period: str) -> Column:
        in_order = Window.partitionBy("platform", "bucket", period).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
        return F.bitmap_count(F.bitmap_or_agg("visitors").over(in_order))

    grown = merged.withColumns({"in_week": so_far("week"), "in_month": so_far("month")})
    counts = grown.select("day", "platform", "week", "month", F.bitmap_count("visitors").alias("n"),
                          added("week").alias("to_week"), added("month").alias("to_month")).groupBy(
        "day", "platform", "week", "month").agg(*[F.sum(c).alias(c) for c in ("n", "to_week", "to_month")])

    def total(period: str) -> Column:
        in_order = Window.partitionBy("platform", period).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
        return F.sum(f"to_{period}").over(in_order)

    return counts.select("day", "platform", F.col("n").alias("day_visitors"), total("week").alias("week_visitors"),
                         total("month").alias("month_visitors"))


def retention(events: DataFrame) -> DataFrame:
    """How many visitors come back on each day after their first launch, from
    ``events(day, visitor, launch)``. Visitors without a launch are left out."""
    days = events.groupBy("visitor", "day").agg(F.max("launch").alias("launch"))
    cohort = F.min(F.when(F.col("launch"), F.col("day"))).over(Window.partitionBy("visitor"))
    back = days.withColumn("cohort_day", cohort).where(F.col("day") >= F.col("cohort_day"))
    counts = back.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_offset")).agg(F.count(F.lit(1)).alias("visitors"))
    # All visitors of a cohort are there on its first day.
    size = F.max(F.when(F.col("day_offset") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_day"))
    return counts.select("cohort_day", "day_offset", size.alias("cohort_size"), "visitors", (F.col("visitors") / size).alias("retention"))
