"""Date dimension over the span of a fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.times import is_leap_year

GRAINS = ["day", "week", "month", "quarter", "year"]


def _bounds(grain: str, d: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    """(start, next start, previous start) of the period holding date ``d``."""
    if grain == "day":
        return d, F.date_add(d, 1), F.date_sub(d, 1)
    if grain == "week":
        start = F.date_sub(d, F.weekday(d))
        return start, F.date_add(start, 7), F.date_sub(start, 7)
    months = {"month": 1, "quarter": 3, "year": 12}[grain]
    start = F.trunc(d, {"month": "MM", "quarter": "QUARTER", "year": "YEAR"}[grain])
    return start, F.add_months(start, months), F.add_months(start, -months)


def calendar_dimension(dates: DataFrame, date_col: str = "d") -> DataFrame:
    """One row per (grain, period) overlapping the span of ``date_col``:
    inclusive start and end, neighbouring starts, length in days, ISO weekday
    for day rows and the leap-year flag of the start's year."""
    span = dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).where(F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    parts = []
    for grain in GRAINS:
        start, nxt, prev = _bounds(grain, F.col("d"))
        parts.append(days.select(F.lit(grain).alias("grain"), start.alias("period_start"),
                                 nxt.alias("next_start"), prev.alias("prev_start")).distinct())
    periods = parts[0]
    for p in parts[1:]:
        periods = periods.unionByName(p)
    return periods.select(
        "grain", "period_start", F.date_sub("next_start", 1).alias("period_end"), "prev_start", "next_start",
        F.datediff("next_start", "period_start").cast("int").alias("days"),
        F.when(F.col("grain") == "day", F.weekday("period_start") + 1).cast("int").alias("weekday"),
        is_leap_year(F.year("period_start")).alias("leap"))


CALENDAR_DIMENSION_SQL = """
WITH s AS (
  SELECT min(CAST(try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS DATE)) AS lo,
         max(CAST(try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS DATE)) AS hi FROM visit_actions
), d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM s),
p AS (
  SELECT DISTINCT 'day' AS grain, d AS ps, d + 1 AS ns, d - 1 AS pv FROM d
  UNION ALL SELECT DISTINCT 'week', CAST(date_trunc('week', d) AS DATE), CAST(date_trunc('week', d) AS DATE) + 7,
         CAST(date_trunc('week', d) AS DATE) - 7 FROM d
  UNION ALL SELECT DISTINCT 'month', CAST(date_trunc('month', d) AS DATE), CAST(date_trunc('month', d) + INTERVAL 1 MONTH AS DATE),
         CAST(date_trunc('month', d) - INTERVAL 1 MONTH AS DATE) FROM d
  UNION ALL SELECT DISTINCT 'quarter', CAST(date_trunc('quarter', d) AS DATE), CAST(date_trunc('quarter', d) + INTERVAL 3 MONTH AS DATE),
         CAST(date_trunc('quarter', d) - INTERVAL 3 MONTH AS DATE) FROM d
  UNION ALL SELECT DISTINCT 'year', CAST(date_trunc('year', d) AS DATE), CAST(date_trunc('year', d) + INTERVAL 1 YEAR AS DATE),
         CAST(date_trunc('year', d) - INTERVAL 1 YEAR AS DATE) FROM d
)
SELECT grain, ps AS period_start, ns - 1 AS period_end, pv AS prev_start, ns AS next_start,
       CAST(ns - ps AS INTEGER) AS days,
       CASE WHEN grain = 'day' THEN CAST(isodow(ps) AS INTEGER) END AS weekday,
       (year(ps) % 4 = 0 AND year(ps) % 100 <> 0) OR year(ps) % 400 = 0 AS leap
FROM p
"""
