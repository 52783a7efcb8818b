"""Sliding-window monitoring counts over service log records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import strip_ws
from shoplens.functions.times import SERVICE_LOG_TIME_FORMAT, parse_time

# Alert keywords searched in record messages (case-sensitive substrings).
ALERT_KEYWORDS = ["request", "task", "took 1"]


def level_window_counts(records: DataFrame, size: str = "15 seconds", slide: str = "5 seconds") -> DataFrame:
    """Records per sliding window, host and level; windows start at multiples
    of ``slide`` since the epoch, so each record is in size/slide windows."""
    return (records.groupBy(F.window("log_ts", size, slide).alias("w"), "host", "level")
            .agg(F.count(F.lit(1)).alias("record_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "host", "level", "record_count"))


def keyword_matches(records: DataFrame, keywords: list[str]) -> DataFrame:
    """One row per (record, keyword it contains); a record may match several."""
    listed = F.array(*[F.lit(k) for k in keywords]) if keywords else F.array().cast("array<string>")
    return records.select("*", F.explode(F.filter(listed, lambda k: F.contains(F.col("info"), k))).alias("keyword"))


def keyword_window_counts(records: DataFrame, keywords: list[str], size: str = "15 seconds",
                          slide: str = "5 seconds") -> DataFrame:
    return (keyword_matches(records, keywords)
            .groupBy(F.window("log_ts", size, slide).alias("w"), "host", "keyword")
            .agg(F.count(F.lit(1)).alias("match_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "host", "keyword", "match_count"))


def metric_series(level_counts: DataFrame, keyword_counts: DataFrame) -> DataFrame:
    """Both counts as one series of (measurement, time, host, tag, value)."""
    levels = level_counts.select(F.lit("log_level").alias("measurement"), F.col("window_start").alias("time"),
                                 "host", F.col("level").alias("tag"), F.col("record_count").alias("value"))
    words = keyword_counts.select(F.lit("alert_keyword").alias("measurement"), F.col("window_start").alias("time"),
                                  "host", F.col("keyword").alias("tag"), F.col("match_count").alias("value"))
    return levels.unionByName(words)


def error_report(records: DataFrame) -> DataFrame:
    """Errors per hour, service and exception, from ``host, service, lines``.

    Level and time stand in a record's first line, which need not be valid JSON.
    The exception is the first other line that is neither empty nor indented, up
    to its colon. ERROR and FATAL records with a readable time count.
    """
    first = F.get("lines", F.lit(0))
    more = F.filter(F.slice("lines", 2, F.greatest(F.size("lines"), F.lit(1))), lambda x: x.rlike(r"^\S"))
    errors = records.select(
        "host", "service", F.regexp_extract(first, '"logtype":"([^"]*)', 1).alias("level"),
        parse_time(F.regexp_extract(first, '"time":"([^"]*)', 1), SERVICE_LOG_TIME_FORMAT).alias("log_ts"),
        strip_ws(F.substring_index(F.get(more, F.lit(0)), ":", 1)).alias("exception"))
    return (errors.where(F.col("level").isin("ERROR", "FATAL") & F.col("log_ts").isNotNull())
            .groupBy(F.date_trunc("hour", "log_ts").alias("hour"), "service", "exception")
            .agg(F.count(F.lit(1)).alias("errors"), F.count_if(F.col("level") == "FATAL").alias("fatals"),
                 F.count_distinct("host").alias("hosts")))


ERROR_REPORT_SQL = """
WITH numbered AS (
  SELECT *, regexp_matches(line, 'INFO|WARN|ERROR|DEBUG|FATAL') AS opener FROM service_log_lines
), owned AS (
  SELECT *, max(CASE WHEN opener THEN line_no END) OVER (PARTITION BY host, service ORDER BY line_no) AS record FROM numbered
), records AS (
  SELECT host, service, record, min_by(line, line_no) AS head,
         min_by(line, line_no) FILTER (NOT opener AND regexp_matches(line, '^[^ \t\n\r\f\x0B]')) AS first_line
  FROM owned WHERE record IS NOT NULL GROUP BY host, service, record
), errors AS (
  SELECT host, service, regexp_extract(head, '"logtype":"([^"]*)', 1) AS level,
         regexp_extract(head, '"time":"([^"]*)', 1) AS time_text, trim(string_split(first_line, ':')[1]) AS exception FROM records
)
SELECT date_trunc('hour', try_strptime(time_text, '%Y-%m-%d %H:%M:%S,%g')) AS hour, service, exception, count(*) AS errors,
       count(*) FILTER (level = 'FATAL') AS fatals, count(DISTINCT host) AS hosts
FROM errors WHERE level IN ('ERROR', 'FATAL') AND try_strptime(time_text, '%Y-%m-%d %H:%M:%S,%g') IS NOT NULL GROUP BY 1, 2, 3
"""
