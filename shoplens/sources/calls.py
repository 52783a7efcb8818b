"""Call record lines ``caller,callee,yyyy-MM-dd HH:mm:ss,duration``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import UNSIGNED_PATTERN, fields
from shoplens.functions.times import PLAIN_TIME_FORMAT, parse_time


def call_record_parse(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed calls with ``flag = 1``. A line needs exactly four comma fields
    (each trimmed of spaces), a valid time (UTC) and a non-negative integer
    duration in seconds; other lines give no row. Phones stay strings."""
    parts = F.transform(fields(F.col(line_col), ","), lambda p: F.trim(p))
    duration = F.get(parts, 3)
    rows = lines.select(
        F.size(parts).alias("n"),
        F.get(parts, 0).alias("caller"), F.get(parts, 1).alias("callee"),
        parse_time(F.get(parts, 2), PLAIN_TIME_FORMAT).alias("call_time"),
        F.when(duration.rlike(UNSIGNED_PATTERN), duration.try_cast("int")).alias("duration"))
    return (rows.where((F.col("n") == 4) & F.col("call_time").isNotNull() & F.col("duration").isNotNull())
            .select("caller", "callee", "call_time", "duration", F.lit(1).alias("flag")))


CALL_RECORD_PARSE_SQL = """
SELECT trim(p[1]) AS caller, trim(p[2]) AS callee, strptime(trim(p[3]), '%Y-%m-%d %H:%M:%S') AS call_time,
       CAST(trim(p[4]) AS INTEGER) AS duration, 1 AS flag
FROM (SELECT string_split(line, ',') AS p FROM call_log)
WHERE len(p) = 4 AND try_strptime(trim(p[3]), '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND regexp_full_match(trim(p[3]), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND regexp_full_match(trim(p[4]), '[0-9]+')
"""
