"""Web tracking lines ``ip U+0001 seconds.millis U+0001 /log.gif?query``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import fields, last_key_wins, query_params

SEPARATOR = "\u0001"
_SECONDS = r"^[0-9]+(\.[0-9]*)?\z"


def split_tracking_line(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line with its fields: ``n_fields``, ``ip``, ``server_ms`` (NULL
    unless decimal seconds), ``request`` and ``has_query``."""
    parts = fields(F.col(line_col), SEPARATOR)
    seconds = F.get(parts, 1)
    server_ms = F.when(seconds.rlike(_SECONDS),
                       F.floor(seconds.try_cast("decimal(38,9)") * 1000).cast("bigint"))
    request = F.get(parts, 2)
    return lines.select(
        F.col(line_col).alias("line"), F.size(parts).alias("n_fields"), F.get(parts, 0).alias("ip"),
        server_ms.alias("server_ms"), request.alias("request"),
        F.coalesce(F.contains(request, F.lit("?")), F.lit(False)).alias("has_query"))


def with_params(split: DataFrame) -> DataFrame:
    """Add the decoded ``params`` map of lines with a query."""
    last_key_wins(split.sparkSession)
    query = F.substr(F.col("request"), F.instr(F.col("request"), "?") + 1)
    return split.withColumn("params", F.when(F.col("has_query"), query_params(query)))


def tracking_log_parse(lines: DataFrame) -> DataFrame:
    """Accepted lines (three fields, decimal-second time, a '?' query) as
    ``ip, server_ms, event, params``; repeated lines stay repeated."""
    split = split_tracking_line(lines)
    accepted = split.where((F.col("n_fields") == 3) & F.col("server_ms").isNotNull() & F.col("has_query"))
    return with_params(accepted).select("ip", "server_ms", F.col("params")["en"].alias("event"), "params")


_PARSED_SQL = """
  SELECT p[1] AS ip, CAST(floor(CAST(p[2] AS DECIMAL(38, 9)) * 1000) AS BIGINT) AS server_ms, p[3] AS request
  FROM (SELECT string_split(line, chr(1)) AS p FROM tracking_log)
  WHERE len(p) = 3 AND regexp_full_match(p[2], '[0-9]+(\\.[0-9]*)?') AND contains(p[3], '?')
"""
