"""Access and CDN log lines parsed with a reason for every reject."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import as_decimal_number, as_int, as_long, fields
from shoplens.functions.times import BRACKET_TIME_FORMAT, PLAIN_TIME_FORMAT, parse_time

CDN_FIELD_COUNT = 72
# CDN positions kept as text: zero-based field -> column.
CDN_TEXT_FIELDS = {
    0: "cdn", 1: "region", 2: "type", 3: "level", 7: "x_forwarded_for", 11: "method", 12: "path",
    13: "version", 14: "range", 15: "content_range", 17: "extend1", 18: "data_type",
    29: "server", 30: "referer", 31: "user_agent", 32: "cookie",
}
CDN_COLUMNS = ["cdn", "region", "type", "level", "time_ms", "use_time", "x_forwarded_for", "request_size",
               "domain", "method", "path", "version", "range", "content_range", "extend1", "data_type",
               "response_size", "request_body_size", "server", "referer", "user_agent", "cookie",
               "d", "h", "m5", "timezone"]


def _first_failure(checks: list[tuple[F.Column, str]]) -> F.Column:
    reason = None
    for failed, label in checks:
        failed = F.coalesce(failed, F.lit(True))
        reason = F.when(failed, F.lit(label)) if reason is None else reason.when(failed, F.lit(label))
    return reason


def access_log_parse(lines: DataFrame) -> DataFrame:
    """``id TAB name TAB time TAB salary`` lines. Times are ``yyyy-MM-dd
    HH:mm:ss`` (UTC) or ``[dd/MMM/yyyy:HH:mm:ss Z]``; day and hour are UTC.
    ``reject_reason`` is the first failing check (fields, id, time, salary);
    rejected rows keep only the line and the reason."""
    parts = fields(F.col("line"), "\t")
    raw_time = F.get(parts, 2)
    ts = F.coalesce(parse_time(raw_time, PLAIN_TIME_FORMAT), parse_time(raw_time, BRACKET_TIME_FORMAT))
    staged = lines.select(
        "line", F.size(parts).alias("n"), as_int(F.get(parts, 0)).alias("id"), F.get(parts, 1).alias("name"),
        ts.alias("ts"), as_decimal_number(F.get(parts, 3)).alias("salary"))
    reason = _first_failure([
        (F.col("n") != 4, "fields"), (F.col("id").isNull(), "id"),
        (F.col("ts").isNull(), "time"), (F.col("salary").isNull(), "salary")])
    staged = staged.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return staged.select(
        "line",
        F.when(ok, F.col("id")).alias("id"), F.when(ok, F.col("name")).alias("name"),
        F.when(ok, F.col("salary")).alias("salary"),
        F.when(ok, F.unix_millis("ts")).alias("time_ms"),
        F.when(ok, F.date_format("ts", "yyyyMMdd")).alias("day"),
        F.when(ok, F.date_format("ts", "HH")).alias("hour"),
        "reject_reason")


def cdn_outcomes(lines: DataFrame) -> DataFrame:
    """Every CDN line with its fields (``parts``), parsed time and
    ``reject_reason`` (fields, time or size; NULL when accepted)."""
    parts = fields(F.col("line"), "\t")
    staged = lines.select(
        "line", parts.alias("parts"),
        parse_time(F.get(parts, 4), BRACKET_TIME_FORMAT).alias("ts"))
    sizes_ok = (as_long(F.get(F.col("parts"), 9)).isNotNull() & as_long(F.get(F.col("parts"), 19)).isNotNull()
                & as_long(F.get(F.col("parts"), 20)).isNotNull())
    reason = _first_failure([(F.size("parts") != CDN_FIELD_COUNT, "fields"),
                             (F.col("ts").isNull(), "time"), (~sizes_ok, "size")])
    return staged.withColumn("reject_reason", reason)


def cdn_log_parse(lines: DataFrame) -> DataFrame:
    """72-field CDN lines as typed columns with UTC day (yyMMdd), hour and
    five-minute bucket; rejects keep only their reason."""
    staged = cdn_outcomes(lines)
    p = F.col("parts")
    ok = F.col("reject_reason").isNull()
    minute = F.minute("ts")
    values = {name: F.get(p, idx) for idx, name in CDN_TEXT_FIELDS.items()}
    values.update({
        "time_ms": F.unix_millis("ts"),
        "use_time": F.coalesce(as_int(F.get(p, 5)), F.lit(0)),
        "request_size": as_long(F.get(p, 9)),
        "domain": F.lower(F.substring_index(F.get(p, 10), ":", 1)),
        "response_size": as_long(F.get(p, 19)),
        "request_body_size": as_long(F.get(p, 20)),
        "d": F.date_format("ts", "yyMMdd"),
        "h": F.date_format("ts", "HH"),
        "m5": F.lpad((F.floor(minute / 5) * 5).cast("string"), 2, "0"),
        "timezone": F.regexp_extract(F.get(p, 4), r" ([+-][0-9]{4})\]$", 1),
    })
    return staged.select(*[F.when(ok, values[c]).alias(c) for c in CDN_COLUMNS], "reject_reason")


def cdn_quality_counts(lines: DataFrame) -> DataFrame:
    """Lines per outcome: 'accepted' or the reject reason."""
    return (cdn_outcomes(lines).groupBy(F.coalesce(F.col("reject_reason"), F.lit("accepted")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("line_count")))


_SPLIT_CDN = "string_split(line, chr(9))"

ETL_QUALITY_COUNTS_SQL = f"""
WITH p AS (SELECT {_SPLIT_CDN} AS f FROM cdn_log_lines)
SELECT CASE WHEN len(f) <> 72 THEN 'fields'
            WHEN try_strptime(f[5], '[%d/%b/%Y:%H:%M:%S %z]') IS NULL THEN 'time'
            WHEN NOT (regexp_full_match(f[10], '[+-]?[0-9]+') AND regexp_full_match(f[20], '[+-]?[0-9]+')
                      AND regexp_full_match(f[21], '[+-]?[0-9]+')) THEN 'size'
            ELSE 'accepted' END AS outcome, count(*) AS line_count
FROM p GROUP BY 1
"""

_ACCESS_STAGED_SQL = """
  SELECT line, f, len(f) AS n,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS id,
         coalesce(
           CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN timezone('UTC', try_strptime(f[3], '%Y-%m-%d %H:%M:%S')) END,
           try_strptime(f[3], '[%d/%b/%Y:%H:%M:%S %z]')) AS ts,
         CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(f[4] AS DOUBLE) END AS salary
  FROM (SELECT line, string_split(line, chr(9)) AS f FROM access_log_lines)
"""

_ACCESS_REASON_SQL = """
  CASE WHEN n <> 4 THEN 'fields' WHEN id IS NULL THEN 'id' WHEN ts IS NULL THEN 'time'
       WHEN salary IS NULL THEN 'salary' END
"""

ACCESS_LOG_PARSE_SQL = f"""
WITH s AS ({_ACCESS_STAGED_SQL}), r AS (SELECT *, {_ACCESS_REASON_SQL} AS reason FROM s)
SELECT line,
       CASE WHEN reason IS NULL THEN id END AS id, CASE WHEN reason IS NULL THEN f[2] END AS name,
       CASE WHEN reason IS NULL THEN salary END AS salary,
       CASE WHEN reason IS NULL THEN epoch_ms(ts) END AS time_ms,
       CASE WHEN reason IS NULL THEN strftime(ts, '%Y%m%d') END AS day,
       CASE WHEN reason IS NULL THEN strftime(ts, '%H') END AS hour,
       reason AS reject_reason
FROM r
"""

HOURLY_PARQUET_ETL_SQL = f"""
WITH s AS ({_ACCESS_STAGED_SQL})
SELECT id, f[2] AS name, salary, epoch_ms(ts) AS time_ms, strftime(ts, '%Y%m%d') AS day, strftime(ts, '%H') AS hour,
       '2024040100' AS load_time
FROM s WHERE n = 4 AND id IS NOT NULL AND ts IS NOT NULL AND salary IS NOT NULL
"""

CDN_ACCEPTED_SQL = """
  SELECT f, try_strptime(f[5], '[%d/%b/%Y:%H:%M:%S %z]') AS ts
  FROM (SELECT string_split(line, chr(9)) AS f FROM cdn_log_lines)
  WHERE len(f) = 72 AND try_strptime(f[5], '[%d/%b/%Y:%H:%M:%S %z]') IS NOT NULL
    AND regexp_full_match(f[10], '[+-]?[0-9]+') AND regexp_full_match(f[20], '[+-]?[0-9]+')
    AND regexp_full_match(f[21], '[+-]?[0-9]+')
"""

CDN_ORC_ETL_SQL = f"""
SELECT epoch_ms(ts) AS time_ms, lower(split_part(f[11], ':', 1)) AS domain, f[13] AS path,
       CAST(f[20] AS BIGINT) AS response_size, CAST(f[10] AS BIGINT) AS request_size,
       coalesce(CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END, 0) AS use_time,
       strftime(ts, '%y%m%d') AS d, strftime(ts, '%H') AS h, lpad(CAST(minute(ts) // 5 * 5 AS VARCHAR), 2, '0') AS m5
FROM ({CDN_ACCEPTED_SQL})
"""

_CDN_FIELDS_SQL = {
    "cdn": "f[1]", "region": "f[2]", "type": "f[3]", "level": "f[4]", "time_ms": "epoch_ms(ts)",
    "use_time": "coalesce(CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END, 0)",
    "x_forwarded_for": "f[8]", "request_size": "CAST(f[10] AS BIGINT)",
    "domain": "lower(split_part(f[11], ':', 1))", "method": "f[12]", "path": "f[13]", "version": "f[14]",
    "range": "f[15]", "content_range": "f[16]", "extend1": "f[18]", "data_type": "f[19]",
    "response_size": "CAST(f[20] AS BIGINT)", "request_body_size": "CAST(f[21] AS BIGINT)",
    "server": "f[30]", "referer": "f[31]", "user_agent": "f[32]", "cookie": "f[33]",
    "d": "strftime(ts, '%y%m%d')", "h": "strftime(ts, '%H')",
    "m5": "lpad(CAST(minute(ts) // 5 * 5 AS VARCHAR), 2, '0')",
    "timezone": "regexp_extract(f[5], ' ([+-][0-9]{4})\\]$', 1)",
}

CDN_LOG_PARSE_SQL = f"""
WITH p AS (
  SELECT f, try_strptime(f[5], '[%d/%b/%Y:%H:%M:%S %z]') AS ts,
         CASE WHEN len(f) <> 72 THEN 'fields'
              WHEN try_strptime(f[5], '[%d/%b/%Y:%H:%M:%S %z]') IS NULL THEN 'time'
              WHEN NOT (regexp_full_match(f[10], '[+-]?[0-9]+') AND regexp_full_match(f[20], '[+-]?[0-9]+')
                        AND regexp_full_match(f[21], '[+-]?[0-9]+')) THEN 'size' END AS reject_reason
  FROM (SELECT string_split(line, chr(9)) AS f FROM cdn_log_lines)
)
SELECT {", ".join(f"CASE WHEN reject_reason IS NULL THEN {expr} END AS {name}" for name, expr in _CDN_FIELDS_SQL.items())},
       reject_reason
FROM p
"""
