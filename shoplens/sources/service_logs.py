"""Service log lines: JSON records, multi-line assembly and rating events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.jsontext import is_json_object, json_string_field
from shoplens.functions.text import as_decimal_number, as_long, fields, strip_ws
from shoplens.functions.times import SERVICE_LOG_TIME_FORMAT, parse_time

# Level words that mark a log record.
LEVELS = ["INFO", "WARN", "ERROR", "DEBUG", "FATAL"]
# Marker of rating events written by the rating service.
RATING_PREFIX = "PRODUCT_RATING_PREFIX:"
# Separator between a record's lines once assembled.
LINE_JOINER = "<@@@>"


def has_level(line: F.Column, levels: list[str] | None = None) -> F.Column:
    """Case-sensitive substring test for any of the level words."""
    cond = F.lit(False)
    for level in (LEVELS if levels is None else levels):
        cond = cond | F.contains(line, F.lit(level))
    return cond


def read_log_files(spark, path: str) -> DataFrame:
    """Raw log files as ``(source, line_no, line)`` rows in file order (1-based
    line numbers), ready for ``multiline_log_assemble`` keyed by source.
    Each file is read whole by one task, so a file must fit in a task's
    memory; keep rotated files to a bounded size."""
    files = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("source"), "value")
    text = F.regexp_replace(F.col("value"), "\n$", "")
    lines = files.select("source", F.posexplode(F.split(text, "\n", -1)).alias("pos", "line"))
    return lines.select("source", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def service_log_records(lines: DataFrame, levels: list[str] | None = None) -> DataFrame:
    """Lines with a level word that are exactly one JSON object with string
    ``time`` (yyyy-MM-dd HH:mm:ss,SSS), ``logtype`` and ``loginfo``."""
    parsed = (lines.where(has_level(F.col("line"), levels))
              .select("host", "service", "line_no", "line", F.try_parse_json("line").alias("v")))
    records = parsed.select(
        "host", "service", "line_no",
        is_json_object(F.col("line")).alias("ok"),
        parse_time(json_string_field(F.col("v"), "time"), SERVICE_LOG_TIME_FORMAT).alias("log_ts"),
        json_string_field(F.col("v"), "logtype").alias("level"),
        json_string_field(F.col("v"), "loginfo").alias("info"))
    return (records.where(F.col("ok") & F.col("log_ts").isNotNull() & F.col("level").isNotNull()
                          & F.col("info").isNotNull())
            .drop("ok"))


def rating_log_extract(lines: DataFrame) -> DataFrame:
    """Rating events carried by log lines: the text after the first rating
    prefix up to a double quote, trimmed, must be ``user|product|score|seconds``."""
    payload = strip_ws(F.regexp_extract(F.col("line"), r'PRODUCT_RATING_PREFIX:([^"]*)', 1))
    parts = fields(payload, "|")
    rows = lines.where(F.contains(F.col("line"), F.lit(RATING_PREFIX))).select(
        "host", "service", "line_no", F.size(parts).alias("n"),
        as_long(F.get(parts, 0)).alias("user_id"), as_long(F.get(parts, 1)).alias("product_id"),
        as_decimal_number(F.get(parts, 2)).alias("score"), as_long(F.get(parts, 3)).alias("seconds"))
    return (rows.where((F.col("n") == 4) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                       & F.col("score").isNotNull() & F.col("seconds").isNotNull())
            .select("host", "service", "line_no", "user_id", "product_id", "score",
                    F.timestamp_seconds("seconds").alias("rated_ts")))


def with_record_no(lines: DataFrame, levels: list[str] | None = None, chunk_lines: int = 100_000) -> DataFrame:
    """Every line with ``opener`` (it has a level word) and ``record_no``, the
    number of the line that opened its record. Lines before a file's first opener
    belong to no record and are dropped.

    Each line finds its opener within its chunk of ``chunk_lines`` lines; a
    small per-chunk table carries the last opener across chunk borders, so a
    huge file is spread over many tasks instead of one.
    """
    base = lines.select("host", "service", "line_no", "line",
                        has_level(F.col("line"), levels).alias("opener"),
                        F.floor(F.col("line_no") / chunk_lines).alias("chunk"))
    in_chunk = Window.partitionBy("host", "service", "chunk").orderBy("line_no") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = base.withColumn("local_open", F.max(F.when(F.col("opener"), F.col("line_no"))).over(in_chunk))
    chunk_last = base.groupBy("host", "service", "chunk").agg(
        F.max(F.when(F.col("opener"), F.col("line_no"))).alias("last_open"))
    before = Window.partitionBy("host", "service").orderBy("chunk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_last.select("host", "service", "chunk",
                                F.max("last_open").over(before).alias("carried_open"))
    return (base.join(carried, ["host", "service", "chunk"], "left")
            .withColumn("record_no", F.coalesce(F.col("local_open"), F.col("carried_open")))
            .where(F.col("record_no").isNotNull()))


def multiline_log_assemble(lines: DataFrame, levels: list[str] | None = None,
                           chunk_lines: int = 100_000) -> DataFrame:
    """Assemble records per (host, service) file in line order: a line with a
    level word opens a record; later non-blank lines continue it, cleaned
    (double quotes removed, tabs as four spaces, '$' as '@') and joined after
    ``<@@@>``."""
    owned = with_record_no(lines, levels, chunk_lines)
    blank = F.regexp_replace(F.col("line"), r"\s", "") == ""
    cleaned = F.replace(F.replace(F.replace(F.col("line"), F.lit('"'), F.lit("")), F.lit("\t"), F.lit("    ")),
                        F.lit("$"), F.lit("@"))
    pieces = owned.where(F.col("opener") | ~blank).select(
        "host", "service", "record_no", "line_no", "opener",
        F.when(F.col("opener"), F.col("line")).otherwise(F.concat(F.lit(LINE_JOINER), cleaned)).alias("text"))
    grouped = pieces.groupBy("host", "service", "record_no").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"))
    return grouped.select("host", "service", F.col("record_no").alias("line_no"), "line_count",
                          F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("record"))


def record_lines(lines: DataFrame, levels: list[str] | None = None, chunk_lines: int = 100_000) -> DataFrame:
    """The same records with their lines as they are: ``host, service, line_no, lines``."""
    grouped = with_record_no(lines, levels, chunk_lines).groupBy("host", "service", F.col("record_no").alias("line_no")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("line_no").alias("no"), "line"))).alias("parts"))
    return grouped.select("host", "service", "line_no", F.transform("parts", lambda p: p["line"]).alias("lines"))


def log_origin_tag(lines: DataFrame, levels: list[str] | None = None) -> DataFrame:
    """Prefix ``host service `` to lines with a level word (INFO, WARN, ERROR,
    DEBUG by default); drop empty lines; pass the rest unchanged."""
    levels = ["INFO", "WARN", "ERROR", "DEBUG"] if levels is None else levels
    tagged = F.when(has_level(F.col("line"), levels),
                    F.concat_ws(" ", F.col("host"), F.col("service"), F.col("line"))).otherwise(F.col("line"))
    return lines.where(F.col("line") != "").select("host", "service", "line_no", tagged.alias("tagged"))


RATING_LOG_EXTRACT_SQL = """
SELECT host, service, line_no, CAST(p[1] AS BIGINT) AS user_id, CAST(p[2] AS BIGINT) AS product_id,
       CAST(p[3] AS DOUBLE) AS score, to_timestamp(CAST(p[4] AS BIGINT)) AS rated_ts
FROM (SELECT host, service, line_no,
             string_split(trim(regexp_extract(line, 'PRODUCT_RATING_PREFIX:([^"]*)', 1), ' \t\n\r'), '|') AS p
      FROM service_log_lines WHERE contains(line, 'PRODUCT_RATING_PREFIX:'))
WHERE len(p) = 4 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND regexp_full_match(p[2], '[+-]?[0-9]+')
  AND regexp_full_match(p[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') AND regexp_full_match(p[4], '[+-]?[0-9]+')
"""

LOG_ORIGIN_TAG_SQL = """
SELECT host, service, line_no,
       CASE WHEN contains(line, 'INFO') OR contains(line, 'WARN') OR contains(line, 'ERROR') OR contains(line, 'DEBUG')
            THEN host || ' ' || service || ' ' || line ELSE line END AS tagged
FROM service_log_lines WHERE line <> ''
"""

MULTILINE_LOG_ASSEMBLE_SQL = """
WITH b AS (
  SELECT host, service, line_no, line,
         regexp_matches(line, 'INFO|WARN|ERROR|DEBUG|FATAL') AS opener
  FROM service_log_lines
), o AS (
  SELECT *, max(CASE WHEN opener THEN line_no END) OVER (PARTITION BY host, service ORDER BY line_no
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rec FROM b
), k AS (
  SELECT host, service, rec, line_no,
         CASE WHEN opener THEN line
              ELSE '<@@@>' || replace(replace(replace(line, '"', ''), chr(9), '    '), '$', '@') END AS text
  FROM o WHERE rec IS NOT NULL AND (opener OR trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) <> '')
)
SELECT host, service, rec AS line_no, count(*) AS line_count, string_agg(text, '' ORDER BY line_no) AS record
FROM k GROUP BY host, service, rec
"""
