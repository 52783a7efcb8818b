"""Mobile telemetry: clock-skew correction, routing, fan-out, new devices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.times import ms_of_date, period_start, week_start

# Routing rules for serialised records, first match wins: (field name, type).
ROUTE_RULES = [
    ("pageId", "page"),
    ("eventId", "event"),
    ("singleUseDurationSecs", "usage"),
    ("errorBrief", "error"),
    ("network", "startup"),
]
UNTYPED = "untyped"
TOPIC_PREFIX = "topic_app_"


def clock_skew_correct(records: DataFrame) -> DataFrame:
    """``corrected_ms = createdAtMs + (received_ms - client_send_ms)``; NULL
    when the client's send time is unknown."""
    return records.withColumn("corrected_ms",
                              F.col("created_at_ms") + (F.col("received_ms") - F.col("client_send_ms")))


def log_type_route(text: F.Column) -> F.Column:
    kind = None
    for needle, label in ROUTE_RULES:
        cond = F.coalesce(F.contains(text, F.lit(needle)), F.lit(False))
        kind = F.when(cond, F.lit(label)) if kind is None else kind.when(cond, F.lit(label))
    return kind.otherwise(F.lit(UNTYPED))


def topic_fanout(records: DataFrame) -> DataFrame:
    """Kafka-shaped rows: ``topic``, key ``device_id`` and the record JSON."""
    return records.select(F.concat(F.lit(TOPIC_PREFIX), F.col("log_type")).alias("topic"),
                          F.get_json_object("record", "$.deviceId").alias("device_id"),
                          F.col("record").alias("value"))


def new_devices_by_day(startups: DataFrame, as_of: str, app_id: str = "shopapp") -> DataFrame:
    """Devices whose first start-up ever falls in the Sunday-based week of
    ``as_of``, counted per UTC day (labelled yyyy/MM/dd)."""
    day = dt.date.fromisoformat(as_of)
    start = day - dt.timedelta(days=(day.weekday() + 1) % 7)
    stop = start + dt.timedelta(days=7)
    lo = int(dt.datetime(start.year, start.month, start.day, tzinfo=dt.timezone.utc).timestamp() * 1000)
    hi = int(dt.datetime(stop.year, stop.month, stop.day, tzinfo=dt.timezone.utc).timestamp() * 1000)
    first = (startups.where((F.col("app_id") == app_id) & F.col("device_id").isNotNull())
             .groupBy("device_id").agg(F.min("created_at_ms").alias("first_ms")))
    fresh = first.where((F.col("first_ms") >= lo) & (F.col("first_ms") < hi))
    return (fresh.groupBy(F.date_format(F.timestamp_millis("first_ms"), "yyyy/MM/dd").alias("day"))
            .agg(F.count(F.lit(1)).alias("new_devices")))


def device_weeks(startups: DataFrame) -> DataFrame:
    """The weeks (from Sunday) in which each device was started, and when first."""
    known = startups.where(F.col("app_id").isNotNull() & F.col("device_id").isNotNull() & F.col("created_at_ms").isNotNull())
    week = week_start(F.to_date(F.timestamp_millis("created_at_ms")), "sunday")
    return known.groupBy("app_id", "device_id", week.alias("week_start")).agg(F.min("created_at_ms").alias("first_ms"))


def device_growth(active: DataFrame, first: DataFrame) -> DataFrame:
    """Active devices per app and week: new ones, those that stayed from the week
    before, and those that came back; and the devices lost since the week before.
    ``active(app_id, device_id, week_start)`` may repeat rows, ``first(app_id,
    device_id, first_ms)`` has one per device."""
    device = ["app_id", "device_id"]
    in_order = Window.partitionBy(*device).orderBy("week_start")
    new = F.col("week_start") == week_start(F.to_date(F.timestamp_millis("first_ms")), "sunday")
    weeks = active.select(*device, "week_start").distinct().join(first, device).select(
        *device, "week_start", new.alias("new"),
        F.coalesce(F.date_diff("week_start", F.lag("week_start").over(in_order)) == 7, F.lit(False)).alias("stayed"),
        F.coalesce(F.date_diff(F.lead("week_start").over(in_order), "week_start") == 7, F.lit(False)).alias("stays"))
    here = F.struct("week_start", F.lit(1).alias("active"), F.col("new").cast("int").alias("new"),
                    F.col("stayed").cast("int").alias("stayed"), F.lit(0).alias("lost"))
    gone = F.struct(F.date_add("week_start", 7).alias("week_start"), F.lit(0).alias("active"), F.lit(0).alias("new"),
                    F.lit(0).alias("stayed"), F.lit(1).alias("lost"))
    rows = weeks.select("app_id", F.inline(F.when(F.col("stays"), F.array(here)).otherwise(F.array(here, gone))))
    counts = rows.groupBy("app_id", "week_start").agg(*[F.sum(c).alias(c) for c in ("active", "new", "stayed", "lost")])
    return counts.where("active > 0").select(
        "app_id", "week_start", F.col("active").alias("active_devices"), F.col("new").alias("new_devices"), "stayed",
        (F.col("active") - F.col("new") - F.col("stayed")).alias("returned"), "lost")


def period_bucket(df: DataFrame, ms_col: str, offset: int = 0, label_format: str = "yyyy/MM/dd") -> DataFrame:
    """Day, Sunday- and Monday-based week and month starts of an epoch-ms
    column, moved by ``offset`` periods, as epoch ms at 00:00 UTC, plus the
    day label in ``label_format``."""
    day = F.to_date(F.timestamp_millis(ms_col))
    return df.select(
        ms_col,
        ms_of_date(period_start(day, "day", offset)).alias("day_start_ms"),
        ms_of_date(period_start(day, "week", offset, "sunday")).alias("week_sun_start_ms"),
        ms_of_date(period_start(day, "week", offset, "monday")).alias("week_mon_start_ms"),
        ms_of_date(period_start(day, "month", offset)).alias("month_start_ms"),
        F.date_format(period_start(day, "day", offset), label_format).alias("day_label"))


PERIOD_BUCKET_SQL = """
SELECT received_ms,
  CAST(epoch_ms(CAST(date_trunc('day', make_timestamp(received_ms * 1000)) AS TIMESTAMP)) AS BIGINT) AS day_start_ms,
  CAST(epoch_ms(CAST(CAST(make_timestamp(received_ms * 1000) AS DATE) - CAST(dayofweek(make_timestamp(received_ms * 1000)) AS INTEGER) AS TIMESTAMP)) AS BIGINT) AS week_sun_start_ms,
  CAST(epoch_ms(CAST(date_trunc('week', make_timestamp(received_ms * 1000)) AS TIMESTAMP)) AS BIGINT) AS week_mon_start_ms,
  CAST(epoch_ms(CAST(date_trunc('month', make_timestamp(received_ms * 1000)) AS TIMESTAMP)) AS BIGINT) AS month_start_ms,
  strftime(make_timestamp(received_ms * 1000), '%Y/%m/%d') AS day_label
FROM app_envelopes
"""


def daily_report(records: DataFrame) -> DataFrame:
    """Devices, start-ups, page views, seconds of use and errors per UTC day, app and
    version. Record times are corrected by the client's clock where its send time is
    known. Records are first summed per device, so that each device is one row."""
    kind = F.col("log_type")
    timed = clock_skew_correct(records).withColumn("ms", F.coalesce("corrected_ms", "created_at_ms")).where(F.col("ms").isNotNull())
    group = ["day", "app_id", "app_version"]
    per_device = timed.withColumn("day", F.to_date(F.timestamp_millis("ms"))).groupBy(*group, "device_id").agg(
        F.count_if(kind == "startup").alias("startups"), F.count_if(kind == "page").alias("page_views"),
        F.coalesce(F.sum("single_use_duration_secs"), F.lit(0)).alias("usage_secs"), F.count_if(kind == "error").alias("errors"))
    return per_device.groupBy(*group).agg(
        F.count("device_id").alias("active_devices"), *[F.sum(c).alias(c) for c in ("startups", "page_views", "usage_secs", "errors")],
        F.count(F.when(F.col("errors") > 0, F.col("device_id"))).alias("error_devices"))
