"""Mobile telemetry jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import apps as ops
from shoplens.session import run_dir, store_dir, use_utc
from shoplens.sinks.files import read_back
from shoplens.sinks.loads import read_loads, write_load
from shoplens.sources import apps as src
from shoplens.sources.tables import read_table


def _envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "app_envelopes")


def app_envelope_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per record of every well-formed upload envelope."""
    return src.app_envelope_explode(_envelopes(spark, data_dir))


def json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity of every body. Envelopes are stored unchanged and apart: the
    rejected ones are the quarantine."""
    checked = src.body_valid(_envelopes(spark, data_dir))
    path = run_dir(spark, "checked_envelopes")
    checked.write.partitionBy("valid").parquet(path)
    return read_back(spark, path, checked.schema).select("received_ms", "client_ip", "valid")


def app_log_collect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate uploads (rejects go to quarantine), correct record times for
    client clock skew and write each kind to its own folder; start-up records
    also carry the client address."""
    envelopes = _envelopes(spark, data_dir)
    out = run_dir(spark, "app_logs")
    checked = src.body_valid(envelopes)
    checked.where(~F.col("valid")).drop("valid").write.mode("overwrite").parquet(f"{out}/quarantine")
    typed = src.typed_records(src.envelope_records(envelopes))
    corrected = ops.clock_skew_correct(typed)
    routed = corrected.withColumn("client_address", F.when(F.col("log_type") == "startup", F.col("client_ip")))
    routed = routed.drop("client_ip", "client_send_ms")
    routed.write.mode("overwrite").partitionBy("log_type").parquet(f"{out}/records")
    stored = read_back(spark, f"{out}/records", routed.schema)
    return stored.select("log_type", "device_id", "created_at_ms", "corrected_ms")


def log_type_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialised records classified by the first distinguishing field name,
    each type written to its own folder."""
    records = src.envelope_records(_envelopes(spark, data_dir).select("received_ms", "body"))
    routed = records.select(F.get_json_object("record", "$.deviceId").alias("device_id"),
                            F.get_json_object("record", "$.createdAtMs").try_cast("bigint").alias("created_at_ms"),
                            ops.log_type_route(F.col("record")).alias("log_type"), "record")
    path = run_dir(spark, "routed_logs")
    routed.write.mode("overwrite").partitionBy("log_type").parquet(path)
    return read_back(spark, path, routed.schema).select("device_id", "created_at_ms", "log_type")


def topic_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record as JSON, routed to ``topic_app_<kind>`` keyed by device;
    delivered as one folder per topic (the same rows suit a Kafka sink)."""
    records = src.envelope_records(_envelopes(spark, data_dir).select("received_ms", "body"))
    fanned = ops.topic_fanout(records)
    path = run_dir(spark, "topics")
    fanned.write.mode("overwrite").partitionBy("topic").parquet(path)
    return read_back(spark, path, fanned.schema).select("topic", "device_id", "value")


def new_devices_by_day(spark: SparkSession, data_dir: str, as_of: str = "2024-03-13") -> DataFrame:
    """Devices whose first start-up falls in the Sunday-based week of a date, counted per day."""
    records = src.typed_records(src.envelope_records(
        _envelopes(spark, data_dir).select("received_ms", "body")).where(F.col("log_type") == "startup"))
    return ops.new_devices_by_day(records, as_of)


def period_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, Sunday/Monday week and month starts of every upload's receive time."""
    return ops.period_bucket(_envelopes(spark, data_dir), "received_ms")


def device_growth_job(spark: SparkSession, data_dir: str, store: str | None = None, load: str = "all") -> DataFrame:
    """New, staying, returning and lost devices per app and week. Each load stores
    its devices' first start-ups and active weeks; with a lasting ``store``, the
    report covers all loads, and late records move a device's first start-up back."""
    out = store_dir(spark, "device_growth", store)
    records = src.typed_records(src.envelope_records(_envelopes(spark, data_dir).select("body")).where("log_type = 'startup'"))
    weeks = ops.device_weeks(records).persist()
    write_load(weeks.groupBy("app_id", "device_id").agg(F.min("first_ms").alias("first_ms")), f"{out}/first_startups", "load", load)
    write_load(weeks.select("app_id", "device_id", "week_start"), f"{out}/active_weeks", "load", load)
    weeks.unpersist()
    active = read_loads(spark, f"{out}/active_weeks", "app_id string, device_id string, week_start date, load string", "load")
    return ops.device_growth(active, first_startups(spark, out))


def first_startups(spark: SparkSession, out: str) -> DataFrame:
    """``app_id, device_id, first_ms``: the first start-up of every device in all loads."""
    stored = read_loads(spark, f"{out}/first_startups", "app_id string, device_id string, first_ms bigint, load string", "load")
    return stored.groupBy("app_id", "device_id").agg(F.min("first_ms").alias("first_ms"))


def app_daily_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices, start-ups, page views, seconds of use and errors per day, app and version."""
    records = src.envelope_records(_envelopes(spark, data_dir).select("received_ms", "client_send_ms", "body"))
    return ops.daily_report(src.typed_records(records)).select(
        "day", "app_id", "app_version", "active_devices", "startups", "page_views", "usage_secs", "errors", "error_devices")
