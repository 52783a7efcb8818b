"""Log ETL jobs: access and CDN conversions, quality counts, token counts,
service log assembly, catalog loads and the calendar dimension."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import calendar as cal
from shoplens.operators import cdn
from shoplens.operators import text as txt
from shoplens.session import run_dir, store_dir, use_utc
from shoplens.sinks.compaction import compact_partitions as compact
from shoplens.sinks.files import read_back
from shoplens.sinks.loads import read_loads, write_load
from shoplens.sources import access, service_logs
from shoplens.sources.tables import ACTION_COLUMNS, read_table
from shoplens.functions.times import action_ts

log = logging.getLogger(__name__)

# After the three loads the table holds every shop action exactly once.
ACTION_TABLE_LOAD_SQL = "SELECT * FROM visit_actions"


def access_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access lines as typed rows with UTC day and hour, or the reason they were rejected."""
    use_utc(spark)
    return access.access_log_parse(read_table(spark, data_dir, "access_log_lines"))


def _load_counts(parsed: DataFrame, name: str):
    observation = Observation(name)
    observed = parsed.observe(observation, F.count(F.lit(1)).alias("total"),
                              F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"))
    return observed, observation


def _line_counts(observation: Observation, lines: DataFrame, stored: DataFrame) -> dict:
    """Total and rejected lines of a load. Spark may drop what it observed of a
    plan without results; no line was accepted then."""
    if stored.isEmpty():
        n = lines.count()
        return {"total": n, "rejected": n}
    return observation.get


def hourly_load(spark: SparkSession, lines: DataFrame, path: str, load_time: str) -> dict:
    """Parse one load and write its accepted rows to ``<path>/load_time=<load>``,
    partitioned by day and hour; a rerun replaces the load and leaves others.
    Returns the load's total and rejected line counts, taken while writing and
    stored in ``<path>_counts``."""
    parsed, observation = _load_counts(access.access_log_parse(lines), f"load_{uuid.uuid4().hex}")
    accepted = parsed.where(F.col("reject_reason").isNull()).select("id", "name", "salary", "time_ms", "day", "hour")
    write_load(accepted, path, "load_time", load_time, ["day", "hour"])
    counts = _line_counts(observation, lines, hourly_rows(spark, path, load_time))
    row = spark.createDataFrame([(int(counts["total"]), int(counts["rejected"]))], "total bigint, rejected bigint")
    write_load(row, f"{path}_counts", "load_time", load_time)
    log.info("access load %s: %s lines, %s rejected", load_time, counts["total"], counts["rejected"])
    return counts


def hourly_rows(spark: SparkSession, path: str, load_time: str | None = None) -> DataFrame:
    """The stored access rows of one load, or of all."""
    return read_loads(spark, path, "id int, name string, salary double, time_ms bigint, day string, hour string, load_time string",
                      "load_time", load_time)


def hourly_parquet_etl(spark: SparkSession, data_dir: str, load_time: str = "2024040100",
                       path: str | None = None) -> DataFrame:
    """The whole access table as one hourly load; returns the load read back.
    Running it again on the same ``path`` replaces the load."""
    use_utc(spark)
    path = path or run_dir(spark, "access_hourly")
    hourly_load(spark, read_table(spark, data_dir, "access_log_lines"), path, load_time)
    return hourly_rows(spark, path, load_time)


def cdn_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """CDN lines as typed columns with time buckets, or the reason they were rejected."""
    use_utc(spark)
    return access.cdn_log_parse(read_table(spark, data_dir, "cdn_log_lines"))


def cdn_orc_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted CDN lines written as ORC partitioned by d, h and m5; total and
    rejected counts are taken from the data while writing and logged."""
    use_utc(spark)
    lines = read_table(spark, data_dir, "cdn_log_lines")
    parsed, observation = _load_counts(access.cdn_log_parse(lines), f"cdn_{uuid.uuid4().hex}")
    path = run_dir(spark, "cdn_orc")
    (parsed.where(F.col("reject_reason").isNull()).drop("reject_reason")
     .hint("rebalance", "d", "h", "m5")
     .write.mode("overwrite").partitionBy("d", "h", "m5").orc(path))
    stored = read_back(spark, path, "time_ms bigint, domain string, path string, response_size bigint, "
                                    "request_size bigint, use_time int, d string, h string, m5 string", "orc")
    counts = _line_counts(observation, lines, stored)
    log.info("cdn load: %s lines, %s rejected", counts["total"], counts["rejected"])
    spark.createDataFrame([(int(counts["total"]), int(counts["rejected"]))], "total long, rejected long") \
        .write.mode("overwrite").parquet(f"{path}_counts")
    return stored.select("time_ms", "domain", "path", "response_size", "request_size", "use_time", "d", "h", "m5")


def etl_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of a CDN load per outcome: accepted or the reject reason."""
    return access.cdn_quality_counts(read_table(spark, data_dir, "cdn_log_lines"))


def cdn_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, 95th and 99th percentile of the response time per day and domain."""
    use_utc(spark)
    return cdn.response_times(read_table(spark, data_dir, "cdn_log_lines"))


def cdn_bandwidth_billing_job(spark: SparkSession, data_dir: str, month: str = "2024-03", store: str | None = None) -> DataFrame:
    """A month's traffic per domain with its peak and billed five-minute volume,
    kept in a folder of its own that a rerun overwrites."""
    use_utc(spark)
    out = store_dir(spark, "cdn_bills", store)
    write_load(cdn.bandwidth_bill(read_table(spark, data_dir, "cdn_log_lines"), month), out, "month", month)
    return read_loads(spark, out, f"{cdn.BILL}, month string", "month", month).drop("month")


def salted_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies over all documents, counted in two salted stages."""
    return txt.salted_token_count(read_table(spark, data_dir, "documents"), salts=10)


def multiline_log_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-line service log records assembled per file in line order."""
    return service_logs.multiline_log_assemble(read_table(spark, data_dir, "service_log_lines"))


def log_origin_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines with a level word prefixed by host and service; empty lines dropped."""
    return service_logs.log_origin_tag(read_table(spark, data_dir, "service_log_lines"))


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension over the span of the shop actions' parseable times."""
    use_utc(spark)
    actions = read_table(spark, data_dir, "visit_actions")
    dates = actions.select(F.to_date(action_ts(F.col("action_time"))).alias("d"))
    return cal.calendar_dimension(dates, "d")


def load_days(spark: SparkSession, rows: DataFrame, table: str, first: bool, location: str | None = None) -> None:
    """Load shop actions into a date-partitioned catalog table. The first load
    replaces the table; later loads replace only the days they carry."""
    ordered = rows.select(*[c for c in ACTION_COLUMNS if c != "date"], "date")
    if first:
        writer = ordered.write.mode("overwrite").partitionBy("date").format("parquet")
        if location:
            writer = writer.option("path", location)
        writer.saveAsTable(table)
        return
    view = f"incoming_{uuid.uuid4().hex}"
    ordered.createOrReplaceTempView(view)
    columns = ", ".join(c for c in ACTION_COLUMNS if c != "date")
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (date) SELECT {columns}, date FROM {view}")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        spark.catalog.dropTempView(view)


def action_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the table with March 1-30, insert March 31, insert it again;
    the rerun replaces that day instead of doubling it."""
    actions = read_table(spark, data_dir, "visit_actions")
    table = f"shop_actions_{uuid.uuid4().hex[:12]}"
    location = run_dir(spark, "catalog_actions")
    load_days(spark, actions.where(F.col("date").between("2024-03-01", "2024-03-30")), table, True, location)
    last_day = actions.where(F.col("date") == "2024-03-31")
    load_days(spark, last_day, table, False)
    load_days(spark, last_day, table, False)
    return spark.table(table).select(*ACTION_COLUMNS)


def compact_partitions(spark: SparkSession, src: str, target_bytes: int = 128 * 1024 * 1024,
                       schema=None) -> DataFrame:
    """Compacted copy of a date-partitioned folder of shop actions."""
    return compact(spark, src, run_dir(spark, "compacted_actions"), "date", target_bytes,
                   schema).select(*ACTION_COLUMNS)
