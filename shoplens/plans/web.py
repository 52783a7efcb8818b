"""Web tracking jobs: parsing, validation, sessions, enrichment, KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.ids import extend_dimension
from shoplens.functions.text import is_blank
from shoplens.operators import activity, traffic
from shoplens.operators import calls as call_ops
from shoplens.operators import web as ops
from shoplens.session import run_dir, store_dir, use_utc
from shoplens.sinks.files import read_back
from shoplens.sinks.loads import read_loads, write_load
from shoplens.sinks.versioned import VersionedTable
from shoplens.sources.tables import read_table
from shoplens.sources.tracking import split_tracking_line, tracking_log_parse as parse, with_params

RUN_DATE = "2024-03-20"
STORE_DAY = "2024-03-15"
#: The stored events, by day.
EVENT_SCHEMA = ("server_ms bigint, ip string, visitor string, event string, params map<string,string>, "
                "browser_name string, browser_version string, os_name string, country string, day string")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "tracking_log")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse(_lines(spark, data_dir))


def tracking_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted tracking lines as address, server time in ms, event and decoded parameters."""
    return _parsed(spark, data_dir)


def event_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity of every line, stored apart: the invalid lines are the quarantine."""
    split = with_params(split_tracking_line(_lines(spark, data_dir)))
    checked = ops.event_validate(split)
    path = run_dir(spark, "checked_tracking_lines")
    checked.write.partitionBy("valid").parquet(path)
    return read_back(spark, path, checked.schema).select("line", "valid")


def gap_sessionize(spark: SparkSession, data_dir: str, gap_seconds: int = 360) -> DataFrame:
    """Visitor sessions split after more than ``gap_seconds`` idle."""
    events = (_parsed(spark, data_dir).where(ops.present("u_ud"))
              .select(ops.param("u_ud").alias("visitor_id"), F.col("server_ms").alias("event_ms")))
    return ops.gap_sessionize(events, "visitor_id", "event_ms", gap_seconds)


def ip_geo_enrich(spark: SparkSession, data_dir: str, ranges: DataFrame) -> DataFrame:
    """Country of every event with three fields and a valid time, by address."""
    split = split_tracking_line(_lines(spark, data_dir))
    events = split.where((F.col("n_fields") == 3) & F.col("server_ms").isNotNull()).select("ip", "server_ms")
    return ops.ip_geo_enrich(events, ranges.select("start_ip", "end_ip", "country")).select(
        "ip", "server_ms", "country")


def user_agent_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browser name, version and operating system of every distinct user agent."""
    agents = _parsed(spark, data_dir).select(ops.param("b_iev").alias("user_agent"))
    return ops.user_agent_enrich(agents, "user_agent")


def daily_event_store(spark: SparkSession, data_dir: str, ranges: DataFrame | None = None,
                      day: str = STORE_DAY, store: str | None = None) -> DataFrame:
    """Store one day's valid events with country (from ``ranges``, when given),
    browser and operating system in ``<store>/day=<day>``. A rerun replaces the
    day, even by nothing; other days stay. The day's invalid lines, and lines of
    this log without a readable time, go to ``<store>_quarantine/day=<day>``.
    Returns the day read back."""
    store = store or run_dir(spark, "tracking_events")
    lines = split_tracking_line(_lines(spark, data_dir))
    own = F.col("server_ms").isNull() | ops.in_day(F.col("server_ms"), day)
    valid = (F.col("n_fields") == 3) & F.col("has_query") & ops.valid_event()
    checked = with_params(lines.where(own)).withColumn("valid", F.coalesce(valid, F.lit(False))).persist()
    write_load(checked.where(~F.col("valid")).select("line"), f"{store}_quarantine", "day", day)
    events = ops.daily_events(checked.where(F.col("valid")), day)
    name, version = ops.browser_of(F.col("agent"))
    known = ~is_blank(F.col("agent"))
    labels = {"browser_name": name, "browser_version": version, "os_name": ops.os_of(F.col("agent"))}
    events = events.withColumns({c: F.when(known, label) for c, label in labels.items()}).drop("agent")
    if ranges is not None:
        events = ops.ip_geo_enrich(events, ranges.select("start_ip", "end_ip", "country"))
    else:
        events = events.withColumn("country", F.lit(None).cast("string"))
    write_load(events, store, "day", day)
    checked.unpersist()
    return read_loads(spark, store, EVENT_SCHEMA, "day", day).select("server_ms", "ip", "visitor", "event", "params")


def new_users_by_platform(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE,
                          store: str | None = None) -> DataFrame:
    """New users per period, platform and version. Both KPIs (platform and
    browser) are counted in one scan; the run's date, platform and KPI
    dimensions get stable ids and the statistics rows are upserted by key into
    a versioned table. Returns the platform KPI of the run's periods."""
    out = store_dir(spark, "new_install_user", store)
    kpis = ops.new_user_kpis(ops.launch_events(_parsed(spark, data_dir)), run_date).persist()
    call_ops.merge_into_versions(spark, VersionedTable(spark, f"{out}/stats_browser"), kpis.where(F.col("kpi") == "browser").drop("kpi", "version"),
                                 ["period", "period_start", "platform", "browser_name", "browser_version"], "replace")
    stats = kpis.where(F.col("kpi") == "platform").select("period", "period_start", "platform", "version", "new_users")

    def dimension(name: str, keys: DataFrame, columns: list[str]) -> DataFrame:
        table = VersionedTable(spark, f"{out}/dimension_{name}")
        return table.publish(extend_dimension(table.read(), keys, columns)).withColumnRenamed("id", f"{name}_id")

    names = dimension("kpi", spark.createDataFrame([("new_install_user",)], "kpi string"), ["kpi"])
    keyed = (stats.join(dimension("platform", stats, ["platform", "version"]), ["platform", "version"])
             .join(dimension("date", stats, ["period", "period_start"]), ["period", "period_start"])
             .withColumn("kpi_id", F.lit(names.where(F.col("kpi") == "new_install_user").first().kpi_id)))
    table = VersionedTable(spark, f"{out}/stats_user")
    call_ops.merge_into_versions(spark, table, keyed, ["platform_id", "date_id", "kpi_id"], "replace")
    kpis.unpersist()
    periods = spark.createDataFrame(ops.run_periods(run_date), "period string, period_start date")
    return (table.read().join(periods, ["period", "period_start"], "left_semi")
            .select("period", "period_start", "platform", "version", "new_users"))


def new_users_by_browser(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """New users per period, platform, browser name and browser version."""
    launches = ops.launch_events(_parsed(spark, data_dir))
    name, version = ops.browser_of(F.col("agent"), missing_version="")
    labelled = launches.select("visitor", "event_day", "platform",
                               name.alias("browser_name"), version.alias("browser_version"))
    return ops.new_user_counts(labelled, run_date, ["platform", "browser_name", "browser_version"])


def dimension_key_resolve(spark: SparkSession, data_dir: str, existing: DataFrame | None = None,
                          store: str | None = None) -> DataFrame:
    """Platform dimension with stable ids, written as a new version so that
    existing ids (of ``existing``, or else of ``store``) never change."""
    keys = ops.platform_keys(_parsed(spark, data_dir))
    table = VersionedTable(spark, store_dir(spark, "dimension_platform", store))
    known = table.read() if existing is None else existing
    return table.publish(extend_dimension(known, keys, ["platform", "version"])).select(F.col("id").cast("int").alias("id"), "platform", "version")


def column_filter_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expensive carts, events without duration, and cart pages reached from a
    four-letter search."""
    predicate = (((ops.param("en") == "e_crt") & (ops.number_param("cua") > 1000))
                 | ((ops.param("en") == "e_e") & ops.param("du").isNull())
                 | (F.contains(ops.param("p_url"), F.lit("/cart/")) & ops.param("p_ref").rlike("q=[a-z]{4}$")))
    return ops.column_filter_scan(_parsed(spark, data_dir), predicate).select("ip", "server_ms", "params")


def daily_active_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors per day (HyperLogLog sketches, within about 1%)."""
    return ops.daily_visitors_approx(_parsed(spark, data_dir))


def visitor_activity_job(spark: SparkSession, data_dir: str, store: str | None = None, load: str = "all") -> DataFrame:
    """Exact active visitors per day, week and month to date, for each platform and
    for all. A load adds its visitors to the stored days; with a lasting ``store``,
    weeks and months are built from all loads, and a rerun replaces its own."""
    out = store_dir(spark, "visitor_activity", store)
    day = F.to_date(F.timestamp_millis("server_ms")).alias("day")
    events = (_parsed(spark, data_dir).where(ops.present("u_ud") & ops.present("pl"))
              .select(day, ops.param("pl").alias("platform"), ops.param("u_ud").alias("visitor")).distinct().persist())
    visitors = VersionedTable(spark, f"{out}/visitors")
    numbers = visitors.publish(extend_dimension(visitors.read(), events, ["visitor"], id_type="bigint"))
    write_load(activity.day_visitors(events, numbers), f"{out}/days", "load", load)
    events.unpersist()
    return activity.visitors_to_date(read_loads(spark, f"{out}/days", f"{activity.DAY_VISITORS}, load string", "load").drop("load"))


def visitor_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors by the day of their first launch, and how many come back on each later day."""
    day = F.to_date(F.timestamp_millis("server_ms")).alias("day")
    launch = F.coalesce(ops.param("en") == "e_l", F.lit(False)).alias("launch")
    return activity.retention(_parsed(spark, data_dir).where(ops.present("u_ud")).select(day, ops.param("u_ud").alias("visitor"), launch))


def active_visitors_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily visitors per operating system and version."""
    return traffic.visitors_by_system(_parsed(spark, data_dir))


def region_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily page views and visitors per country, province and city of the visitor's address."""
    return traffic.traffic_by_place(_parsed(spark, data_dir), read_table(spark, data_dir, "ip_ranges"))


def order_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders requested, paid and refunded per day, currency and payment type, with their amounts."""
    return traffic.order_revenue(_parsed(spark, data_dir))
