"""Web tracking events: validation, sessions, enrichment, daily store, KPIs."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.text import is_blank

# Browser rules, first match wins: (name, required substrings, version marker or None).
BROWSER_RULES = [
    ("Firefox", ["Firefox/"], "Firefox/"),
    ("Internet Explorer", ["MSIE "], "MSIE "),
    ("Internet Explorer", ["Trident/"], None),
    ("Chrome", ["Chrome/"], "Chrome/"),
    ("Safari", ["Version/", "Safari/"], "Version/"),
]
# Operating system rules, first match wins: (substring, name).
OS_RULES = [
    ("Android", "Android"),
    ("iPhone OS", "iOS"),
    ("Windows NT", "Windows"),
    ("Mac OS X", "Mac OS X"),
    ("Linux", "Linux"),
]
UNKNOWN = "unknown"


def param(key: str) -> F.Column:
    return F.try_element_at(F.col("params"), F.lit(key))


def present(key: str) -> F.Column:
    return ~is_blank(param(key))


def valid_event() -> F.Column:
    """Allowed event kinds with their required (non-blank) parameters."""
    en, pl = param("en"), param("pl")
    server = (pl == "java_server") & present("u_mid") & (
        (en == "e_cr") | ((en == "e_cs") & present("oid")))
    website = (pl == "website") & (
        (en == "e_l")
        | ((en == "e_pv") & present("p_url"))
        | ((en == "e_e") & present("ca") & present("ac"))
        | ((en == "e_crt") & present("oid") & present("cut") & present("pt") & present("cua")))
    return F.coalesce(F.col("server_ms").isNotNull() & present("pl") & (server | website), F.lit(False))


def event_validate(parsed_lines: DataFrame) -> DataFrame:
    """``line, valid`` for every line; ``parsed_lines`` carries ``n_fields``,
    ``has_query``, ``server_ms`` and ``params``."""
    parsed = (F.col("n_fields") == 3) & F.col("has_query")
    return parsed_lines.select("line", F.coalesce(parsed & valid_event(), F.lit(False)).alias("valid"))


def gap_sessionize(events: DataFrame, visitor: str = "visitor_id", ts_ms: str = "event_ms",
                   gap_seconds: int = 360, chunk_ms: int = 86_400_000) -> DataFrame:
    """Per visitor in time order, a new session starts at the first event and
    after an idle gap strictly longer than ``gap_seconds``.

    Events are ordered within (visitor, time chunk) only, so a visitor with a
    huge history is spread over one task per chunk. Two small per-chunk
    tables carry what crosses chunk borders: the last event time of earlier
    chunks (for the first gap of a chunk) and the number of sessions started
    in earlier chunks (to number sessions).
    """
    gap = gap_seconds * 1000
    rows = events.select(F.col(visitor).alias("v"), F.col(ts_ms).alias("t"),
                         F.floor(F.col(ts_ms) / chunk_ms).alias("chunk"))
    before = Window.partitionBy("v").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_last = rows.groupBy("v", "chunk").agg(F.max("t").alias("last_t"))
    carried = chunk_last.select("v", "chunk", F.max("last_t").over(before).alias("prev_chunk_t"))
    in_chunk = Window.partitionBy("v", "chunk").orderBy("t")
    flagged = (rows.join(carried, ["v", "chunk"])
               .withColumn("prev", F.coalesce(F.lag("t").over(in_chunk), F.col("prev_chunk_t")))
               .withColumn("s", F.when(F.col("prev").isNull() | (F.col("t") - F.col("prev") > gap), 1).otherwise(0)))
    starts = flagged.groupBy("v", "chunk").agg(F.sum("s").alias("n_starts"))
    offsets = starts.select("v", "chunk", F.coalesce(F.sum("n_starts").over(before), F.lit(0)).alias("offset"))
    # Events with equal times may come in any order; a session start sorts
    # first among them so its copies join the session it starts.
    running = Window.partitionBy("v", "chunk").orderBy(F.col("t"), F.col("s").desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    numbered = (flagged.join(offsets, ["v", "chunk"])
                .withColumn("session_no", F.col("offset") + F.sum("s").over(running)))
    return (numbered.groupBy("v", "session_no")
            .agg(F.min("t").alias("start_ms"), F.max("t").alias("end_ms"), F.count(F.lit(1)).alias("event_count"))
            .select(F.col("v").alias(visitor), F.col("session_no").cast("int").alias("session_no"),
                    "start_ms", "end_ms", "event_count"))


def ipv4_number(ip: F.Column) -> F.Column:
    """Dotted IPv4 as a number; anything but four decimal parts 0-255 is NULL."""
    pattern = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"
    parts = [F.regexp_extract(ip, pattern, i).try_cast("bigint") for i in range(1, 5)]
    ok = ip.rlike(pattern)
    for p in parts:
        ok = ok & (p <= 255)
    number = (parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3])
    return F.when(F.coalesce(ok, F.lit(False)), number)


def ip_geo_enrich(events: DataFrame, ranges: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Add ``country`` (and any other range columns) by IPv4 address; rows
    without a valid or covered address keep NULLs.

    ``ranges`` holds disjoint ``[start_ip, end_ip]`` numbers. Ranges are cut at
    /16 borders so the join is an equality on the address prefix with a
    ``between`` check, not a theta join.
    """
    value_cols = [c for c in ranges.columns if c not in ("start_ip", "end_ip")]
    pieces = ranges.select("*", F.explode(F.sequence(F.shiftright("start_ip", 16),
                                                     F.shiftright("end_ip", 16))).alias("prefix"))
    keyed = events.withColumn("_ipn", ipv4_number(F.col(ip_col))).withColumn("_prefix", F.shiftright("_ipn", 16))
    cond = ((keyed["_prefix"] == pieces["prefix"]) & (keyed["_ipn"] >= pieces["start_ip"])
            & (keyed["_ipn"] <= pieces["end_ip"]))
    joined = keyed.join(pieces, cond, "left")
    return joined.select(*[keyed[c] for c in events.columns], *[pieces[c] for c in value_cols])


def browser_of(agent: F.Column, missing_version=None) -> tuple[F.Column, F.Column]:
    """Browser name and version from an agent by ``BROWSER_RULES``."""
    name, version = None, None
    for label, needles, marker in BROWSER_RULES:
        cond = F.lit(True)
        for needle in needles:
            cond = cond & F.contains(agent, F.lit(needle))
        cond = F.coalesce(cond, F.lit(False))
        ver = (F.regexp_extract(agent, _escape(marker) + r"([^ ;)]*)", 1) if marker
               else F.lit(missing_version).cast("string"))
        name = F.when(cond, F.lit(label)) if name is None else name.when(cond, F.lit(label))
        version = F.when(cond, ver) if version is None else version.when(cond, ver)
    return name.otherwise(F.lit(UNKNOWN)), version.otherwise(F.lit(missing_version).cast("string"))


def os_of(agent: F.Column) -> F.Column:
    name = None
    for needle, label in OS_RULES:
        cond = F.coalesce(F.contains(agent, F.lit(needle)), F.lit(False))
        name = F.when(cond, F.lit(label)) if name is None else name.when(cond, F.lit(label))
    return name.otherwise(F.lit(UNKNOWN))


def os_version_of(agent: F.Column) -> F.Column:
    """The number after the name of the operating system, with dots (``10.15.7``);
    NULL where the agent gives none."""
    version = F.lit(None).cast("string")
    for needle, _ in reversed(OS_RULES):
        number = F.nullif(F.regexp_extract(agent, _escape(needle) + r" ([0-9]+(?:[._][0-9]+)*)", 1), F.lit(""))
        version = F.when(F.contains(agent, F.lit(needle)), F.translate(number, "_", ".")).otherwise(version)
    return version


def _escape(text: str) -> str:
    return re.escape(text)


def user_agent_enrich(agents: DataFrame, agent_col: str = "user_agent", os_version: bool = False) -> DataFrame:
    """Browser and OS labels per distinct agent (rules are evaluated once per
    distinct agent, then joined back where needed); ``os_version`` adds a column
    of that name."""
    distinct = agents.select(agent_col).where(~is_blank(F.col(agent_col))).distinct()
    name, version = browser_of(F.col(agent_col))
    return distinct.select(agent_col, name.alias("browser_name"), version.alias("browser_version"),
                           os_of(F.col(agent_col)).alias("os_name"),
                           *[os_version_of(F.col(agent_col)).alias("os_version")] * os_version)


def stored_params(params: F.Column) -> F.Column:
    """Parameters kept in the event store: no raw agent, no blank values."""
    return F.map_filter(params, lambda k, v: (k != "b_iev") & ~is_blank(v))


def in_day(ms: F.Column, day: str) -> F.Column:
    """Whether a time in ms falls on a UTC day."""
    start = int(dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return (ms >= start) & (ms < start + 86_400_000)


def daily_events(valid: DataFrame, day: str) -> DataFrame:
    """One UTC day's valid events, one row per distinct (time, visitor,
    parameters), keeping the smallest address and user agent."""
    rows = (valid.where(in_day(F.col("server_ms"), day))
            .select("ip", "server_ms", param("b_iev").alias("agent"), stored_params(F.col("params")).alias("params")))
    keyed = rows.select("ip", "server_ms", "agent", F.col("params")["u_ud"].alias("visitor"),
                        F.array_sort(F.map_entries("params")).alias("entries"))
    dedup = keyed.groupBy("server_ms", "visitor", "entries").agg(
        F.min("ip").alias("ip"), F.min("agent").alias("agent"))
    return dedup.select("server_ms", "ip", "visitor", "agent", F.map_from_entries("entries").alias("params")) \
        .withColumn("event", F.col("params")["en"]) \
        .select("server_ms", "ip", "visitor", "event", "params", "agent")


def run_periods(run_date: str) -> list[tuple[str, dt.date]]:
    """(period, start) of the day, Monday-based week and month of a run date."""
    day = dt.date.fromisoformat(run_date)
    return [("day", day), ("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1))]


def new_user_counts(launches: DataFrame, run_date: str, dims: list[str]) -> DataFrame:
    """Exact distinct visitors per period and ``dims``; every period ends with
    the run date. ``launches`` holds ``visitor``, ``event_day`` and ``dims``."""
    end = dt.date.fromisoformat(run_date)
    periods = F.array(*[F.struct(F.lit(name).alias("period"), F.lit(start).alias("period_start"))
                        for name, start in run_periods(run_date)])
    window_start = min(start for _, start in run_periods(run_date))
    scoped = launches.where((F.col("event_day") >= F.lit(window_start)) & (F.col("event_day") <= F.lit(end)))
    exploded = scoped.select("visitor", "event_day", *dims, F.inline(periods))
    return (exploded.where(F.col("event_day") >= F.col("period_start"))
            .groupBy("period", "period_start", *dims)
            .agg(F.countDistinct("visitor").alias("new_users")))


def new_user_kpis(launches: DataFrame, run_date: str) -> DataFrame:
    """Both new-user KPIs from one scan: ``kpi`` 'platform' rows are keyed by
    platform and version, 'browser' rows by platform, browser name and
    browser version (the other key columns are NULL). ``launches`` carries
    ``visitor``, ``event_day``, ``platform``, ``version`` and ``agent``."""
    end = dt.date.fromisoformat(run_date)
    periods = F.array(*[F.struct(F.lit(name).alias("period"), F.lit(start).alias("period_start"))
                        for name, start in run_periods(run_date)])
    window_start = min(start for _, start in run_periods(run_date))
    name, version = browser_of(F.col("agent"), missing_version="")
    scoped = (launches.where((F.col("event_day") >= F.lit(window_start)) & (F.col("event_day") <= F.lit(end)))
              .select("visitor", "event_day", "platform", "version", name.alias("browser_name"),
                      version.alias("browser_version"), F.inline(periods))
              .where(F.col("event_day") >= F.col("period_start")))
    grouped = scoped.groupingSets(
        [["period", "period_start", "platform", "version"],
         ["period", "period_start", "platform", "browser_name", "browser_version"]],
        "period", "period_start", "platform", "version", "browser_name", "browser_version")
    counted = grouped.agg(F.countDistinct("visitor").alias("new_users"),
                          F.grouping("version").alias("_no_version"))
    return counted.select(F.when(F.col("_no_version") == 1, "browser").otherwise("platform").alias("kpi"),
                          "period", "period_start", "platform", "version", "browser_name", "browser_version",
                          "new_users")


def launch_events(parsed: DataFrame) -> DataFrame:
    """Launch events with a non-blank visitor and platform."""
    return (parsed.where((param("en") == "e_l") & present("u_ud") & present("pl"))
            .select(param("u_ud").alias("visitor"), F.to_date(F.timestamp_millis("server_ms")).alias("event_day"),
                    param("pl").alias("platform"),
                    F.when(is_blank(param("ver")), F.lit("")).otherwise(param("ver")).alias("version"),
                    param("b_iev").alias("agent")))


def platform_keys(parsed: DataFrame) -> DataFrame:
    """(platform, version) natural keys; a blank part makes ('java_server', '1')."""
    blank = is_blank(param("pl")) | is_blank(param("ver"))
    return parsed.select(F.when(blank, F.lit("java_server")).otherwise(param("pl")).alias("platform"),
                         F.when(blank, F.lit("1")).otherwise(param("ver")).alias("version")).distinct()


def number_param(key: str) -> F.Column:
    text = param(key)
    return F.when(text.rlike(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"), F.trim(text).try_cast("double"))


def column_filter_scan(events: DataFrame, predicate: F.Column) -> DataFrame:
    """Events matching a predicate built from ``param``/``number_param``;
    a missing parameter is NULL, which fails every comparison, so only an
    explicit ``isNull`` test selects it."""
    return events.where(F.coalesce(predicate, F.lit(False)))


def daily_visitors_approx(parsed: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct visitors per UTC day (HyperLogLog++ sketches merged
    map-side; relative standard deviation ``rsd``)."""
    return (parsed.where(present("u_ud"))
            .groupBy(F.to_date(F.timestamp_millis("server_ms")).alias("day"))
            .agg(F.approx_count_distinct(param("u_ud"), rsd).alias("approx_visitors")))
