import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.operators import web as ops
from shoplens.plans import web
from shoplens.sinks.versioned import VersionedTable
from shoplens.sources.tracking import tracking_log_parse
from tests.brute_tracking import blank, parse_line


@pytest.fixture(scope="module")
def lines(sf001):
    return pq.read_table(f"{sf001}/tracking_log.parquet").column("line").to_pylist()


def test_parse_matches_line_by_line_reading(spark, sf001, lines):
    want = Counter()
    for line in lines:
        parsed = parse_line(line)
        if parsed:
            ip, ms, params = parsed
            want[(ip, ms, params.get("en"), tuple(sorted(params.items())))] += 1
    got = Counter((r.ip, r.server_ms, r.event, tuple(sorted(r.params.items())))
                  for r in web.tracking_log_parse(spark, sf001).collect())
    assert got == want


def test_query_edge_cases(spark):
    # Made-up request lines for the test: repeated key, valueless key, stray '%', '+' as space.
    rows = [("1.2.3.4\x011555318954.798\x01/log.gif?a=1&a=2&b=50%&c=&d&e=x+y%21",),
            ("1.2.3.4\x01bad\x01/log.gif?a=1",), ("no query\x011.0\x01/log.gif",), ("",)]
    got = tracking_log_parse(spark.createDataFrame(rows, "line string")).collect()
    assert len(got) == 1
    assert got[0].server_ms == 1555318954798
    assert got[0].params == {"a": "2", "b": "50%", "e": "x y!"}


def test_sessions_match_sequential_scan(spark, sf001, lines):
    per_visitor = defaultdict(list)
    for line in lines:
        parsed = parse_line(line)
        if parsed and not blank(parsed[2].get("u_ud")):
            per_visitor[parsed[2]["u_ud"]].append(parsed[1])
    want = set()
    for visitor, times in per_visitor.items():
        times.sort()
        no, start, prev, count = 1, times[0], times[0], 0
        for t in times:
            if t - prev > 360_000:
                want.add((visitor, no, start, prev, count))
                no, start, count = no + 1, t, 0
            prev, count = t, count + 1
        want.add((visitor, no, start, prev, count))
    got = {tuple(r) for r in web.gap_sessionize(spark, sf001).collect()}
    assert got == want


def test_gap_boundary(spark):
    events = spark.createDataFrame([("v", 0), ("v", 360_000), ("v", 721_000)], "visitor_id string, event_ms long")
    got = [tuple(r) for r in ops.gap_sessionize(events).orderBy("session_no").collect()]
    assert got == [("v", 1, 0, 360_000, 2), ("v", 2, 721_000, 721_000, 1)]


def test_small_chunks_give_the_same_sessions(spark, sf001):
    events = (web.tracking_log_parse(spark, sf001).where(ops.present("u_ud"))
              .select(ops.param("u_ud").alias("visitor_id"), F.col("server_ms").alias("event_ms")))
    whole = {tuple(r) for r in ops.gap_sessionize(events, chunk_ms=10**13).collect()}
    chunked = {tuple(r) for r in ops.gap_sessionize(events, chunk_ms=60_000).collect()}
    assert chunked == whole


def _valid(params, server_ms):
    def has(k):
        return not blank(params.get(k))
    en, pl = params.get("en"), params.get("pl")
    if server_ms is None or not has("pl"):
        return False
    if pl == "java_server":
        return has("u_mid") and (en == "e_cr" or (en == "e_cs" and has("oid")))
    if pl == "website":
        return (en == "e_l" or (en == "e_pv" and has("p_url")) or (en == "e_e" and has("ca") and has("ac"))
                or (en == "e_crt" and all(has(k) for k in ("oid", "cut", "pt", "cua"))))
    return False


def test_validation_matches_rules(spark, sf001, lines):
    want = Counter()
    for line in lines:
        parsed = parse_line(line)
        want[(line, bool(parsed) and _valid(parsed[2], parsed[1]))] += 1
    got = Counter((r.line, r.valid) for r in web.event_validate(spark, sf001).collect())
    assert got == want


def test_new_users_by_platform_exact(spark, sf001, lines):
    run = dt.date(2024, 3, 20)
    starts = {"day": run, "week": run - dt.timedelta(days=run.weekday()), "month": run.replace(day=1)}
    sets = defaultdict(set)
    for line in lines:
        parsed = parse_line(line)
        if not parsed:
            continue
        _, ms, p = parsed
        if p.get("en") != "e_l" or blank(p.get("u_ud")) or blank(p.get("pl")):
            continue
        day = dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).date()
        version = "" if blank(p.get("ver")) else p["ver"]
        for period, start in starts.items():
            if start <= day <= run:
                sets[(period, start, p["pl"], version)].add(p["u_ud"])
    want = {k + (len(v),) for k, v in sets.items()}
    got = {tuple(r) for r in web.new_users_by_platform(spark, sf001).collect()}
    assert got == want


def test_approx_visitors_within_two_percent(spark, sf001, lines):
    exact = defaultdict(set)
    for line in lines:
        parsed = parse_line(line)
        if parsed and not blank(parsed[2].get("u_ud")):
            day = dt.datetime.fromtimestamp(parsed[1] / 1000, dt.timezone.utc).date()
            exact[day].add(parsed[2]["u_ud"])
    got = {r.day: r.approx_visitors for r in web.daily_active_visitors_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, visitors in exact.items():
        assert abs(got[day] - len(visitors)) <= 0.02 * len(visitors)


def test_agent_rules(spark):
    agents = spark.createDataFrame([
        ("Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/121.0.0.0 Safari/537.36",),
        ("Mozilla/5.0 (compatible; MSIE 10.0; Windows NT 6.2; Trident/6.0)",),
        ("Mozilla/5.0 (iPhone; CPU iPhone OS 17_2 like Mac OS X) AppleWebKit/605.1.15 Version/17.2 Mobile/15E148 Safari/604.1",),
        ("Mozilla/5.0 (X11; Linux x86_64; rv:121.0) Gecko/20100101 Firefox/121.0",),
        ("Mozilla/5.0 (Windows NT 6.1; Trident/7.0; rv:11.0) like Gecko",),
        ("curl/8.4.0",), ("  ",)], "user_agent string")
    got = {r.user_agent: (r.browser_name, r.browser_version, r.os_name)
           for r in ops.user_agent_enrich(agents).collect()}
    assert len(got) == 6
    assert got["curl/8.4.0"] == ("unknown", None, "unknown")
    assert ("Chrome", "121.0.0.0", "Windows") in got.values()
    assert ("Internet Explorer", "10.0", "Windows") in got.values()
    assert ("Safari", "17.2", "iOS") in got.values()
    assert ("Firefox", "121.0", "Linux") in got.values()
    assert ("Internet Explorer", None, "Windows") in got.values()


def test_column_filter_missing_fails_all_but_null(spark):
    events = spark.createDataFrame([({"en": "e_e"},), ({"en": "e_e", "du": "5"},), ({"en": "e_crt", "cua": "1200.5"},),
                                    ({"en": "e_crt", "cua": "abc"},), ({"en": "e_crt"},)], "params map<string,string>")
    pred = (((ops.param("en") == "e_crt") & (ops.number_param("cua") > 1000))
            | ((ops.param("en") == "e_e") & ops.param("du").isNull()))
    got = [r.params for r in ops.column_filter_scan(events, pred).collect()]
    assert {"en": "e_e"} in got and {"en": "e_crt", "cua": "1200.5"} in got and len(got) == 2


def test_daily_store_replaces_only_its_day(spark, sf001, tmp_path):
    store = str(tmp_path / "events")
    first = web.daily_event_store(spark, sf001, day="2024-03-15", store=store).count()
    web.daily_event_store(spark, sf001, day="2024-03-16", store=store)
    again = web.daily_event_store(spark, sf001, day="2024-03-15", store=store).count()
    days = {r.day for r in spark.read.parquet(store).select(F.col("day").cast("string")).distinct().collect()}
    assert first == again and {"2024-03-15", "2024-03-16"} <= days
    stored = spark.read.parquet(store).where("day = '2024-03-15'")
    assert stored.count() == again
    # Two labels and a country come with the agent and the address.
    assert stored.where("browser_name is not null and os_name is not null").count() > 0
    held = {r.day.isoformat() for r in spark.read.parquet(f"{store}_quarantine").select("day").distinct().collect()}
    assert held == {"2024-03-15", "2024-03-16"}
    assert stored.where(F.map_contains_key("params", "b_iev")).count() == 0


def test_each_daily_log_keeps_its_invalid_lines(spark, tmp_path):
    store = str(tmp_path / "events")
    for i, day in enumerate(["2024-03-15", "2024-03-16", "2024-03-16"]):
        folder = str(tmp_path / f"log{i}")
        spark.createDataFrame([(f"no time, log {i}",)], "line string").write.parquet(f"{folder}/tracking_log.parquet")
        web.daily_event_store(spark, folder, day=day, store=store)
    assert {r.line for r in spark.read.parquet(f"{store}_quarantine").collect()} == {"no time, log 0", "no time, log 2"}


def test_stored_statistics_keep_earlier_dates(spark, sf001, tmp_path):
    for date in ("2024-03-05", "2024-03-20"):
        web.new_users_by_platform(spark, sf001, date, str(tmp_path))
    for name in ("stats_browser", "stats_user"):
        starts = VersionedTable(spark, f"{tmp_path}/new_install_user/{name}").read().where("period = 'day'").select("period_start").distinct()
        assert {str(r[0]) for r in starts.collect()} == {"2024-03-05", "2024-03-20"}, name


def _browser(agent):
    agent = agent or ""
    rules = [("Firefox", ["Firefox/"], "Firefox/"), ("Internet Explorer", ["MSIE "], "MSIE "),
             ("Internet Explorer", ["Trident/"], None), ("Chrome", ["Chrome/"], "Chrome/"),
             ("Safari", ["Version/", "Safari/"], "Version/")]
    for name, needles, marker in rules:
        if all(n in agent for n in needles):
            if marker is None:
                return name, ""
            rest = agent.split(marker, 1)[1]
            end = min([i for i in (rest.find(" "), rest.find(";"), rest.find(")")) if i >= 0], default=len(rest))
            return name, rest[:end]
    return "unknown", ""


def test_new_users_by_browser_exact(spark, sf001, lines):
    run = dt.date(2024, 3, 20)
    starts = {"day": run, "week": run - dt.timedelta(days=run.weekday()), "month": run.replace(day=1)}
    sets = defaultdict(set)
    for line in lines:
        parsed = parse_line(line)
        if not parsed:
            continue
        _, ms, p = parsed
        if p.get("en") != "e_l" or blank(p.get("u_ud")) or blank(p.get("pl")):
            continue
        day = dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).date()
        for period, start in starts.items():
            if start <= day <= run:
                sets[(period, start, p["pl"]) + _browser(p.get("b_iev"))].add(p["u_ud"])
    want = {k + (len(v),) for k, v in sets.items()}
    assert {tuple(r) for r in web.new_users_by_browser(spark, sf001).collect()} == want


def test_platform_keys_exact(spark, sf001, lines):
    keys = set()
    for line in lines:
        parsed = parse_line(line)
        if parsed:
            p = parsed[2]
            keys.add(("java_server", "1") if blank(p.get("pl")) or blank(p.get("ver")) else (p["pl"], p["ver"]))
    want = {(i + 1,) + k for i, k in enumerate(sorted(keys, key=lambda k: (k[0].encode(), k[1].encode())))}
    assert {tuple(r) for r in web.dimension_key_resolve(spark, sf001).collect()} == want


def test_column_filter_exact(spark, sf001, lines):
    import re as regex

    def number(text):
        try:
            return float(text) if text is not None and regex.fullmatch(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*", text) else None
        except ValueError:
            return None
    want = Counter()
    for line in lines:
        parsed = parse_line(line)
        if not parsed:
            continue
        ip, ms, p = parsed
        cua = number(p.get("cua"))
        keep = ((p.get("en") == "e_crt" and cua is not None and cua > 1000)
                or (p.get("en") == "e_e" and "du" not in p)
                or ("/cart/" in (p.get("p_url") or "") and p.get("p_ref") is not None
                    and regex.search(r"q=[a-z]{4}$", p["p_ref"]) is not None))
        if keep:
            want[(ip, ms, tuple(sorted(p.items())))] += 1
    got = Counter((r.ip, r.server_ms, tuple(sorted(r.params.items())))
                  for r in web.column_filter_scan(spark, sf001).collect())
    assert got == want


def test_daily_store_exact(spark, sf001, lines, tmp_path):
    start = dt.datetime(2024, 3, 15, tzinfo=dt.timezone.utc).timestamp() * 1000
    groups = {}
    for line in lines:
        parsed = parse_line(line)
        if not parsed or not _valid(parsed[2], parsed[1]) or not start <= parsed[1] < start + 86_400_000:
            continue
        ip, ms, p = parsed
        kept = tuple(sorted((k, v) for k, v in p.items() if k != "b_iev" and not blank(v)))
        visitor = dict(kept).get("u_ud")
        key = (ms, visitor, kept)
        groups[key] = min(groups.get(key, ip), ip)
    want = Counter((ms, ip, visitor, dict(kept).get("en"), kept) for (ms, visitor, kept), ip in groups.items())
    got = Counter((r.server_ms, r.ip, r.visitor, r.event, tuple(sorted(r.params.items())))
                  for r in web.daily_event_store(spark, sf001, store=str(tmp_path / "s")).collect())
    assert got == want and sum(want.values()) > 0


def test_both_kpis_in_one_scan(spark, sf001):
    launches = ops.launch_events(web.tracking_log_parse(spark, sf001))
    kpis = ops.new_user_kpis(launches, "2024-03-20")
    platform = {tuple(r) for r in kpis.where("kpi = 'platform'").select(
        "period", "period_start", "platform", "version", "new_users").collect()}
    browser = {tuple(r) for r in kpis.where("kpi = 'browser'").select(
        "period", "period_start", "platform", "browser_name", "browser_version", "new_users").collect()}
    assert platform == {tuple(r) for r in web.new_users_by_platform(spark, sf001).collect()}
    assert browser == {tuple(r) for r in web.new_users_by_browser(spark, sf001).collect()}


def test_operating_system_versions(spark):
    agents = {"Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7) Safari/605": "10.15.7", "Mozilla/5.0 (Windows NT 6.1; rv:9)": "6.1",
              "Mozilla/5.0 (Linux; Android 13; Pixel)": "13", "Mozilla/5.0 (X11; Linux x86_64)": None}
    rows = spark.createDataFrame([(a,) for a in agents], "user_agent string")
    assert {r.user_agent: r.os_version for r in ops.user_agent_enrich(rows, os_version=True).collect()} == agents
    assert "os_version" not in ops.user_agent_enrich(rows).columns
