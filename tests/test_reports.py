"""Reports whose inputs SQL cannot decode, against plain readings of every line."""

import datetime as dt
import itertools
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from shoplens.operators import baskets, traffic
from shoplens.plans import apps, commerce, web
from tests.brute_tracking import blank, parse_line
from tests.oracle import norm
from tests.test_apps import records


@pytest.fixture(params=["sf001", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def events(data):
    lines = pq.read_table(f"{data}/tracking_log.parquet").column("line").to_pylist()
    return [event for event in map(parse_line, lines) if event]


def day_of(ms):
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).date()


def rows(df):
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def system(agent):
    for words, name in [("Android", "Android"), ("iPhone OS", "iOS"), ("Windows NT", "Windows"), ("Mac OS X", "Mac OS X")]:
        if words in agent:
            rest = agent.split(words, 1)[1]
            return name, re.split("[ ;)]", rest[1:])[0].replace("_", ".") if rest.startswith(" ") else ""
    return ("Linux" if "Linux" in agent else "unknown"), ""


def test_visitors_by_system(spark, data, events):
    seen = defaultdict(set)
    for _, ms, p in events:
        if not blank(p.get("u_ud")) and not blank(p.get("b_iev")):
            seen[(day_of(ms), *system(p["b_iev"]))].add(p["u_ud"])
    assert rows(web.active_visitors_by_system(spark, data)) == Counter((*k, len(v)) for k, v in seen.items())


def test_system_versions(spark):
    agents = ["X (iPhone; CPU iPhone OS 17_2 like Mac OS X)", "Android", "Android;", "Windows NT 10.0; Win64", "Linux x86", "Mac OS X  9", ""]
    df = spark.createDataFrame([(a,) for a in agents], "agent string").select("agent", traffic.system_version("agent").alias("v"))
    assert {r.agent: r.v for r in df.collect()} == {a: system(a)[1] for a in agents}


def number(ip):
    parts = (ip or "").split(".")
    if len(parts) != 4 or not all(re.fullmatch("[0-9]{1,3}", p) and int(p) < 256 for p in parts):
        return None
    return int.from_bytes(map(int, parts), "big")


def test_traffic_by_place(spark, data, events):
    ranges = pq.read_table(f"{data}/ip_ranges.parquet").to_pylist()
    places = {}
    for ip in {e[0] for e in events}:
        n = number(ip)
        around = [r for r in ranges if n is not None and r["ip_from"] <= n <= r["ip_to"]]
        best = min(around, key=lambda r: (r["ip_to"] - r["ip_from"], -r["ip_from"]), default={})
        places[ip] = tuple(best.get(c) for c in ("country", "province", "city"))
    views, visitors = Counter(), defaultdict(set)
    for ip, ms, p in events:
        if not blank(p.get("u_ud")):
            key = (day_of(ms), *places[ip])
            visitors[key].add(p["u_ud"])
            views[key] += p.get("en") == "e_pv"
    assert rows(web.region_traffic_job(spark, data)) == Counter((*k, views[k], len(v)) for k, v in visitors.items())


def test_order_revenue(spark, data, events):
    steps, terms = defaultdict(dict), {}
    names = {"e_crt": 0, "e_cs": 1, "e_cr": 2}
    for _, ms, p in events:
        order, kind = p.get("oid"), names.get(p.get("en"))
        if blank(order) or kind is None:
            continue
        steps[order][kind] = min(ms, steps[order].get(kind, ms))
        if re.fullmatch(r"[0-9]+(\.[0-9]+)?", p.get("cua", "")) and not blank(p.get("cut")) and not blank(p.get("pt")):
            own = (ms, Decimal(p["cua"]), p["cut"], p["pt"])
            terms[order] = min(own, terms.get(order, own))
    want = defaultdict(lambda: [0, 0, 0, Decimal(0), Decimal(0)])
    for order, taken in steps.items():
        _, amount, currency, payment = terms.get(order, (0, Decimal(0), None, None))
        for kind, ms in taken.items():
            row = want[(day_of(ms), currency, payment)]
            row[kind] += 1
            if kind:
                row[kind + 2] += amount
    assert rows(web.order_revenue_job(spark, data)) == Counter((*k, *v[:3], norm(v[3]), norm(v[4])) for k, v in want.items())


def test_app_daily_report(spark, data):
    want = defaultdict(lambda: [set(), 0, 0, 0, 0, set()])
    places = {"startup": 1, "page": 2, "error": 4}
    for env, kind, rec in records(pq.read_table(f"{data}/app_envelopes.parquet").to_pylist()):
        if not isinstance(rec.get("createdAtMs"), int):
            continue
        drift = env["received_ms"] - env["client_send_ms"] if env["client_send_ms"] is not None else 0
        row = want[(day_of(rec["createdAtMs"] + drift), rec.get("appId"), rec.get("appVersion"))]
        row[0].add(rec.get("deviceId"))
        if kind in places:
            row[places[kind]] += 1
        if kind == "usage":
            row[3] += rec.get("singleUseDurationSecs") or 0
        if kind == "error":
            row[5].add(rec.get("deviceId"))
    assert rows(apps.app_daily_report_job(spark, data)) == Counter(
        (*k, len(v[0] - {None}), *v[1:5], len(v[5] - {None})) for k, v in want.items())


def brute_rules(found, share=500, at_least=3):
    needed = max(at_least, -(-len(found) // share))

    def holding(items):
        return sum(items <= b for b in found)

    singles = sorted({i for b in found for i in b})
    level, rules = [frozenset([i]) for i in singles], Counter()
    while level:
        level = {s | {i} for s in level for i in singles if i not in s}
        level = [s for s in level if holding(s) >= needed]
        for s in level:
            for i in s:
                confidence = holding(s) / holding(s - {i})
                rules[(",".join(map(str, sorted(s - {i}))), i, holding(s), norm(confidence), norm(confidence * len(found) / holding({i})))] += 1
    return rules


def test_basket_rules(spark, tiny, odd):
    for data in (tiny, odd):
        paid = defaultdict(set)
        for row in pq.read_table(f"{data}/visit_actions.parquet", columns=["session_id", "pay_category_ids"]).to_pylist():
            paid[row["session_id"]] |= {int(i) for i in (row["pay_category_ids"] or "").split(",") if re.fullmatch("[+-]?[0-9]+", i.strip())}
        assert rows(commerce.basket_rules_job(spark, data)) == brute_rules([b for b in paid.values() if b])


def test_basket_rules_of_any_size(spark):
    found = [set(c) for c in itertools.combinations(range(6), 4)] * 2 + [{1, 2, 3, 4, 5}] * 3
    df = spark.createDataFrame([(str(i), sorted(b)) for i, b in enumerate(found)], "session_id string, items array<long>")
    assert rows(baskets.basket_rules(df)) == brute_rules(found)
    assert baskets.basket_rules(df.limit(2)).count() == baskets.basket_rules(df.limit(0)).count() == 0
