"""Live jobs over streams that are cut anywhere, arrive in any order and are
restarted, and jobs that build on stored loads, against plain Python."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.operators import activity, apps as app_ops
from shoplens.operators.monitoring import ERROR_REPORT_SQL, error_report
from shoplens.operators.ratings import CATEGORY_INTEREST_SQL, category_interest
from shoplens.operators.visits import landing_pages
from shoplens.plans import apps, web
from shoplens.streaming import logs, recommend, visits
from tests.brute_tracking import blank, parse_line
from tests.oracle import diff, duck


def shuffled_files(table, folder, parts=5, keep=1.0):
    """Write a table's rows in random order as several files, some rows twice."""
    rows = pq.read_table(table).to_pylist()
    rng = random.Random(3)
    rng.shuffle(rows)
    os.makedirs(folder)
    for i in range(parts):
        some = rows[i::parts] + (rows[:50] if i == 2 and keep == 1.0 else [])
        pq.write_table(pa.Table.from_pylist(some, pq.read_schema(table)), f"{folder}/part-{i}.parquet")


def stream_in_two_runs(spark, folder, job):
    """Run ``job`` over the first files, stop, and again over all of them."""
    files = sorted(os.listdir(folder))
    for later in files[2:]:
        os.rename(f"{folder}/{later}", f"{folder}/_{later}")
    schema = spark.read.parquet(f"{folder}/{files[0]}").schema

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)

    job(stream())
    for later in files[2:]:
        os.rename(f"{folder}/_{later}", f"{folder}/{later}")
    return job(stream())


def brute_landing_pages(lines):
    events = defaultdict(list)
    for line in lines:
        parsed = parse_line(line)
        if parsed and not blank(parsed[2].get("u_ud")):
            _, ms, params = parsed
            events[params["u_ud"]].append((ms, params.get("p_url") if params.get("en") == "e_pv" else None))
    out = defaultdict(lambda: [0, 0, 0])
    for own in events.values():
        own.sort(key=lambda e: e[0])
        found = []
        for ms, page in own:
            if not found or ms - found[-1][-1][0] > 360_000:
                found.append([])
            found[-1].append((ms, page))
        for visit in found:
            pages = sorted((ms, page) for ms, page in visit if page is not None)
            total = out[pages[0][1] if pages else None]
            total[0] += 1
            total[1] += len({page for _, page in pages}) == 1
            total[2] += visit[-1][0] - visit[0][0]
    return {(page, *values) for page, values in out.items()}


@pytest.mark.parametrize("delay_ms", [0, 3_600_000])
def test_visits_do_not_depend_on_arrival(spark, tiny, tmp_path, delay_ms):
    table = f"{tiny}/tracking_log.parquet"
    shuffled_files(table, str(tmp_path / "log"))
    got = stream_in_two_runs(spark, str(tmp_path / "log"), lambda s: visits.follow_visits(spark, s, str(tmp_path / "out"), delay_ms=delay_ms))
    assert {tuple(r) for r in landing_pages(got).collect()} == brute_landing_pages(pq.read_table(table).column("line").to_pylist())


def test_only_open_visits_are_carried(spark, tmp_path):
    # Made-up events of one visitor per hour.
    os.makedirs(tmp_path / "log")
    for hour in range(5):
        lines = [f"10.0.0.1\x01{3600 * hour + s}.5\x01/log.gif?en=e_pv&u_ud=v{hour}&p_url=/a" for s in (0, 100)]
        pq.write_table(pa.table({"line": lines}), tmp_path / "log" / f"part-{hour}.parquet")
    out = str(tmp_path / "out")
    got = stream_in_two_runs(spark, str(tmp_path / "log"), lambda s: visits.follow_visits(spark, s, out, delay_ms=600_000))
    assert {(r.visitor, r.end_ms - r.start_ms) for r in got.collect()} == {(f"v{i}", 100_000) for i in range(5)}
    newest = max(name for name in os.listdir(f"{out}/open_visits"))
    assert [r.visitor for r in spark.read.parquet(f"{out}/open_visits/{newest}").collect()] == ["v4"]
    assert spark.read.parquet(f"{out}/ended_visits").count() == 4


def test_records_do_not_depend_on_arrival(spark, tiny, tmp_path):
    shuffled_files(f"{tiny}/service_log_lines.parquet", str(tmp_path / "log"))
    out = str(tmp_path / "out")
    got = stream_in_two_runs(spark, str(tmp_path / "log"), lambda s: logs.assemble_records(spark, s, out)).cache()
    assert got.groupBy("host", "service", "line_no").count().where("count > 1").isEmpty()
    problem = diff(error_report(got), duck(tiny), ERROR_REPORT_SQL)
    assert not problem, problem


def test_records_wait_for_their_lines(spark, tmp_path):
    # A made-up log file whose lines come late, in the wrong order and twice.
    lines = ["stray", "INFO a", "more", "", "ERROR b", "x: y", "INFO c", "end"]
    os.makedirs(tmp_path / "log")
    for i, numbers in enumerate([[1, 2], [5, 6], [3, 4, 2], [7, 3], [8]]):
        rows = [{"host": "h", "service": "s", "line_no": n, "line": lines[n - 1]} for n in numbers]
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / "log" / f"part-{i}.parquet")
    out = str(tmp_path / "out")
    got = stream_in_two_runs(spark, str(tmp_path / "log"), lambda s: logs.assemble_records(spark, s, out))
    assert {r.line_no: r.lines for r in got.collect()} == {2: lines[1:4], 5: lines[4:6], 7: lines[6:]}
    stored = {(r.batch_id, r.line_no) for r in spark.read.parquet(f"{out}/records").collect()}
    assert len(stored) == 2 and {n for _, n in stored} == {2, 5}


def test_recent_ratings_do_not_depend_on_arrival(spark, tiny, tmp_path):
    shuffled_files(f"{tiny}/product_ratings.parquet", str(tmp_path / "log"), keep=0)
    recent = stream_in_two_runs(spark, str(tmp_path / "log"), lambda s: recommend.keep_recent_ratings(spark, s, str(tmp_path / "out"), fold_every=2))
    problem = diff(category_interest(recent, spark.read.parquet(f"{tiny}/product_info.parquet")), duck(tiny), CATEGORY_INTEREST_SQL)
    assert not problem, problem
    assert any(name.startswith("v") for name in os.listdir(tmp_path / "out" / "recent_ratings_folded"))


def brute_activity(lines):
    seen = defaultdict(set)
    for parsed in filter(None, map(parse_line, lines)):
        _, ms, params = parsed
        if not blank(params.get("u_ud")) and not blank(params.get("pl")):
            day = dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).date()
            for platform in (params["pl"], None):
                seen[platform, day].add(params["u_ud"])
    out = set()
    for platform, day in seen:
        starts = (day, day - dt.timedelta(days=day.weekday()), day.replace(day=1))
        counts = [len(set().union(*(v for (p, d), v in seen.items() if p == platform and start <= d <= day))) for start in starts]
        out.add((day, platform, *counts))
    return out


def test_visitor_activity_over_two_loads(spark, sf001, tmp_path):
    lines = pq.read_table(f"{sf001}/tracking_log.parquet").column("line").to_pylist()
    assert {tuple(r) for r in web.visitor_activity_job(spark, sf001).collect()} == brute_activity(lines)
    for i, name in enumerate(("a", "b", "a")):
        folder = str(tmp_path / f"log{i}")
        spark.createDataFrame([(x,) for x in lines[name == "b"::2]], "line string").write.parquet(f"{folder}/tracking_log.parquet")
        got = web.visitor_activity_job(spark, folder, str(tmp_path / "store"), name)
    assert {tuple(r) for r in got.collect()} == brute_activity(lines)


def test_retention_matches_plain_counts(spark, sf001):
    seen, first = defaultdict(set), {}
    for line in pq.read_table(f"{sf001}/tracking_log.parquet").column("line").to_pylist():
        parsed = parse_line(line)
        if parsed and not blank(parsed[2].get("u_ud")):
            day, visitor = dt.datetime.fromtimestamp(parsed[1] / 1000, dt.timezone.utc).date(), parsed[2]["u_ud"]
            seen[visitor].add(day)
            if parsed[2].get("en") == "e_l":
                first[visitor] = min(day, first.get(visitor, day))
    size, back = Counter(first.values()), Counter((day, (d - day).days) for v, day in first.items() for d in seen[v] if d >= day)
    want = {(day, offset, size[day], n, n / size[day]) for (day, offset), n in back.items()}
    assert {tuple(r) for r in web.visitor_retention_job(spark, sf001).collect()} == want and len(want) > 100


def test_many_visitor_numbers(spark):
    # Numbers far apart, so that the visitors of a day need several bitmaps.
    day = dt.date(2024, 2, 28)
    rows = [(day + dt.timedelta(days=d), "web", f"v{i}") for d in range(6) for i in range(d * 40_000, d * 40_000 + 60_000, 1000)]
    numbers = spark.range(300_000).select("id", F.concat(F.lit("v"), "id").alias("visitor"))
    days = activity.day_visitors(spark.createDataFrame(rows, "day date, platform string, visitor string"), numbers)
    got = {r.day: r[2:] for r in activity.visitors_to_date(days).where("platform = 'web'").collect()}
    for d in range(6):
        now = day + dt.timedelta(days=d)
        want = [len({v for x, _, v in rows if start <= x <= now}) for start in (now, now - dt.timedelta(days=now.weekday()), now.replace(day=1))]
        assert list(got[now]) == want


def brute_growth(rows):
    weeks = defaultdict(set)
    for app, device, ms in rows:
        day = dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).date()
        weeks[app, device].add(day - dt.timedelta(days=(day.weekday() + 1) % 7))
    out, step = set(), dt.timedelta(days=7)
    for app, week in {(app, week) for (app, _), own in weeks.items() for week in own}:
        own = [w for (a, _), w in weeks.items() if a == app]
        active = [w for w in own if week in w]
        new, stayed = sum(min(w) == week for w in active), sum(week - step in w for w in active)
        out.add((app, week, len(active), new, stayed, len(active) - new - stayed, sum(week - step in w and week not in w for w in own)))
    return out


def test_device_growth_over_two_loads(spark, sf001, tmp_path):
    records = apps.app_envelope_explode(spark, sf001).where("log_type = 'startup'").select("app_id", "device_id", "created_at_ms")
    want = brute_growth([tuple(r) for r in records.collect() if None not in tuple(r)])
    assert {tuple(r) for r in apps.device_growth_job(spark, sf001).collect()} == want and len(want) > 3
    envelopes = spark.read.parquet(f"{sf001}/app_envelopes.parquet").withColumn("late", F.xxhash64("body") % 2 == 0).cache()
    for late in (False, True):
        folder = str(tmp_path / f"log{late}")
        envelopes.where(F.col("late") == late).drop("late").write.parquet(f"{folder}/app_envelopes.parquet")
        got = apps.device_growth_job(spark, folder, str(tmp_path / "store"), str(late))
    assert {tuple(r) for r in got.collect()} == want


def test_returning_devices(spark):
    start = dt.datetime(2024, 3, 3, tzinfo=dt.timezone.utc).timestamp() * 1000
    rows = [("a", f"d{i}", int(start + week * 7 * 86_400_000 + i)) for i, weeks in enumerate([(0, 1, 3), (0, 2), (1,), (3,), (0,)]) for week in weeks]
    data = app_ops.device_weeks(spark.createDataFrame([*rows, rows[0]], "app_id string, device_id string, created_at_ms bigint"))
    first = data.groupBy("app_id", "device_id").agg(F.min("first_ms").alias("first_ms"))
    assert {tuple(r) for r in app_ops.device_growth(data, first).collect()} == brute_growth(rows)
