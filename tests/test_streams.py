import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoplens.operators import ads as ad_ops
from shoplens.sources.ads import parse_ad_clicks
from shoplens.streaming import ads, logs
from shoplens.streaming.runner import ReloadingTable

LEVELS = ["INFO", "WARN", "ERROR", "DEBUG", "FATAL"]
UTC = dt.timezone.utc


def py_clicks(rows):
    for r in rows:
        f = r["line"].split(" ")
        if len(f) != 5 or "" in f:
            continue
        try:
            ms, user, ad = int(f[0]), int(f[3]), int(f[4])
        except ValueError:
            continue
        yield r["arrival_ts"], dt.datetime.fromtimestamp(ms / 1000, UTC), f[1], f[2], user, ad


@pytest.fixture(scope="module")
def click_rows(sf001):
    return pq.read_table(f"{sf001}/ad_click_log.parquet").to_pylist()


def split_files(rows, folder, parts):
    """Write rows (in arrival order) as ``parts`` files named so that the file
    stream takes them in order."""
    os.makedirs(folder, exist_ok=True)
    rows = sorted(rows, key=lambda r: r["arrival_ts"])
    size = max(1, len(rows) // parts + 1)
    for i in range(0, len(rows), size):
        table = pa.Table.from_pylist(rows[i:i + size])
        pq.write_table(table, os.path.join(folder, f"part-{i // size:05d}.parquet"))


def stream_of(spark, folder, schema, max_files=1):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(folder)


def simulate_blacklist(rows, threshold):
    """Minute-by-minute replay of the ban rule."""
    batches = defaultdict(list)
    for arrival, event, _, _, user, ad in py_clicks(rows):
        batches[arrival.replace(second=0, microsecond=0)].append((event.strftime("%Y%m%d"), user, ad))
    counts, banned = Counter(), {}
    for minute in sorted(batches):
        kept = [c for c in batches[minute] if c[1] not in banned]
        counts.update(kept)
        for (day, user, ad), n in counts.items():
            if n > threshold and user not in banned:
                banned[user] = minute
    return {u: m.replace(tzinfo=None) for u, m in banned.items()}


@pytest.mark.parametrize("threshold", [100, 4])
def test_dynamic_blacklist_matches_minute_replay(spark, click_rows, tmp_path, threshold):
    folder = str(tmp_path / "clicks")
    split_files(click_rows, folder, 3)
    schema = "arrival_ts timestamp, line string"
    got = ads.dynamic_blacklist(spark, stream_of(spark, folder, schema), str(tmp_path / "out"), threshold)
    result = {r.user_id: r.banned_at for r in got.collect()}
    assert result == simulate_blacklist(click_rows, threshold)


def test_blacklist_small_batches(spark, tmp_path):
    # Made-up clicks: 100, then 1, then 1 click by user 9 on ad 7 on one day.
    base = dt.datetime(2024, 3, 5, 10, 0, tzinfo=UTC)
    rows = [{"arrival_ts": base + dt.timedelta(minutes=b, seconds=i % 50),
             "line": f"{int((base + dt.timedelta(minutes=b)).timestamp() * 1000)} P C 9 7"}
            for b, n in enumerate([100, 1, 1]) for i in range(n)]
    clicks = parse_ad_clicks(spark.createDataFrame(rows, "arrival_ts timestamp, line string"))
    counts, bans = ad_ops.blacklist_step(clicks, None, None, 100)
    assert counts.collect()[0].click_count == 101
    assert bans.collect()[0].banned_at == dt.datetime(2024, 3, 5, 10, 1)


@pytest.mark.parametrize("job,table", [(ads.user_ad_daily_counts, "user_ad_counts"),
                                       (ads.geo_ad_running_counts, "geo_counts"),
                                       (ads.province_top_ads, "province_top"),
                                       (ads.ad_click_trend, "trend")])
def test_multi_batch_and_restart_equal_whole_table(spark, click_rows, tmp_path, job, table):
    schema = "arrival_ts timestamp, line string"
    whole = str(tmp_path / "whole")
    split_files(click_rows, whole, 1)
    want = {tuple(r) for r in job(spark, stream_of(spark, whole, schema), str(tmp_path / "a")).collect()}
    parts = str(tmp_path / "parts")
    split_files(click_rows, parts, 4)
    got = {tuple(r) for r in job(spark, stream_of(spark, parts, schema), str(tmp_path / "b")).collect()}
    assert got == want
    # Restart: first half of the files, stop, then the rest with the same checkpoint.
    restart = str(tmp_path / "restart")
    os.makedirs(restart)
    files = sorted(os.listdir(parts))
    for name in files[:2]:
        os.link(os.path.join(parts, name), os.path.join(restart, name))
    job(spark, stream_of(spark, restart, schema), str(tmp_path / "c"))
    for name in files[2:]:
        os.link(os.path.join(parts, name), os.path.join(restart, name))
    again = {tuple(r) for r in job(spark, stream_of(spark, restart, schema), str(tmp_path / "c")).collect()}
    assert again == want


def py_records(sf001):
    rows = pq.read_table(f"{sf001}/service_log_lines.parquet").to_pylist()

    def reject(name):
        raise ValueError(name)

    def strict(text):
        def hook(pairs):
            if len({k for k, _ in pairs}) != len(pairs):
                raise ValueError
            return dict(pairs)
        try:
            value = json.loads(text, object_pairs_hook=hook, parse_constant=reject)
        except ValueError:
            return None
        return value if isinstance(value, dict) else None

    for r in rows:
        if not any(level in r["line"] for level in LEVELS):
            continue
        obj = strict(r["line"])
        if obj is None or not all(isinstance(obj.get(k), str) for k in ("time", "logtype", "loginfo")):
            continue
        try:
            ts = dt.datetime.strptime(obj["time"], "%Y-%m-%d %H:%M:%S,%f")
        except ValueError:
            continue
        if len(obj["time"].split(",")[1]) != 3:
            continue
        yield r["host"], r["service"], r["line_no"], ts, obj["logtype"], obj["loginfo"]


def windows(ts):
    epoch = int(ts.replace(tzinfo=UTC).timestamp() * 1000)
    last = epoch - epoch % 5000
    for start in (last, last - 5000, last - 10000):
        yield dt.datetime.fromtimestamp(start / 1000, UTC).replace(tzinfo=None)


def test_service_records_and_windows(spark, sf001, tmp_path):
    records = list(py_records(sf001))
    line_schema = "host string, service string, line_no bigint, line string"
    src = str(tmp_path / "lines")
    os.makedirs(src)
    pq.write_table(pq.read_table(f"{sf001}/service_log_lines.parquet"), os.path.join(src, "a.parquet"))

    def lines():
        return spark.readStream.schema(line_schema).parquet(src)
    got = Counter(tuple(r) for r in logs.service_log_stream(spark, lines(), str(tmp_path / "r")).collect())
    assert got == Counter(records)
    levels = Counter((w, h, lvl) for h, _, _, ts, lvl, _ in records for w in windows(ts))
    have = {(r.window_start, r.host, r.level): r.record_count
            for r in logs.log_level_window_counts(spark, lines(), str(tmp_path / "l")).collect()}
    assert have == dict(levels)
    words = ["request", "task", "took 1"]
    kw = Counter((w, h, k) for h, _, _, ts, _, info in records for k in words if k in info for w in windows(ts))
    path = str(tmp_path / "kw")
    spark.createDataFrame([(k,) for k in words], "keyword string").write.parquet(path)
    have_kw = {(r.window_start, r.host, r.keyword): r.match_count
               for r in logs.alert_keyword_counts(spark, lines(), path, str(tmp_path / "k")).collect()}
    assert have_kw == dict(kw)
    series = {(r.measurement, r.time, r.host, r.tag): r.value
              for r in logs.metric_series_sink(spark, lines(), str(tmp_path / "s")).collect()}
    want_series = {("log_level",) + k: v for k, v in levels.items()}
    want_series.update({("alert_keyword",) + k: v for k, v in kw.items()})
    assert series == want_series


def test_online_recommendations_match_batch_composition(spark, sf001, tmp_path):
    from shoplens.operators import ratings as rt
    from shoplens.sources.service_logs import rating_log_extract
    from shoplens.streaming import recommend
    src = str(tmp_path / "lines")
    os.makedirs(src)
    pq.write_table(pq.read_table(f"{sf001}/service_log_lines.parquet"), os.path.join(src, "a.parquet"))
    lines = spark.readStream.schema("host string, service string, line_no bigint, line string").parquet(src)
    ratings = spark.read.parquet(f"{sf001}/product_ratings.parquet")
    got = {r.user_id: [(e.product_id, round(e.score, 9)) for e in r.recs]
           for r in recommend.online_recommendations(spark, lines, lambda: ratings, rt.similarity_edges(ratings), str(tmp_path / "o")).collect()}
    triggers = recommend.latest_triggers(rating_log_extract(spark.read.parquet(f"{sf001}/service_log_lines.parquet")))
    scores = rt.online_scores(triggers, ratings).join(triggers.select("host", "service", "line_no", "user_id"),
                                                      ["host", "service", "line_no"]).collect()
    want = defaultdict(list)
    for r in scores:
        want[r.user_id].append((-r.score, r.candidate_id))
    want = {u: [(c, round(-s, 9)) for s, c in sorted(v)] for u, v in want.items()}
    assert got == want and len(got) > 0
    weights = rt.rating_weights(ratings)
    again = {r.user_id: [(e.product_id, round(e.score, 9)) for e in r.recs]
             for r in recommend.online_recommendations(spark, lines, lambda: ratings, None, str(tmp_path / "w"), weights=weights).collect()}
    assert again == want


def test_continuous_trigger_runs_until_stopped(spark, click_rows, tmp_path):
    import threading
    folder = str(tmp_path / "clicks")
    split_files(click_rows, folder, 1)
    stream = stream_of(spark, folder, "arrival_ts timestamp, line string")
    done = threading.Event()

    def run():
        try:
            ads.geo_ad_running_counts(spark, stream, str(tmp_path / "out"), trigger="1 second")
        except Exception:
            pass
        done.set()
    threading.Thread(target=run, daemon=True).start()
    assert not done.wait(8)
    for query in spark.streams.active:
        query.processAllAvailable()
        query.stop()
    assert done.wait(30)


@pytest.mark.parametrize("job", [ads.user_ad_daily_counts, ads.ad_click_trend])
def test_future_click_costs_no_other_click(spark, tmp_path, job):
    # Made-up clicks, one per file; the second is dated a day ahead of its arrival.
    base = dt.datetime(2024, 3, 5, 10, 0, tzinfo=UTC)
    rows = [{"arrival_ts": base + dt.timedelta(minutes=i),
             "line": f"{int((base + dt.timedelta(minutes=i, days=ahead)).timestamp() * 1000)} P C 9 7"}
            for i, ahead in enumerate([0, 1, 0])]
    folder = str(tmp_path / "clicks")
    split_files(rows, folder, 3)
    got = job(spark, stream_of(spark, folder, "arrival_ts timestamp, line string"), str(tmp_path / "out"))
    assert sum(r.click_count for r in got.collect()) == 3


@pytest.mark.parametrize("max_age, want", [(0, {"slow", "late"}), (3600, {"slow"})])
def test_keywords_are_read_again_when_old(spark, tmp_path, max_age, want):
    pq.write_table(pa.table({"keyword": ["slow"]}), tmp_path / "a.parquet")
    keywords = ReloadingTable(spark, str(tmp_path), max_age)
    assert keywords.get().count() == 1
    pq.write_table(pa.table({"keyword": ["late"]}), tmp_path / "b.parquet")
    assert {r.keyword for r in keywords.get().collect()} == want
