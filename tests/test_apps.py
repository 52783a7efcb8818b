import datetime as dt
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shoplens.plans import apps
from shoplens.sources import apps as src

ARRAYS = [name for name, _ in src.KINDS]


def strict_object(text):
    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    def no_constants(name):
        raise ValueError(name)
    try:
        value = json.loads(text, object_pairs_hook=no_dupes, parse_constant=no_constants)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def envelopes(sf001):
    return pq.read_table(f"{sf001}/app_envelopes.parquet").to_pylist()


def records(envelopes):
    for env in envelopes:
        body = strict_object(env["body"])
        if body is None:
            continue
        for name, kind in src.KINDS:
            for rec in body.get(name) or []:
                yield env, kind, rec


def test_quarantine_matches_strict_parser(spark, sf001, envelopes):
    want = Counter((e["received_ms"], e["client_ip"], strict_object(e["body"]) is not None) for e in envelopes)
    got = Counter(tuple(r) for r in apps.json_quarantine(spark, sf001).collect())
    assert got == want


def test_validity_edge_cases(spark):
    # Made-up bodies for the test.
    bodies = ['{"a":1}', '{"a":1} x', '{"a":1}] x', '{"a":1}} x', '{"a":1},{"b":2}', "", "  ",
              '{"a":1,"a":2}', '{"a":{"b":1,"b":2}}', "[1]", '{"a":1}  ', '{"a"', "null"]
    df = spark.createDataFrame([(1, "ip", b) for b in bodies], "received_ms long, client_ip string, body string")
    got = [r.valid for r in src.body_valid(df).orderBy("body").collect()]
    want = [strict_object(b) is not None for b in sorted(bodies)]
    assert got == want


def test_explode_matches_records(spark, sf001, envelopes):
    want = Counter((e["received_ms"], kind, r.get("deviceId"), r.get("createdAtMs"), r.get("pageId"),
                    r.get("eventId"), r.get("errorBrief")) for e, kind, r in records(envelopes))
    got = Counter((r.received_ms, r.log_type, r.device_id, r.created_at_ms, r.page_id, r.event_id, r.error_brief)
                  for r in apps.app_envelope_explode(spark, sf001).collect())
    assert got == want


def test_fanout_values_equal_source_records(spark, sf001, envelopes):
    want = Counter(("topic_app_" + kind, r.get("deviceId"), json.dumps(r, sort_keys=True))
                   for _, kind, r in records(envelopes))
    got = Counter((r.topic, r.device_id, json.dumps(json.loads(r.value), sort_keys=True))
                  for r in apps.topic_fanout(spark, sf001).collect())
    assert got == want


def test_collect_job_corrects_skew(spark, sf001, envelopes):
    want = Counter()
    for env, kind, r in records(envelopes):
        created = r.get("createdAtMs")
        skew = None if env["client_send_ms"] is None or created is None else \
            created + env["received_ms"] - env["client_send_ms"]
        want[(kind, r.get("deviceId"), created, skew)] += 1
    got = Counter(tuple(r) for r in apps.app_log_collect_job(spark, sf001).collect())
    assert got == want


def test_new_devices_week(spark, sf001, envelopes):
    first = {}
    for _, kind, r in records(envelopes):
        if kind == "startup" and r.get("appId") == "shopapp" and r.get("deviceId") is not None \
                and r.get("createdAtMs") is not None:
            first[r["deviceId"]] = min(first.get(r["deviceId"], r["createdAtMs"]), r["createdAtMs"])
    lo = dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc).timestamp() * 1000
    hi = dt.datetime(2024, 3, 17, tzinfo=dt.timezone.utc).timestamp() * 1000
    want = Counter(dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).strftime("%Y/%m/%d")
                   for ms in first.values() if lo <= ms < hi)
    got = {r.day: r.new_devices for r in apps.new_devices_by_day(spark, sf001).collect()}
    assert got == dict(want)


def test_route_first_rule_wins(spark):
    from pyspark.sql import functions as F
    from shoplens.operators.apps import log_type_route
    df = spark.createDataFrame([('{"network":"4g","pageId":"p"}',), ('{"errorBrief":"x"}',), ("{}",)], "t string")
    got = [r.k for r in df.select(log_type_route(F.col("t")).alias("k")).collect()]
    assert got == ["page", "error", "untyped"]


def test_period_bucket_week_rules(spark):
    from shoplens.operators.apps import period_bucket
    ms = int(dt.datetime(2024, 3, 3, 15, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)
    row = period_bucket(spark.createDataFrame([(ms,)], "received_ms long"), "received_ms").first()
    def day(y, m, d):
        return int(dt.datetime(y, m, d, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert row.week_sun_start_ms == day(2024, 3, 3) and row.week_mon_start_ms == day(2024, 2, 26)
    assert row.month_start_ms == day(2024, 3, 1) and row.day_label == "2024/03/03"


def test_period_offsets(spark):
    from shoplens.operators.apps import period_bucket
    ms = int(dt.datetime(2024, 1, 7, 12, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)
    row = period_bucket(spark.createDataFrame([(ms,)], "received_ms long"), "received_ms", offset=-1).first()

    def day(y, m, d):
        return int(dt.datetime(y, m, d, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert row.day_start_ms == day(2024, 1, 6)
    assert row.week_sun_start_ms == day(2023, 12, 31) and row.week_mon_start_ms == day(2023, 12, 25)
    assert row.month_start_ms == day(2023, 12, 1)


def test_fanout_stream_matches_batch(spark, sf001, tmp_path):
    import os
    import shutil
    from shoplens.streaming.apps import topic_fanout_stream
    src = tmp_path / "env"
    os.makedirs(src)
    shutil.copy(f"{sf001}/app_envelopes.parquet", src / "a.parquet")
    stream = spark.readStream.schema("received_ms long, client_send_ms long, client_ip string, body string") \
        .parquet(str(src))
    query = topic_fanout_stream(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    query.processAllAvailable()
    query.stop()
    got = Counter(tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).select("topic", "device_id", "value").collect())
    assert got == Counter(tuple(r) for r in apps.topic_fanout(spark, sf001).collect())
