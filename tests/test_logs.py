import datetime as dt
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.plans import logs
from shoplens.sources import access, service_logs

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def lines_of(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).column("line").to_pylist()


def py_time(text):
    for fmt in ("%Y-%m-%d %H:%M:%S", "[%d/%b/%Y:%H:%M:%S %z]"):
        try:
            value = dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        if fmt.startswith("%Y") and not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
            continue
        return value.astimezone(dt.timezone.utc)
    return None


def py_access(line):
    f = line.split("\t")
    if len(f) != 4:
        return (line, None, None, None, None, None, None, "fields")
    if not INT.fullmatch(f[0]) or not -2**31 <= int(f[0]) < 2**31:
        return (line, None, None, None, None, None, None, "id")
    t = py_time(f[2])
    if t is None:
        return (line, None, None, None, None, None, None, "time")
    if not DEC.fullmatch(f[3]):
        return (line, None, None, None, None, None, None, "salary")
    return (line, int(f[0]), f[1], round(float(f[3]), 6), int(t.timestamp() * 1000), t.strftime("%Y%m%d"),
            t.strftime("%H"), None)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_access_parse_line_by_line(spark, folder, request):
    data = request.getfixturevalue(folder)
    want = Counter(py_access(line) for line in lines_of(data, "access_log_lines"))
    got = Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r)
                  for r in logs.access_log_parse(spark, data).collect())
    assert got == want


def test_bracket_time_example(spark):
    df = spark.createDataFrame([("7\tann\t[22/Sep/2018:00:22:29 +0800]\t10.5",), ("7\tann\t2024-02-30 10:00:00\t1",),
                                ("",), ("x\tann\t2024-02-03 10:00:00\t1",), ("7\tann\t2024-02-03 10:00:00\tNaN",)],
                               "line string")
    rows = {r.line: r for r in access.access_log_parse(df).collect()}
    first = rows["7\tann\t[22/Sep/2018:00:22:29 +0800]\t10.5"]
    assert (first.time_ms, first.day, first.hour) == (1537546949000, "20180921", "16")
    assert rows["7\tann\t2024-02-30 10:00:00\t1"].reject_reason == "time"
    assert rows[""].reject_reason == "fields"
    assert rows["x\tann\t2024-02-03 10:00:00\t1"].reject_reason == "id"
    assert rows["7\tann\t2024-02-03 10:00:00\tNaN"].reject_reason == "salary"


def py_cdn(line):
    f = line.split("\t")
    if len(f) != 72:
        return "fields", None
    try:
        t = dt.datetime.strptime(f[4], "[%d/%b/%Y:%H:%M:%S %z]").astimezone(dt.timezone.utc)
    except ValueError:
        return "time", None
    if not all(INT.fullmatch(f[i]) for i in (9, 19, 20)):
        return "size", None
    use = int(f[5]) if INT.fullmatch(f[5]) else 0
    return None, (int(t.timestamp() * 1000), f[10].split(":")[0].lower(), f[12], int(f[19]), int(f[9]), use,
                  t.strftime("%y%m%d"), t.strftime("%H"), f"{t.minute // 5 * 5:02d}")


def test_cdn_parse_and_counts(spark, sf001):
    lines = lines_of(sf001, "cdn_log_lines")
    outcomes = Counter(py_cdn(line)[0] or "accepted" for line in lines)
    got = {r.outcome: r.line_count for r in logs.etl_quality_counts(spark, sf001).collect()}
    assert got == dict(outcomes) and sum(got.values()) == len(lines)
    want = Counter(py_cdn(line)[1] for line in lines if py_cdn(line)[0] is None)
    parsed = logs.cdn_log_parse(spark, sf001).where(F.col("reject_reason").isNull())
    have = Counter((r.time_ms, r.domain, r.path, r.response_size, r.request_size, r.use_time, r.d, r.h, r.m5)
                   for r in parsed.collect())
    assert have == want
    stored = Counter(tuple(r) for r in logs.cdn_orc_etl(spark, sf001).collect())
    assert stored == want


def test_hourly_load_rerun_replaces(spark, sf001, tmp_path):
    path = str(tmp_path / "hourly")
    first = logs.hourly_parquet_etl(spark, sf001, path=path).count()
    second = logs.hourly_parquet_etl(spark, sf001, path=path).count()
    accepted = sum(1 for line in lines_of(sf001, "access_log_lines") if py_access(line)[-1] is None)
    assert first == second == accepted
    assert spark.read.parquet(path).count() == accepted  # as any reader sees it
    counts = spark.read.parquet(f"{path}_counts").collect()
    assert [r.total for r in counts] == [len(lines_of(sf001, "access_log_lines"))]


def test_corrected_load_leaves_no_old_rows(spark, tmp_path):
    path = str(tmp_path / "hourly")
    lines = [f"{i}\tann\t2024-02-03 {hour}:00:00\t1.5" for i, hour in enumerate((10, 10, 11))]

    def load(some, name):
        logs.hourly_load(spark, spark.createDataFrame([(x,) for x in some], "line string"), path, name)
        return {load: sorted(r.id for r in logs.hourly_rows(spark, path, load).collect()) for load in ("a", "b")}

    assert load(lines, "a") == {"a": [0, 1, 2], "b": []}
    assert load(lines[:1], "b") == {"a": [0, 1, 2], "b": [0]}
    assert load([*lines[:2], lines[2] + "\r"], "a") == {"a": [0, 1], "b": [0]}
    assert load([], "a") == {"a": [], "b": [0]}
    assert {(r.load_time, r.total, r.rejected) for r in spark.read.parquet(f"{path}_counts").collect()} == {("a", 0, 0), ("b", 1, 0)}
    assert logs.hourly_rows(spark, path).count() == spark.read.parquet(path).count() == 1


def test_salted_equals_plain(spark, sf001):
    from shoplens.operators.text import plain_token_count, salted_token_count
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    salted = {tuple(r) for r in salted_token_count(docs, 7).collect()}
    plain = {tuple(r) for r in plain_token_count(docs).collect()}
    assert salted == plain


def test_multiline_records(spark):
    # Made-up log file for the test.
    rows = [("h", "s", 1, "stray before first"), ("h", "s", 2, '{"logtype":"ERROR","loginfo":"a"}'),
            ("h", "s", 3, 'java.lang.X: "bad" $1'), ("h", "s", 4, "   "), ("h", "s", 5, "\tat Foo.bar"),
            ("h", "s", 6, '{"logtype":"INFO"}'), ("h", "s", 7, ""), ("h", "s", 8, "tail")]
    df = spark.createDataFrame(rows, "host string, service string, line_no long, line string")
    got = {r.line_no: (r.line_count, r.record) for r in service_logs.multiline_log_assemble(df, chunk_lines=3).collect()}
    assert got == {2: (3, '{"logtype":"ERROR","loginfo":"a"}<@@@>java.lang.X: bad @1<@@@>    at Foo.bar'),
                   6: (2, '{"logtype":"INFO"}<@@@>tail')}


def test_action_table_reload(spark, sf001):
    got = logs.action_table_load(spark, sf001)
    source = spark.read.parquet(os.path.join(sf001, "visit_actions.parquet"))
    assert got.count() == source.count()
    assert got.exceptAll(source).count() == 0 and source.exceptAll(got).count() == 0


def test_compaction_file_counts(spark, sf001, tmp_path):
    from shoplens.sinks.compaction import compact_partitions
    source = spark.read.parquet(os.path.join(sf001, "visit_actions.parquet"))
    src = str(tmp_path / "small")
    source.repartition(8).write.partitionBy("date").parquet(src)
    out = compact_partitions(spark, src, str(tmp_path / "big"), "date", schema=source.schema)
    assert out.exceptAll(source.select(*out.columns)).count() == 0 and out.count() == source.count()
    for day in os.listdir(tmp_path / "big"):
        if day.startswith("date="):
            files = [f for f in os.listdir(tmp_path / "big" / day) if f.endswith(".parquet")]
            assert len(files) == 1


def test_calendar_edges(spark):
    from shoplens.operators.calendar import calendar_dimension
    dates = spark.createDataFrame([(dt.date(2024, 2, 28),), (dt.date(2024, 3, 4),)], "d date")
    rows = {(r.grain, r.period_start): r for r in calendar_dimension(dates).collect()}
    week = rows[("week", dt.date(2024, 2, 26))]
    assert week.period_end == dt.date(2024, 3, 3) and week.days == 7
    assert rows[("week", dt.date(2024, 3, 4))].next_start == dt.date(2024, 3, 11)
    feb = rows[("month", dt.date(2024, 2, 1))]
    assert feb.days == 29 and feb.leap and feb.prev_start == dt.date(2024, 1, 1)
    assert rows[("day", dt.date(2024, 3, 3))].weekday == 7
    assert rows[("quarter", dt.date(2024, 1, 1))].next_start == dt.date(2024, 4, 1)
    assert len([k for k in rows if k[0] == "day"]) == 6


def test_raw_log_files_keep_line_order(spark, tmp_path):
    # Made-up log file for the test.
    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "a.log").write_text('{"logtype":"INFO","loginfo":"x"}\nplain\n\n{"logtype":"ERROR","loginfo":"y"}\n\tat z\n')
    lines = service_logs.read_log_files(spark, str(folder))
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == [1, 2, 3, 4, 5]
    records = service_logs.multiline_log_assemble(lines.withColumnRenamed("source", "host").withColumn("service", F.lit("s")))
    got = {r.line_no: r.record for r in records.collect()}
    assert got == {1: '{"logtype":"INFO","loginfo":"x"}<@@@>plain', 4: '{"logtype":"ERROR","loginfo":"y"}<@@@>    at z'}
