from pyspark.sql import functions as F

from shoplens.sinks.batchlog import BatchLog
from shoplens.sinks.compaction import compact_partitions, partition_bytes
from shoplens.sinks.files import append_report, read_back
from shoplens.sinks.versioned import VersionedTable


def test_batch_log_replay_overwrites_its_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), "k string, v bigint, day string", ["day"])
    log.write(spark.createDataFrame([("a", 1, "d1"), ("b", 2, "d1")], "k string, v bigint, day string"), 0)
    log.write(spark.createDataFrame([("a", 5, "d2")], "k string, v bigint, day string"), 1)
    log.write(spark.createDataFrame([("a", 5, "d2")], "k string, v bigint, day string"), 1)
    assert {tuple(r) for r in log.latest(["k"]).select("k", "v").collect()} == {("a", 5), ("b", 2)}
    assert {tuple(r) for r in log.totals(["k"], "v").collect()} == {("a", 6), ("b", 2)}
    assert {tuple(r) for r in log.latest(["k"], before=1).select("k", "v").collect()} == {("a", 1), ("b", 2)}
    assert log.rows(where=F.col("day") == "d2").count() == 1


def test_folded_counts_equal_the_log(spark, tmp_path):
    schema = "k string, v bigint, day string"
    log = BatchLog(spark, str(tmp_path / "log"), schema, ["day"])
    for i in range(4):
        if i % 2 and i > 1:
            log.fold(["day", "k"], "v", i)
        log.write(spark.createDataFrame([("a", i, "d1"), (None, 1, f"d{i}")], schema), i)
    assert log.folded.versions() == [3]
    log.fold(["day", "k"], "v", 3)  # a replayed batch folds again
    log.write(spark.createDataFrame([("a", 3, "d1"), (None, 1, "d3")], schema), 3)
    want = {("d1", "a"): 6, ("d0", None): 1, ("d1", None): 1, ("d2", None): 1, ("d3", None): 1}
    assert {(r.day, r.k): r.v for r in log.totals(["day", "k"], "v").collect()} == want
    assert log.folded.read(3).count() == 4
    assert {(r.k, r.v) for r in log.totals(["day", "k"], "v", before=2, where=F.col("day") == "d1").collect()} == {("a", 1), (None, 1)}
    log.fold(["day", "k"], "v", 4)
    assert {(r.day, r.k): r.v for r in log.totals(["day", "k"], "v").collect()} == want


def test_empty_log_reads_empty(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "none"), "k string, v bigint")
    assert log.latest(["k"]).count() == 0 and log.totals(["k"], "v").count() == 0


def test_versioned_table_keeps_earlier_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.write(spark.createDataFrame([(1,)], "x int"), 1)
    table.write(table.read().union(spark.createDataFrame([(2,)], "x int")), 2)
    assert table.versions() == [1, 2]
    assert table.read(1).count() == 1 and table.read().count() == 2
    assert table.read_before(2).count() == 1


def test_reports_and_snapshots(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "x int")
    append_report(df, str(tmp_path / "r"), "task-a")
    append_report(df, str(tmp_path / "r"), "task-b")
    assert sorted(r.task_id for r in spark.read.parquet(str(tmp_path / "r")).collect()) == ["task-a", "task-b"]
    table = VersionedTable(spark, str(tmp_path / "s"))
    table.publish(df)
    assert table.publish(df.union(df)).count() == 2 and table.read().count() == 2
    assert read_back(spark, str(tmp_path / "missing"), "x int").count() == 0


def test_command_line_runs_a_job(spark, tiny, tmp_path):
    from shoplens.__main__ import main
    out = str(tmp_path / "top3")
    main(["commerce.area_top3_product_job", tiny, out])
    assert spark.read.parquet(out).count() > 0


def test_compaction_writes_the_planned_number_of_files(spark, tmp_path):
    src, dst = str(tmp_path / "src"), tmp_path / "dst"
    rows = spark.range(20_000).select(F.xxhash64("id").alias("value"), (F.col("id") % 7).cast("int").alias("day"))
    rows.write.partitionBy("day").parquet(src)
    planned = {day: -(-size // 6_000) for day, size in partition_bytes(spark, src, "day").items()}
    assert compact_partitions(spark, src, str(dst), "day", target_bytes=6_000).count() == 20_000
    assert {day: len(list((dst / f"day={day}").glob("*.parquet"))) for day in planned} == planned
    assert min(planned.values()) > 1
