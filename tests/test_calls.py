import datetime as dt

from pyspark.sql import functions as F

from shoplens.operators import calls as ops
from shoplens.sources.calls import call_record_parse


def test_bucket_example(spark):
    df = spark.createDataFrame([("13800005347",)], "phone string")
    assert df.select(ops.call_bucket(F.col("phone"), F.lit(201706))).first()[0] == "01"
    assert ops.bucket_of("13800005347", 201706) == "01"


def test_parse_rules(spark):
    # Made-up call lines for the test.
    lines = spark.createDataFrame([("13000000001,13000000002,2024-03-01 10:00:00,0060",),
                                   ("13000000001 , 13000000002 ,2024-03-01 10:00:00,0060 ",),
                                   ("13000000001,13000000002,2024-02-30 10:00:00,0060",),
                                   ("13000000001,13000000002,2024-03-01 10:00:00",),
                                   ("13000000001,13000000002,2024-03-01 10:00:00,-5",)], "line string")
    got = [tuple(r) for r in call_record_parse(lines).collect()]
    assert got == [("13000000001", "13000000002", dt.datetime(2024, 3, 1, 10), 60, 1)] * 2


def test_rollup_example_and_law(spark):
    calls = spark.createDataFrame([("a", "b", dt.datetime(2024, 3, 1, 10), 60, 1)],
                                  "caller string, callee string, call_time timestamp, duration int, flag int")
    rows = ops.call_rollup(ops.call_mirror(calls)).collect()
    assert len(rows) == 6 and all((r.call_count, r.duration_sum) == (1, 60) for r in rows)


def test_rollup_days_sum_to_months(spark, sf001):
    calls = call_record_parse(spark.read.parquet(f"{sf001}/call_log.parquet"))
    roll = ops.call_rollup(calls)
    days = roll.where("day <> -1").groupBy("phone", "year", "month").agg(F.sum("call_count").alias("n"),
                                                                         F.sum("duration_sum").alias("d"))
    months = roll.where("day = -1 and month <> -1").select("phone", "year", "month", "call_count", "duration_sum")
    mismatch = days.join(months, ["phone", "year", "month"], "full").where(
        "n is null or call_count is null or n <> call_count or d <> duration_sum")
    assert mismatch.count() == 0


def test_range_lookup_reads_only_its_partitions(spark, tmp_path):
    calls = spark.createDataFrame(
        [("13000007919", "13000000002", dt.datetime(2024, 3, 10), 5, 1),
         ("13000007919", "13000000002", dt.datetime(2024, 3, 20), 6, 1),
         ("13000007919", "13000000003", dt.datetime(2024, 4, 2), 7, 1)],
        "caller string, callee string, call_time timestamp, duration int, flag int")
    path = str(tmp_path / "store")
    ops.write_call_store(ops.call_store_rows(ops.call_mirror(calls)), path)
    found = ops.call_range_lookup(ops.read_call_store(spark, path), "13000007919",
                                  dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 20))
    assert [r.duration for r in found.collect()] == [5]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "bucket" in plan


def test_fact_merge_modes(spark):
    old = spark.createDataFrame([("p", 1), ("q", 2)], "k string, v int")
    new = spark.createDataFrame([("q", 20), ("r", 30)], "k string, v int")
    keep = {tuple(r) for r in ops.fact_merge(old, new, ["k"], "keep").collect()}
    replace = {tuple(r) for r in ops.fact_merge(old, new, ["k"], "replace").collect()}
    assert keep == {("p", 1), ("q", 2), ("r", 30)} and replace == {("p", 1), ("q", 20), ("r", 30)}


def test_calls_repeated_in_later_batches_collapse(spark, tiny, tmp_path):
    from shoplens.streaming.calls import call_stream_ingest
    lines = spark.read.parquet(f"{tiny}/call_log.parquet").limit(20)
    # A made-up caller whose number ends in no four digits.
    odd = lines.limit(1).withColumn("line", F.regexp_replace("line", r"^[^,]*", "hidden"))
    want = None
    for _ in range(2):
        lines.union(odd).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
        got = sorted(map(str, call_stream_ingest(spark, stream, str(tmp_path / "store"), str(tmp_path / "ckpt")).collect()))
        assert got and (want is None or got == want)
        want = got
