import datetime as dt

from pyspark.sql import functions as F

from shoplens.operators import categories as cat
from shoplens.operators import sessions as ses
from shoplens.plans import commerce

ACTION_SCHEMA = ("date string, user_id long, session_id string, page_id long, action_time string, "
                 "search_keyword string, click_category_id long, click_product_id long, "
                 "order_category_ids string, order_product_ids string, pay_category_ids string, "
                 "pay_product_ids string, city_id long")


def action(session, page, time, keyword=None, click=-1, orders=None, pays=None, user=1):
    return ("2024-03-01", user, session, page, time, keyword, click, -1 if click == -1 else 5,
            orders, None, pays, None, 1)


def test_length_shares_example(spark):
    sessions = spark.createDataFrame([(0, 1), (3, 1), (30, 1), (31, 1)], "visit_length long, step_length long")
    row = ses.session_length_distribution(sessions).first()
    assert row.session_count == 4
    assert (row.visit_1s_3s, row.visit_10s_30s, row.visit_30s_60s) == (0.25, 0.25, 0.25)
    assert row.step_1_3 == 1.0 and row.visit_4s_6s == 0.0


def test_length_shares_empty_and_half_up(spark):
    empty = spark.createDataFrame([], "visit_length long, step_length long")
    row = ses.session_length_distribution(empty).first()
    assert row.session_count == 0 and row.visit_1s_3s == 0.0
    # 1 of 8 is 0.125, which rounds half-up to 0.13.
    eight = spark.createDataFrame([(2, 1)] + [(100, 100)] * 7, "visit_length long, step_length long")
    assert ses.session_length_distribution(eight).first().visit_1s_3s == 0.13


def test_summary_keeps_distinct_keywords_and_category_one(spark):
    rows = [action("s", 1, "2024-03-01 9:00:00", keyword="smartphone"),
            action("s", 2, "2024-03-01 9:00:05", keyword="phone"),
            action("s", 3, "2024-03-01 9:00:09", click=1),
            action("s", 3, "2024-03-01 9:00:09", click=1)]
    row = ses.session_summary(spark.createDataFrame(rows, ACTION_SCHEMA)).first()
    assert row.search_keywords == ["phone", "smartphone"]
    assert row.click_category_ids == [1]
    assert (row.visit_length, row.step_length) == (9, 4)


def test_conversion_rates_example(spark):
    rows = []
    for i, pages in enumerate([[1, 2, 3], [2, 3], [1]]):
        for j, page in enumerate(pages):
            rows.append(action(f"s{i}", page, f"2024-03-01 10:00:0{j}"))
    rates = ses.page_conversion_rates(spark.createDataFrame(rows, ACTION_SCHEMA), [1, 2, 3, 4])
    got = [(r.step, r.pair_count, r.rate) for r in rates.collect()]
    assert got == [("1_2", 1, 0.5), ("2_3", 2, 2.0), ("3_4", 0, 0.0)]


def test_sample_quotas(spark):
    sessions = [(f"a{i}", dt.datetime(2024, 3, 1, 9, 0, i)) for i in range(7)] + \
               [(f"b{i}", dt.datetime(2024, 3, 1, 10, 0, i)) for i in range(3)]
    df = spark.createDataFrame(sessions, "session_id string, start_time timestamp") \
        .withColumn("search_keywords", F.array().cast("array<string>")) \
        .withColumn("click_category_ids", F.array().cast("array<bigint>"))
    sample = ses.session_stratified_sample(df, total=5, seed=3)
    per_hour = {r.hour: r["count"] for r in sample.groupBy("hour").count().collect()}
    assert per_hour == {9: 3, 10: 1}
    again = ses.session_stratified_sample(df, total=5, seed=3)
    assert sorted(r.session_id for r in sample.collect()) == sorted(r.session_id for r in again.collect())


def test_sample_quota_law(spark, sf001):
    sample = commerce.session_stratified_sample(spark, sf001)
    summary = ses.session_summary(spark.read.parquet(f"{sf001}/visit_actions.parquet")).where("start_time is not null")
    strata = {(r.day, r.hour): r["count"] for r in summary.groupBy(
        F.date_format("start_time", "yyyy-MM-dd").alias("day"), F.hour("start_time").alias("hour")).count().collect()}
    per_day = {}
    for (day, _), h in strata.items():
        per_day[day] = per_day.get(day, 0) + h
    quota = 1000 // len(per_day)
    want = {k: min(h, h * quota // per_day[k[0]]) for k, h in strata.items()}
    got = {(r.day, r.hour): r["count"] for r in sample.groupBy("day", "hour").count().collect()}
    assert got == {k: v for k, v in want.items() if v > 0}
    assert sample.select("session_id").distinct().count() == sample.count()


def test_filter_criteria_are_exact(spark):
    joined = spark.createDataFrame(
        [("s1", 30, "engineer", "x", "female", ["phone"], [1]),
         ("s2", 30, "Engineer ", "x", "female", ["phone"], [1]),
         ("s3", None, "engineer", "x", "female", ["phone"], [1]),
         ("s4", 30, "engineer", "x", "female", [" phone"], [1])],
        "session_id string, age int, professional string, city string, sex string, "
        "search_keywords array<string>, click_category_ids array<bigint>")
    crit = ses.SessionCriteria(age_range=(20, 50), professionals=["engineer"], sex="female", keywords=["phone"])
    assert [r.session_id for r in ses.session_filter(joined, crit).collect()] == ["s1"]
    assert ses.session_filter(joined, ses.SessionCriteria()).count() == 4


def test_category_lists_and_universe(spark):
    rows = [action("s", 1, "2024-03-01 9:00:00", orders="3, 4,,x,4"), action("s", 1, "2024-03-01 9:00:01", click=4),
            action("s", 1, "2024-03-01 9:00:02", pays="5"), action("s", 1, "2024-03-01 9:00:03", click=7, pays="9")]
    df = spark.createDataFrame(rows, ACTION_SCHEMA)
    counts = {r.category_id: (r.click_count, r.order_count, r.pay_count)
              for r in cat.category_action_counts(df).collect()}
    assert counts == {3: (0, 1, 0), 4: (1, 2, 0), 5: (0, 0, 1), 7: (1, 0, 0), 9: (0, 0, 1)}
    assert sorted(r.category_id for r in cat.category_universe(df).collect()) == [3, 4, 5, 7]
    top = [r.category_id for r in cat.top_categories(cat.category_action_counts(df), 2).collect()]
    assert top == [4, 7]


def test_transitions_cross_chunk_borders(spark, sf001):
    actions = spark.read.parquet(f"{sf001}/visit_actions.parquet")
    whole = ses.page_transitions(actions, chunk_seconds=10**9).groupBy("from_page", "to_page").count()
    hourly = ses.page_transitions(actions, chunk_seconds=60).groupBy("from_page", "to_page").count()
    assert {tuple(r) for r in whole.collect()} == {tuple(r) for r in hourly.collect()}
