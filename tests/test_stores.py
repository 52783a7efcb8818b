"""Jobs that build on the results of earlier runs in one store."""

from shoplens.plans import calls, commerce, recommend, web
from shoplens.sinks.versioned import VersionedTable


def rows(df):
    return sorted(map(str, df.collect()))


def test_reports_keep_every_run(spark, tiny, tmp_path):
    first, second = (rows(commerce.page_convert_job(spark, tiny, store=str(tmp_path))) for _ in range(2))
    report = spark.read.parquet(str(tmp_path / "page_convert_report"))
    assert first == second and report.select("task_id").distinct().count() == 2 and report.count() == 2 * len(first)


def test_collections_are_replaced(spark, tiny, tmp_path):
    first, second = (rows(recommend.product_rating_counts(spark, tiny, store=str(tmp_path))) for _ in range(2))
    table = VersionedTable(spark, str(tmp_path / "rate_more_products"))
    assert first == second == rows(table.read()) and table.versions() == [1, 2]


def test_ids_and_facts_stay(spark, tiny, tmp_path):
    def ids(name):
        return {tuple(r) for r in VersionedTable(spark, str(tmp_path / name)).read().collect()}

    names = ["new_install_user/dimension_platform", "new_install_user/dimension_date", "call_analysis/dimension_contact"]
    web.new_users_by_platform(spark, tiny, "2024-03-10", store=str(tmp_path))
    first = rows(calls.call_analysis_job(spark, tiny, store=str(tmp_path)))
    before = [ids(name) for name in names]
    web.new_users_by_platform(spark, tiny, "2024-03-20", store=str(tmp_path))
    assert rows(calls.call_analysis_job(spark, tiny, store=str(tmp_path))) == first
    assert all(a <= ids(name) for a, name in zip(before, names))


def test_days_of_a_month_add_up(spark, tiny):
    months = {r.month: r.call_count for r in calls.call_report(spark, tiny).collect()}
    for month, count in months.items():
        days = calls.call_report(spark, tiny, month=month).collect()
        assert sum(r.call_count for r in days) == count and [r.day for r in days] == sorted({r.day for r in days})
