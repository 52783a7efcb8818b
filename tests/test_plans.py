"""Physical plan properties the jobs rely on at scale."""

import datetime as dt

import pytest

from shoplens.operators import categories
from shoplens.plans import calls, commerce, logs, recommend, web
from shoplens.sources.tables import read_table

NO_ROW_PYTHON = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [commerce.session_summary, commerce.category_action_counts,
                                 commerce.page_transition_counts, recommend.item_cooccurrence_similarity,
                                 recommend.candidate_scores, recommend.tag_tfidf, calls.call_rollup,
                                 web.gap_sessionize, web.new_users_by_browser, logs.multiline_log_assemble,
                                 logs.salted_token_count, logs.access_log_parse])
def test_no_row_python_or_cross_products(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not [bad for bad in NO_ROW_PYTHON if bad in plan]


def test_date_filter_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(commerce.area_top3_product(spark, sf001))
    assert "GreaterThanOrEqual(date,2024-03-01)" in plan and "LessThanOrEqual(date,2024-03-31)" in plan
    assert "search_keyword" not in plan


def top_sessions(spark, data_dir):
    """The ranking itself: the job returns its stored rows."""
    actions = read_table(spark, data_dir, "visit_actions")
    return categories.category_top_sessions(actions, categories.top_categories(categories.category_action_counts(actions), 10), 10)


@pytest.mark.parametrize("job", [recommend.recent_user_ratings, recommend.item_cooccurrence_similarity,
                                 top_sessions, commerce.area_top3_product])
def test_top_k_is_limited_before_the_shuffle(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_call_report_narrows_to_the_phone_before_rolling_up(spark, sf001):
    plan = plan_of(calls.call_report(spark, sf001))
    assert "13000007919" in plan.split("Exchange")[-1]


def test_range_lookup_prunes_partitions(spark, sf001):
    df = calls.call_range_lookup(spark, sf001, start=dt.datetime(2024, 3, 10), stop=dt.datetime(2024, 3, 20))
    plan = plan_of(df)
    assert "PartitionFilters" in plan and "202403" in plan
