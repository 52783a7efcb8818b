"""Shop jobs: sessions, categories, page funnels and regional product rankings."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import is_blank
from shoplens.functions.times import action_ts
from shoplens.operators import attribution, baskets
from shoplens.operators import categories as cat
from shoplens.operators import members
from shoplens.operators import products as prod
from shoplens.operators import searches
from shoplens.operators import sessions as ses
from shoplens.session import store_dir, use_utc
from shoplens.sinks.files import append_report
from shoplens.sinks.versioned import VersionedTable
from shoplens.sources.ads import parse_ad_clicks
from shoplens.sources.calls import call_record_parse
from shoplens.sources.commerce import action_date_scan as scan_actions
from shoplens.sources.tables import ACTION_COLUMNS, read_table

# The default analysis task: March 2024, members aged 20-50, flow pages 1..7.
DEFAULT_TASK = json.dumps({
    "startDate": "2024-03-01", "endDate": "2024-03-31",
    "startAge": 20, "endAge": 50,
    "professionals": "", "cities": "", "sex": "", "keywords": "", "categoryIds": "",
    "targetPageFlow": "1,2,3,4,5,6,7",
})


@dataclass
class AnalysisTask:
    """Run parameters of the shop analysis jobs; empty text means unset."""
    start_date: str
    end_date: str
    criteria: ses.SessionCriteria
    page_flow: list[int]
    task_id: str

    @classmethod
    def from_json(cls, text: str, task_id: str | None = None) -> "AnalysisTask":
        p = json.loads(text)

        def items(key):
            raw = str(p.get(key) or "")
            return [x.strip() for x in raw.split(",") if x.strip()]

        ages = None
        if p.get("startAge") not in (None, "") and p.get("endAge") not in (None, ""):
            ages = (int(p["startAge"]), int(p["endAge"]))
        criteria = ses.SessionCriteria(
            age_range=ages, professionals=items("professionals"), cities=items("cities"),
            sex=(p.get("sex") or None), keywords=items("keywords"),
            category_ids=[int(x) for x in items("categoryIds")])
        return cls(p["startDate"], p["endDate"], criteria,
                   [int(x) for x in items("targetPageFlow")], task_id or uuid.uuid4().hex)


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "visit_actions")


def action_date_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions dated 2024-03-10 to 2024-03-20 with their typed time."""
    return scan_actions(_actions(spark, data_dir), "2024-03-10", "2024-03-20")


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session: member, first and last action, length, steps, keywords and clicked categories."""
    return ses.session_summary(_actions(spark, data_dir))


def session_user_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of female engineers, teachers or students aged 20-50 who
    searched for phone, tea or laptop."""
    criteria = ses.SessionCriteria(age_range=(20, 50), professionals=["engineer", "teacher", "student"],
                                   sex="female", keywords=["phone", "tea", "laptop"])
    return ses.session_user_filter(_actions(spark, data_dir), read_table(spark, data_dir, "user_info"), criteria)


def filtered_session_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All actions of sessions whose member is aged 20-50."""
    actions = _actions(spark, data_dir)
    passing = ses.sessions_of_members(actions, read_table(spark, data_dir, "user_info"), (20, 50))
    return ses.filtered_session_actions(actions, passing).select(*ACTION_COLUMNS)


def session_stratified_sample(spark: SparkSession, data_dir: str, total: int = 1000,
                              seed: int = 42, store: str | None = None) -> DataFrame:
    """About 1,000 sessions spread over days and start hours in proportion to
    traffic, reproducible by seed; appended to the session sample report with
    a task id and returned as stored."""
    sample = ses.session_stratified_sample(ses.session_summary(_actions(spark, data_dir)), total, seed)
    return append_report(sample, store_dir(spark, "session_sample_report", store), uuid.uuid4().hex)


def category_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click, order and payment counts per category (list elements counted each), zero-filled."""
    return cat.category_action_counts(_actions(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Top ten categories, appended to the category report with a task id."""
    top = cat.top_categories(cat.category_action_counts(_actions(spark, data_dir)), 10)
    return append_report(top, store_dir(spark, "category_report", store), uuid.uuid4().hex).orderBy("rank")


def category_top_sessions(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Ten busiest sessions per top-ten category, appended to the report."""
    actions = _actions(spark, data_dir)
    top = cat.top_categories(cat.category_action_counts(actions), 10)
    result = cat.category_top_sessions(actions, top, 10)
    return append_report(result, store_dir(spark, "top_session_report", store), uuid.uuid4().hex)


def purchase_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per day and area that reach a click, an order and a payment."""
    use_utc(spark)
    return ses.purchase_funnel(read_table(spark, data_dir, "visit_actions"), read_table(spark, data_dir, "city_info"))


def category_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories touched by actions; each row contributes its clicks, else orders, else payments."""
    return cat.category_universe(_actions(spark, data_dir))


def page_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every consecutive page pair within time-ordered sessions."""
    return ses.page_transition_counts(_actions(spark, data_dir))


def page_convert_job(spark: SparkSession, data_dir: str, task_json: str = DEFAULT_TASK,
                     store: str | None = None) -> DataFrame:
    """Conversion rate of each step of the task's page flow within its dates,
    appended to the conversion report with the task id."""
    task = AnalysisTask.from_json(task_json)
    actions = scan_actions(_actions(spark, data_dir), task.start_date, task.end_date)
    rates = ses.page_conversion_rates(actions, task.page_flow)
    stored = append_report(rates, store_dir(spark, "page_convert_report", store), task.task_id)
    steps = F.array(*[F.lit(f"{a}_{b}") for a, b in zip(task.page_flow, task.page_flow[1:])])
    return stored.orderBy(F.array_position(steps, F.col("step")))


def session_analysis_job(spark: SparkSession, data_dir: str, task_json: str = DEFAULT_TASK,
                         store: str | None = None) -> DataFrame:
    """The session statistics job of one task.

    Sessions within the task's dates are summarised, joined to member profiles
    and filtered by the task criteria. Written: the length-share row, a
    stratified sample of the sessions, their top-ten categories and the top
    sessions of each. Returned: the length-share row.
    """
    task = AnalysisTask.from_json(task_json)
    actions = scan_actions(_actions(spark, data_dir), task.start_date, task.end_date).drop("action_ts")
    users = read_table(spark, data_dir, "user_info")
    passing = ses.session_filter(ses.session_user_join(ses.session_summary(actions), users), task.criteria)
    passing = passing.persist()
    shares = ses.session_length_distribution(passing)
    out = store_dir(spark, "session_analysis", store)
    result = append_report(shares, f"{out}/session_aggr_stat", task.task_id)
    append_report(ses.session_stratified_sample(passing, 1000, seed=7), f"{out}/session_random_extract", task.task_id)
    scoped = ses.filtered_session_actions(actions, passing).persist()
    top = cat.top_categories(cat.category_action_counts(scoped), 10)
    append_report(top, f"{out}/top10_category", task.task_id)
    append_report(cat.category_top_sessions(scoped, top, 10), f"{out}/top10_session", task.task_id)
    scoped.unpersist()
    passing.unpersist()
    return result


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of all sessions per duration and step bucket, without member
    filters: overall engagement next to the task-filtered statistics."""
    return ses.session_length_distribution(ses.session_summary(_actions(spark, data_dir)))


def click_area_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product clicks with the name and area of the city they happened in; unknown cities drop."""
    return prod.click_area_join(_actions(spark, data_dir), read_table(spark, data_dir, "city_info"))


def area_product_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per area and product with the distinct 'city_id:city_name' list of the cities they came from."""
    clicks = prod.click_area_join(_actions(spark, data_dir), read_table(spark, data_dir, "city_info"))
    return prod.area_product_clicks(clicks)


def product_status_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per catalogued product with its name and whether the shop or a third party sells it."""
    counts = (prod.product_clicks(_actions(spark, data_dir))
              .groupBy(F.col("click_product_id").alias("product_id"))
              .agg(F.count(F.lit(1)).alias("click_count")))
    return prod.product_status_join(counts, read_table(spark, data_dir, "product_info"))


def area_top3_product(spark: SparkSession, data_dir: str, start: str = "2024-03-01",
                      end: str = "2024-03-31") -> DataFrame:
    """Top three products per area within the dates (lazy plan, no writes)."""
    actions = scan_actions(_actions(spark, data_dir), start, end)
    clicks = prod.click_area_join(actions, read_table(spark, data_dir, "city_info"))
    return prod.area_top_products(prod.area_product_clicks(clicks),
                                  read_table(spark, data_dir, "product_info"), 3)


def area_top3_product_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The regional ranking job: replaces the area top-3 result table, rows
    stamped with the task id, and returns the table read back."""
    result = area_top3_product(spark, data_dir).withColumn("task_id", F.lit(uuid.uuid4().hex))
    return VersionedTable(spark, store_dir(spark, "area_top3_product", store)).publish(result).drop("task_id")


def ad_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per ad, and the payments whose buyers clicked it last within the day before."""
    clicks = parse_ad_clicks(read_table(spark, data_dir, "ad_click_log")).select("user_id", F.unix_millis("event_ts").alias("ms"), "ad_id")
    paid = _actions(spark, data_dir).where(~is_blank(F.col("pay_product_ids")))
    payments = paid.select("user_id", F.unix_millis(action_ts(F.col("action_time"))).alias("ms")).where(F.col("ms").isNotNull())
    return attribution.ad_attribution(spark, clicks, payments)


def basket_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories that sessions pay for together, as rules with confidence and lift."""
    return baskets.basket_rules(baskets.paid_baskets(_actions(spark, data_dir)))


def search_keyword_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches per keyword, spelling variants merged, and how many led to a product click."""
    return searches.keyword_report(_actions(spark, data_dir))


def member_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member: sessions, clicks and payments, ratings, ad clicks and calls."""
    return members.member_profiles(
        read_table(spark, data_dir, "user_info"), _actions(spark, data_dir), read_table(spark, data_dir, "product_ratings"),
        parse_ad_clicks(read_table(spark, data_dir, "ad_click_log")), call_record_parse(read_table(spark, data_dir, "call_log")))
