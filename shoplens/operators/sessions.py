"""Shopping sessions: summaries, task filters, length shares, sampling, funnels."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.text import is_blank
from shoplens.functions.times import action_ts, utc_label


def valid_click_category(col: str = "click_category_id") -> F.Column:
    return F.col(col).isNotNull() & (F.col(col) != -1)


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per session: user (smallest id), first and last action time,
    length in whole seconds, row count, distinct keywords and clicked
    categories (sorted sets). Aggregates combine map-side before the shuffle."""
    ts = action_ts(F.col("action_time"))
    summary = (actions
               .select("session_id", "user_id", ts.alias("ts"), "search_keyword",
                       F.when(valid_click_category(), F.col("click_category_id")).alias("category"))
               .groupBy("session_id")
               .agg(F.min("user_id").alias("user_id"),
                    F.min("ts").alias("start_time"),
                    F.max("ts").alias("end_time"),
                    F.count(F.lit(1)).alias("step_length"),
                    F.array_sort(F.collect_set("search_keyword")).alias("search_keywords"),
                    F.array_sort(F.collect_set("category")).alias("click_category_ids")))
    return summary.select(
        "session_id", "user_id", "start_time", "end_time",
        (F.unix_seconds("end_time") - F.unix_seconds("start_time")).alias("visit_length"),
        "step_length", "search_keywords", "click_category_ids")


def member_profiles(users: DataFrame) -> DataFrame:
    """One profile per user id (rows equal in user_id are copies)."""
    return users.dropDuplicates(["user_id"])


def session_user_join(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions with the member's age, profession, sex and city; sessions of
    unknown members drop."""
    profiles = member_profiles(users).select("user_id", "age", "professional", "city", "sex")
    return sessions.join(profiles, "user_id", "inner")


@dataclass
class SessionCriteria:
    """Task criteria; an unset criterion passes every session."""
    age_range: tuple[int, int] | None = None
    professionals: list[str] = field(default_factory=list)
    cities: list[str] = field(default_factory=list)
    sex: str | None = None
    keywords: list[str] = field(default_factory=list)
    category_ids: list[int] = field(default_factory=list)


def session_filter(joined: DataFrame, criteria: SessionCriteria) -> DataFrame:
    """AND of the active criteria; NULL in a tested field fails it."""
    cond = F.lit(True)
    if criteria.age_range is not None:
        low, high = criteria.age_range
        cond = cond & F.coalesce(F.col("age").between(low, high), F.lit(False))
    if criteria.professionals:
        cond = cond & F.coalesce(F.col("professional").isin(criteria.professionals), F.lit(False))
    if criteria.cities:
        cond = cond & F.coalesce(F.col("city").isin(criteria.cities), F.lit(False))
    if criteria.sex is not None:
        cond = cond & F.coalesce(F.col("sex") == criteria.sex, F.lit(False))
    if criteria.keywords:
        cond = cond & F.exists("search_keywords", lambda k: k.isin(criteria.keywords))
    if criteria.category_ids:
        cond = cond & F.exists("click_category_ids", lambda c: c.isin(criteria.category_ids))
    return joined.where(cond)


def session_user_filter(actions: DataFrame, users: DataFrame, criteria: SessionCriteria) -> DataFrame:
    joined = session_user_join(session_summary(actions), users)
    return session_filter(joined, criteria).select(
        "session_id", "user_id", "visit_length", "step_length", "age", "professional", "city", "sex")


def filtered_session_actions(actions: DataFrame, passing_sessions: DataFrame) -> DataFrame:
    """Actions of the given sessions (a semi join: no columns added, no
    duplication)."""
    return actions.join(passing_sessions.select("session_id"), "session_id", "left_semi")


def sessions_of_members(actions: DataFrame, users: DataFrame, age_range: tuple[int, int]) -> DataFrame:
    """Session ids whose member (smallest user id) is in the age range."""
    owners = actions.groupBy("session_id").agg(F.min("user_id").alias("user_id"))
    joined = owners.join(member_profiles(users).select("user_id", "age"), "user_id", "inner")
    return joined.where(F.col("age").between(*age_range)).select("session_id")


# Session length buckets: (column, lowest, highest) in seconds or steps; None is open.
VISIT_BUCKETS = [
    ("visit_1s_3s", 1, 3), ("visit_4s_6s", 4, 6), ("visit_7s_9s", 7, 9),
    ("visit_10s_30s", 10, 30), ("visit_30s_60s", 31, 60), ("visit_1m_3m", 61, 180),
    ("visit_3m_10m", 181, 600), ("visit_10m_30m", 601, 1800), ("visit_30m", 1801, None),
]
STEP_BUCKETS = [
    ("step_1_3", 1, 3), ("step_4_6", 4, 6), ("step_7_9", 7, 9),
    ("step_10_30", 10, 30), ("step_30_60", 31, 60), ("step_60", 61, None),
]


def half_up_share(part: F.Column, whole: F.Column) -> F.Column:
    """part / whole rounded half-up to two places, in integer arithmetic; 0 when
    ``whole`` is 0."""
    return F.when(whole == 0, F.lit(0.0)).otherwise(
        F.floor((part * 200 + whole) / (whole * 2)) / 100.0)


def _in_bucket(col: str, low: int, high: int | None) -> F.Column:
    c = F.col(col)
    return (c >= low) if high is None else c.between(low, high)


def session_length_distribution(sessions: DataFrame) -> DataFrame:
    """One row: session count and the share of sessions per length bucket.
    A 0 s session is in no duration bucket but counts in the total."""
    counts = [F.count(F.lit(1)).alias("session_count")]
    counts += [F.count_if(_in_bucket("visit_length", lo, hi)).alias(name) for name, lo, hi in VISIT_BUCKETS]
    counts += [F.count_if(_in_bucket("step_length", lo, hi)).alias(name) for name, lo, hi in STEP_BUCKETS]
    agg = sessions.agg(*counts)
    total = F.col("session_count")
    names = [b[0] for b in VISIT_BUCKETS + STEP_BUCKETS]
    return agg.select(total, *[half_up_share(F.col(n), total).alias(n) for n in names])


def purchase_funnel(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """How many sessions per day and area go on from a click to an order, and from
    that to a payment. Steps count in time order only; times that can't be read
    belong to no step. ``cities(city_id, area)`` places a session by its smallest
    city; unknown cities have a NULL area."""
    ts = action_ts(F.col("action_time"))
    click = F.col("click_product_id").isNotNull() & (F.col("click_product_id") != -1)
    session = actions.groupBy("session_id").agg(
        F.min("date").alias("day"), F.min("city_id").alias("city_id"), F.min(F.when(click, ts)).alias("clicked"),
        # Distinct times, so that repeated rows don't pile up.
        F.collect_set(F.when(~is_blank(F.col("order_product_ids")), ts)).alias("orders"),
        F.collect_set(F.when(~is_blank(F.col("pay_product_ids")), ts)).alias("payments"))
    steps = session.withColumn("ordered", F.array_min(F.filter("orders", lambda t: t >= F.col("clicked"))))
    steps = steps.withColumn("paid", F.coalesce(F.exists("payments", lambda t: t >= F.col("ordered")), F.lit(False)))
    return (steps.join(cities.select("city_id", "area"), "city_id", "left").groupBy("day", "area")
            .agg(F.count(F.lit(1)).alias("sessions"), F.count("clicked").alias("clicked"), F.count("ordered").alias("ordered"),
                 F.count_if("paid").alias("paid"), (F.count_if("paid") / F.count(F.lit(1))).alias("conversion")))


def session_stratified_sample(sessions: DataFrame, total: int = 1000, seed: int = 0) -> DataFrame:
    """About ``total`` sessions spread over days and start hours in proportion
    to traffic, without replacement.

    Per (day, hour) with ``h`` sessions and ``d`` that day, the quota is
    ``min(h, h * (total div days) div d)``. Sessions are ordered by a seeded
    hash, so reruns with the same seed draw the same sample. No stratum keeps
    more than ``total`` candidates per partition before the shuffle.
    """
    strata_rows = (sessions.where(F.col("start_time").isNotNull())
                   .withColumn("day", utc_label(F.col("start_time"), "yyyy-MM-dd"))
                   .withColumn("hour", F.hour("start_time")))
    strata = strata_rows.groupBy("day", "hour").agg(F.count(F.lit(1)).alias("h"))
    days = strata.select(F.countDistinct("day")).scalar()
    per_day = F.floor(F.lit(total) / days)
    quotas = (strata
              .withColumn("d", F.sum("h").over(Window.partitionBy("day")))
              .withColumn("quota", F.least(F.col("h"), F.floor(F.col("h") * per_day / F.col("d"))))
              .select("day", "hour", "quota"))
    order = Window.partitionBy("day", "hour").orderBy(
        F.xxhash64(F.lit(seed), F.col("session_id")), F.col("session_id"))
    ranked = (strata_rows.withColumn("draw", F.row_number().over(order))
              .where(F.col("draw") <= total))
    # One quota row per (day, hour) of the data span: at most 24 per day.
    picked = ranked.join(F.broadcast(quotas), ["day", "hour"]).where(F.col("draw") <= F.col("quota"))
    return picked.select("session_id", "start_time", "day", F.col("hour").cast("int").alias("hour"),
                         "search_keywords", "click_category_ids")


def page_transitions(actions: DataFrame, chunk_seconds: int = 3_600) -> DataFrame:
    """Consecutive (from_page, to_page) pairs within each session ordered by
    action time, ties by page; rows with an unparseable time are left out.

    Rows are ordered within (session, time chunk) only, so one enormous
    session is spread over one task per chunk. The last row of a chunk is
    paired with the first row of the session's next chunk, found in a small
    per-chunk table.
    """
    rows = (actions.select("session_id", "page_id", action_ts(F.col("action_time")).alias("ts"))
            .where(F.col("ts").isNotNull())
            .withColumn("chunk", F.floor(F.unix_seconds("ts") / chunk_seconds)))
    firsts = rows.groupBy("session_id", "chunk").agg(F.min(F.struct("ts", "page_id")).alias("first"))
    following = firsts.select("session_id", "chunk", F.lead("first").over(
        Window.partitionBy("session_id").orderBy("chunk"))["page_id"].alias("next_chunk_page"))
    w = Window.partitionBy("session_id", "chunk").orderBy("ts", "page_id")
    paired = (rows.withColumn("to_page", F.lead("page_id").over(w))
              .join(following, ["session_id", "chunk"])
              .select(F.col("page_id").alias("from_page"),
                      F.coalesce(F.col("to_page"), F.col("next_chunk_page")).alias("to_page")))
    return paired.where(F.col("to_page").isNotNull())


def page_transition_counts(actions: DataFrame) -> DataFrame:
    """Occurrences of every consecutive page pair."""
    return (page_transitions(actions).groupBy("from_page", "to_page")
            .agg(F.count(F.lit(1)).alias("transition_count")))


def page_conversion_rates(actions: DataFrame, flow: list[int]) -> DataFrame:
    """Per flow step ``a_b``: pair occurrences and the conversion rate. Step 1
    divides by the views of the first page, later steps by the previous step's
    count; a zero denominator gives NULL."""
    spark = actions.sparkSession
    steps = spark.createDataFrame(
        [(k + 1, f"{a}_{b}", a, b) for k, (a, b) in enumerate(zip(flow, flow[1:]))],
        "k int, step string, from_page bigint, to_page bigint")
    pair_counts = (page_transitions(actions)
                   .join(F.broadcast(steps.select("from_page", "to_page")), ["from_page", "to_page"], "left_semi")
                   .groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("pair_count")))
    first_views = actions.where(F.col("page_id") == flow[0]).select(F.count(F.lit(1))).scalar()
    counted = (steps.join(pair_counts, ["from_page", "to_page"], "left")
               .withColumn("pair_count", F.coalesce(F.col("pair_count"), F.lit(0)).cast("bigint")))
    order = Window.orderBy("k")
    denominator = F.when(F.col("k") == 1, first_views).otherwise(F.lag("pair_count").over(order))
    return (counted.withColumn("rate", F.try_divide(F.col("pair_count").cast("double"), denominator))
            .withColumn("rate", F.when(denominator == 0, F.lit(None).cast("double")).otherwise(F.col("rate")))
            .select("step", "pair_count", "rate", "k").orderBy("k").drop("k"))


_ACTION_TS_SQL = "strptime(action_time, '%Y-%m-%d %-H:%M:%S')"

SESSION_SUMMARY_SQL = f"""
SELECT session_id, min(user_id) AS user_id,
       min(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS start_time,
       max(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS end_time,
       CAST(epoch(max(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')))
          - epoch(min(try_strptime(action_time, '%Y-%m-%d %H:%M:%S'))) AS BIGINT) AS visit_length,
       count(*) AS step_length,
       coalesce(list_sort(list_distinct(list(search_keyword))), []) AS search_keywords,
       coalesce(list_sort(list_distinct(list(CASE WHEN click_category_id <> -1 THEN click_category_id END))), [])
           AS click_category_ids
FROM visit_actions GROUP BY session_id
"""

PAGE_TRANSITION_COUNTS_SQL = """
WITH r AS (
  SELECT session_id, page_id, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts FROM visit_actions
), p AS (
  SELECT page_id AS from_page, lead(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS to_page
  FROM r WHERE ts IS NOT NULL
)
SELECT from_page, to_page, count(*) AS transition_count FROM p WHERE to_page IS NOT NULL GROUP BY 1, 2
"""

PAGE_CONVERT_SQL = """
WITH r AS (
  SELECT session_id, page_id, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts FROM visit_actions
  WHERE date BETWEEN '2024-03-01' AND '2024-03-31'
), p AS (
  SELECT page_id AS a, lead(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS b
  FROM r WHERE ts IS NOT NULL
), steps AS (
  SELECT k, a, a + 1 AS b FROM (SELECT unnest(range(1, 7)) AS k, unnest(range(1, 7)) AS a)
), c AS (
  SELECT s.k, s.a || '_' || s.b AS step, (SELECT count(*) FROM p WHERE p.a = s.a AND p.b = s.b) AS pair_count
  FROM steps s
)
SELECT step, pair_count,
       CASE WHEN k = 1 THEN pair_count / nullif((SELECT count(*) FROM visit_actions
                   WHERE date BETWEEN '2024-03-01' AND '2024-03-31' AND page_id = 1), 0)
            ELSE pair_count / nullif(lag(pair_count) OVER (ORDER BY k), 0) END AS rate
FROM c
"""

SESSION_ANALYSIS_SQL = """
WITH s AS (
  SELECT session_id, min(user_id) AS user_id,
         CAST(epoch(max(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')))
            - epoch(min(try_strptime(action_time, '%Y-%m-%d %H:%M:%S'))) AS BIGINT) AS v,
         count(*) AS st
  FROM visit_actions WHERE date BETWEEN '2024-03-01' AND '2024-03-31' GROUP BY session_id
), u AS (SELECT DISTINCT ON (user_id) user_id, age FROM user_info),
j AS (SELECT s.* FROM s JOIN u ON s.user_id = u.user_id WHERE u.age BETWEEN 20 AND 50),
c AS (
  SELECT count(*) AS n,
    count(*) FILTER (v BETWEEN 1 AND 3) AS v1, count(*) FILTER (v BETWEEN 4 AND 6) AS v2,
    count(*) FILTER (v BETWEEN 7 AND 9) AS v3, count(*) FILTER (v BETWEEN 10 AND 30) AS v4,
    count(*) FILTER (v BETWEEN 31 AND 60) AS v5, count(*) FILTER (v BETWEEN 61 AND 180) AS v6,
    count(*) FILTER (v BETWEEN 181 AND 600) AS v7, count(*) FILTER (v BETWEEN 601 AND 1800) AS v8,
    count(*) FILTER (v > 1800) AS v9,
    count(*) FILTER (st BETWEEN 1 AND 3) AS s1, count(*) FILTER (st BETWEEN 4 AND 6) AS s2,
    count(*) FILTER (st BETWEEN 7 AND 9) AS s3, count(*) FILTER (st BETWEEN 10 AND 30) AS s4,
    count(*) FILTER (st BETWEEN 31 AND 60) AS s5, count(*) FILTER (st > 60) AS s6
  FROM j
)
SELECT n AS session_count,
  CASE WHEN n = 0 THEN 0.0 ELSE ((200 * v1 + n) // (2 * n)) / 100.0 END AS visit_1s_3s,
  CASE WHEN n = 0 THEN 0.0 ELSE ((200 * v2 + n) // (2 * n)) / 100.0 END AS visit_4s_6s,
  CASE WHEN n = 0 THEN 0.0 ELSE ((200 * v3 + n) // (2 * n)) / 100.0 END AS visit_7s_9s,
  CASE WHEN n = 0 THEN 0.0 ELSE ((200 * v4 + n) // (2 * n)) / 100.0 END AS visit_10s_30s,
  CASE WHEN n = 0 THEN 0.0 ELSE ((200 * v5 + n) // (2 * n)) / 100.0 END AS visit_30s_60s,
  CASE WHEN n = 0 THEN 0.0 ELSE ((200 * v6 + n) // (2 * n)) / 100.0 END AS visit_1m_3m,
  CASE WHEN n = 0 THEN 0.0 ELSE ((200 * v7 + n) // (2 * n)) / 100.0 END AS visit_3m_10m,
  CASE WHEN n = 0 THEN 0.0 ELSE ((200 * v8 + n) // (2 * n)) / 100.0 END AS visit_10m_30m,
  CASE WHEN n = 0 THEN 0.0 ELSE ((200 * v9 + n) // (2 * n)) / 100.0 END AS visit_30m,
  CASE WHEN n = 0 THEN 0.0 ELSE ((200 * s1 + n) // (2 * n)) / 100.0 END AS step_1_3,
  CASE WHEN n = 0 THEN 0.0 ELSE ((200 * s2 + n) // (2 * n)) / 100.0 END AS step_4_6,
  CASE WHEN n = 0 THEN 0.0 ELSE ((200 * s3 + n) // (2 * n)) / 100.0 END AS step_7_9,
  CASE WHEN n = 0 THEN 0.0 ELSE ((200 * s4 + n) // (2 * n)) / 100.0 END AS step_10_30,
  CASE WHEN n = 0 THEN 0.0 ELSE ((200 * s5 + n) // (2 * n)) / 100.0 END AS step_30_60,
  CASE WHEN n = 0 THEN 0.0 ELSE ((200 * s6 + n) // (2 * n)) / 100.0 END AS step_60
FROM c
"""

FILTERED_SESSION_ACTIONS_SQL = """
SELECT a.* FROM visit_actions a
WHERE a.session_id IN (
  SELECT o.session_id FROM (SELECT session_id, min(user_id) AS user_id FROM visit_actions GROUP BY 1) o
  JOIN (SELECT DISTINCT ON (user_id) user_id, age FROM user_info) u ON o.user_id = u.user_id
  WHERE u.age BETWEEN 20 AND 50)
"""

SESSION_USER_FILTER_SQL = """
WITH s AS (
  SELECT session_id, min(user_id) AS user_id,
         CAST(epoch(max(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')))
            - epoch(min(try_strptime(action_time, '%Y-%m-%d %H:%M:%S'))) AS BIGINT) AS visit_length,
         count(*) AS step_length,
         list_distinct(list(search_keyword)) AS kws
  FROM visit_actions GROUP BY session_id
), u AS (SELECT DISTINCT ON (user_id) user_id, age, professional, city, sex FROM user_info)
SELECT s.session_id, s.user_id, s.visit_length, s.step_length, u.age, u.professional, u.city, u.sex
FROM s JOIN u ON s.user_id = u.user_id
WHERE u.age BETWEEN 20 AND 50 AND u.professional IN ('engineer', 'teacher', 'student')
  AND u.sex = 'female' AND list_has_any(s.kws, ['phone', 'tea', 'laptop'])
"""

SESSION_LENGTH_DISTRIBUTION_SQL = SESSION_ANALYSIS_SQL.replace(
    "FROM visit_actions WHERE date BETWEEN '2024-03-01' AND '2024-03-31' GROUP BY session_id",
    "FROM visit_actions GROUP BY session_id").replace(
    "j AS (SELECT s.* FROM s JOIN u ON s.user_id = u.user_id WHERE u.age BETWEEN 20 AND 50),",
    "j AS (SELECT s.* FROM s),")

PURCHASE_FUNNEL_SQL = """
WITH a AS (SELECT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t FROM visit_actions),
s AS (
  SELECT session_id, min(date) AS day, min(city_id) AS city_id,
         min(t) FILTER (click_product_id IS NOT NULL AND click_product_id <> -1) AS clicked FROM a GROUP BY 1
), o AS (
  SELECT session_id, min(t) AS ordered FROM a JOIN s USING (session_id) WHERE trim(order_product_ids) <> '' AND t >= clicked GROUP BY 1
), p AS (
  SELECT DISTINCT session_id FROM a JOIN o USING (session_id) WHERE trim(pay_product_ids) <> '' AND t >= ordered
)
SELECT day, area, count(*) AS sessions, count(clicked) AS clicked, count(ordered) AS ordered, count(p.session_id) AS paid,
       count(p.session_id) / count(*) AS conversion
FROM s LEFT JOIN o USING (session_id) LEFT JOIN p USING (session_id) LEFT JOIN city_info c ON s.city_id = c.city_id GROUP BY 1, 2
"""
