"""Category popularity: click, order and payment counts, rankings, top sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.text import integer_list
from shoplens.operators.sessions import valid_click_category

_EVENT_ARRAY = "array<struct<category_id:bigint,kind:string>>"


def _tagged(ids: F.Column, kind: str) -> F.Column:
    return F.transform(ids, lambda c: F.struct(c.alias("category_id"), F.lit(kind).alias("kind")))


def category_events(actions: DataFrame) -> DataFrame:
    """One row per (category, kind) occurrence: the clicked category, and each
    integer element of the order and payment lists."""
    click = F.when(valid_click_category(), F.array(F.struct(
        F.col("click_category_id").alias("category_id"), F.lit("click").alias("kind")))).otherwise(F.array().cast(_EVENT_ARRAY))
    tagged = F.concat(click,
                      _tagged(integer_list(F.col("order_category_ids")), "order"),
                      _tagged(integer_list(F.col("pay_category_ids")), "pay"))
    return actions.select(F.inline(tagged))


def category_action_counts(actions: DataFrame) -> DataFrame:
    """Click, order and payment counts per category, zero-filled. One tagged
    explode and conditional counts replace three outer joins."""
    return (category_events(actions).groupBy("category_id")
            .agg(F.count_if(F.col("kind") == "click").alias("click_count"),
                 F.count_if(F.col("kind") == "order").alias("order_count"),
                 F.count_if(F.col("kind") == "pay").alias("pay_count")))


def _rank_order() -> list[F.Column]:
    return [F.col("click_count").desc(), F.col("order_count").desc(),
            F.col("pay_count").desc(), F.col("category_id")]


def top_categories(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories with most clicks, then orders, then payments, then
    smallest id. Planned as a single take-ordered step."""
    top = counts.orderBy(*_rank_order()).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*_rank_order())).cast("int").alias("rank"),
                      "category_id", "click_count", "order_count", "pay_count")


def category_universe(actions: DataFrame) -> DataFrame:
    """Distinct categories, each row contributing only its first present kind:
    click, else orders, else payments."""
    orders = integer_list(F.col("order_category_ids"))
    pays = integer_list(F.col("pay_category_ids"))
    ids = (F.when(valid_click_category(), F.array(F.col("click_category_id")))
           .when(F.size(orders) > 0, orders).otherwise(pays))
    return actions.select(F.explode(ids).alias("category_id")).distinct()


def category_top_sessions(actions: DataFrame, top: DataFrame, n: int = 10) -> DataFrame:
    """For each top category, the ``n`` sessions with most clicks on it, ties by
    session id. ``top`` holds at most a handful of categories, so it is
    broadcast; the rank filter keeps ``n`` rows per category and partition
    before the shuffle."""
    clicks = (actions.where(valid_click_category())
              .select(F.col("click_category_id").alias("category_id"), "session_id")
              .join(F.broadcast(top.select("category_id")), "category_id", "left_semi"))
    counts = clicks.groupBy("category_id", "session_id").agg(F.count(F.lit(1)).alias("click_count"))
    w = Window.partitionBy("category_id").orderBy(F.col("click_count").desc(), F.col("session_id"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("category_id", F.col("rank").cast("int").alias("rank"), "session_id", "click_count"))


_EVENTS_SQL = """
  SELECT click_category_id AS category_id, 'click' AS kind FROM visit_actions
  WHERE click_category_id IS NOT NULL AND click_category_id <> -1
  UNION ALL
  SELECT CAST(trim(e) AS BIGINT), 'order' FROM (SELECT unnest(string_split(order_category_ids, ',')) AS e FROM visit_actions)
  WHERE regexp_full_match(trim(e), '[+-]?[0-9]+')
  UNION ALL
  SELECT CAST(trim(e) AS BIGINT), 'pay' FROM (SELECT unnest(string_split(pay_category_ids, ',')) AS e FROM visit_actions)
  WHERE regexp_full_match(trim(e), '[+-]?[0-9]+')
"""

CATEGORY_ACTION_COUNTS_SQL = f"""
SELECT category_id, count(*) FILTER (kind = 'click') AS click_count,
       count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count
FROM ({_EVENTS_SQL}) GROUP BY category_id
"""

TOP_CATEGORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank,
       category_id, click_count, order_count, pay_count
FROM ({CATEGORY_ACTION_COUNTS_SQL})
QUALIFY rank <= 10
"""

CATEGORY_TOP_SESSIONS_SQL = f"""
WITH top AS (SELECT category_id FROM ({TOP_CATEGORIES_SQL})),
c AS (
  SELECT click_category_id AS category_id, session_id, count(*) AS click_count FROM visit_actions
  WHERE click_category_id IN (SELECT category_id FROM top) GROUP BY 1, 2
)
SELECT category_id, CAST(row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS INTEGER) AS rank,
       session_id, click_count
FROM c QUALIFY rank <= 10
"""

CATEGORY_UNIVERSE_SQL = """
WITH r AS (
  SELECT click_category_id AS c,
         list_transform(list_filter(string_split(coalesce(order_category_ids, ''), ','),
                                    lambda x: regexp_full_match(trim(x), '[+-]?[0-9]+')), lambda x: CAST(trim(x) AS BIGINT)) AS o,
         list_transform(list_filter(string_split(coalesce(pay_category_ids, ''), ','),
                                    lambda x: regexp_full_match(trim(x), '[+-]?[0-9]+')), lambda x: CAST(trim(x) AS BIGINT)) AS p
  FROM visit_actions
)
SELECT DISTINCT unnest(CASE WHEN c IS NOT NULL AND c <> -1 THEN [c] WHEN len(o) > 0 THEN o ELSE p END) AS category_id
FROM r
"""
