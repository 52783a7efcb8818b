"""Rating statistics and item-based collaborative filtering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.skew import split_hot_join
from shoplens.functions.text import strip_ws
from shoplens.operators import neighbours


def product_rating_counts(ratings: DataFrame) -> DataFrame:
    """Ratings per product (null scores and repeats included), most first."""
    return (ratings.groupBy("product_id").agg(F.count(F.lit(1)).alias("rating_count"))
            .orderBy(F.col("rating_count").desc(), F.col("product_id")))


def product_monthly_counts(ratings: DataFrame) -> DataFrame:
    """Ratings per UTC month (integer yyyyMM) and product; no recency cut-off."""
    month = F.date_format(F.timestamp_seconds("rated_at"), "yyyyMM").cast("int")
    return (ratings.groupBy(month.alias("year_month"), "product_id")
            .agg(F.count(F.lit(1)).alias("rating_count"))
            .orderBy(F.col("year_month").desc(), F.col("rating_count").desc(), F.col("product_id")))


def product_average_score(ratings: DataFrame) -> DataFrame:
    """Mean non-null score per product, best first."""
    return (ratings.groupBy("product_id").agg(F.avg("score").alias("avg_score"))
            .orderBy(F.col("avg_score").desc_nulls_last(), F.col("product_id")))


def recent_user_ratings(ratings: DataFrame, n: int = 20, drop_null_scores: bool = False) -> DataFrame:
    """Each user's ``n`` latest ratings, rank 1 the newest (ties: product id,
    then higher score). The literal rank bound lets Spark cut every user to
    ``n`` rows per partition before shuffling, so a prolific user is cheap."""
    if drop_null_scores:
        ratings = ratings.where(F.col("score").isNotNull())
    w = Window.partitionBy("user_id").orderBy(F.col("rated_at").desc(), F.col("product_id"),
                                              F.col("score").desc_nulls_last())
    return (ratings.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("user_id", F.col("rank").cast("int").alias("rank"), "product_id", "score", "rated_at"))


def category_interest(recent: DataFrame, products: DataFrame, like_above: float = 3.0) -> DataFrame:
    """What the recent ratings of each user are about, by the products' main
    category: how many there are, how many are good, and the latest time."""
    main = F.nullif(strip_ws(F.substring_index("categories", "|", 1)), F.lit(""))
    rated = recent.join(products.select("product_id", main.alias("category")), "product_id", "left")
    return rated.groupBy("user_id", "category").agg(
        F.count(F.lit(1)).alias("ratings"), F.count_if(F.col("score") > like_above).alias("liked"),
        F.max("rated_at").alias("last_rated_at"))


def rating_weights(ratings: DataFrame) -> DataFrame:
    """``user_id, product_id, m, n``: rows per (user, product) with each product's total rating count.

    Repeated ratings multiply co-occurrences, so pairs are weighted by
    multiplicity instead of joining duplicate rows.
    """
    per_pair = ratings.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("m"))
    counts = ratings.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.join(counts, "product_id").select("user_id", "product_id", "m", "n")


def co_ratings(ratings: DataFrame, sources: DataFrame | None = None,
               max_items: int = 2048, distinct: bool = False) -> DataFrame:
    """``a, b, co_count, na, nb`` for every pair of products rated by one user.

    ``co_count`` counts same-user pairs of rating rows, or with ``distinct`` the
    users who rated both; ``na`` and ``nb`` count each product's rows or users.
    With ``sources`` (a frame with ``product_id``) only pairs whose first product
    is listed are built. Pairs come from a self-join on the user; a user with more than
    ``max_items`` rated products is split over several tasks (their pairs
    grow with the square of the user's products), and pairs are aggregated
    map-side before the shuffle.
    """
    m = rating_weights(ratings.select("user_id", "product_id").distinct() if distinct else ratings)
    left = m if sources is None else m.join(sources.select("product_id").distinct(), "product_id", "left_semi")
    a = left.select("user_id", F.col("product_id").alias("a"), F.col("m").alias("ma"), F.col("n").alias("na"))
    b = m.select("user_id", F.col("product_id").alias("b"), F.col("m").alias("mb"), F.col("n").alias("nb"))
    pairs = split_hot_join(a, b, ["user_id"], "a", max_items)
    # All pairs are needed in both orders: build one and mirror it.
    pairs = pairs.where(F.col("a") < F.col("b") if sources is None else F.col("a") != F.col("b"))
    co = (pairs.groupBy("a", "b")
          .agg(F.sum(F.col("ma") * F.col("mb")).alias("co_count"),
               F.first("na").alias("na"), F.first("nb").alias("nb")))
    if sources is None:
        co = co.select(F.inline(F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b"), "co_count",
                                                   F.col(f"n{x}").alias("na"), F.col(f"n{y}").alias("nb"))
                                          for x, y in (("a", "b"), ("b", "a"))])))
    return co


def similarity_edges(ratings: DataFrame, sources: DataFrame | None = None,
                     max_items: int = 2048, distinct: bool = False) -> DataFrame:
    """Item similarity ``co_count / sqrt(na * nb)`` for every pair of ``co_ratings``."""
    co = co_ratings(ratings, sources, max_items, distinct)
    return co.select(F.col("a").alias("product_id"), F.col("b").alias("other_id"), "co_count",
                     (F.col("co_count") / F.sqrt(F.col("na") * F.col("nb"))).alias("sim"))


def _similarity() -> Column:
    return F.col("co_count") / F.sqrt(F.col("na") * F.col("nb"))


def top_by_raters(ratings: DataFrame, n: int = 10, sources: DataFrame | None = None) -> DataFrame:
    """The ``n`` products most similar to each product by the users who rated
    both, who count once each. Products tie when the squared similarities, which
    are fractions of whole numbers, are equal; ties go to the smaller id."""
    weights = rating_weights(ratings.select("user_id", "product_id").distinct())
    co = neighbours.nearest(weights, n, neighbours.squared_cosine, sources)
    squared = F.col("co_count") * F.col("co_count") / (F.col("na") * F.col("nb"))
    best = Window.partitionBy("product_id").orderBy(F.col("squared").desc(), "other_id")
    return (co.withColumn("squared", squared).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("product_id", F.col("rank").cast("int").alias("rank"), "other_id",
                    F.col("co_count").alias("shared_users"), _similarity().alias("sim")))


def list_evaluation(ratings: DataFrame, n: int = 10) -> DataFrame:
    """How often a list of ``n`` similar products would have shown what a user
    rated next: each user's last product is held out, the lists are made from all
    other ratings, and the list of the product rated before is looked up.

    Only two products per user matter for the question itself, so they are found
    by aggregation and no user's ratings are sorted in one task.
    """
    first = ratings.groupBy("user_id", "product_id").agg(F.min("rated_at").alias("rated_at"))
    moment = F.struct("rated_at", "product_id")
    last = first.groupBy("user_id").agg(F.max(moment).alias("held"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    held = last.select("user_id", F.col("held.product_id").alias("product_id"))
    known = first.join(held, ["user_id", "product_id"], "left_anti")
    asked = (known.groupBy("user_id").agg(F.max(moment).alias("before")).join(held, "user_id")
             .groupBy(F.col("before.product_id").alias("product_id"), F.col("product_id").alias("other_id"))
             .agg(F.count(F.lit(1)).alias("users")))
    lists = top_by_raters(known, n, asked).select("product_id", "other_id", F.lit(True).alias("hit"))
    found = asked.join(lists, ["product_id", "other_id"], "left")
    counts = found.agg(F.coalesce(F.sum("users"), F.lit(0)).alias("users"),
                       F.coalesce(F.sum(F.when(F.col("hit"), F.col("users"))), F.lit(0)).alias("hits"))
    return counts.withColumn("hit_rate", F.try_divide(F.col("hits").cast("double"), F.col("users")))


def top_similar(edges: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most similar other products per product, ties by id."""
    w = Window.partitionBy("product_id").orderBy(F.col("sim").desc(), F.col("other_id"))
    return (edges.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("product_id", F.col("rank").cast("int").alias("rank"), "other_id", "co_count", "sim"))


def item_cooccurrence_similarity(ratings: DataFrame, n: int = 10, distinct: bool = False) -> DataFrame:
    """The ``n`` products most often rated together with each product. Repeated
    ratings count again unless ``distinct``."""
    weights = rating_weights(ratings.select("user_id", "product_id").distinct() if distinct else ratings)
    return top_similar(neighbours.nearest(weights, n).withColumn("sim", _similarity()), n)


def ranked_lists(ranked: DataFrame, key: str, item: str, score: str,
                 rank: str = "rank", item_name: str = "product_id") -> DataFrame:
    """Pack ranked rows into one best-first ``recs`` array per key."""
    packed = F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), F.col(item).alias("i"),
                                                  F.col(score).alias("s"))))
    return (ranked.groupBy(key).agg(packed.alias("packed"))
            .select(key, F.transform("packed", lambda e: F.struct(
                e["i"].alias(item_name), e["s"].alias("score"))).alias("recs")))


def ratings_of(ratings: DataFrame, triggers: DataFrame) -> DataFrame:
    """The ratings by the users of ``triggers``."""
    return ratings.join(triggers.select("user_id").distinct(), "user_id", "left_semi")


def unseen_candidates(triggers: DataFrame, ratings: DataFrame, n: int = 20,
                      edges: DataFrame | None = None, weights: DataFrame | None = None) -> DataFrame:
    """For each trigger (a user rating a product) the ``n`` products most
    similar to the rated one that the user never rated; the user's rated
    products are removed before the cut. Triggers are keyed by
    ``host, service, line_no``. Similarities come from ``edges``, which must cover
    the triggered products, else from stored ``rating_weights``, else from ``ratings``."""
    trigger = triggers.select("host", "service", "line_no", "user_id", "product_id")
    if edges is None:
        near = neighbours.nearest_unseen(rating_weights(ratings) if weights is None else weights, triggers, ratings, n)
        cand = trigger.join(near.select("user_id", "product_id", F.col("other_id").alias("candidate_id"),
                                        _similarity().alias("sim")), ["user_id", "product_id"])
    else:
        cand = _unseen_of_edges(trigger, ratings, n, edges)
    w = Window.partitionBy("host", "service", "line_no").orderBy(F.col("sim").desc(), F.col("candidate_id"))
    return (cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("host", "service", "line_no", "user_id", F.col("rank").cast("int").alias("rank"),
                    "candidate_id", "sim"))


def _unseen_of_edges(triggers: DataFrame, ratings: DataFrame, n: int, edges: DataFrame) -> DataFrame:
    edges = edges.join(triggers.select("product_id").distinct(), "product_id", "left_semi")
    rated = ratings_of(ratings, triggers).select("user_id", F.col("product_id").alias("candidate_id")).distinct()
    # A user who rated r products can lose at most r of the most similar ones, so
    # the first n + r are enough.
    by_sim = Window.partitionBy("product_id").orderBy(F.col("sim").desc(), F.col("other_id"))
    near = edges.select("product_id", F.col("other_id").alias("candidate_id"), "sim", F.row_number().over(by_sim).alias("place"))
    reach = rated.groupBy("user_id").agg((F.count(F.lit(1)) + n).alias("reach"))
    return (triggers.join(reach, "user_id", "left").join(near, "product_id")
            .where(F.col("place") <= F.coalesce("reach", F.lit(n))).drop("place", "reach")
            .join(rated, ["user_id", "candidate_id"], "left_anti"))


def candidate_scores(candidates: DataFrame, ratings: DataFrame, recent_n: int = 20,
                     min_sim: float = 0.05, like_above: float = 3.0, edges: DataFrame | None = None,
                     recent: DataFrame | None = None, weights: DataFrame | None = None) -> DataFrame:
    """Score candidates against the user's ``recent_n`` latest rated products:
    ``avg(sim * score) + log10(max(high, 1)) - log10(max(low, 1))`` over recent
    ratings with ``sim(candidate, rated) > min_sim``; ``high`` counts scores
    above ``like_above``. Candidates without such a pair drop out.

    Similarity is symmetric, so ``edges`` may be keyed by either product of a
    pair; when given they must start at the users' recent products. Without them
    only the pairs that scoring needs are counted, from stored ``rating_weights``
    or from ``ratings``."""
    if recent is None:
        recent = recent_user_ratings(ratings, recent_n, drop_null_scores=True)
    recent = recent.select("user_id", F.col("product_id").alias("rated_id"), "score")
    joined = candidates.select("host", "service", "line_no", "user_id", "candidate_id").join(recent, "user_id")
    if edges is None:
        # Counted and scored alike, so made once.
        joined = joined.checkpoint()
        pairs = joined.select(F.col("rated_id").alias("product_id"), F.col("candidate_id").alias("other_id"))
        edges = neighbours.counted_pairs(rating_weights(ratings) if weights is None else weights, pairs).withColumn("sim", _similarity())
    joined = (joined.join(edges.select(F.col("product_id").alias("rated_id"),
                                       F.col("other_id").alias("candidate_id"), "sim"), ["candidate_id", "rated_id"])
              .where(F.col("sim") > min_sim))
    agg = (joined.groupBy("host", "service", "line_no", "candidate_id")
           .agg(F.avg(F.col("sim") * F.col("score")).alias("base"),
                F.count_if(F.col("score") > like_above).alias("high"),
                F.count_if(F.col("score") <= like_above).alias("low")))
    score = (F.col("base") + F.log10(F.greatest(F.col("high"), F.lit(1)))
             - F.log10(F.greatest(F.col("low"), F.lit(1))))
    return agg.select("host", "service", "line_no", "candidate_id", score.alias("score"))


def online_scores(triggers: DataFrame, ratings: DataFrame, n: int = 20, recent_n: int = 20,
                  min_sim: float = 0.05, edges: DataFrame | None = None, weights: DataFrame | None = None) -> DataFrame:
    """Candidates and their scores for each trigger. ``edges`` or ``weights`` hold
    stored similarities, or the ``rating_weights`` that they come from; without
    either they come from ``ratings``."""
    recent = recent_user_ratings(ratings_of(ratings, triggers), recent_n, drop_null_scores=True)
    candidates = unseen_candidates(triggers, ratings, n, edges, weights)
    return candidate_scores(candidates, ratings, recent_n, min_sim, edges=edges, recent=recent, weights=weights)


def prediction_rmse(actual: DataFrame, predicted: DataFrame) -> DataFrame:
    """RMSE of ``predicted(user_id, product_id, prediction)`` against
    ``actual(user_id, product_id, score)`` over their inner join."""
    joined = actual.join(predicted, ["user_id", "product_id"])
    err = F.col("score") - F.col("prediction")
    return joined.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))


def product_mean_predictor(ratings: DataFrame) -> DataFrame:
    """Predict every rated (user, product) pair by the product's mean score."""
    means = ratings.groupBy("product_id").agg(F.avg("score").alias("prediction"))
    pairs = ratings.select("user_id", "product_id").distinct()
    return pairs.join(means, "product_id")


PRODUCT_RATING_COUNTS_SQL = """
SELECT product_id, count(*) AS rating_count FROM product_ratings GROUP BY 1
"""

PRODUCT_MONTHLY_COUNTS_SQL = """
SELECT CAST(strftime(to_timestamp(rated_at), '%Y%m') AS INTEGER) AS year_month, product_id, count(*) AS rating_count
FROM product_ratings GROUP BY 1, 2
"""

PRODUCT_AVERAGE_SCORE_SQL = """
SELECT product_id, avg(score) AS avg_score FROM product_ratings GROUP BY 1
"""

RECENT_USER_RATINGS_SQL = """
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, product_id, score DESC NULLS LAST) AS INTEGER) AS rank,
       product_id, score, rated_at
FROM product_ratings QUALIFY rank <= 20
"""

_SIM_SQL = """
  WITH c AS (SELECT product_id, count(*) AS n FROM product_ratings GROUP BY 1),
  co AS (
    SELECT a.product_id AS a, b.product_id AS b, count(*) AS co_count
    FROM product_ratings a JOIN product_ratings b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY 1, 2
  )
  SELECT co.a AS product_id, co.b AS other_id, co_count, co_count / sqrt(ca.n * cb.n) AS sim
  FROM co JOIN c ca ON co.a = ca.product_id JOIN c cb ON co.b = cb.product_id
"""

ITEM_COOCCURRENCE_SQL = f"""
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY sim DESC, other_id) AS INTEGER) AS rank,
       other_id, co_count, sim
FROM ({_SIM_SQL}) QUALIFY rank <= 10
"""

ITEM_CF_JOB_SQL = f"""
WITH r AS ({ITEM_COOCCURRENCE_SQL})
SELECT product_id, list({{'product_id': other_id, 'score': sim}} ORDER BY rank) AS recs FROM r GROUP BY product_id
"""

PREDICTION_RMSE_SQL = """
WITH a AS (SELECT * FROM product_ratings WHERE score IS NOT NULL),
p AS (SELECT product_id, avg(score) AS prediction FROM a GROUP BY 1),
pairs AS (SELECT DISTINCT user_id, product_id FROM a),
j AS (SELECT a.score, p.prediction FROM a JOIN pairs USING (user_id, product_id) JOIN p USING (product_id))
SELECT count(*) AS n, sqrt(avg((score - prediction) * (score - prediction))) AS rmse FROM j
"""

_TRIGGERS_SQL = """
  SELECT host, service, line_no,
         CAST(parts[1] AS BIGINT) AS user_id, CAST(parts[2] AS BIGINT) AS product_id
  FROM (SELECT host, service, line_no,
               string_split(trim(regexp_extract(line, 'PRODUCT_RATING_PREFIX:([^"]*)', 1), ' \t\n\r'), '|') AS parts
        FROM service_log_lines WHERE contains(line, 'PRODUCT_RATING_PREFIX:'))
  WHERE len(parts) = 4 AND regexp_full_match(parts[1], '[+-]?[0-9]+') AND regexp_full_match(parts[2], '[+-]?[0-9]+')
    AND regexp_full_match(parts[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') AND regexp_full_match(parts[4], '[+-]?[0-9]+')
"""

UNSEEN_CANDIDATES_SQL = f"""
WITH t AS ({_TRIGGERS_SQL}), s AS ({_SIM_SQL}),
c AS (
  SELECT t.host, t.service, t.line_no, t.user_id, s.other_id AS candidate_id, s.sim
  FROM t JOIN s ON s.product_id = t.product_id
  WHERE NOT EXISTS (SELECT 1 FROM product_ratings r WHERE r.user_id = t.user_id AND r.product_id = s.other_id)
)
SELECT host, service, line_no, user_id,
       CAST(row_number() OVER (PARTITION BY host, service, line_no ORDER BY sim DESC, candidate_id) AS INTEGER) AS rank,
       candidate_id, sim
FROM c QUALIFY rank <= 20
"""

CANDIDATE_SCORES_SQL = f"""
WITH cand AS ({UNSEEN_CANDIDATES_SQL}), s AS ({_SIM_SQL}),
recent AS (
  SELECT user_id, product_id AS rated_id, score FROM product_ratings WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, product_id, score DESC) <= 20
),
j AS (
  SELECT cand.host, cand.service, cand.line_no, cand.candidate_id, s.sim, recent.score
  FROM cand JOIN recent ON cand.user_id = recent.user_id
  JOIN s ON s.product_id = cand.candidate_id AND s.other_id = recent.rated_id
  WHERE s.sim > 0.05
)
SELECT host, service, line_no, candidate_id,
       avg(sim * score) + log10(greatest(count(*) FILTER (score > 3), 1)) - log10(greatest(count(*) FILTER (score <= 3), 1)) AS score
FROM j GROUP BY 1, 2, 3, 4
"""


CATEGORY_INTEREST_SQL = """
WITH recent AS (
  SELECT * FROM product_ratings
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, product_id, score DESC NULLS LAST) <= 20
)
SELECT user_id, nullif(trim(string_split(categories, '|')[1]), '') AS category, count(*) AS ratings,
       count(*) FILTER (score > 3) AS liked, max(rated_at) AS last_rated_at
FROM recent LEFT JOIN product_info USING (product_id) GROUP BY 1, 2
"""

_RATER_SIM_SQL = """
  SELECT a.product_id AS a, b.product_id AS b, count(*) AS both_n, any_value(x.n) AS na, any_value(y.n) AS nb,
         both_n * both_n / (na * nb) AS squared
  FROM {rated} a JOIN {rated} b ON a.user_id = b.user_id AND a.product_id <> b.product_id
  JOIN (SELECT product_id, count(*) AS n FROM {rated} GROUP BY 1) x ON x.product_id = a.product_id
  JOIN (SELECT product_id, count(*) AS n FROM {rated} GROUP BY 1) y ON y.product_id = b.product_id
  GROUP BY 1, 2
"""

SHARED_RATERS_SQL = f"""
WITH r AS (SELECT DISTINCT user_id, product_id FROM product_ratings), s AS ({_RATER_SIM_SQL.format(rated="r")})
SELECT a AS product_id, CAST(row_number() OVER (PARTITION BY a ORDER BY squared DESC, b) AS INTEGER) AS rank,
       b AS other_id, both_n AS shared_users, both_n / sqrt(na * nb) AS sim
FROM s QUALIFY rank <= 10
"""

LIST_EVALUATION_SQL = f"""
WITH f AS (SELECT user_id, product_id, min(rated_at) AS t FROM product_ratings GROUP BY 1, 2),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY t DESC, product_id DESC) AS back,
             count(*) OVER (PARTITION BY user_id) AS n FROM f),
r AS (SELECT user_id, product_id FROM o WHERE NOT (back = 1 AND n > 1)),
s AS ({_RATER_SIM_SQL.format(rated="r")}),
l AS (SELECT a, b FROM s QUALIFY row_number() OVER (PARTITION BY a ORDER BY squared DESC, b) <= 10),
q AS (SELECT h.user_id, l.b IS NOT NULL AS hit
      FROM o h JOIN o p ON h.user_id = p.user_id AND h.back = 1 AND p.back = 2
      LEFT JOIN l ON l.a = p.product_id AND l.b = h.product_id)
SELECT count(*) AS users, count(*) FILTER (hit) AS hits, hits / nullif(users, 0) AS hit_rate FROM q
"""
