"""Recommendation jobs: popularity, item-based CF, content, ALS, online scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators import content, factors, ratings as rt
from shoplens.session import store_dir, use_utc
from shoplens.sinks.versioned import VersionedTable
from shoplens.sources import commerce as src
from shoplens.sources.service_logs import rating_log_extract as extract_ratings
from shoplens.sources.tables import read_table


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "product_ratings")


def _stored(spark: SparkSession, df: DataFrame, name: str, store: str | None) -> DataFrame:
    """Replace a stored collection by its next version and return it read back."""
    return VersionedTable(spark, store_dir(spark, name, store)).publish(df)


def product_catalog_load(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Catalogue for the recommender, replacing the stored product collection."""
    use_utc(spark)
    return _stored(spark, src.product_catalog_load(read_table(spark, data_dir, "product_info")), "products", store)


def rating_load(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Ratings with typed times, replacing the stored rating collection."""
    return _stored(spark, src.rating_load(_ratings(spark, data_dir)), "ratings", store)


def product_rating_counts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Ratings per product, most rated first; replaces the stored most-rated collection."""
    result = rt.product_rating_counts(_ratings(spark, data_dir))
    return _stored(spark, result, "rate_more_products", store).orderBy(F.col("rating_count").desc(), "product_id")


def product_monthly_counts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Ratings per month and product, newest month and most rated first; replaces the stored collection."""
    result = rt.product_monthly_counts(_ratings(spark, data_dir))
    return _stored(spark, result, "rate_more_recently_products", store).orderBy(
        F.col("year_month").desc(), F.col("rating_count").desc(), "product_id")


def product_average_score(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Mean score per product, best first; also replaces the stored best-average collection."""
    result = rt.product_average_score(_ratings(spark, data_dir))
    return _stored(spark, result, "average_products", store).orderBy(F.col("avg_score").desc_nulls_last(), "product_id")


def recent_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's 20 latest ratings, the short-term interest online scoring uses."""
    return rt.recent_user_ratings(_ratings(spark, data_dir), 20)


def item_cooccurrence_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most co-rated products per product, with co-occurrence counts and normalised similarity."""
    return rt.item_cooccurrence_similarity(_ratings(spark, data_dir), 10)


def item_cf_recommender_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Ten most co-rated products per product as one best-first list,
    replacing the stored item-based recommendation collection."""
    ranked = rt.item_cooccurrence_similarity(_ratings(spark, data_dir), 10)
    lists = rt.ranked_lists(ranked, "product_id", "other_id", "sim")
    return _stored(spark, lists, "item_cf_recs", store)


def rating_log_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating events (user, product, score, time) carried by service log lines."""
    use_utc(spark)
    return extract_ratings(read_table(spark, data_dir, "service_log_lines"))


def unseen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each logged rating, the 20 most similar products the user never rated."""
    triggers = extract_ratings(read_table(spark, data_dir, "service_log_lines"))
    return rt.unseen_candidates(triggers, _ratings(spark, data_dir), 20)


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online scores of each logged rating's candidates against the user's
    20 latest ratings."""
    ratings = _ratings(spark, data_dir)
    triggers = extract_ratings(read_table(spark, data_dir, "service_log_lines"))
    return rt.online_scores(triggers, ratings, n=20, recent_n=20, min_sim=0.05)


def prediction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the per-product mean score as a predictor of the ratings."""
    actual = src.scored_ratings(_ratings(spark, data_dir))
    return rt.prediction_rmse(actual, rt.product_mean_predictor(actual))


def tag_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight of every tag term of every product over the catalogue."""
    use_utc(spark)
    return content.tag_tfidf(read_table(spark, data_dir, "product_info")).select(
        "product_id", "term", "tf", "idf", "weight")


def content_similarity(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Product pairs with tag TF-IDF cosine above 0.6; also replaces the stored
    content-based collection of best-first lists."""
    use_utc(spark)
    pairs = content.content_similarity(content.tag_tfidf(read_table(spark, data_dir, "product_info")), 0.6)
    pairs = _stored(spark, pairs, "content_pairs", store)
    ranked = pairs.withColumn("rank", F.row_number().over(
        Window.partitionBy("product_id").orderBy(F.col("score").desc(), F.col("other_id"))))
    _stored(spark, rt.ranked_lists(ranked, "product_id", "other_id", "score"), "content_recs", store)
    return pairs


def als_user_recs(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Explicit ALS (rank 5, 10 iterations, reg 0.001): each user's top 20
    products. Stores the user lists and the product factor similarities."""
    scored = src.scored_ratings(_ratings(spark, data_dir))
    model, users, products, indexed = factors.train_als(scored, 5, 10, 0.001)
    recs = factors.user_recommendations(model, users, products, 20)
    stored = _stored(spark, recs, "user_recs_rows", store)
    _stored(spark, rt.ranked_lists(stored, "user_id", "product_id", "score"), "user_recs", store)
    _stored(spark, factors.factor_similarity(factors.product_factors(model, products), 0.6), "product_sims", store)
    indexed.unpersist()
    return stored


def factor_similarity(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Product pairs whose ALS factor cosine exceeds 0.6, replacing the stored
    product similarity collection."""
    scored = src.scored_ratings(_ratings(spark, data_dir))
    model, _, products, indexed = factors.train_als(scored, 5, 10, 0.001)
    sims = factors.factor_similarity(factors.product_factors(model, products), 0.6)
    result = _stored(spark, sims, "product_sims", store)
    indexed.unpersist()
    return result


def als_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and regularisation chosen by validation RMSE on an 80/20 split."""
    return factors.als_grid_search(src.scored_ratings(_ratings(spark, data_dir)))


def shared_rater_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most similar products per product by the number of users who rated both."""
    return rt.top_by_raters(_ratings(spark, data_dir))


def item_list_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the list of the product rated before shows each user's last rated product."""
    return rt.list_evaluation(_ratings(spark, data_dir))
