import numpy as np
import pytest

from shoplens.operators import  ratings as rt
from shoplens.plans import recommend


def test_cooccurrence_example(spark):
    rows = [(u, "A") for u in (1, 2, 3, 4)] + [(1, "B")]
    df = spark.createDataFrame([(u, 1 if p == "A" else 2, 5.0, 0) for u, p in rows],
                               "user_id long, product_id long, score double, rated_at long")
    edges = {(r.product_id, r.other_id): r.sim for r in rt.similarity_edges(df).collect()}
    assert edges == {(1, 2): 0.5, (2, 1): 0.5}


def test_candidate_score_example(spark):
    cands = spark.createDataFrame([("h", "s", 1, 7, 100)], "host string, service string, line_no long, "
                                                            "user_id long, candidate_id long")
    recent = spark.createDataFrame([(7, 1, 5.0), (7, 2, 4.0), (7, 3, 1.0)], "user_id long, product_id long, score double")
    edges = spark.createDataFrame([(1, 100, 0.8), (2, 100, 0.7), (3, 100, 0.6)], "product_id long, other_id long, sim double")
    got = rt.candidate_scores(cands, None, min_sim=0.6, edges=edges, recent=recent).first().score
    assert abs(got - (3.4 + np.log10(2))) < 1e-9


def test_hot_user_split_gives_same_edges(spark, sf001):
    ratings = spark.read.parquet(f"{sf001}/product_ratings.parquet")
    whole = {(r.product_id, r.other_id, r.co_count) for r in rt.similarity_edges(ratings, max_items=10**9).collect()}
    split = {(r.product_id, r.other_id, r.co_count) for r in rt.similarity_edges(ratings, max_items=3).collect()}
    assert split == whole


def test_hot_term_split_gives_same_pairs(spark, sf001):
    from shoplens.operators import content
    weights = content.tag_tfidf(spark.read.parquet(f"{sf001}/product_info.parquet"))
    whole = {(r.product_id, r.other_id) for r in content.content_similarity(weights, 0.6, max_items=10**9).collect()}
    split = {(r.product_id, r.other_id) for r in content.content_similarity(weights, 0.6, max_items=2).collect()}
    assert split == whole and whole


def test_repeated_ratings_count_once_when_distinct(spark):
    rows = spark.createDataFrame([(1, 10), (1, 10), (1, 20), (2, 10)], "user_id long, product_id long")
    assert {r.co_count for r in rt.item_cooccurrence_similarity(rows).collect()} == {2}
    assert {(r.co_count, round(r.sim, 6)) for r in rt.item_cooccurrence_similarity(rows, distinct=True).collect()} == {(1, round(0.5 ** 0.5, 6))}


def crowd(spark):
    """Made-up ratings: few products, some repeats, a user who rated nearly all and rows without a user."""
    rng = np.random.default_rng(3)
    rows = [(int(u), int(p)) for u, p in zip(rng.integers(0, 40, 500), rng.zipf(1.3, 500) % 90)]
    rows += [(99, p) for p in range(85)] + [(None, 5), (None, 6)]
    return spark.createDataFrame(rows, "user_id long, product_id long")


def test_unseen_candidates_need_no_stored_pairs(spark):
    ratings = crowd(spark)
    asked = [("h", "s", i, u, p) for i, (u, p) in enumerate([(1, 2), (99, 3), (99, 89), (1000, 4), (2, 2), (3, 12345)])]
    triggers = spark.createDataFrame(asked, "host string, service string, line_no long, user_id long, product_id long")
    got = {tuple(r) for r in rt.unseen_candidates(triggers, ratings, 5).collect()}
    assert got == {tuple(r) for r in rt.unseen_candidates(triggers, ratings, 5, rt.similarity_edges(ratings)).collect()} and got


def test_scores_without_stored_pairs(spark, sf001):
    ratings = spark.read.parquet(f"{sf001}/product_ratings.parquet")
    triggers = recommend.extract_ratings(spark.read.parquet(f"{sf001}/service_log_lines.parquet"))
    counted, stored = ({(r.host, r.service, r.line_no, r.candidate_id): round(r.score, 9) for r in rt.online_scores(triggers, ratings, edges=edges).collect()}
                       for edges in (None, rt.similarity_edges(ratings)))
    assert counted == stored and counted


def test_neighbours_are_the_best_of_all_pairs(spark, monkeypatch):
    from shoplens.operators import neighbours
    ratings = crowd(spark)
    want = {tuple(r) for r in rt.top_similar(rt.similarity_edges(ratings), 7).collect()}
    assert {tuple(r) for r in rt.item_cooccurrence_similarity(ratings, 7).collect()} == want
    cell = neighbours._cells(rt.rating_weights(ratings), None).where("block = 0 and part = 0").toArrow()
    counted = []
    for pairs in (1 << 20, 50):  # also when one product's pairs are more than a task takes at once
        monkeypatch.setattr(neighbours, "PAIRS", pairs)
        counted.append([(p, place.tolist(), co.tolist()) for p, _, place, co in neighbours._Cell(cell).counts()])
    assert counted[0] == counted[1] and len(counted[0]) > 10


def test_stored_lists_are_the_best_of_all_pairs(spark, sf001):
    ratings = spark.read.parquet(f"{sf001}/product_ratings.parquet")
    want = {}
    for r in sorted(rt.similarity_edges(ratings).collect(), key=lambda r: (-r.sim, r.other_id)):
        want.setdefault(r.product_id, []).append((r.other_id, r.sim))
    got = {r.product_id: [tuple(e) for e in r.recs] for r in recommend.item_cf_recommender_job(spark, sf001).collect()}
    assert got == {product: best[:10] for product, best in want.items()}


@pytest.mark.parametrize("job", [recommend.item_list_evaluation_job, recommend.unseen_candidates, recommend.candidate_scores, recommend.item_cooccurrence_similarity, recommend.shared_rater_similarity])
def test_pairs_of_products_are_not_shuffled(spark, sf001, job):
    """Ratings travel in lists per user; of the pairs of products only the best do."""
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [a#" not in plan and "GroupsInArrow" in plan
