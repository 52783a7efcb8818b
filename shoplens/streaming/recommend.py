"""Online recommendations driven by rating events in the service logs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators import ratings as rt
from shoplens.sinks.batchlog import BatchLog
from shoplens.sources.service_logs import rating_log_extract
from shoplens.streaming.runner import FOLD_EVERY, run_until_done

RATING_SCHEMA = "user_id bigint, product_id bigint, score double, rated_at bigint"
RECS_SCHEMA = "user_id bigint, recs array<struct<product_id:bigint,score:double>>"


def keep_recent_ratings(spark: SparkSession, rating_stream: DataFrame, out: str, n: int = 20,
                        fold_every: int = FOLD_EVERY, trigger: str | None = None) -> DataFrame:
    """Each user's ``n`` latest ratings, kept current as ratings arrive.

    A batch stores the latest of its own ratings only. As the latest of all are
    among them, readers need these few rows and never the ratings themselves; now
    and then they are folded into at most ``n`` rows per user. Neither the order
    of arrival nor the cut into batches changes the lists.
    """
    log = BatchLog(spark, f"{out}/recent_ratings", RATING_SCHEMA)

    def latest(ratings: DataFrame) -> DataFrame:
        return rt.recent_user_ratings(ratings, n)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % fold_every == 0:
            log.fold_rows(lambda rows: latest(rows).drop("rank"), batch_id)
        log.write(latest(batch).drop("rank"), batch_id)

    run_until_done(rating_stream, f"{out}/_checkpoint", handler=handle, output_mode="append", trigger=trigger)
    return latest(log.partial_rows())


def latest_triggers(events: DataFrame) -> DataFrame:
    """Each user's last rating event (by rating time, then log position)."""
    w = Window.partitionBy("user_id").orderBy(F.col("rated_ts").desc(), F.col("host").desc(),
                                              F.col("service").desc(), F.col("line_no").desc())
    return events.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def recommendation_lists(triggers: DataFrame, ratings: DataFrame, n: int = 20, recent_n: int = 20,
                         min_sim: float = 0.05, edges: DataFrame | None = None,
                         weights: DataFrame | None = None) -> DataFrame:
    """Best-first list of scored candidates for each trigger's user."""
    scores = rt.online_scores(triggers, ratings, n, recent_n, min_sim, edges, weights)
    owners = triggers.select("host", "service", "line_no", "user_id")
    ranked = (scores.join(owners, ["host", "service", "line_no"])
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("candidate_id")))))
    return rt.ranked_lists(ranked, "user_id", "candidate_id", "score")


def online_recommendations(spark: SparkSession, line_stream: DataFrame, ratings: Callable[[], DataFrame],
                           edges: DataFrame | None, out: str,
                           n: int = 20, recent_n: int = 20, min_sim: float = 0.05,
                           trigger: str | None = None, weights: DataFrame | None = None) -> DataFrame:
    """For every micro-batch of log lines: take each user's last rating event,
    find the unseen products most similar to the rated one, score them
    against the user's recent ratings and replace the user's stored list.
    ``edges`` holds the stored similarities, or ``weights`` the stored
    ``rating_weights`` that give them, which do not grow with the pairs of
    products. ``ratings`` opens the ratings anew
    for each batch, so that new ones count.
    Lists are logged per batch; readers take each user's newest list."""
    log = BatchLog(spark, f"{out}/user_recs", RECS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        triggers = latest_triggers(rating_log_extract(batch))
        log.write(recommendation_lists(triggers, ratings(), n, recent_n, min_sim, edges, weights), batch_id)
    run_until_done(line_stream, f"{out}/_checkpoint", handler=handle, output_mode="append",
                   trigger=trigger)
    return log.latest(["user_id"])
