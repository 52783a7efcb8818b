"""Connected components of a link table, by repeated Spark jobs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """``(id, component_id)`` for every id in ``links(a, b)``: the smallest id
    that links reach. Ids without links, and links with a NULL end, give no row.

    Large-star and small-star steps take turns: each node's larger, then its
    smaller neighbours are re-linked to the smallest id around it, until every
    component is a star. Rounds grow with the logarithm of the longest path.
    Each round's links are checkpointed, so lost executors cost one round. A
    node with very many links is an aggregate and a join, not one task's list.
    """
    edges = (links.where("a is not null and b is not null and a != b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    for _ in range(max_rounds):
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a != b").union(low.select("a", "low")).distinct().checkpoint())
        done = small.join(small.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()
        if done and small.groupBy("a").count().where("count > 1").isEmpty():
            roots = small.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
            return small.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(roots)
        edges = small
    raise RuntimeError(f"components not settled after {max_rounds} rounds")


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that links ``(a, b)`` reach from each of ``n`` indexes."""
    low = np.arange(n)
    while True:
        before = low.copy()
        np.minimum.at(low, a, low[b])
        np.minimum.at(low, b, low[a])
        low = low[low]
        if (low == before).all():
            return low
