"""Removing lines that many sites share: menus, notices, footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _key(line: Column) -> Column:
    """Lines count as equal when they differ only in surrounding blanks."""
    return F.xxhash64(F.trim(line))


def widespread_lines(docs: DataFrame, min_sites: int = 10, margin: float = 0.1) -> DataFrame:
    """Keys of the lines found on at least ``min_sites`` distinct sources.

    Each line's sources are counted by a HyperLogLog sketch (error about 1.6 %),
    which merges like a sum. Lines whose estimate lies within ``margin`` of the
    threshold are counted again exactly. A NULL source is a source of its own.
    """
    found = (docs.select(F.coalesce("source", F.lit("")).alias("source"), F.explode(_lines(F.col("text"))).alias("line"))
             .where(F.trim("line") != "").select("source", _key(F.col("line")).alias("line_key")))
    spread = (found.groupBy("line_key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("source", F.lit(12))).alias("sites"))
              .where(F.col("sites") >= min_sites * (1 - margin)))
    sure = spread.where(F.col("sites") > min_sites * (1 + margin)).select("line_key")
    near = spread.where(F.col("sites") <= min_sites * (1 + margin)).select("line_key")
    exact = (found.join(near, "line_key", "left_semi").distinct().groupBy("line_key")
             .agg(F.count(F.lit(1)).alias("sites")).where(F.col("sites") >= min_sites).select("line_key"))
    return sure.union(exact)


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, max_share: float = 0.5) -> DataFrame:
    """``docs`` without its widespread lines, and ``removed_lines`` (long).

    A text of which such lines make up more than ``max_share`` is a copy of a
    page rather than a page with boilerplate. It stays whole, for the removal of
    duplicate documents to judge. NULL and empty texts stay as they are. Other
    columns are kept; one already named ``removed_lines`` is replaced.
    """
    wide = widespread_lines(docs, min_sites)
    lines = docs.select("doc_id", F.explode(F.array_distinct(F.transform(_lines(F.col("text")), _key))).alias("line_key"))
    hits = (lines.join(wide, "line_key").groupBy(F.col("doc_id").alias("_hit_id"))
            .agg(F.collect_set("line_key").alias("_hits")))
    kept = F.filter(_lines(F.col("text")), lambda line: ~F.array_contains("_hits", _key(line)))
    text = F.array_join(kept, "\n")
    share = 1 - F.length(text) / F.length("text")
    cut = F.col("_hits").isNotNull() & (share <= max_share)
    columns = [c for c in docs.columns if c != "removed_lines"]
    return docs.join(hits, F.col("doc_id").eqNullSafe(F.col("_hit_id")), "left").select(
        *[F.when(cut, text).otherwise(F.col("text")).alias(c) if c == "text" else F.col(c) for c in columns],
        F.when(cut, F.size(_lines(F.col("text"))) - F.size(kept)).otherwise(0).cast("long").alias("removed_lines"))
