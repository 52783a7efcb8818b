"""Interleaving sources so that every stretch of the corpus has the target mix.

Each source is cut into blocks of equal size. With integer weights that add up
to ``m``, a source of weight ``w`` sends ``w`` blocks in every cycle of ``m``
slots; its block ``j`` (from 0) is released at slot ``floor(j*m/w)`` and due by
``ceil((j+1)*m/w)``. Giving each slot to the released block that is due first
meets all deadlines, so no source is ever a whole block ahead or behind. When a
source runs out, the others share its slots in proportion. The schedule of a
cycle depends only on which sources are left, so there are at most two for each
source, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows whose sizes one task adds up in order.
GROUP_ROWS = 20_000

# The order in which one cycle serves the sources: at each slot, the index of the
# released block with the earliest deadline (ties: the first source).
SCHEDULE = """
aggregate(sequence(0L, slots - 1), named_struct('done', transform(quotas, q -> 0L), 'picked', cast(array() as array<int>)),
  (state, slot) -> aggregate(
    array(array_min(transform(state.done, (d, i) ->
      if(d < quotas[i] and d * slots div quotas[i] <= slot,
         named_struct('due', ((d + 1) * slots + quotas[i] - 1) div quotas[i], 'who', i), null))).who),
    state,
    (before, who) -> named_struct('done', transform(before.done, (d, i) -> if(i = who, d + 1, d)),
                                  'picked', concat(before.picked, array(who)))),
  state -> state.picked)
"""


def source_blocks(docs: DataFrame, block_size: int) -> DataFrame:
    """``doc_id, source, size, text_key, block``: the block of its source in
    which each document starts. A source's documents stand in an order that
    depends only on their ids and texts. Sizes are added up within groups and
    then over groups, so a large source is never one task."""
    groups = docs.count() // GROUP_ROWS + 1
    size = F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1)).cast("long")
    rows = docs.select("doc_id", "source", size.alias("size"), F.xxhash64("text").alias("text_key"),
                       F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("group"))
    within = Window.partitionBy("source", "group").orderBy(F.xxhash64("doc_id"), "doc_id", "size", "text_key")
    above = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("source", "group").agg(F.sum("size").alias("total"))
              .select(F.col("source").alias("_source"), F.col("group").alias("_group"),
                      F.coalesce(F.sum("total").over(above), F.lit(0)).alias("before")))
    return (rows.withColumn("upto", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
            .join(before, F.col("source").eqNullSafe(F.col("_source")) & (F.col("group") == F.col("_group")))
            .select("doc_id", "source", "size", "text_key",
                    F.floor((F.col("before") + F.col("upto") - F.col("size")) / block_size).alias("block")))


def mix_sources(docs: DataFrame, weights: Mapping[str, int] | None = None, block_size: int = 20_000,
                resolution: int = 1000) -> DataFrame:
    """``doc_id, source, size, text_key, block, position``: the place of every
    document in the mixed corpus. ``position`` (long) numbers the blocks; all
    documents of a block share it.

    ``weights`` gives positive whole numbers by source; a source it doesn't name
    weighs 1. Without it, a source's weight is the square root of its size, as a
    share of about ``resolution``, which lifts small sources. A NULL source is a
    source of its own. Every row is placed, and an empty table gives no rows.
    """
    blocks = source_blocks(docs, block_size)
    sources = blocks.groupBy("source").agg((F.max("block") + 1).alias("blocks"), F.sum("size").alias("total"))
    if weights is None:
        share = F.sqrt("total") / F.sum(F.sqrt("total")).over(Window.partitionBy())
        weight = F.greatest(F.round(share * resolution), F.lit(1))
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None)
        weight = F.coalesce(named[F.col("source")], F.lit(1)) if weights else F.lit(1)
    # One row that lists the sources; their number is a setting, not data.
    listed = (sources.select("source", "blocks", weight.cast("long").alias("weight"))
              .groupBy().agg(F.sort_array(F.collect_list(F.struct("source", "blocks", "weight"))).alias("sources")))
    phases = (listed.withColumn("starts", F.expr(
        "array_sort(array_distinct(flatten(transform(sources, s -> array(0L, s.blocks div s.weight, s.blocks div s.weight + 1)))))"))
        .select("sources", "starts", F.posexplode("starts").alias("i", "start"))
        .withColumn("quotas", F.expr("transform(sources, s -> greatest(0L, least(s.weight, s.blocks - start * s.weight)))"))
        .withColumn("slots", F.expr("aggregate(quotas, 0L, (a, q) -> a + q)")).where("slots > 0")
        .withColumn("first", F.coalesce(F.sum(F.expr("(starts[i + 1] - start) * slots")).over(
            Window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    served = phases.select("sources", "start", "first", "slots", F.posexplode(F.expr(SCHEDULE)).alias("slot", "who"))
    turn = F.row_number().over(Window.partitionBy("start", "who").orderBy("slot")) - 1
    served = served.select(F.expr("sources[who].source").alias("_source"), "start", "first", "slots", "slot", turn.alias("turn"))
    per_source = listed.select("sources", F.expr("array_sort(array_distinct(flatten(transform(sources, "
                               "s -> array(0L, s.blocks div s.weight, s.blocks div s.weight + 1)))))").alias("starts"))
    per_source = per_source.select("starts", F.explode("sources").alias("s")).select(
        F.col("s.source").alias("_name"), F.col("s.weight").alias("weight"), "starts")
    placed = (blocks.join(per_source, F.col("source").eqNullSafe(F.col("_name")))
              .withColumn("cycle", F.expr("block div weight")).withColumn("turn_of", F.expr("block % weight"))
              .withColumn("phase", F.expr("array_max(filter(starts, s -> s <= cycle))")))
    return placed.join(served, F.col("source").eqNullSafe(F.col("_source")) & (F.col("phase") == F.col("start"))
                       & (F.col("turn_of") == F.col("turn"))).select(
        "doc_id", "source", "size", "text_key", "block",
        (F.col("first") + (F.col("cycle") - F.col("start")) * F.col("slots") + F.col("slot")).alias("position"))


def mixed_corpus(docs: DataFrame, weights: Mapping[str, int] | None = None, **settings) -> DataFrame:
    """``docs`` with all its columns, sorted into the mixed order."""
    order = mix_sources(docs, weights, **settings).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("source").alias("_from"), "position")
    order = order.dropDuplicates(["_id", "_key", "_from"]).withColumnRenamed("position", "_position")
    same = (F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
            & F.col("source").eqNullSafe(F.col("_from")))
    return docs.join(order, same).sort("_position", F.xxhash64("doc_id")).select(*docs.columns)
