"""Splitting hot keys of a join whose output grows with the product of sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_hot_join(left: DataFrame, right: DataFrame, keys: list[str], left_item: str,
                   max_items: int = 2048) -> DataFrame:
    """Inner join on ``keys`` where a key with ``n`` right rows is handled by
    ``ceil(n / max_items)`` tasks instead of one.

    The left rows of a hot key are spread over the slices by a hash of
    ``left_item`` and the right rows are repeated once per slice, so each task
    pairs at most about ``max_items`` left rows with the key's right rows.
    Keys below the bound keep a single slice, so ordinary keys cost one extra
    column. The per-key sizes are counted from ``right``.
    """
    sizes = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    # Only hot keys need slices. Spark chooses the join by the table's size.
    hot = sizes.where(F.col("_n") > max_items).select(
        *keys, F.ceil(F.col("_n") / max_items).cast("int").alias("_slices"))
    slices = F.coalesce(F.col("_slices"), F.lit(1))
    salted_left = (left.join(hot, keys, "left")
                   .withColumn("_slice", F.pmod(F.xxhash64(F.col(left_item)), slices).cast("int"))
                   .drop("_slices"))
    salted_right = (right.join(hot, keys, "left")
                    .withColumn("_slice", F.explode(F.sequence(F.lit(0), slices - 1)))
                    .drop("_slices"))
    # The join makes far more rows than it reads, so its input's size must not
    # decide over how many tasks it is spread.
    parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_left, salted_right = (side.repartition(parts, *keys, "_slice") for side in (salted_left, salted_right))
    return salted_left.join(salted_right, [*keys, "_slice"]).drop("_slice")
