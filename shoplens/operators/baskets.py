"""Categories that are paid for together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import integer_list


def paid_baskets(actions: DataFrame) -> DataFrame:
    """``session_id, items``: the distinct categories each session paid for."""
    paid = actions.select("session_id", F.explode(integer_list(F.col("pay_category_ids"))).alias("item"))
    return paid.groupBy("session_id").agg(F.collect_set("item").alias("items"))


def basket_rules(baskets: DataFrame, share: int = 500, at_least: int = 3) -> DataFrame:
    """Rules ``antecedent -> consequent`` from every set of two or more items that
    one basket in ``share``, and no fewer than ``at_least``, holds as a whole."""
    baskets = baskets.select("items").persist()
    total = baskets.count()
    needed = max(at_least, -(-total // share))
    # Half a basket less than needed, so that rounding cannot ask for one more.
    support = min((needed - 0.5) / max(total, 1), 1.0)
    found = baskets if total >= needed else baskets.limit(0)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=0.0).fit(found)
    rules = model.associationRules.select(
        F.array_join(F.sort_array("antecedent"), ",").alias("antecedent"), F.get("consequent", 0).alias("consequent"),
        F.round(F.col("support") * total).cast("bigint").alias("baskets"), "confidence", "lift")
    baskets.unpersist()
    return rules
