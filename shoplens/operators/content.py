"""Content-based similarity from product tags (exact TF-IDF cosine)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.skew import split_hot_join

# Tags are split on any Unicode white space after '|' becomes a space.
_WHITESPACE = r"(?U)\s+"


def tag_terms(products: DataFrame) -> DataFrame:
    """(product_id, term) per occurrence: tags lower-cased and split on white
    space, '|' counting as a space."""
    text = F.lower(F.regexp_replace(F.col("tags"), r"\|", " "))
    terms = F.filter(F.split(text, _WHITESPACE, -1), lambda t: t != "")
    return products.select("product_id", F.explode(terms).alias("term"))


def tag_tfidf(products: DataFrame) -> DataFrame:
    """tf, idf = ln((N + 1) / (df + 1)) and weight per (product, term); N counts
    every catalogue row, products without tags included."""
    n_docs = products.select(F.count(F.lit(1))).scalar()
    tf = tag_terms(products).groupBy("product_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.ln((n_docs + 1) / (F.col("df") + 1))
    return (tf.join(df, "term")
            .select("product_id", "term", "tf", idf.alias("idf"), (F.col("tf") * idf).alias("weight"), "df"))


def content_similarity(weights: DataFrame, min_sim: float = 0.6, max_items: int = 2048) -> DataFrame:
    """Every ordered pair of different products whose tag vectors have cosine
    strictly above ``min_sim``. Exact, without comparing all pairs.

    Vectors are normalised and each product's terms are ordered from rarest
    to most common. A product's *prefix* is the run of terms before the
    remaining (suffix) norm drops to ``min_sim`` or below. If two products
    share no prefix term of the first, their cosine is at most the suffix
    norm, so candidates are the pairs where a prefix term of one occurs in the
    other. Common terms then only seed pairs for products made mostly of
    them, and a term shared by more than ``max_items`` products is split over
    several tasks. Candidates are scored exactly on all shared terms.
    """
    norms = weights.groupBy("product_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    unit = (weights.join(norms.where(F.col("norm") > 0), "product_id")
            .select("product_id", "term", "df", (F.col("weight") / F.col("norm")).alias("w"))
            .where(F.col("w") != 0))
    later_first = Window.partitionBy("product_id").orderBy(F.col("df").desc(), F.col("term").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    remaining = F.sqrt(F.sum(F.col("w") * F.col("w")).over(later_first))
    prefix = (unit.withColumn("remaining", remaining)
              .where(F.col("remaining") > min_sim - 1e-9).select("product_id", "term"))
    others = unit.select(F.col("product_id").alias("other_id"), "term")
    candidates = (split_hot_join(prefix, others, ["term"], "product_id", max_items)
                  .where(F.col("product_id") != F.col("other_id"))
                  .select("product_id", "other_id").distinct())
    left = unit.select("product_id", "term", F.col("w").alias("wa"))
    right = unit.select(F.col("product_id").alias("other_id"), "term", F.col("w").alias("wb"))
    dots = (candidates.join(left, "product_id").join(right, ["other_id", "term"])
            .groupBy("product_id", "other_id").agg(F.sum(F.col("wa") * F.col("wb")).alias("score")))
    return dots.where(F.col("score") > min_sim).select(
        "product_id", "other_id", F.least(F.col("score"), F.lit(1.0)).alias("score"))


TAG_TFIDF_SQL = """
WITH t AS (
  SELECT product_id, unnest(list_filter(regexp_split_to_array(lower(replace(tags, '|', ' ')), '\\s+'), lambda x: x <> '')) AS term
  FROM product_info
), tf AS (SELECT product_id, term, count(*) AS tf FROM t GROUP BY 1, 2),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY 1)
SELECT product_id, term, tf, ln(((SELECT count(*) FROM product_info) + 1) / (df + 1)) AS idf,
       tf * ln(((SELECT count(*) FROM product_info) + 1) / (df + 1)) AS weight
FROM tf JOIN df USING (term)
"""

CONTENT_SIMILARITY_SQL = f"""
WITH w AS ({TAG_TFIDF_SQL}),
n AS (SELECT product_id, sqrt(sum(weight * weight)) AS norm FROM w GROUP BY 1),
u AS (SELECT w.product_id, term, weight / norm AS x FROM w JOIN n USING (product_id) WHERE norm > 0),
d AS (
  SELECT a.product_id, b.product_id AS other_id, sum(a.x * b.x) AS score
  FROM u a JOIN u b ON a.term = b.term AND a.product_id <> b.product_id GROUP BY 1, 2
)
SELECT product_id, other_id, least(score, 1.0) AS score FROM d WHERE score > 0.6
"""
