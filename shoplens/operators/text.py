"""Token frequencies with salting for very frequent tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tokens(docs: DataFrame, text_col: str = "text", key_col: str = "doc_id") -> DataFrame:
    """(key, position, token) for the pieces of ``text`` split on U+0020;
    empty pieces are skipped, other white space stays inside tokens."""
    return (docs.select(key_col, F.posexplode(F.split(F.col(text_col), " ", -1)).alias("pos", "token"))
            .where(F.col("token") != ""))


def salted_token_count(docs: DataFrame, salts: int = 10, text_col: str = "text",
                       key_col: str = "doc_id") -> DataFrame:
    """Token counts in two stages: first per (token, salt), so a very frequent
    token is counted by ``salts`` tasks; then the partial counts are summed per
    token. The salt is the reading task's number, so each task sends one row per
    token."""
    salted = tokens(docs, text_col, key_col).withColumn("salt", F.spark_partition_id() % salts)
    partial = salted.groupBy("token", "salt").agg(F.count(F.lit(1)).alias("n"))
    return partial.groupBy("token").agg(F.sum("n").cast("bigint").alias("token_count"))


def plain_token_count(docs: DataFrame, text_col: str = "text", key_col: str = "doc_id") -> DataFrame:
    return tokens(docs, text_col, key_col).groupBy("token").agg(F.count(F.lit(1)).alias("token_count"))


SALTED_TOKEN_COUNT_SQL = """
SELECT token, count(*) AS token_count
FROM (SELECT unnest(string_split(text, ' ')) AS token FROM documents) WHERE token <> '' GROUP BY 1
"""
