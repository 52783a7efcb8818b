"""The corpus operations over stored tables, with the settings for regular runs.

Each job takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet`` whole
and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    boilerplate, interpolation, licenses, mixing, packing, phrases, pseudonyms, quality, shingle_join, url_filter,
    vector_dedup, windows)
from shoplens.sources.tables import read_table


# Which parts of the web to take, by host and path; the longest fitting rule wins.
PAGE_RULES = [
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more sources share."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return boilerplate.remove_boilerplate(docs)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a corpus mixed by the square roots of source sizes."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their group of near copies: five-word shingles, Jaccard 0.75."""
    return shingle_join.similar_text_components(read_table(spark, data_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal data replaced. The key is the session's setting
    ``spark.shoplens.pseudonym.key``; without one, a fixed key for trial runs."""
    key = spark.conf.get("spark.shoplens.pseudonym.key", "trial")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, key)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 2,048 tokens,
    with a checksum of its token ids."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors with their number of near duplicates and their group (cosine 0.93)."""
    return vector_dedup.near_vectors(read_table(spark, data_dir, "embeddings"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take each page, by ``PAGE_RULES`` and then by its host's record."""
    return url_filter.judge_pages(read_table(spark, data_dir, "pages"), PAGE_RULES, max_blocked=0.25)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts, perplexity and whether it is good enough to keep."""
    return quality.judge_quality(read_table(spark, data_dir, "documents"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document. A fifth of them, chosen by a checksum of
    the id, is held out: comparing the two parts shows how well the model carries over."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return interpolation.score_texts(read_table(spark, data_dir, "documents"), held_out)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of documents that state a license, and which."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language, from 30 occurrences on."""
    return phrases.find_phrases(read_table(spark, data_dir, "documents"))


def filled_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in windows of 2,048 tokens that
    have hardly any padding, with a checksum of its token ids."""
    filled = windows.fill_windows(read_table(spark, data_dir, "documents"))
    return filled.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
