"""Reading the raw input tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import table_path

ACTION_COLUMNS = [
    "date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
    "click_category_id", "click_product_id", "order_category_ids", "order_product_ids",
    "pay_category_ids", "pay_product_ids", "city_id",
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream, whether ``<name>.parquet`` is one file or
    a folder of part files; files that are added later are picked up in order."""
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path may name a single file, which a stream otherwise refuses.
    return reader.parquet(table_path(data_dir, name)[:-1] + "[t]")
