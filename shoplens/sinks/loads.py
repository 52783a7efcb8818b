"""Partitioned tables filled by loads that can be run again.

Each load has a folder of its own, ``<path>/<column>=<load>``. A rerun overwrites
it, even by nothing, and leaves the others alone. Any Parquet reader sees the
same rows.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.sinks.files import read_back


def write_load(rows: DataFrame, path: str, column: str, load: str, partition_cols: list[str] | None = None) -> None:
    """Store ``rows`` as all there is of one load, partitioned further by ``partition_cols``."""
    writer = (rows.hint("rebalance", *partition_cols) if partition_cols else rows).drop(column).write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(f"{path.rstrip('/')}/{column}={quote(load)}")


def read_loads(spark: SparkSession, path: str, schema: str, column: str, load: str | None = None) -> DataFrame:
    """The rows of one load, or of all, with the columns of ``schema``, which names
    ``column`` too."""
    rows = read_back(spark, path, schema).select(*StructType.fromDDL(schema).names)
    return rows if load is None else rows.where(F.col(column) == load)
