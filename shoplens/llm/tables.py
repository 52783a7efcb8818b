"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import run_dir


def stored(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """``df`` written once under the session's checkpoint folder and read back:
    later uses neither compute it again nor depend on a lost executor."""
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_position() -> Column:
    """Where a row stands in a stored table, in the order in which it was written:
    the number of its file in the upper bits, then that of the row."""
    file = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    return F.shiftleft(file, 40) + F.col("_metadata.row_index")
