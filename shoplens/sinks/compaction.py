"""Rewriting a partitioned folder into fewer, larger files."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def partition_bytes(spark: SparkSession, path: str, column: str) -> dict[str, int]:
    """Bytes per ``column=value`` folder, from the file system listing only."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    sizes = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(column + "="):
            sizes[name[len(column) + 1:]] = int(fs.getContentSummary(status.getPath()).getLength())
    return sizes


def compact_partitions(spark: SparkSession, src: str, dst: str, column: str,
                       target_bytes: int = 128 * 1024 * 1024, schema=None) -> DataFrame:
    """Copy ``src`` (partitioned by ``column``) to ``dst`` with about
    ``ceil(partition bytes / target_bytes)`` files per partition, at least one.
    ``src`` is only read, so it stays readable until the copy is complete.

    Rows of a partition are spread over its file count by a hash of the row, and
    every file is numbered, so that each is written by a task of its own. ``schema`` (data and
    partition columns) keeps partition values typed as in the source.
    """
    sizes = partition_bytes(spark, src, column)
    counts = {value: max(1, math.ceil(size / target_bytes)) for value, size in sizes.items()}
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(src)
    plan = spark.createDataFrame(
        [(v, n, end - n) for (v, n), end in zip(counts.items(), accumulate(counts.values()))],
        f"{column}_key string, n_files int, first_file int")
    data_cols = [c for c in df.columns]
    slotted = (df.join(F.broadcast(plan), F.col(column).cast("string") == F.col(f"{column}_key"), "left")
               .withColumn("_file", F.coalesce(F.col("first_file") + F.pmod(
                   F.xxhash64(*[F.col(c) for c in data_cols]), F.col("n_files")), F.lit(0)).cast("int")))
    total = max(1, sum(counts.values()))
    (slotted.repartitionById(total, F.col("_file")).select(*data_cols)
     .write.mode("errorifexists").partitionBy(column).parquet(dst))
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(dst)
