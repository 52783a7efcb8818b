"""File and table writers used by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def read_back(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read written output with its known schema, so partitioned output with
    no rows (no files to infer from) reads as an empty frame."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(path)


def append_report(df: DataFrame, path: str, task_id: str, fmt: str = "parquet") -> DataFrame:
    """Append a result to a report table, each row stamped with the run's task
    id. Returns the run's rows as stored."""
    stamped = df.withColumn("task_id", F.lit(task_id))
    stamped.write.mode("append").format(fmt).save(path)
    return read_back(df.sparkSession, path, stamped.schema, fmt).where(F.col("task_id") == task_id).drop("task_id")


def jdbc_report_append(df: DataFrame, url: str, table: str, task_id: str | None = None,
                       properties: dict | None = None, batch_size: int = 500) -> None:
    """Append a report to a JDBC table in batches, optionally stamped with a task id."""
    if task_id is not None:
        df = df.withColumn("task_id", F.lit(task_id))
    opts = dict(properties or {})
    opts["batchsize"] = str(batch_size)
    df.write.mode("append").jdbc(url, table, properties=opts)


def external_table_scan(spark: SparkSession, fmt: str, options: dict, schema=None) -> DataFrame:
    """Typed read of an external table (JDBC, files, or any installed connector)."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load()
    return df.to(schema) if schema is not None and hasattr(df, "to") else df
