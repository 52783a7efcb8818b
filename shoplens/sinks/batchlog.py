"""Micro-batch outputs kept as an append-only log.

Batch ``n`` writes only its own rows, into ``<root>/batch_id=n`` (optionally
partitioned further, e.g. by day). A replayed batch overwrites its own folder,
so replays change nothing, and a batch costs what it touches rather than the
size of the table. The table *as of* batch ``n`` is read from the batches up
to ``n``: the newest row per key for running totals, the sum per key for
partial counts.

Partial results are folded now and then into a snapshot beside the log, in
``<root>_folded``. Readers then take the newest snapshot and the batches after it.
Folders of older batches stay until the owner of the storage removes them.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sinks.files import path_exists
from shoplens.sinks.versioned import VersionedTable


def _summed(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


class BatchLog:
    def __init__(self, spark: SparkSession, root: str, schema: str, partition_cols: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_cols = partition_cols or []
        self.folded = VersionedTable(spark, f"{self.root}_folded")

    def write(self, df: DataFrame, batch_id: int) -> None:
        writer = df.write.mode("overwrite")
        if self.partition_cols:
            writer = writer.partitionBy(*self.partition_cols)
        writer.parquet(f"{self.root}/batch_id={batch_id}")

    def rows(self, before: int | None = None, where: F.Column | None = None) -> DataFrame:
        """All logged rows with their ``batch_id`` (optionally only earlier
        batches); ``where`` on partition columns prunes folders."""
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], self.schema + ", batch_id bigint")
        log = self.spark.read.schema(self.schema + ", batch_id bigint").parquet(self.root)
        if before is not None:
            log = log.where(F.col("batch_id") < before)
        if where is not None:
            log = log.where(where)
        return log

    def latest(self, keys: list[str], before: int | None = None, where: F.Column | None = None) -> DataFrame:
        """The newest logged row per key."""
        log = self.rows(before, where)
        values = [c for c in log.columns if c not in keys and c != "batch_id"]
        newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def partial_rows(self, before: int | None = None, where: F.Column | None = None) -> DataFrame:
        """The rows of the newest snapshot and of the batches after it."""
        rows, columns = self.rows(before, where), [x.split()[0] for x in re.split(r",\s*(?![^<]*>)", self.schema)]
        version = self.folded.latest_version(None if before is None else before + 1)
        if version is None:
            return rows.select(*columns)
        snapshot = self.folded.read(version, self.schema)
        return (rows.where(F.col("batch_id") >= version).select(*columns)
                .unionByName((snapshot if where is None else snapshot.where(where)).select(*columns)))

    def fold_rows(self, merge: Callable[[DataFrame], DataFrame], before: int) -> None:
        """Store what ``merge`` makes of all batches before ``before`` as a snapshot.
        Those batches are complete, so a snapshot that exists already is the same."""
        if self.folded.latest_version(before + 1) != before:
            self.folded.write(merge(self.partial_rows(before)), before, self.partition_cols)

    def totals(self, keys: list[str], value: str, before: int | None = None,
               where: F.Column | None = None) -> DataFrame:
        """The sum of the logged partial values per key."""
        return _summed(self.partial_rows(before, where), keys, value)

    def fold(self, keys: list[str], value: str, before: int) -> None:
        """Store the totals of all batches before ``before`` as a snapshot."""
        self.fold_rows(lambda rows: _summed(rows, keys, value), before)

    def latest_groups(self, group_keys: list[str], before: int | None = None) -> DataFrame:
        """All rows of the newest batch that wrote each group."""
        log = self.rows(before)
        newest = log.groupBy(*group_keys).agg(F.max("batch_id").alias("batch_id"))
        return log.join(newest, [*group_keys, "batch_id"], "left_semi").drop("batch_id")
