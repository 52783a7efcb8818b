"""Tables kept as numbered versions: a writer never overwrites what it reads.

A version is a folder ``<root>/v<number>``; the newest complete one is the one
with the highest number that has a ``_SUCCESS`` marker. Writing version ``n``
again (a replayed micro-batch) rebuilds it from version ``n - 1``, so replays
change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.sinks.files import list_children, path_exists


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, version: int) -> str:
        return f"{self.root}/v{version:09d}"

    def _numbers(self) -> list[int]:
        return sorted(int(n[1:]) for n in list_children(self.spark, self.root) if n.startswith("v") and n[1:].isdigit())

    def _complete(self, version: int) -> bool:
        return path_exists(self.spark, f"{self.path(version)}/_SUCCESS")

    def versions(self) -> list[int]:
        return [v for v in self._numbers() if self._complete(v)]

    def latest_version(self, before: int | None = None) -> int | None:
        candidates = (v for v in reversed(self._numbers()) if before is None or v < before)
        return next(filter(self._complete, candidates), None)

    def read(self, version: int | None = None, schema=None) -> DataFrame | None:
        version = self.latest_version() if version is None else version
        if version is None:
            return None
        reader = self.spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path(version))

    def read_before(self, version: int) -> DataFrame | None:
        prior = self.latest_version(before=version)
        return None if prior is None else self.read(prior)

    def publish(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return it read back."""
        version = 1 + max(self._numbers(), default=0)
        self.write(df, version)
        return self.read(version)

    def write(self, df: DataFrame, version: int, partition_cols: list[str] | None = None) -> None:
        writer = df.write.mode("overwrite").format(self.fmt)
        if partition_cols:
            writer = writer.partitionBy(*partition_cols)
        writer.save(self.path(version))
