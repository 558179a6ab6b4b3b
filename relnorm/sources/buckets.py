"""Tables stored in hash buckets, so that a change rewrites only the buckets it touches.

A store is a folder with any number of tables. A row's bucket is the hash of
its table's bucket columns. Changed buckets are written to new folders, and then
one small file is added to ``manifest``, which names each bucket's latest folder.
So all tables change at once: a run that stops earlier leaves them as they
were, and readers of earlier folders are not disturbed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.session import side_by_side

MANIFEST = "version long, name string, bucket int, folder string, schema string"


@dataclass
class Change:
    """New content of some buckets: all rows that these have from now on."""

    name: str
    rows: DataFrame
    by: Sequence[str]
    buckets: Sequence[int] | None = None


@dataclass
class BucketStore:
    """The tables at ``base``; ``count`` buckets each, fixed when the store is made: enough that one fits a task."""

    spark: SparkSession
    base: str
    count: int = 16
    version: int = 0
    folders: dict[str, dict[int, str | None]] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.base = self.base.rstrip("/")

    @classmethod
    def open(cls, spark: SparkSession, base: str, count: int = 16) -> BucketStore:
        """The store at ``base`` as of its last complete change; empty if there is none."""
        store = cls(spark, base, count)
        try:
            entries = spark.read.schema(MANIFEST).parquet(f"{store.base}/manifest").orderBy("version").collect()
        except AnalysisException:
            return store
        for e in entries:
            store._enter(e)
        return store

    def _enter(self, entry: Sequence) -> None:
        self.version, name, bucket, folder, self.schemas[name] = entry
        self.folders.setdefault(name, {})[bucket] = folder

    def bucket(self, by: Sequence[str]) -> Column:
        return F.pmod(F.xxhash64(*by), F.lit(self.count)).cast("int")

    def touched(self, rows: DataFrame, by: Sequence[str]) -> list[int]:
        """The buckets that these rows belong to: at most ``count`` numbers."""
        return sorted(r[0] for r in rows.select(self.bucket(by)).distinct().collect())

    def read(self, name: str, buckets: Sequence[int] | None = None) -> DataFrame:
        """A table's rows, or only those of some buckets."""
        own = self.folders[name]
        paths = [own[b] for b in (own if buckets is None else buckets) if own.get(b)]
        return self.spark.read.schema(self.schemas[name]).parquet(*paths) if paths else self.spark.createDataFrame([], self.schemas[name])

    def apply(self, changes: Sequence[Change]) -> None:
        """Write the changed buckets of all tables, then make them current together."""
        entries = [entry for written in side_by_side(self._write, changes) for entry in written]
        if entries:
            self.spark.createDataFrame(entries, MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.base}/manifest")
            for e in entries:
                self._enter(e)

    def _write(self, change: Change) -> list[tuple]:
        """Write one table's changed buckets to a new folder and return their manifest entries.

        Each task writes its own file to a bucket, which saves a shuffle of all rows.
        """
        folder = f"{self.base}/{change.name}/{uuid.uuid4().hex}"
        change.rows.withColumn("_bucket", self.bucket(change.by)).write.partitionBy("_bucket").parquet(folder, compression="zstd")
        files = self.spark.read.schema(change.rows.schema).parquet(folder).inputFiles()
        filled = {int(f.split("/_bucket=")[1].split("/")[0]) for f in files if "/_bucket=" in f}
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in change.rows.schema)
        return [(self.version + 1, change.name, b, f"{folder}/_bucket={b}" if b in filled else None, schema)
                for b in (range(self.count) if change.buckets is None else change.buckets)]
