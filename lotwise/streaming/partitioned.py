"""A keyed table that a stream updates, rewriting only the parts it touches.

Rows are dealt to a fixed number of buckets by a hash of their key. A batch
writes new versions of the buckets that it has rows for, as one epoch; every
other bucket keeps the version of an earlier epoch. A replayed batch starts from
the epochs before its own and replaces what it wrote, so nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.streaming.versioned import VersionedOutput, folder_names

BUCKET = "_bucket"


class PartitionedTable:
    def __init__(self, root: str, key: str, buckets: int = 32):
        self.epochs = VersionedOutput(root, keep_all=True)
        self.bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
        self.buckets = buckets

    def _versions(self, spark: SparkSession, before: int | None = None) -> dict[int, str]:
        """The folder that holds each bucket's newest version."""
        found: dict[int, str] = {}
        for epoch, path in reversed(self.epochs.epochs(spark)):
            if before is None or epoch < before:
                for name in folder_names(spark, path, f"{BUCKET}="):
                    found.setdefault(int(name.split("=")[1]), f"{path}/{name}")
            if len(found) == self.buckets:
                break
        return found

    def merge(self, batch: DataFrame, epoch: int, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Put the batch into its buckets: ``combine`` makes their rows of the old and new ones.

        ``combine`` must keep at least one row of every key.
        """
        spark = batch.sparkSession
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            versions = self._versions(spark, epoch)
            touched = [row[0] for row in batch.select(self.bucket).distinct().collect()]
            stored = [versions[bucket] for bucket in touched if bucket in versions]
            rows = batch
            if stored:
                rows = spark.read.parquet(*stored).unionByName(batch, allowMissingColumns=True)
            merged = combine(rows).withColumn(BUCKET, self.bucket).repartition(BUCKET)
            merged.write.mode("overwrite").partitionBy(BUCKET).parquet(self.epochs.path(epoch))
        finally:
            batch.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        paths = list(self._versions(spark).values())
        if not paths:
            raise RuntimeError(f"no complete output under {self.epochs.root}")
        return spark.read.parquet(*paths)
