"""Epoch-versioned outputs for ``foreachBatch`` sinks.

A micro-batch writes its result to ``<root>/epoch=<n>``, replacing whatever a
failed earlier attempt of the same epoch left there, so a replayed batch
gives the same files (exactly-once output on top of the query checkpoint).
Readers take the newest complete epoch. Epochs older than the last two
written by this same process are removed (the one before the newest stays,
since a replayed batch reads it); epochs left by earlier runs are never
touched. With ``keep_all`` every epoch stays, for outputs that hold updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def folder_names(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders in ``path`` that begin with ``prefix``."""
    fs, folder, _ = _fs(spark, path)
    names = (status.getPath().getName() for status in fs.listStatus(folder) if status.isDirectory())
    return [name for name in names if name.startswith(prefix)]


class VersionedOutput:
    def __init__(self, root: str, keep_all: bool = False):
        self.root = root.rstrip("/")
        self.keep_all = keep_all
        self._written: list[str] = []

    def path(self, epoch: int) -> str:
        return f"{self.root}/epoch={epoch:012d}"

    def write(self, df: DataFrame, epoch: int, fmt: str = "parquet") -> None:
        target = self.path(epoch)
        writer = df.write.mode("overwrite")
        if fmt == "text":
            writer.option("lineSep", "\n").text(target)
        else:
            writer.parquet(target)
        self._forget_older(df.sparkSession, target)

    def _forget_older(self, spark: SparkSession, newest: str) -> None:
        if newest not in self._written:
            self._written.append(newest)
        if self.keep_all:
            return
        while len(self._written) > 2:
            old = self._written.pop(0)
            fs, p, _ = _fs(spark, old)
            fs.delete(p, True)

    def epochs(self, spark: SparkSession) -> list[tuple[int, str]]:
        """Complete epochs, oldest first."""
        fs, root, jvm = _fs(spark, self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("epoch="):
                success = jvm.org.apache.hadoop.fs.Path(status.getPath(), _SUCCESS)
                if fs.exists(success):
                    found.append((int(name.split("=", 1)[1]), status.getPath().toString()))
        return sorted(found)

    def latest_before(self, spark: SparkSession, epoch: int) -> str | None:
        older = [p for e, p in self.epochs(spark) if e < epoch]
        return older[-1] if older else None

    def latest(self, spark: SparkSession) -> str | None:
        all_ = self.epochs(spark)
        return all_[-1][1] if all_ else None
