"""Versioned result tables maintained by streaming micro-batches.

Micro-batch ``n`` writes ``<root>/epoch=<n>``, derived only from its own input
and the latest version below ``n``. A micro-batch replayed after a failure
therefore rewrites the same version, which makes the sink idempotent and the
whole stream exactly-once together with the query's checkpoint.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_EPOCH = re.compile(r"^epoch=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, root: str) -> list[int]:
    """Completed versions under ``root``, ascending."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = _EPOCH.match(st.getPath().getName())
        if m and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def latest_before(spark: SparkSession, root: str, epoch: int | None = None) -> int | None:
    vs = [v for v in versions(spark, root) if epoch is None or v < epoch]
    return vs[-1] if vs else None


def read_version(spark: SparkSession, root: str, epoch: int) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/epoch={epoch}")


def write_version(df: DataFrame, root: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/epoch={epoch}")


def read_latest(spark: SparkSession, root: str, empty_schema: str) -> DataFrame:
    v = latest_before(spark, root)
    if v is None:
        return spark.createDataFrame([], empty_schema)
    return read_version(spark, root, v)


class VersionLog:
    """Versions written by one run of a stream, so the run can drop its own old ones.

    Only versions this run wrote are ever removed, and the newest ``keep`` of
    them stay, so a replayed micro-batch still finds the version before it.
    """

    def __init__(self, root: str, keep: int = 2):
        self.root = root.rstrip("/")
        self.keep = max(int(keep), 2)
        self.written: list[int] = []

    def write(self, df: DataFrame, epoch: int) -> None:
        write_version(df, self.root, epoch)
        if epoch not in self.written:
            self.written.append(epoch)
        self._prune(df.sparkSession)

    def _prune(self, spark: SparkSession) -> None:
        old = sorted(self.written)[: -self.keep]
        for epoch in old:
            p, fs = _fs(spark, f"{self.root}/epoch={epoch}")
            fs.delete(p, True)
            self.written.remove(epoch)
