"""Managed tables on a shared file system, without a table format.

Delta and Iceberg are not assumed, so merges are expressed as joins and their
results published as new folders:

* versioned tables (upserts, patches): every write is a complete new version
  ``<root>/<table>/version=<n>``; readers take the highest committed version,
  so a job never overwrites the folder it is reading;
* ledgers (appends): every append is a new segment ``<root>/<table>/segment=<n>``
  holding only rows whose key is not yet present; the ledger is the union of
  its segments, so old data is never rewritten.

The root must be a folder every executor can reach.  ``store_root`` takes it
from the session: ``revlens.store.dir`` when set, else ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "revlens.store.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def store_root(spark: SparkSession) -> str:
    """Shared folder for managed tables, read from the session configuration."""
    root = _conf(spark, STORE_CONF) or _conf(spark, "spark.checkpoint.dir")
    if not root:
        raise RuntimeError(f"set {STORE_CONF} or spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def require_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the cluster's configured checkpoint folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        configured = _conf(spark, "spark.checkpoint.dir")
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set")
        spark.sparkContext.setCheckpointDir(configured)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder, dropping its lineage.

    Used by iterative jobs so that a lost executor recomputes from the last
    checkpoint instead of replaying every iteration.
    """
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _numbered(spark: SparkSession, path: str, prefix: str, committed: bool = True) -> list[int]:
    """Numbers of the ``prefix=<n>`` sub-folders of ``path``; only those with _SUCCESS, if ``committed``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            marker = status.getPath().suffix("/_SUCCESS")
            if not committed or fs.exists(marker):
                found.append(int(name.split("=", 1)[1]))
    return sorted(found)


class TableStore:
    """Tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_run(cls, spark: SparkSession, purpose: str) -> "TableStore":
        """A fresh store for one job run under the session's shared root."""
        run = f"{purpose}-{uuid.uuid4().hex[:12]}"
        return cls(spark, f"{store_root(spark)}/revlens/{run}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _next(self, table: str, prefix: str) -> int:
        """Number of the next write; a write that was broken off keeps its number."""
        return max(_numbered(self.spark, self.path(table), prefix, committed=False), default=0) + 1

    # -- versioned tables -------------------------------------------------
    def versions(self, table: str) -> list[int]:
        return _numbered(self.spark, self.path(table), "version")

    def exists(self, table: str) -> bool:
        return bool(self.versions(table)) or bool(_numbered(self.spark, self.path(table), "segment"))

    def read(self, table: str) -> DataFrame:
        """Current contents: the latest version, or the union of all segments."""
        versions = self.versions(table)
        if versions:
            return self.spark.read.parquet(f"{self.path(table)}/version={versions[-1]}")
        segments = _numbered(self.spark, self.path(table), "segment")
        if not segments:
            raise FileNotFoundError(self.path(table))
        paths = [f"{self.path(table)}/segment={n}" for n in segments]
        return self.spark.read.parquet(*paths)

    def write_version(self, table: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the next version and return it as read back."""
        n = self._next(table, "version")
        target = f"{self.path(table)}/version={n}"
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)

    # -- ledgers ------------------------------------------------------------
    def segments(self, table: str) -> list[int]:
        return _numbered(self.spark, self.path(table), "segment")

    def append(self, table: str, rows: DataFrame) -> None:
        """Append ``rows`` as one new segment, whatever the ledger holds."""
        rows.write.mode("errorifexists").parquet(f"{self.path(table)}/segment={self._next(table, 'segment')}")

    def append_new(self, table: str, batch: DataFrame, key: list[str]) -> int:
        """Append the rows of ``batch`` whose key is not in the ledger yet.

        Repeated keys inside the batch count once.  Each call writes one new
        segment (possibly empty) and returns its number.
        """
        segments = _numbered(self.spark, self.path(table), "segment")
        fresh = batch.dropDuplicates(key)
        if segments:
            present = self.read(table).select(*key)
            fresh = fresh.join(present, on=key, how="left_anti")
        n = self._next(table, "segment")
        target = f"{self.path(table)}/segment={n}"
        fresh.write.mode("errorifexists").parquet(target)
        return n
