"""Stored tables kept as named versions.

A version is one partition (``version=<name>``) of a Parquet table, written
with dynamic partition overwrite, so rewriting a version replaces only that
version. A small commit log records which versions are complete: a reader
never sees a version whose write did not finish, which makes replacing a
snapshot atomic and lets a job that stopped half-way simply write the same
version again.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from troutline.sources.tables import table_path
from troutline.sources.workspace import input_fingerprint, job_dir

_LOG_SCHEMA = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("version", StringType(), False),
        StructField("committed_at", StringType(), False),
    ]
)


class VersionedTable:
    """A Parquet table of immutable, named versions with a commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.data_path = f"{self.path}/data"
        self.log_path = f"{self.path}/_log"

    def _log(self) -> list[tuple[int, str]]:
        jvm = self.spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.log_path)
        fs = hpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return []
        # The log holds one row per committed version: small by construction.
        rows = self.spark.read.schema(_LOG_SCHEMA).json(self.log_path).collect()
        return sorted((r.seq, r.version) for r in rows)

    def versions(self) -> list[str]:
        """Committed version names, oldest first; a rewritten name counts once, at its last commit."""
        latest: dict[str, int] = {}
        for seq, name in self._log():
            latest[name] = seq
        return [name for name, _ in sorted(latest.items(), key=lambda kv: kv[1])]

    def latest(self) -> str | None:
        names = self.versions()
        return names[-1] if names else None

    def commit(self, df: DataFrame, version: str, by: tuple[str, ...] = ()) -> str:
        """Write ``df`` as ``version`` (replacing an earlier write of it) and log it.

        With ``by``, readers that ask for some values of those columns open only
        the files that hold them.

        Version names are plain words or numbers (letters, digits, ``_``, ``-``).
        """
        if not re.fullmatch(r"[A-Za-z0-9_-]+", version):
            raise ValueError(f"bad version name {version!r}")
        (
            df.withColumn("version", F.lit(version))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("version", *by)
            .parquet(self.data_path)
        )
        log = self._log()
        seq = (log[-1][0] + 1) if log else 0
        stamp = _dt.datetime.now(_dt.timezone.utc).isoformat()
        entry = self.spark.createDataFrame([(seq, version, stamp)], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").json(self.log_path)
        return version

    def read(self, version: str | None = None) -> DataFrame:
        """One committed version (the latest by default), without the version column."""
        name = version if version is not None else self.latest()
        if name is None:
            raise FileNotFoundError(f"no committed version in {self.path}")
        if name not in self.versions():
            raise KeyError(f"version {name!r} was never committed in {self.path}")
        return self.spark.read.parquet(f"{self.data_path}/version={name}")

    def exists(self) -> bool:
        return bool(self._log())


# Layout version of stored results; raised whenever their columns
# or meaning change, so tables stored by an older library are not reused.
STORED_LAYOUT = 3


def stored_result(spark: SparkSession, tables_dir: str, name: str, inputs: list[str], build, by: tuple[str, ...] = ()) -> DataFrame:
    """Result of ``build()``, stored under the job workspace and reused while
    the named input tables are unchanged (keyed by their fingerprint and the
    stored layout version)."""
    table = VersionedTable(spark, job_dir(spark, name, tables_dir))
    version = f"l{STORED_LAYOUT}_" + input_fingerprint(spark, [table_path(tables_dir, t) for t in inputs])
    if version not in table.versions():
        table.commit(build(), version, by)
    return table.read(version)
