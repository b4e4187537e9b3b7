"""Where jobs keep their stored tables, stream checkpoints and snapshots.

Stored tables live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so every executor can read them and they survive
the loss of any one machine. Each job gets its own folder, and each input
folder its own subfolder, so runs over different inputs never mix.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    The configured ``spark.checkpoint.dir`` itself is used (not the
    per-application subfolder Spark creates inside it), so stored tables
    outlive one application. When the session names none, a local-mode
    session (a laptop run or a test) gets a fresh folder, registered so
    later calls agree; any other session is refused, because a folder on
    the driver's disk is invisible to executors on other machines.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster (for example on HDFS or S3)")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="troutline-"))
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, tables_dir: str | None = None) -> str:
    """Folder for one job's stored outputs, keyed by the input folder."""
    base = f"{checkpoint_root(spark)}/troutline/{job}"
    if tables_dir is None:
        return base
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{base}/{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Short digest of the size, file count and modification time of input paths.

    Used to key stored intermediate results: when an input changes, so does
    the key, and the result is rebuilt.
    """
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        summary = fs.getContentSummary(hpath)
        status = fs.getFileStatus(hpath)
        parts.append(f"{p}|{summary.getLength()}|{summary.getFileCount()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]
