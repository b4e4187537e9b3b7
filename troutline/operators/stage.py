"""Materialise an intermediate result as a Parquet table in the shared
checkpoint folder.

Iterative jobs (pointer doubling, grid levels) write each round and read it
back. This cuts the lineage like ``checkpoint()``, and it also resets the
plan statistics: a checkpointed frame keeps its parent's size estimate, and
inner-join estimates multiply round after round until planning itself runs
out of memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from troutline.sources.workspace import checkpoint_root


def _new_path(df: DataFrame, label: str) -> str:
    return f"{checkpoint_root(df.sparkSession)}/troutline/_stages/{label}-{uuid.uuid4().hex}"


def store(df: DataFrame, label: str, condition: Column | None = None) -> tuple[str, int]:
    """Write ``df`` and count its rows, or those matching ``condition``, in the same pass.

    The count is an observed metric of the write itself, so an iterative
    loop learns whether another round is needed without a second job.
    """
    path, seen = _new_path(df, label), Observation(label)
    count = F.count(F.lit(1)) if condition is None else F.count_if(condition)
    df.observe(seen, count.alias("n")).write.parquet(path)
    return path, int(seen.get["n"])


def remove_stored(spark: SparkSession, path: str) -> None:
    """Remove a table that ``store`` wrote in this run."""
    old = spark._jvm.org.apache.hadoop.fs.Path(path)
    old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)


def stage(df: DataFrame, label: str = "stage") -> DataFrame:
    path = _new_path(df, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_counting(df: DataFrame, condition: Column, label: str = "stage") -> tuple[DataFrame, int]:
    """Stage ``df`` and count its rows matching ``condition`` in the same pass."""
    path, n = store(df, label, condition)
    return df.sparkSession.read.parquet(path), n


def stage_rounds(state: DataFrame, active: Column, step: Callable[[DataFrame], DataFrame], label: str, max_rounds: int) -> DataFrame:
    """Repeat ``step`` on the stored state until no row is ``active``.

    Each round is removed once the next one is written, so the loop takes the
    disk of two rounds however long it runs. Raises ``ValueError`` if rows are
    still active after ``max_rounds``.
    """
    spark, before = state.sparkSession, None
    for _ in range(max_rounds + 1):
        path, n_active = store(state, label, active)
        if before:
            remove_stored(spark, before)
        state, before = spark.read.parquet(path), path
        if not n_active:
            return state
        state = step(state)
    raise ValueError(f"{label}: rows are still active after {max_rounds} rounds, as with pointers in a loop")
