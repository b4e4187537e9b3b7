"""Embedding whitening: decorrelated components of unit variance.

Vectors are rounded to multiples of 1/256, and each distinct one counts once
towards the mean and the covariance, so copies do not bend the axes. Spark
gathers sums and covariance; only matrices of the vectors' width reach the
driver. Eigenvectors come from a fast single-precision solver and are
then corrected by matrix products in extended precision (Ogita and Aishima,
"Iterative refinement for symmetric eigenvalue decomposition", 2018 and 2019);
eigenvalues too close for that correction are separated by a small solve
within their own subspace.

Vectors that are null or hold nulls, NaN or infinities are left out, and so
are vectors of another width than the most frequent one (ties: the wider).
Repeated rows each get their values. Directions without any spread give no
component; an empty table gives no rows. Other columns are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from troutline.llm.common import map_batches, table
from troutline.operators.stage import stage

STEPS_PER_UNIT = 256


def rounded_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id_col, x``: each usable vector in whole steps of 1/256."""

    def make(batches):
        for batch in batches:
            vectors = batch.column(1)
            flat, sizes = vectors.flatten(), vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            values = np.asarray(flat.cast(pa.float64()).fill_null(np.nan), np.float64)
            ends = np.cumsum(sizes)
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
            keep = (bad[ends] == bad[ends - sizes]) & (sizes > 0)
            steps = np.floor(values[np.repeat(keep, sizes)] * STEPS_PER_UNIT).astype(np.int64)
            offsets = np.concatenate([[0], np.cumsum(sizes[keep])]).astype(np.int32)
            yield [batch.column(0).filter(pa.array(keep)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(steps))]

    id_type = df.schema[id_col].dataType.simpleString()
    return map_batches(df.select(id_col, vector_col), make, f"{id_col} {id_type}, x array<bigint>")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.int64).reshape(-1, width)


def _column_sums(vectors: DataFrame, width: int) -> list[Row]:
    """``i, n, s``: number of vectors and sum of their entries in each dimension."""

    def make(batches):
        for batch in batches:
            x = _matrix(batch.column(0), width)
            yield [np.arange(width), np.full(width, len(x)), x.sum(axis=0)]

    parts = map_batches(vectors.select("x"), make, "i int, n bigint, s bigint")
    return sorted(parts.groupBy("i").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).collect())


def covariance(vectors: DataFrame, n: int, mean: np.ndarray, axes: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the ``n`` vectors ``x``, of their projections on ``axes`` if given.

    Each task centres its rows before multiplying and sends one small matrix,
    summed by Spark entry by entry.
    """
    width = len(mean)

    def make(batches):
        total = 0.0
        for batch in batches:
            centred = _matrix(batch.column(0), width) - mean
            centred = centred if axes is None else centred @ axes
            total = total + centred.T @ centred
        if np.ndim(total):
            i, j = np.indices(total.shape)
            yield [i.ravel(), j.ravel(), total.ravel()]

    sums = map_batches(vectors.select("x"), make, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))
    out = np.zeros((width, width) if axes is None else (axes.shape[1],) * 2)
    for r in sums.collect():
        out[r.i, r.j] = r.v / n
    return out


def refined_eigenvectors(matrix: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and unit eigenvectors (columns) of a symmetric matrix."""
    scale = float(np.trace(matrix)) or 1.0
    a = (matrix / scale).astype(np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    same = np.eye(len(a), dtype=bool)
    values = np.zeros(len(a), np.longdouble)
    for _ in range(rounds):
        overlap = np.eye(len(a)) - x.T @ x
        product = x.T @ a @ x
        # Rounding must not break the symmetry: close eigenvalues would magnify it.
        overlap, product = (overlap + overlap.T) / 2, (product + product.T) / 2
        values = np.diag(product) / (1 - np.diag(overlap))
        errors = product - np.diag(values)
        # Pairs closer than this cannot be told apart by the correction.
        near = 2 * (np.linalg.norm(errors.astype(float)) + np.linalg.norm(overlap.astype(float)))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > near
        change = np.where(apart, (product + values[None, :] * overlap) / np.where(apart, gaps, 1), overlap / 2)
        change[same] = np.diag(overlap) / 2
        x = x + x @ change
        order = np.argsort(values)
        groups = np.split(order, np.flatnonzero(np.diff(values[order]) > near) + 1)
        for group in (g for g in groups if len(g) > 1):
            # Within a cluster: solve for what is left after its common value is taken out.
            part = x[:, group]
            inner = part.T @ (a @ part - values[group].mean() * part)
            x[:, group] = part @ np.linalg.eigh(inner.astype(float))[1]
        if np.abs(change).max() < 1e-17:
            break
    x = x + x @ (np.eye(len(a)) - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values)
    return (values[order] * scale).astype(float), x[:, order].astype(float)


def whiten(vectors: DataFrame, id_col: str, vector_col: str, components: int = 4) -> DataFrame:
    """Each vector's first ``components`` whitened values.

    Returns ``id_col, component, n, deviation, whitened, explained,
    identity_error``: ``n`` distinct vectors were fitted, ``deviation`` is the
    exact squared distance from the mean times n squared, in steps of 1/256,
    and ``identity_error`` is how far the whitened values' measured covariance
    is from the identity. ``whitened`` keeps the sign of the eigenvector, the
    same for all rows.
    """
    schema = (
        f"{id_col} {vectors.schema[id_col].dataType.simpleString()}, component int, n bigint, deviation bigint,"
        " whitened double, explained double, identity_error double"
    )
    rows = rounded_vectors(vectors, id_col, vector_col)
    widths = rows.groupBy(F.size("x").alias("width")).agg(F.count(F.lit(1)).alias("rows"))
    width = (widths.orderBy(F.desc("rows"), F.desc("width")).first() or {"width": 0})["width"]
    rows = rows.where(F.size("x") == width)
    fitted = stage(rows.select("x").distinct(), "vectors")
    totals = _column_sums(fitted, width)
    if not totals:
        return vectors.sparkSession.createDataFrame([], schema)
    n, sums = totals[0]["n"], np.array([r["s"] for r in totals])
    mean = sums / n
    spread = covariance(fitted, n, mean)
    values, axes = refined_eigenvectors(spread)
    shown = min(components, int((values > 1e-12 * np.trace(spread)).sum()))
    values, explained = values[:shown], values[:shown] / (np.trace(spread) or 1.0)
    axes = axes[:, :shown] / np.sqrt(values)
    error = float(np.abs(covariance(fitted, n, mean, axes) - np.eye(shown)).max(initial=0.0))

    def make(batches):
        for batch in batches:
            x = _matrix(batch.column(1), width)
            # Python's integers where 64 bits might not hold the squares.
            large = width * (2.0 * n * float(np.abs(x).max(initial=0)) + float(np.abs(sums).max())) ** 2 > 2**62
            off = x.astype(object if large else np.int64) * n - sums
            count = len(x)
            yield [
                batch.column(0).take(pa.array(np.repeat(np.arange(count), shown))),
                np.tile(np.arange(1, shown + 1), count),
                np.full(count * shown, n),
                np.repeat((off * off).sum(axis=1), shown),
                ((x - mean) @ axes).ravel(),
                np.tile(explained, count),
                np.full(count * shown, error),
            ]

    return map_batches(rows, make, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whiten(table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
