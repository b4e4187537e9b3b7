"""Whitening against exact arithmetic and numpy's solver."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from tests.conftest import data_dir
from troutline.llm import whitening as W

SCHEMA = "vec_id long, embedding array<float>, n long, x string"


def whitened(spark, rows):
    return W.whiten(spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA), "vec_id", "embedding").collect()


def check(vectors, got):
    """``got`` rows against the definition, for a dict of usable vectors."""
    steps = {i: np.floor(np.float64(v) * 256).astype(int) for i, v in vectors.items()}
    fit = np.array(sorted({tuple(x) for x in steps.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    centred = np.array([[float(Fraction(int(v) * n - int(s), n)) for v, s in zip(x, sums)] for x in fit])
    spread = centred.T @ centred / n
    values, axes = np.linalg.eigh(spread)
    for r in got:
        x = steps[r.vec_id]
        assert r.n == n and r.deviation == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x, sums))
        value, axis = values[-r.component], axes[:, -r.component]
        assert abs(r.explained - value / np.trace(spread)) < 1e-9 and r.identity_error < 1e-9
        assert abs(abs(r.whitened) - abs((x - sums / n) @ axis) / np.sqrt(value)) < 1e-6


def test_embeddings(spark):
    table = spark.read.parquet(f"{data_dir('sf0.01')}/embeddings.parquet")
    got = W.whitened_embeddings(spark, data_dir("sf0.01")).collect()
    vectors = {r.vec_id: r.embedding for r in table.collect()}
    assert len(got) == 4 * len(vectors)
    check(vectors, got)


def test_odd_vectors(spark):
    # Made up: copies, nulls, values that are no numbers, another width.
    good = {1: [0.5, -1.0, 0.25], 2: [0.5, -1.0, 0.25], 3: [2.0, 0.0, 1.0], 4: [-3.0, 1.5, 0.0], 5: [0.1, 0.2, -0.3], 6: [9.0, -7.0, 1.0]}
    bad = [(7, None), (8, [1.0, None, 2.0]), (9, [1.0, float("nan"), 2.0]), (10, [float("inf"), 0.0, 0.0]), (11, []), (12, [1.0])]
    got = whitened(spark, [*good.items(), *bad])
    assert sorted((r.vec_id, r.component) for r in got) == [(i, c) for i in good for c in (1, 2, 3)]
    check(good, got)
    pair = {r.component: r.whitened for r in got if r.vec_id == 1}
    assert pair == {r.component: r.whitened for r in got if r.vec_id == 2}


def test_directions_without_spread_and_empty_tables(spark):
    line = whitened(spark, [(i, [i / 2, i / 2, 1.0]) for i in range(5)])
    assert {r.component for r in line} == {1} and len(line) == 5
    assert whitened(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == whitened(spark, []) == whitened(spark, [(1, None)]) == []


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [3, 3, 3, 1, 1], [1, 1 - 1e-9, 1 - 2e-9, 0.5, 1e-8], [1e12, 1, 1, 1e-3, 0]])
def test_refinement_beyond_single_precision(values):
    basis = np.linalg.qr(np.random.default_rng(2).normal(size=(5, 5)))[0]
    matrix = basis @ np.diag(values).astype(float) @ basis.T
    found, axes = W.refined_eigenvectors((matrix + matrix.T) / 2)
    scale = max(values)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-14 * scale)
    assert np.abs(axes.T @ axes - np.eye(5)).max() < 1e-14
    assert np.abs(matrix @ axes - axes * found).max() < 1e-14 * scale
