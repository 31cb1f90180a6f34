"""Whitening against whole-number sums and numpy's eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from loadwright.llm import queries
from loadwright.llm.whitening import eigenvalues_above, largest_components, tridiagonal, whitened_vectors

DRAW = np.random.default_rng(9)
TURN = np.linalg.qr(DRAW.normal(size=(40, 40)))[0]


@pytest.mark.parametrize("values", [
    np.linspace(1, 9, 40), np.ones(40), np.r_[5, 5, 5, 5, 5, np.ones(35)], np.r_[3, 2, np.zeros(38)],
    np.r_[1, 1 + 1e-12, 1 - 1e-12, np.full(37, 0.99)], np.exp(-np.arange(40.0)), np.zeros(40),
])
@pytest.mark.parametrize("wanted", [1, 4, 25, 60])
def test_components(values, wanted):
    matrix = (TURN * values) @ TURN.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = largest_components(matrix, wanted)
    assert found == pytest.approx(np.sort(values)[::-1][:wanted], abs=1e-13 * max(1, values.max()))
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-13 * max(1, values.max())
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-13


def test_inertia_counts():
    matrix = DRAW.normal(size=(30, 30))
    matrix += matrix.T
    values = np.linalg.eigvalsh(matrix)
    for bound in (-100, -3, 0, 0.5, 7, 100):
        assert eigenvalues_above(*tridiagonal(matrix), bound) == (values > bound).sum()


def _check(rows: list[tuple[int, list[float]]], found: list, components: int) -> None:
    whole = {i: [int(np.floor(256 * float(c))) for c in v] for i, v in rows}
    distinct = sorted(set(map(tuple, whole.values())))
    n, sums = len(distinct), [sum(column) for column in zip(*distinct)]
    around = {i: [n * c - s for c, s in zip(v, sums)] for i, v in whole.items()}
    centred = np.array([[(n * c - s) / n for c, s in zip(v, sums)] for v in distinct])
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    assert len(found) == len(rows) * components
    signs = {}
    for r in sorted(found, key=lambda r: r.vec_id):
        value, vector = values[-r.component], vectors[:, -r.component]
        wanted = np.array(around[r.vec_id], float) / n @ vector / np.sqrt(value)
        sign = signs.setdefault(r.component, 1 if abs(r.whitened - wanted) < abs(r.whitened + wanted) else -1)
        assert r.whitened == pytest.approx(sign * wanted, abs=1e-8)
        assert (r.n, r.deviation) == (n, sum(c * c for c in around[r.vec_id]))
        assert r.explained == pytest.approx(value / values.sum(), rel=1e-6) and r.identity_error < 1e-6


@pytest.mark.parametrize("vectors, components", [
    (DRAW.normal(size=(400, 12)) * np.arange(1, 13), 4),
    (np.repeat(DRAW.normal(size=(30, 6)), 20, 0), 4),
    (1e7 + DRAW.normal(size=(200, 5)), 4),
    (DRAW.normal(size=(60, 3)), 3),
    (np.outer(np.arange(50), [1.0, 2.0, 4.0]), 1),
    (1e12 * DRAW.normal(size=(40, 3)), 3),
    (np.ones((20, 4)), 0),
])
def test_whitened_vectors(spark, vectors, components):
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>").repartition(3)
    _check(rows, whitened_vectors(frame, 4).collect(), components)


def test_job_leaves_out_unusable_vectors(spark, ws, empty_dir):
    good = [(i, v.tolist()) for i, v in enumerate(DRAW.normal(size=(100, 6)).astype(np.float32).astype(float))]
    odd = [(100, None), (101, [1.0, None]), (102, [float("nan")]), (103, [float("inf")] * 6)]
    frame = spark.createDataFrame([(i, v, 3) for i, v in good + odd], "vec_id long, embedding array<float>, component int")
    frame.write.parquet(f"{ws.path('vectors')}/embeddings.parquet")
    _check(good, queries.whiten_embeddings(spark, ws.path("vectors")).collect(), 4)
    assert queries.whiten_embeddings(spark, empty_dir).count() == 0
