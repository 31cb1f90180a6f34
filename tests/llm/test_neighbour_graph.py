"""Approximate search against brute force: recall, order and exact scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadwright.llm import queries
from loadwright.llm.neighbour_graph import nearest_vectors

DRAW = np.random.default_rng(5)


def _recall(rows: list[tuple[int, list[float]]], found: list, k: int) -> float:
    """Part of the wanted results found; also checks what must hold whatever is found."""
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    by_query: dict[int, list] = {}
    for r in found:
        by_query.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = total = 0
    for row in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[row]
        others = np.delete(np.arange(len(ids)), row)
        wanted = min(k, len(others))
        got = sorted(by_query.get(ids[row], []))
        assert [rank for rank, *_ in got] == list(range(1, wanted + 1))
        assert got == sorted(got, key=lambda r: (-r[2], r[1])) and ids[row] not in [i for _, i, _ in got]
        at = {i: n for n, i in enumerate(ids.tolist())}
        assert all(score == pytest.approx(scores[at[i]]) for _, i, score in got)
        worst = np.sort(scores[others])[::-1][wanted - 1] if wanted else 0
        hits += sum(score >= worst - 1e-9 for *_, score in got)
        total += wanted
    return hits / total if total else 1.0


@pytest.mark.parametrize("name, vectors", [
    ("random", DRAW.normal(size=(3000, 24))),
    ("few", DRAW.normal(size=(12, 5))),
    ("alone", DRAW.normal(size=(1, 5))),
    ("copies", np.concatenate([np.repeat(DRAW.normal(size=(1, 8)), 1000, 0), DRAW.normal(size=(1500, 8))])),
    ("near copies", np.concatenate([DRAW.normal(size=(1, 16)) + 1e-4 * DRAW.normal(size=(1000, 16)), DRAW.normal(size=(1500, 16))])),
    ("lengths", DRAW.normal(size=(2500, 16)) * np.exp(3 * DRAW.normal(size=(2500, 1)))),
])
def test_recall(spark, name, vectors):
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>").repartition(4)
    found = nearest_vectors(frame, F.col("vec_id") % 20 == 0, 20, shard_vectors=1000).collect()
    assert _recall(rows, found, 20) > 0.95


def test_job_leaves_out_unusable_vectors(spark, ws, empty_dir):
    good = [(i, v.tolist()) for i, v in enumerate(DRAW.normal(size=(300, 6)).astype(np.float32).astype(float))]
    odd = [(300, None), (320, [0.0] * 6), (340, [1.0, None]), (360, [float("nan")]), (380, [float("inf")] * 6), (None, [1.0] * 6), (400, [])]
    frame = spark.createDataFrame([(i, v, 1.5) for i, v in good + odd], "vec_id long, embedding array<float>, score double")
    frame.write.parquet(f"{ws.path('vectors')}/embeddings.parquet")
    assert _recall(good, queries.search_neighbour_graph(spark, ws.path("vectors")).collect(), 20) > 0.95
    assert queries.search_neighbour_graph(spark, empty_dir).count() == 0


def test_repeated_rows_count_each(spark):
    rows = [(20, [1.0, 0.0]), (20, [1.0, 0.0]), (1, [2.0, 1.0]), (1, [2.0, 1.0]), (2, [0.5])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") == 20, 3).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in found) == sorted(2 * [(1, 1, 2.0), (2, 1, 2.0), (3, 2, 0.5)])
