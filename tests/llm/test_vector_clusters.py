"""Clusters against plain whole-number arithmetic on all centroids."""

from __future__ import annotations

import random

import numpy as np
import pytest

from creatorlens.llm.vector_clusters import Simplex, cluster_vectors, drawn_vectors, nearest, whole_numbers, with_inertia


def plain_clusters(vectors: list[list[int]], centroids: list[list[int]], rounds: int):
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    near = lambda: [min(range(len(centroids)), key=lambda i: (far(v, centroids[i]), i)) for v in vectors]
    for _ in range(rounds):
        found = near()
        groups = [[v for v, f in zip(vectors, found) if f == i] for i in range(len(centroids))]
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    found = near()
    return found, [far(v, centroids[f]) for v, f in zip(vectors, found)], centroids


@pytest.mark.parametrize("spread,n_centroids", [(3, 5), (1000, 1), (1000, 12), (1 << 27, 6)])
def test_clusters_equal_plain_arithmetic(spark, spread, n_centroids):
    rng = random.Random(spread)
    vectors = [[rng.randint(-spread, spread) for _ in range(4)] for _ in range(150)]
    vectors += vectors[:20]
    first = [*vectors[: n_centroids - 1], vectors[0]]  # the last centroid stays without vectors at first
    frame = spark.createDataFrame(list(enumerate(vectors)), "id long, vector array<long>").repartition(3)
    found, centroids = cluster_vectors(frame, first, rounds=4)
    clusters, distances, expected = plain_clusters(vectors, first, 4)
    rows = {r.id: r for r in with_inertia(found).collect()}
    assert centroids == expected
    assert [(rows[i].cluster, rows[i].distance) for i in range(len(vectors))] == list(zip(clusters, distances))
    for i, c in enumerate(clusters):
        assert (rows[i].cluster_inertia, rows[i].inertia) == (sum(d for d, k in zip(distances, clusters) if k == c), sum(distances))


def test_bounds_leave_out_most_centroids_but_never_the_nearest():
    rng = np.random.default_rng(9)
    centres = rng.integers(-2000, 2000, (30, 16))
    vectors = np.repeat(centres, 20, axis=0) + rng.integers(-40, 40, (600, 16))
    simplex = Simplex(centres)
    found, far = nearest(vectors, simplex.apexes(vectors), centres, simplex)
    every = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (found == every.argmin(axis=1)).all() and (far == every.min(axis=1)).all()


def test_odd_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.5]), (2, None), (3, []), (4, [1.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, [0.1, 0.0]), (8, [0.1, 0.0]), (None, [0.0, 0.0])]
    given = spark.createDataFrame([(*r, "x") for r in rows], "key long, numbers array<float>, vector string")
    kept = whole_numbers(given, "key", "numbers", size=2, scale=10)
    assert sorted(map(str, kept.collect())) == sorted(["Row(id=1, vector=[5, -5])", "Row(id=None, vector=[0, 0])"] + 2 * ["Row(id=8, vector=[1, 0])"])
    assert sorted(drawn_vectors(kept, 9, "s")) == [[0, 0], [1, 0], [1, 0], [5, -5]]
    for start in (drawn_vectors(kept.limit(0), 3, "s"), [[0, 0]]):
        found, _ = cluster_vectors(kept.limit(0), start, rounds=2)
        assert with_inertia(found).collect() == []
