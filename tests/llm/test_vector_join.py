"""Linked vectors against all pairs."""

from __future__ import annotations

import math
import random
from itertools import combinations

import pytest

from creatorlens.llm.vector_join import similar_vectors
from tests.llm.graphs import least_reached

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def usable(v: list | None) -> bool:
    return bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)


def cosine(a: list, b: list) -> float:
    return math.fsum(x * y for x, y in zip(a, b)) / math.sqrt(math.fsum(x * x for x in a) * math.fsum(y * y for y in b))


@pytest.mark.parametrize("block", [7, 1024])
def test_similar_vectors(spark, block):
    rng = random.Random(4)
    rounded = lambda x: round(x * 64) / 64
    rows: list = []
    for label in (0, 1, None):
        for _ in range(12):
            base = [rounded(rng.gauss(0, 1)) for _ in range(8)]
            rows += [([rounded(x + rng.gauss(0, rng.choice([0, 0.1, 0.2]))) for x in base], label) for _ in range(rng.randint(1, 9))]
    rows += [([2 * x for x in rows[0][0]], 0), (None, 0), ([], 0), ([0.0] * 8, 0), ([None] + [1.0] * 7, 0), ([math.nan] * 8, 1), ([math.inf] * 8, 1), ([1.0, 0.0], 0), ([1.0, 0.1], 0)]
    rng.shuffle(rows)
    links = {
        (i, j) for (i, (a, x)), (j, (b, y)) in combinations(enumerate(rows), 2)
        if x is not None and x == y and usable(a) and usable(b) and len(a) == len(b) and cosine(a, b) >= 0.93
    }
    data = spark.createDataFrame([(i, v, label, "x") for i, (v, label) in enumerate(rows)], SCHEMA).repartition(4)
    found = similar_vectors(data, block=block).collect()
    expected = least_reached(list(range(len(rows))), links)
    assert len(links) > 100 and {r.vec_id: r.component_id for r in found} == expected
    assert {r.vec_id: r.n_links for r in found} == {i: sum(i in link for link in links) for i in range(len(rows))}
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_odd_tables(spark):
    data = spark.createDataFrame([(None, [1.0, 2.0], 1, ""), (5, [1.0, 2.0], 1, ""), (5, [1.0, 2.0], 1, "")], SCHEMA)
    assert [(r.n_links, r.component_id) for r in similar_vectors(data).collect()] == [(2, 5)] * 3
    assert similar_vectors(data.limit(0)).collect() == []
