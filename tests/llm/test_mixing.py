"""Targets by rounds of sharing, streams that stop at them, and order by position."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from creatorlens.llm.mixing import cycled_weights, mix, mixed_documents

CYCLE = [(3, 0.0), (1, 1.0), (2, -1.0)]
SCHEMA = "doc_id long, text string, source string, size string"


def rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    sources = ["b", "a", "c", None, "", "é", "Z"]
    out = [(i, " ".join("w" * rng.randint(1, 4) for _ in range(rng.choice([1, 5, 40, 300]))), rng.choice(sources[: 3 + seed]), "") for i in range(200)]
    return [*out, (900, None, "a", ""), (901, " \n", "b", ""), (902, "no break here", "only", ""), (None, "x y", "a", ""), *[(903, "same row", "b", "")] * 3]


def shared_targets(sizes: dict, weights: dict) -> dict:
    left, open_sources, out = 1.5 * sum(sizes.values()), set(sizes), {}
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if unit * weights[s] > 2 * sizes[s]}
        for s in over or open_sources:
            out[s] = 2 * sizes[s] if over else unit * weights[s]
        left -= sum(out[s] for s in over)
        open_sources -= over or set(open_sources)
    return out


@pytest.mark.parametrize("seed", [0, 2, 4])
def test_targets_are_met(spark, seed):
    data = rows(seed)
    docs = spark.createDataFrame(data, SCHEMA)
    sizes = defaultdict(int)
    for _, text, source, _ in data:
        sizes[source] += len([w for w in (text or "").replace("\n", " ").split(" ") if w])
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    expected = shared_targets(sizes, {s: CYCLE[i % 3][0] for i, s in enumerate(names)})
    found = mix(docs, cycled_weights(docs, CYCLE)).collect()
    assert len(found) == len(data)
    taken = defaultdict(int)
    for r in found:
        assert 0 <= r.taken <= 2 * r["size"] and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source])
        assert all(0 <= p <= 1 for p in r.positions) and (len(r.positions) > 0) == (r.taken > 0)
        taken[r.source] += r.taken
    assert all(abs(taken[s] - expected[s]) <= 0.51 for s in sizes)
    order = sorted((place, position) for r in found for place, position in zip(r.places, r.positions, strict=True))
    assert [place for place, _ in order] == list(range(len(order))) and [p for _, p in order] == sorted(p for _, p in order)
    again = mix(docs.repartition(7), cycled_weights(docs, CYCLE)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_sources_are_merged_over_many_slices(spark, monkeypatch):
    monkeypatch.setattr("creatorlens.llm.mixing.GROUP_ROWS", 9)
    docs = spark.createDataFrame(rows(3), SCHEMA)
    reads = [(place, p) for r in mix(docs, cycled_weights(docs, CYCLE)).collect() for place, p in zip(r.places, r.positions, strict=True)]
    assert [place for place, _ in sorted(reads)] == list(range(len(reads))) and sorted(reads) == sorted(reads, key=lambda r: (r[1], r[0]))


def test_slope_moves_a_source(spark):
    docs = spark.createDataFrame([(i, "one two", s, "") for i in range(200) for s in ("early", "late")], SCHEMA)
    weights = spark.createDataFrame([("early", 1, -1.0), ("late", 1, 1.0)], "source string, weight int, slope double")
    order = [r.source for r in mixed_documents(docs, weights, total_share=1.0).collect()]
    assert len(order) == 400 and order[:100].count("early") > 75 and order[-100:].count("late") > 75


def test_mixed_documents_keep_their_columns(spark):
    docs = spark.createDataFrame(rows(3), SCHEMA)
    mixed = mixed_documents(docs, cycled_weights(docs, CYCLE))
    assert mixed.columns == docs.columns
    known = {tuple(r) for r in docs.collect()}
    assert all(tuple(r) in known for r in mixed.collect())
    empty = docs.limit(0)
    assert mixed_documents(empty, cycled_weights(empty, CYCLE)).collect() == []
