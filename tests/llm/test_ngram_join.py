"""Components and similar documents against exhaustive searches."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from creatorlens.llm import ngram_join
from creatorlens.llm.components import components
from tests.llm.graphs import least_reached


def test_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(200, i) for i in range(201, 260)] + [(400, 400), (None, 3), (7, None)]
    links += [(rng.randint(1000, 1400), rng.randint(1000, 1400)) for _ in range(180)]
    rng.shuffle(links)
    pairs = {(a, b) for a, b in links if a is not None and b is not None}
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == least_reached(sorted({n for p in pairs for n in p}), pairs)
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


def grams(text: str | None) -> frozenset:
    words = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", (text or "").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.mark.parametrize("block", [3, 2_000])
def test_similar_documents(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_MEMBERS", block)
    rng = random.Random(2)
    word = lambda: rng.choice("abcdefghij") * rng.randint(1, 9)
    texts: list = [None, "", " ?!", "one", "One", "one two", "one two three four five", "ONE two, three four five"]
    for n in (20, 60, 150, 400):
        for _ in range(4):
            base = [word() for _ in range(n)]
            for changes in (0, 0, 1, 2, n // 40, n // 20, n // 8):
                copy = list(base)
                for _ in range(changes):
                    copy[rng.randrange(n)] = word()
                texts.append(" ".join(copy))
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    sets = dict(zip(ids, map(grams, texts)))
    links = {(a, b) for a, b in combinations(ids, 2) if sets[a] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]) > 0}
    expected = least_reached(ids, links)
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, words string").repartition(4)
    rows = ngram_join.similar_documents(docs).collect()
    assert {r.doc_id: r.group_id for r in rows} == expected
    assert {r.doc_id: r.n_links for r in rows} == {i: sum(i in link for link in links) for i in ids}
    assert {r.doc_id for r in rows if r.kept} == set(expected.values())
    if block == 3:
        assert ngram_join.similar_documents(docs.limit(0)).collect() == []
        odd = spark.createDataFrame([(None, "a b c d e f")] * 2 + [(5, "a b c d e f")] * 2, "doc_id long, text string")
        rows = ngram_join.similar_documents(odd).collect()
        assert [r.n_links for r in rows] == [3] * 4 and [r.doc_id for r in rows if r.kept] == [5]
