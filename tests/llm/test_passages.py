"""Compact windows by definition, and planted repetitions."""

from __future__ import annotations

import itertools
import random

import numpy as np

from pyspark.sql import functions as F

from creatorlens.llm import passages
from creatorlens.llm.passages import compact_windows, in_same_row, repeated_passages, repeated_stretches


def test_compact_windows_cover_every_range():
    rng = np.random.default_rng(3)
    for n, equal in itertools.product((0, 3, 4, 5, 40, 77), (1, 5, 100)):
        values = (rng.permutation(n) // equal).astype(np.uint64)
        places, first, last = compact_windows(values, 4)
        for i in range(n):
            for j in range(i + 3, n):
                found = (places >= i) & (places <= j) & (values[places] == values[i : j + 1].min())
                assert found.any() and (first[found] <= i).all() and (last[found] >= j).all()
    assert len(compact_windows(np.ones(400, np.uint64), 40)[0]) == 20


def test_planted_passages(spark):
    rng = random.Random(5)
    prose = lambda n: ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]
    shared, near = prose(60), prose(80)
    changed = list(near)
    changed[40] = "other"
    texts = [prose(100) + shared + prose(30), prose(10) + shared, shared + prose(400), prose(50) + near, changed + prose(9), prose(300), shared[:40] + prose(60), None, [], prose(20)]
    docs = spark.createDataFrame([(i, None if t is None else " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    rows = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert len(rows) == len(texts)
    for i, start in ((0, 100), (1, 10), (2, 0)):
        (found,) = rows[i].passages
        assert start - 10 <= found.start <= start and start + 60 <= found.end <= start + 70
    assert len({tuple(rows[i].first_in) for i in (0, 1, 2)}) == 1
    assert rows[3].n_words_repeated >= 50 and rows[4].n_words_repeated >= 50
    assert all(rows[i].passages == [] for i in (5, 6, 7, 8, 9))
    assert repeated_passages(docs.limit(0)).collect() == []


def test_repeats_of_frequent_lines(spark):
    """Two documents share lines next to each other that other documents, which come first, hold apart."""
    rng = random.Random(7)
    prose = lambda n: ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]
    texts, pairs = [], []
    for lengths in [(25, 25)] * 12 + [(40, 40)] * 6 + [(10,) * 5] * 6:
        lines = [prose(n) for n in lengths]
        texts += [prose(60) + line + prose(60) for line in lines for _ in range(3)]
        pairs.append((lines, sum(lengths)))
    apart = len(texts)
    for lines, _ in pairs:
        together = sum(lines, [])
        changed = together[:12] + ["other"] + together[13:]
        texts += [prose(55) + together + prose(70), prose(80) + together + prose(55), prose(60) + changed + prose(60) if len(together) > 60 else prose(90)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    rows = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert all(rows[i].passages == [] for i in range(apart))
    for k, (_, n) in enumerate(pairs):
        for i, start in ((apart + 3 * k, 55), (apart + 3 * k + 1, 80)):
            assert any(p.start <= start and p.end >= start + n for p in rows[i].passages), (k, i)
        assert (rows[apart + 3 * k + 2].n_words_repeated >= 50) == (n > 60)


def test_copies_are_repeated_as_a_whole(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    copied, short = prose(70), prose(49)
    rows = [(1, copied), (2, copied), (2, copied), (None, copied), (3, short), (4, short), (5, prose(90)), (6, None), (7, None)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    for row in found:
        whole = row.doc_id in (1, 2, None)
        assert row.n_words_repeated == (70 if whole else 0) and [tuple(p) for p in row.passages] == ([(0, 70)] if whole else [])


def test_values_in_the_same_row():
    rng = np.random.default_rng(4)
    x, y = rng.integers(0, 9, (50, 7), np.uint32), rng.integers(0, 9, (50, 5), np.uint32)
    assert (in_same_row(x, y) == np.array([np.isin(a, b) for a, b in zip(x, y)])).all()


def test_runs_are_kept_once_for_many_windows(spark, monkeypatch):
    """Texts alike all along have many windows, whose surroundings overlap."""
    kept, stored = [], passages.stored

    def measured(df):
        out = stored(df)
        if "runs" in out.columns:
            kept.append(out.agg(F.coalesce(F.sum(F.octet_length("runs")), F.lit(0))).first()[0])
        return out
    monkeypatch.setattr(passages, "stored", measured)
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(1000)]
    texts = [words] + [[f"other{i}" if j % 60 == i else w for j, w in enumerate(words)] for i in range(0, 60, 6)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    assert all(r.n_words_repeated > 900 for r in repeated_passages(docs).collect())
    assert 0 < max(kept) < 20 * sum(map(len, texts))


def test_stretches_equal_brute_force(spark):
    rng, size, run = random.Random(9), 7, 2
    lines = [[rng.choice("abcdefghijklm") for _ in range(12)] for _ in range(6)]
    texts = [sum((rng.choice(lines)[rng.randrange(4) :] for _ in range(rng.randrange(12))), []) for _ in range(30)]
    known = spark.sparkContext.broadcast(b"\xff" * (1 << 17))
    schema = "anchor long, row long, place long, start long, stretches array<long>"
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "row long, text string").repartition(3)
    found = repeated_stretches(docs.mapInArrow(passages._stretches(size, run, known), schema), size, size + run - 1).collect()
    places = {}
    for row, text in enumerate(texts):
        for start in range(len(text) - size - run + 2):
            places.setdefault(tuple(text[start : start + size + run - 1]), []).append((row, start))
    covered, origins = set(), set()
    for at in places.values():
        if at[0][0] < at[-1][0] or max(s for _, s in at) - min(s for _, s in at) >= size + run - 1:
            covered |= {(row, start + j) for row, start in at for j in range(size)}
            origins |= {(row, at[0][0]) for row, _ in at}
    assert covered == {(r.row, j) for r in found if r.of is not None for j in range(r.start, r.end)}
    assert origins == {(r.row, r.of) for r in found if r.of is not None}
    assert {at[0] for at in places.values()} == {(r.row, 64 * r.block + j) for r in found for j in range(64) if r.firsts >> j & 1}
