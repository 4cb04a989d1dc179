"""Shared runs of words against a brute-force search."""

from __future__ import annotations

import random
import re

from creatorlens.llm.decontamination import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        size = min(13, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_matches_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["the", "Über", "été", "A1", "x", "y", "z", "don't", "no", "yes"]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, prose(n)) for i, n in enumerate([30, 13, 14, 12, 3, 40, 25, 60])]
    items += [(8, None), (9, ""), (10, "?!"), (11, items[0][1]), (None, prose(20))]
    cut = lambda t, a, b: " ".join(t.split()[a:b])
    texts = [None, "", "...", prose(5), prose(500), items[0][1].upper(), items[3][1], items[4][1] + " end"]
    texts += [prose(20) + " " + cut(items[5][1], 3, 3 + n) + ", " + prose(20) for n in (11, 12, 13, 14, 20)]
    texts += [cut(items[7][1], 0, 20) + " gap " + cut(items[7][1], 25, 60), items[6][1] + "\n" + items[6][1], texts[-1]]
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = {r.doc_id: r for r in contamination(docs.repartition(3), benchmark).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        n_words, n_hit, _ = brute_force(text, items)
        listed = brute_force(text, [x for x in items if x[0] is not None])[2]
        assert (rows[i].n_words, rows[i].n_hit, rows[i]["items"]) == (n_words, n_hit, listed), text
        assert sum(h.end - h.start for h in rows[i].hits) == n_hit


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    assert contamination(docs, benchmark.limit(0)).collect()[0].n_hit == 0
    assert contamination(docs.limit(0), benchmark).collect() == []
    assert contamination(docs, benchmark).collect()[0].n_hit == 3
