"""Text counts against regular expressions, and filter interactions against a run of every order."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from creatorlens.llm.filter_audit import COUNTS, interactions, repeats_earlier, text_profile

ODD = [None, "", " ", "a", "A A a", "é\u0085é É  x y#", "\n\n", "x" * 70_000 + " X" * 5_000, "a\0 a", "日本 日本語 🎉"]


def test_counts_equal_regular_expressions(spark):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice("aAb #\t\né日🎉 ") for _ in range(rng.randrange(80))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    found = {r.doc_id: [r[c] for c in COUNTS] for r in text_profile(docs, "#$", keep=["doc_id"]).collect()}
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert found[i] == [len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(re.findall("[#$]", text)), len(text)]
    assert text_profile(docs.limit(0), "#", keep=["doc_id"]).collect() == []
    with pytest.raises(ValueError):
        text_profile(docs, "#", keep=["n_words"])


def test_only_later_copies_are_repeats(spark):
    rows = [(3, "a"), (1, "a"), (1, "a"), (2, "b"), (None, "b"), (5, None), (4, None), (None, "c"), (9, "c")]
    docs = spark.createDataFrame(rows, "id long, first_digest string").withColumn("digest", F.coalesce("first_digest", F.lit("-")))
    found = repeats_earlier(docs, "id", "digest", "again")
    assert found.columns == ["id", "first_digest", "digest", "again"]
    assert sorted(r.id for r in found.where("again").collect()) == [3, 5]
    assert found.count() == len(rows)


def test_interactions_equal_every_order_run_by_hand(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["x", "y", None]), *[rng.choice([True, False, False, None]) for _ in range(4)]) for _ in range(90)]
    docs = spark.createDataFrame(rows, "part string, p boolean, q boolean, r boolean, seen boolean")
    found = interactions(docs, {"P": F.col("p"), "Q": F.col("q"), "R": F.col("r")}, F.coalesce("part", F.lit("")), {"seen_lost": F.col("seen")})
    expected = {}
    for part in ("x", "y", ""):
        for order in permutations("PQR"):
            left = [r for r in rows if (r[0] or "") == part]
            for step, name in enumerate(order, 1):
                fails = lambda r, n: bool(r["PQR".index(n) + 1])
                removed = [r for r in left if fails(r, name)]
                left = [r for r in left if not fails(r, name)]
                failing = [r for r in rows if (r[0] or "") == part and fails(r, name)]
                alone = [r for r in failing if not any(fails(r, n) for n in "PQR" if n != name)]
                expected[part, "".join(order), step] = [len(left), len(removed), len(failing) - len(removed), len(alone), sum(bool(r[4]) for r in removed)]
    share = lambda part, name: sum(v[1] for (p, order, step), v in expected.items() if p == part and order[step - 1] == name)
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found.collect()} == {
        key: [*v, share(key[0], key[1][key[2] - 1])] for key, v in expected.items()
    }
    assert interactions(docs.limit(0), {"P": F.col("p")}, F.col("part"), {}).collect() == []
    with pytest.raises(ValueError):
        interactions(docs, {}, F.col("part"), {})
