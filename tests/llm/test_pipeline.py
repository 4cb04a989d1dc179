"""Toxicity on held-out documents, and the corpus stages on small tables. The insults are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from creatorlens.llm.queries import toxicity_scores

INSULTS = ["blorgface", "blorghead", "snizzler"]


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice(["ka", "lo", "mi", "tu", "re"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple[str, dict]:
    rng, folder = random.Random(9), str(tmp_path_factory.mktemp("corpus"))
    docs, labels, kinds = [], [], {}
    for i in range(500):
        words, toxic = prose(rng, rng.choice([30, 80, 200])), i % 4 == 0
        for _ in range(3 * toxic):
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        docs.append((i, " ".join(words), "en", f"s{i % 3}", 7))
        labels.append((i, 1, int(toxic)))
        kinds[i] = "toxic" if toxic else "clean"
    items = [(i, " ".join(prose(rng, 20))) for i in range(5)]
    for i, (_, text) in enumerate(items):
        docs.append((600 + i, " ".join([*prose(rng, 30), text]), "en", "s0", 7))
        kinds[600 + i] = "contaminated"
    docs += [(700, docs[1][1], "en", "s1", 7), docs[2], docs[2], (701, docs[3][1].upper() + " one", "en", "s1", 7), (None, None, None, None, None), (702, "", "en", None, 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([*labels, (None, 0, 1), (3, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, kinds


def test_held_out_accuracy(spark, corpus):
    folder, kinds = corpus
    rows = toxicity_scores(spark, folder).collect()
    held = [r for r in rows if r.held_out and r.doc_id is not None and r.doc_id < 500]
    assert len(rows) == 511 and 60 < len(held) < 140 and all(0 <= r.score <= 1 for r in rows)
    assert sum((r.predicted == 1) == (kinds[r.doc_id] == "toxic") for r in held) >= 0.97 * len(held)


def test_stages(spark, corpus, scratch_dir):
    folder, kinds = corpus
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        out.write.parquet(f"{scratch_dir}/{number}")
        docs = spark.read.parquet(f"{scratch_dir}/{number}")
        left.append([r.doc_id for r in docs.select("doc_id").collect()])
    toxic, similar, clean, mixed = left
    assert sum(kinds.get(i) == "toxic" for i in toxic) <= 2 and sum(kinds.get(i) == "clean" for i in toxic) >= 370
    assert set(toxic) - set(similar) == {700, 701} and len(similar) == len(set(similar))
    assert set(similar) - set(clean) == {600, 601, 602, 603, 604}
    assert set(mixed) <= set(clean) and max(map(mixed.count, mixed)) == 2
    ids = corpus_pipeline.write_token_ids(spark, docs, folder)
    assert ids.count() == len(mixed)
    assert ids.agg(F.max(F.col("start") + F.col("n_tokens")), F.sum("n_tokens")).first()[:] in [(n, n) for n in [ids.agg(F.sum("n_tokens")).first()[0]]]


# Names that the stages or their operators use for columns of their own.
CLASHING = ["text_md5", "row_key", "row_alone", "toxicity", "row", "id", "of", "hash", "text_hash", "positions", "place", "size", "target", "taken", "order", "n", "c0", "TEXT_MD5_"]


@pytest.mark.parametrize("number", range(len(corpus_pipeline.STAGES)))
def test_stages_on_odd_tables(spark, corpus, number):
    """Further columns of any name stay as they are, a very long text counts as a whole, and an empty table gives an empty table."""
    folder, _ = corpus
    stage = corpus_pipeline.STAGES[number][1]
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id is null or doc_id < 120 or doc_id >= 600")
    long = spark.createDataFrame([(900, " ".join(prose(random.Random(10), 120_000)), "en", "s0", 7)], docs.schema)
    odd = docs.union(long).withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in CLASHING})
    out = stage(spark, odd, folder)
    rows = out.collect()
    assert 900 in {r.doc_id for r in rows}
    if number < len(corpus_pipeline.STAGES) - 1:
        assert out.columns == odd.columns
        assert all(r[c] == (None if r.doc_id is None else f"{c}{r.doc_id}") for r in rows for c in CLASHING)
    assert stage(spark, odd.limit(0), folder).collect() == []
