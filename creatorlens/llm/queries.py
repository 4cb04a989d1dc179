"""The operators of this subpackage applied to whole tables, each taking (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.llm.decontamination import contamination
from creatorlens.llm.filter_audit import interactions, repeats_earlier, text_profile
from creatorlens.llm.license_scan import notices, scan_licenses
from creatorlens.llm.license_texts import headed, standard_texts
from creatorlens.llm.mixing import cycled_weights, mix
from creatorlens.llm.ngram_join import similar_documents
from creatorlens.llm.passages import repeated_passages
from creatorlens.llm.piece_codec import decode_pieces, encode_pieces
from creatorlens.llm.token_counts import token_counts
from creatorlens.llm.token_files import read_token_files, write_token_files
from creatorlens.llm.toxicity import Model, train_on, with_toxicity
from creatorlens.llm.url_rules import judge_urls
from creatorlens.llm.vector_clusters import cluster_vectors, drawn_vectors, whole_numbers, with_inertia
from creatorlens.llm.vector_join import similar_vectors
from creatorlens.plans.lineage import stored
from creatorlens.sources.sinks import run_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_contaminated() -> F.Column:
    """At least one word in twenty is shared with benchmark items."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document shares with benchmark items in runs of 13, and whether they are a twentieth or more."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )


# Weight of each source in turn, and how its rate leans towards the end (above 0) or the start of training.
SOURCE_CYCLE = [(3, 0.0), (1, 0.5), (2, -0.25)]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document, and its positions and places in training."""
    docs = table(spark, data_dir, "documents")
    return mix(docs, cycled_weights(docs, SOURCE_CYCLE)).select("doc_id", "size", "source_size", "target", "taken", "source", "positions", "places")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# Documents with more tokens than a training sequence holds.
SEQUENCE_TOKENS = 4096


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training sequence."""
    counts = token_counts(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def tokenized(docs: DataFrame, order_by: tuple[str, ...] = ()) -> DataFrame:
    """Write the documents' token ids to a new folder in the warehouse, and describe what its files hold."""
    folder = run_folder(docs.sparkSession, "token-ids")
    write_token_files(docs, folder, tokenizer_file("byte_bpe_50k.json"), order_by=order_by)
    stored = read_token_files(docs.sparkSession, folder)
    return stored.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place, length and checksum in the token files of the whole corpus."""
    return tokenized(table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, the number of its links, and the one of each group to keep."""
    return similar_documents(table(spark, data_dir, "documents")).select("doc_id", "n_links", "group_id", "kept")


def held_out() -> F.Column:
    """Documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> Model:
    """A toxicity model fitted to a sample of the labelled documents that are not held out."""
    labels = labels.where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = docs.select("doc_id", "text").join(labels, "doc_id")
    return train_on(labelled, "doc_id", "text", "toxic")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, and whether its label was held out from training."""
    docs = table(spark, data_dir, "documents")
    model = toxicity_model(docs, table(spark, data_dir, "labels"))
    scores = with_toxicity(docs, model, keep=["doc_id"], score_col="score")
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


URL_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's links to others of its label, and its component."""
    return similar_vectors(table(spark, data_dir, "embeddings"))


# The grant and disclaimer of short licences, and the notices that name longer ones.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
LICENSE_TEXTS = headed("MIT", MIT) + headed("ISC", ISC) + standard_texts()
LICENSE_NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
]
LICENSE_NOTICES += [(f"CC-{kind}-4.0", f"Licensed under CC {kind} 4.0.") for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")]


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that each document's whole text is, and those that its lines name."""
    docs, schema = table(spark, data_dir, "documents"), "name string, text string"
    whole = scan_licenses(docs.select("doc_id", "text"), spark.createDataFrame(LICENSE_TEXTS + LICENSE_NOTICES, schema)).drop("text")
    named = notices(docs.select("doc_id", "text"), spark.createDataFrame(LICENSE_NOTICES, schema)).groupBy("doc_id").agg(F.sort_array(F.collect_set("license")).alias("notices"))
    return whole.join(named, "doc_id", "left").select("doc_id", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more of each document that stand in the corpus more than once."""
    return repeated_passages(table(spark, data_dir, "documents"))


# What each filter of the corpus lets pass; see `filter_interactions`.
SYMBOLS = "#$%&*|"


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order in which they can run.

    A: under 50 words; B: under 65% distinct words; C: over 5% capitals; D: a
    symbol of markup or tables; E: the same text under a smaller id. Losses of
    documents labelled good and toxic are counted as well.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce("source", F.lit("")).alias("part"))
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    found = text_profile(docs.withColumn("digest", digest), SYMBOLS, keep=["doc_id", "part", "digest"])
    found = repeats_earlier(stored(found), "doc_id", "digest", "repeated")
    labels = table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    fails = {
        "A": F.col("n_words") < 50, "B": 100 * F.col("n_distinct") < 65 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 5 * F.col("n_characters"), "D": F.col("n_symbols") > 0, "E": F.col("repeated"),
    }
    watched = {"good_lost": F.col("good") == 1, "toxic_lost": F.col("toxic") == 1}
    return interactions(found.join(labels, "doc_id", "left"), fails, F.col("part"), watched)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and checksum of every document's sentencepiece ids, and the checksum of the text that they decode to."""
    path = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_pieces(table(spark, data_dir, "documents"), path, keep=["doc_id"])
    summed = encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    decoded = decode_pieces(summed, path, keep=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.withColumn("text", F.sha2(F.col("text").cast("binary"), 256)).withColumnRenamed("text", "decoded_sha256")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the vectors, scaled to whole numbers, after ten rounds; how far each vector is from its centroid, and which one that is."""
    vectors = whole_numbers(table(spark, data_dir, "embeddings"), "vec_id", "embedding", size=64, scale=1024)
    assigned, centroids = cluster_vectors(vectors, drawn_vectors(vectors, 8, salt="3:"), rounds=10)
    digests = F.array(*[F.sha2(F.lit(",".join(map(str, c))).cast("binary"), 256) for c in centroids]).cast("array<string>")
    return with_inertia(assigned).withColumnRenamed("id", "vec_id").withColumn("centroid_sha256", F.get(digests, "cluster"))
