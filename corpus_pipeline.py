"""Prepare a text corpus for training, from raw documents to token files.

Toxic documents go, one document of each group of near duplicates stays,
documents that repeat benchmark items go, the sources are mixed to their
weights in training order, and the result is tokenized. Every stage is written
as a table, from which the next one starts.

Stages return the columns that they are given, whatever further ones there are
and however they are named. Whole texts count, however long. Empty tables give empty tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.llm import queries
from creatorlens.llm.decontamination import contamination
from creatorlens.llm.frames import unused
from creatorlens.llm.mixing import cycled_weights, mixed_documents
from creatorlens.llm.ngram_join import similar_documents
from creatorlens.llm.toxicity import with_toxicity
from creatorlens.sources.sinks import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity below one half. NULL and empty texts are scored as texts without words; of repeated rows all stay or none."""
    model, score = queries.toxicity_model(docs, queries.table(spark, data_dir, "labels")), unused("toxicity", docs)
    return with_toxicity(docs, model, keep=docs.columns, score_col=score).where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates; of rows with the same id and text, one. Texts without five words, NULL among them, are like equal ones only."""
    key, alone = unused("row_key", docs), unused("row_alone", docs)
    key_of = lambda doc_id, md5: F.concat_ws(" ", F.coalesce(doc_id.cast("string"), F.lit("-")), F.coalesce(md5, F.lit("-")))
    kept = (
        similar_documents(docs).groupBy(key_of(F.col("doc_id"), F.lower(F.hex("text_md5"))).alias(key))
        .agg(F.count("*").alias("n"), F.sum(F.col("kept").cast("int")).alias("n_kept")).where("n_kept > 0")
        .select(key, (F.col("n") == F.col("n_kept")).alias(alone))
    )
    found = docs.withColumn(key, key_of(F.col("doc_id"), F.md5(F.col("text").cast("binary")))).join(kept, key)
    number = F.when(F.col(alone), F.monotonically_increasing_id())
    return found.withColumn(alone, number).dropDuplicates([key, alone]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark items. NULL and empty texts stay, and so do repeated rows."""
    found, key = contamination(docs, queries.table(spark, data_dir, "benchmark")).where(queries.is_contaminated()), unused("text_md5", docs)
    found = found.select(F.col("text_md5").alias(key)).distinct()
    return docs.join(found, F.unhex(F.md5(F.col("text").cast("binary"))) == F.col(key), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources mixed to their weights, in training order; a document stands once for each time it is read.

    Texts without words are never read. A NULL source is a source; repeated rows are read alike.
    """
    return mixed_documents(docs, cycled_weights(docs, queries.SOURCE_CYCLE))


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's place in the token files. They keep the order of a table read from files; other rows lie in order of their id.

    NULL and empty texts have the end id alone. Repeated rows are all written.
    """
    order = ("_metadata.file_name", "_metadata.row_index")
    try:
        docs.select(*order)
    except AnalysisException:
        order = ()
    return queries.tokenized(docs, order)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in `data_dir`; returns what the last one does."""
    docs, folder = queries.table(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
