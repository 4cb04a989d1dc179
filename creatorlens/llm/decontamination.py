"""Find training documents that repeat passages of benchmark items, by winnowing.

A text's fingerprints are the hashes of some of its word groups: of every
window of consecutive groups the least hash is kept. Two texts that share a
run of `run` words share a whole window, so both keep the same group of it.
Fingerprints are joined, and each match is extended word by word on both
sides, so the result is exact: every shared run is found and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from creatorlens.llm.arrays import Words, hash_runs, hash_words, pieces, split_words, text_of
from creatorlens.llm.frames import bit_filter
from creatorlens.plans.lineage import reusable

RUN_WORDS = 13
GROUP_WORDS = 8
FILTER_BITS = 24

ANCHOR = T.StructType([
    T.StructField("hash", T.LongType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("at", T.IntegerType()),
    T.StructField("core", T.StringType()),
    T.StructField("before", T.ArrayType(T.StringType())),
    T.StructField("after", T.ArrayType(T.StringType())),
])
ARROW_ANCHORS = pa.list_(pa.struct([
    ("hash", pa.int64()), ("size", pa.int32()), ("at", pa.int32()), ("core", pa.string()),
    ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string())),
]))


def winnowed(groups: np.ndarray, window: int) -> np.ndarray:
    """Positions of the least hash (the last of equal ones) in each window of `window` consecutive hashes."""
    n = max(0, len(groups) - window + 1)
    least, where = groups[:n].copy(), np.arange(n)
    for j in range(1, window):
        other = groups[j : j + n]
        better = other <= least
        least[better] = other[better]
        where[better] = np.flatnonzero(better) + j
    return where


def anchor_positions(words: Words, hashes: np.ndarray, size: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the groups of `size` words kept in windows that lie within one text."""
    groups = hash_runs(hashes, size)
    kept = winnowed(groups, window)
    text = np.searchsorted(words.first, np.arange(len(kept)), side="right") - 1
    kept = np.unique(kept[np.arange(len(kept)) + size + window - 1 <= words.first[text + 1]])
    return kept, groups[kept]


def anchors_at(words: Words, at: np.ndarray, found: np.ndarray, size: int, reach: int) -> list[tuple[int, dict]]:
    """For each position: its text's number and the group there, with up to `reach` words on either side, nearest first."""
    texts = np.searchsorted(words.first, at, side="right") - 1
    out = []
    for i, h, d in zip(at.tolist(), found.view(np.int64).tolist(), texts.tolist()):
        a, b = int(words.first[d]), int(words.first[d + 1])
        out.append((d, {
            "hash": h, "size": size, "at": i - a, "core": " ".join(text_of(words, i, i + size)),
            "before": text_of(words, max(a, i - reach), i)[::-1], "after": text_of(words, i + size, min(b, i + size + reach)),
        }))
    return out


def _with_anchors(batch: pa.RecordBatch, words: Words, found: list[tuple[int, dict]]) -> pa.RecordBatch:
    """The batch's leading columns, then each text's number of words and its anchors."""
    by_text: list[list[dict]] = [[] for _ in range(batch.num_rows)]
    for d, anchor in found:
        by_text[d].append(anchor)
    columns = [*batch.columns[:-1], pa.array(np.diff(words.first).astype(np.int64)), pa.array(by_text, ARROW_ANCHORS)]
    return pa.RecordBatch.from_arrays(columns, names=[str(i) for i in range(len(columns))])


def _item_anchors(run: int, size: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = split_words(pc.ascii_lower(batch.column("text")))
            hashes = hash_words(words)
            found = anchors_at(words, *anchor_positions(words, hashes, size, run - size + 1), size, run - size)
            lengths = np.diff(words.first)
            for short in range(1, run):
                at = words.first[:-1][lengths == short]
                found += anchors_at(words, at, hash_runs(hashes, short)[at], short, 0) if len(at) else []
            yield _with_anchors(batch, words, found)
    return scan


def _document_anchors(run: int, size: int, short_sizes: list[int], known) -> object:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present = np.unpackbits(np.frombuffer(known.value, np.uint8), bitorder="little").view(bool)
        for batch in pieces(batches, "text"):
            words = split_words(pc.ascii_lower(batch.column("text")))
            hashes, found = hash_words(words), []
            for length, window, reach in [(size, run - size + 1, run - size), *((s, 1, 0) for s in short_sizes)]:
                at, groups = anchor_positions(words, hashes, length, window)
                likely = present[groups & np.uint64(len(present) - 1)]
                found += anchors_at(words, at[likely], groups[likely], length, reach)
            yield _with_anchors(batch, words, found)
    return scan


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_cols: Sequence[str] = ("doc_id",), text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", run: int = RUN_WORDS, filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """What each document shares with benchmark items.

    Words are maximal runs of ASCII letters and digits and of all non-ASCII
    characters, with A-Z lower-cased. A document word is hit if it lies in
    `run` consecutive words that also stand in an item; an item of fewer words
    counts as a whole.

    Returns one row per row of `docs`: `id_cols`, `text_md5`, `n_words`,
    `n_hit`, `hits` (array of word ranges, start and end, merged) and `items`
    (sorted array of item ids as strings). NULL and empty texts have no words
    and no hits. Repeated documents get equal rows. Items without words match
    nothing; items with a NULL id hit words but are not listed. Other columns
    are ignored.

    Documents are scanned once. A fixed-size bit filter of the items' hashes
    keeps most document fingerprints from leaving the scan; what passes it is
    joined with the items. Equal texts are joined once.
    """
    size = min(GROUP_WORDS, run)
    spark = docs.sparkSession
    items = reusable(
        benchmark.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
        .mapInArrow(_item_anchors(run, size), T.StructType([
            T.StructField("item", T.StringType()), T.StructField("n_words", T.LongType()),
            T.StructField("anchors", T.ArrayType(ANCHOR)),
        ]))
    )
    item_anchors = items.select("item", F.inline("anchors"))
    short_sizes = [r.n_words for r in items.where(f"n_words between 1 and {run - 1}").select("n_words").distinct().collect()]
    known = spark.sparkContext.broadcast(bit_filter(item_anchors.select(F.col("hash").bitwiseAND((1 << filter_bits) - 1)), filter_bits))

    ids = [T.StructField(f"id{i}", docs.schema[c].dataType) for i, c in enumerate(id_cols)]
    scanned = reusable(
        docs.select(
            *[F.col(c).alias(f"id{i}") for i, c in enumerate(id_cols)],
            F.unhex(F.md5(F.col(text_col).cast("binary"))).alias("text_md5"), F.col(text_col).alias("text"),
        ).mapInArrow(_document_anchors(run, size, sorted(short_sizes), known), T.StructType([
            *ids, T.StructField("text_md5", T.BinaryType()), T.StructField("n_words", T.LongType()),
            T.StructField("anchors", T.ArrayType(ANCHOR)),
        ]))
    )
    found = scanned.where(F.size("anchors") > 0).select("text_md5", "anchors").dropDuplicates(["text_md5"])
    d, i = found.select("text_md5", F.inline("anchors")).alias("d"), item_anchors.alias("i")
    same = "size(filter(sequence(1, {0}), j -> slice(d.{1}, 1, j) = slice(i.{1}, 1, j) and j <= size(d.{1})))"
    matched = (
        d.join(i, (F.col("d.hash") == F.col("i.hash")) & (F.col("d.size") == F.col("i.size")) & (F.col("d.core") == F.col("i.core")))
        .select(
            "text_md5", "item", "d.at", "d.size",
            (F.expr(same.format(run - size, "before")) if run > size else F.lit(0)).alias("left"),
            (F.expr(same.format(run - size, "after")) if run > size else F.lit(0)).alias("right"),
            (F.size("i.before") + F.size("i.after") == 0).alias("whole"),
        )
        .where((F.col("left") + F.col("size") + F.col("right") >= run) | F.col("whole"))
        .select("text_md5", "item", (F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("size") + F.col("right")).alias("end"))
    )
    matched = reusable(matched)
    in_order = Window.partitionBy("text_md5").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    hits = (
        matched.select("text_md5", "start", "end").distinct()
        .withColumn("apart", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
        .withColumn("range", F.sum("apart").over(in_order))
        .groupBy("text_md5", "range").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("text_md5").agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("hits"),
        )
    )
    listed = matched.groupBy("text_md5").agg(F.sort_array(F.collect_set("item")).alias("items"))
    return (
        scanned.drop("anchors").join(hits.join(listed, "text_md5"), "text_md5", "left")
        .select(
            *[F.col(f"id{i}").alias(c) for i, c in enumerate(id_cols)], "text_md5", "n_words",
            F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce("hits", F.array().cast("array<struct<start:int,end:int>>")).alias("hits"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )
