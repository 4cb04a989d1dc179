"""Join documents whose sets of word n-grams are similar (Jaccard), with Bayesian pruning.

Texts with the same words form one class, which is compared once. Classes that
agree in a band of MinHash values are compared value by value: after every few
values a pair is dropped if, given the matches so far, it is all but certain to
lie below the threshold. What remains connects classes to small groups. Within
each group the exact similarity of all pairs is computed from the n-grams, so
no result rests on an estimate.

Pairs are only counted, never written out: a group of thousands of near copies
gives one row per document. Large buckets and groups are cut into blocks, and
each pair of blocks is a unit of work.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creatorlens.llm.arrays import Words, hash_runs, hash_words, mixed, pieces, seeds, split_words, whole_groups
from creatorlens.llm.components import components
from creatorlens.llm.frames import bit_filter
from creatorlens.plans.lineage import reusable

BANDS, ROWS = 24, 4
HASHES = BANDS * ROWS
TOLERANCE = 1e-6
BLOCK_MEMBERS = 2_000
BLOCK_GRAMS = 2_000_000
GRAM_COLUMNS = 8_192


def n_grams(words: Words, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of `n` words, and where each text's begin. A text of fewer words has one run, an empty one none."""
    sizes = np.diff(words.first)
    counts = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    ends = np.cumsum(counts)
    runs = np.append(hash_runs(hashes, n), np.zeros(n, np.uint64))
    out = runs[np.repeat(words.first[:-1] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]
    for short in range(1, n):
        of = np.flatnonzero(sizes == short)
        if len(of):
            out[(ends - counts)[of]] = hash_runs(hashes, short)[words.first[of]]
    return out, np.append(0, ends)


def word_digests(words: Words, hashes: np.ndarray) -> list[bytes]:
    """A 128-bit digest of each text's sequence of words."""
    place = np.arange(len(hashes)) - np.repeat(words.first[:-1], np.diff(words.first))
    full = np.diff(words.first) > 0
    out = np.zeros((len(full), 2), np.uint64)
    for i, step in enumerate(seeds(2, 7_000)):
        if full.any():
            out[full, i] = np.add.reduceat(mixed(hashes + place.astype(np.uint64) * step), words.first[:-1][full])
    return [row.tobytes() for row in out]


def min_hashes(grams: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """`HASHES` MinHash values for each text that has n-grams; zeros for others."""
    full = np.diff(begins) > 0
    out = np.zeros((len(full), HASHES), np.uint32)
    if full.any():
        for i, factor in enumerate(seeds(HASHES, 9_000)):
            out[full, i] = np.minimum.reduceat((grams * factor) >> np.uint64(32), begins[:-1][full])
    return out


def fewest_matches(threshold: float, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For each number of compared values: with fewer matches, the similarity reaches `threshold` with less than `tolerance` probability.

    From a uniform prior, m matches in n values give a Beta(m + 1, n - m + 1)
    posterior, whose tail is that of a binomial distribution.
    """
    def tail(m: int, n: int) -> float:
        return sum(comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1))
    return {n: next(m for m in range(n + 1) if tail(m, n) >= tolerance) for n in range(16, HASHES + 1, 16)}


def likely(one: np.ndarray, others: np.ndarray, fewest: dict[int, int]) -> np.ndarray:
    """Which rows of `others` remain after comparing their MinHash values with those of `one` step by step."""
    rest, matches, before = np.arange(len(others)), np.zeros(len(others), np.int64), 0
    for n, need in fewest.items():
        matches = matches + (others[rest, before:n] == one[before:n]).sum(axis=1)
        keep = matches >= need
        rest, matches, before = rest[keep], matches[keep], n
        if not len(rest):
            break
    return rest


def spread(reach, n: int) -> list[tuple[int, int]]:
    """Links that connect what `reach(i, others)` connects among `n` members, each member reached once."""
    links, left = [], np.arange(n)
    while len(left) > 1:
        waiting, left = [int(left[0])], left[1:]
        while waiting and len(left):
            i = waiting.pop()
            found = reach(i, left)
            if len(found):
                reached = left[found].tolist()
                links += [(i, j) for j in reached]
                waiting += reached
                left = np.delete(left, found)
    return links


def _scan(n: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            words = split_words(pc.utf8_lower(batch.column("text")))
            hashes = hash_words(words)
            grams, begins = n_grams(words, hashes, n)
            values = min_hashes(grams, begins)
            columns = [
                *batch.columns[:-1], pa.array(word_digests(words, hashes)), pa.array(np.diff(begins), pa.int64()),
                pa.array([row.tobytes() for row in values]),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[str(i) for i in range(len(columns))])
    return scan


def _likely_links(threshold: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fewest = fewest_matches(threshold)
        for batch, cuts in whole_groups(batches, "unit"):
            nodes = batch.column("node").to_numpy()
            values = np.frombuffer(b"".join(batch.column("hashes").to_pylist()), np.uint32).reshape(-1, HASHES)
            links = []
            for a, b in zip(cuts, cuts[1:]):
                own = values[a:b]
                links += [(a + i, a + j) for i, j in spread(lambda i, left: likely(own[i], own[left], fewest), b - a)]
            ends = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[ends[:, 0]]), pa.array(nodes[ends[:, 1]])], names=["a", "b"])
    return scan


def _grams_of(n: int, wanted) -> object:
    """The distinct n-grams of texts whose digest passes the filter, each digest once in a task."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present, seen = np.unpackbits(np.frombuffer(wanted.value, np.uint8), bitorder="little").view(bool), set()
        for batch in pieces(batches, "text"):
            words = split_words(pc.utf8_lower(batch.column("text")))
            hashes = hash_words(words)
            grams, begins = n_grams(words, hashes, n)
            keys, sets = [], []
            for i, key in enumerate(word_digests(words, hashes)):
                if present[int.from_bytes(key[:3], "big")] and begins[i + 1] > begins[i] and key not in seen:
                    seen.add(key)
                    keys.append(key)
                    sets.append(np.unique(grams[begins[i] : begins[i + 1]]).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(sets, pa.binary())], names=["words", "grams"])
    return scan


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common values of every two sets. Values are taken in slices, so memory doesn't grow with the sets."""
    which = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    which, column = which[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    which, column = which[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float64)
    total = int(shared.sum())
    for a in range(0, total, GRAM_COLUMNS):
        lo, hi = np.searchsorted(column, [a, a + GRAM_COLUMNS])
        part = np.zeros((len(sets), min(GRAM_COLUMNS, total - a)), np.float32)
        part[which[lo:hi], column[lo:hi] - a] = 1
        out += part @ part.T
    return out


def _exact_links(threshold: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cuts in whole_groups(batches, "unit"):
            nodes, copies = batch.column("node").to_numpy(), batch.column("copies").to_numpy()
            block, across = batch.column("block").to_numpy(), batch.column("across").to_pylist()
            sets = [np.frombuffer(g, np.uint64) for g in batch.column("grams").to_pylist()]
            found, least = np.zeros(len(nodes), np.int64), nodes.copy()
            for a, b in zip(cuts, cuts[1:]):
                sizes = np.array([len(s) for s in sets[a:b]])
                common = common_counts(sets[a:b])
                linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-9
                np.fill_diagonal(linked, False)
                if across[a]:  # pairs within a block are counted where it meets itself
                    linked &= block[a:b, None] != block[a:b]
                found[a:b] = linked @ copies[a:b]
                for i, j in spread(lambda i, left: np.flatnonzero(linked[i, left]), b - a):
                    least[a + j] = least[a + i]
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(least), pa.array(found)], names=["a", "b", "n_links"])
    return scan


def _in_blocks(members: DataFrame, group: str, n_blocks: F.Column) -> DataFrame:
    """Deal the members of each group into blocks, and repeat each for every pair of blocks with its own.

    `unit` is the pair of blocks that a row is for, `across` whether these are two.
    """
    return (
        members.withColumn("n_blocks", n_blocks.cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumn("unit", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")))
        .withColumn("across", F.col("block") != F.col("other"))
        .drop("n_blocks", "other")
    )


def similar_documents(docs: DataFrame, threshold: float = 0.8, n: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents that links of similarity `threshold` or more connect.

    The similarity of two texts is the Jaccard index of their sets of `n`-word
    runs. Words are lower-cased runs of ASCII letters and digits and of all
    non-ASCII characters; a text of fewer than `n` words counts as one run.

    Returns one row per row of `docs`: `doc_id`, `text_md5`, `n_links` (other
    rows directly linked with it, copies included), `group_id` (the least id in
    its group) and `kept` (true for one row of each group: that with the least
    id, NULL last). Texts without words are linked with nothing and kept.
    Other columns are left out.

    A pair at the threshold shares no band with probability 3e-6, and is pruned
    with one of about 1e-6; all others are found.
    """
    text = F.col(text_col)
    scanned = reusable(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.unhex(F.md5(text.cast("binary"))).alias("text_md5"), text.alias("text"))
        .mapInArrow(_scan(n), T.StructType([
            T.StructField("row", T.LongType()), T.StructField("id", docs.schema[id_col].dataType), T.StructField("text_md5", T.BinaryType()),
            T.StructField("words", T.BinaryType()), T.StructField("n_grams", T.LongType()), T.StructField("hashes", T.BinaryType()),
        ]))
    )
    classes = reusable(
        scanned.where("n_grams > 0").groupBy("words")
        .agg(F.count("*").alias("copies"), F.first("n_grams").alias("n_grams"), F.first("hashes").alias("hashes"), F.min("row").alias("node"))
    )

    width = 4 * ROWS
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(b, F.substring(F.col("hashes"), b * width + 1, F.lit(width))))
    in_bands = classes.select("node", F.explode(bands).alias("bucket"))
    shared = in_bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = _in_blocks(in_bands.join(shared, "bucket"), "bucket", F.ceil(F.col("n") / BLOCK_MEMBERS)).join(classes.select("node", "hashes"), "node")
    near = (
        members.select("unit", "node", "hashes").repartition("unit").sortWithinPartitions("unit")
        .mapInArrow(_likely_links(threshold), "a long, b long")
    )
    groups = reusable(components(near).join(classes.select("node", "words", "copies", "n_grams"), "node"))

    sizes = groups.groupBy("component").agg(F.sum("n_grams").alias("all_grams"), F.count("*").alias("n"))
    n_blocks = F.ceil(F.greatest(F.col("all_grams") / BLOCK_GRAMS, F.col("n") / BLOCK_MEMBERS))
    wanted = docs.sparkSession.sparkContext.broadcast(bit_filter(groups.select(F.conv(F.hex(F.substring("words", 1, 3)), 16, 10))))
    grams = docs.select(text.alias("text")).mapInArrow(_grams_of(n, wanted), "words binary, grams binary").dropDuplicates(["words"])
    compared = reusable(
        _in_blocks(groups.join(sizes, "component"), "component", n_blocks).join(grams, "words")
        .select("unit", "across", "block", "node", "copies", "grams").repartition("unit").sortWithinPartitions("unit")
        .mapInArrow(_exact_links(threshold), "a long, b long, n_links long")
    )
    linked = compared.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("to_others"))
    found = (
        classes.select("words", "node", "copies").join(linked, "node", "left").join(components(compared.select("a", "b")), "node", "left")
        .select("words", (F.coalesce("to_others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    )
    rows = scanned.select("row", "id", "text_md5", F.when(F.col("n_grams") > 0, F.col("words")).alias("words")).join(found, "words", "left")
    rows = reusable(rows.select("row", "id", "text_md5", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "row").alias("component")))
    first = rows.groupBy("component").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row")).alias("first"))
    return rows.join(first, "component").select(
        F.col("id").alias("doc_id"), "text_md5", "n_links", F.col("first.id").alias("group_id"), (F.col("row") == F.col("first.row")).alias("kept"),
    )
