"""Link vectors with a high cosine, by an epsilon grid order join.

Unit vectors whose cosine reaches a threshold lie within a distance epsilon.
They are sorted by the cells of a grid of that width along their leading
principal axes, and the sorted sequence is cut into blocks. The join starts
with long intervals of the sequence and goes down to pairs of blocks, leaving
out every pair whose boxes are provably too far apart. Only blocks that remain
are compared vector by vector.

Links are counted in the tasks that find them: a task passes on a row for each
vector, not one for each pair. Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creatorlens.llm.arrays import whole_groups
from creatorlens.llm.components import components
from creatorlens.plans.lineage import stored
from creatorlens.llm.ngram_join import spread

AXES = 6
AXES_SAMPLE = 5_000
BLOCK_VECTORS = 1_024
#: An interval is a block, all blocks of a task, or those of 256 tasks: a block's number without its last bits.
LEVELS = (36, 28, 0)


def unit(vectors: list[bytes]) -> np.ndarray:
    """Vectors at unit length, in double precision."""
    values = np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector as bytes; NULL if it is NULL, empty or zero, or has a number that is NULL or not finite."""
    for batch in batches:
        column = batch.column("vector")
        sizes = np.diff(column.offsets.to_numpy())
        numbers = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) if column.null_count < len(column) else np.zeros(0)
        present = column.is_valid().to_numpy(zero_copy_only=False)
        ends = np.cumsum(np.where(present, sizes, 0))
        out = []
        for ok, a, b in zip(present.tolist(), np.append(0, ends).tolist(), ends.tolist()):
            vector = numbers[a:b]
            out.append((vector + 0.0).tobytes() if ok and b > a and np.isfinite(vector).all() and vector.any() else None)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out, pa.binary())], names=[*batch.schema.names[:-1], "vector"])


def _axes(vectors: list[bytes]) -> np.ndarray:
    """The leading principal axes of a sample. Any axes give right results; these let the grid tell most vectors apart."""
    values = unit(vectors)
    return np.linalg.eigh(values.T @ values)[1][:, ::-1][:, :AXES]


def _cells(axes: dict[int, np.ndarray], width: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").to_pylist()
            places = np.zeros((len(vectors), AXES))
            sizes = np.array([len(v) for v in vectors])
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                on_axes = unit([vectors[i] for i in rows.tolist()]) @ axes[size]
                places[rows, : on_axes.shape[1]] = on_axes
            cells = np.floor(places / width).astype(np.int32)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.reshape(-1)), AXES).cast(pa.list_(t)) for x, t in ((cells, pa.int32()), (places, pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], names=[*batch.schema.names, "cells", "places"])
    return scan


def _blocks(block: int):
    """Cut each task's sorted vectors into blocks of one group, with the box that holds them."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << LEVELS[1]
        rest: list[tuple] = []

        def made(rows: list[tuple]) -> dict:
            places = np.array([r[4] for r in rows])
            return {
                "code": number, "group": rows[0][0], "nodes": [r[1] for r in rows], "copies": [r[2] for r in rows],
                "vectors": [r[3] for r in rows], "low": places.min(axis=0).tolist(), "high": places.max(axis=0).tolist(),
            }

        for batch in batches:
            out = []
            for row in zip(*[batch.column(c).to_pylist() for c in ("group", "node", "copies", "vector", "places")]):
                if rest and (len(rest) == block or rest[0][0] != row[0]):
                    out.append(made(rest))
                    number, rest = number + 1, []
                rest.append(row)
            if out:
                yield pa.RecordBatch.from_pylist(out, BLOCK_ARROW)
        if rest:
            yield pa.RecordBatch.from_pylist([made(rest)], BLOCK_ARROW)
    return scan


BLOCK_ARROW = pa.schema([
    ("code", pa.int64()), ("group", pa.string()), ("nodes", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())),
    ("vectors", pa.list_(pa.binary())), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())),
])
BLOCK = "code long, group string, nodes array<long>, copies array<long>, vectors array<binary>, low array<double>, high array<double>"


def near_blocks(blocks: DataFrame, distance: float) -> DataFrame:
    """Pairs of blocks of a group (`a` up to `b`) whose boxes are at most `distance` apart, found from long intervals down."""
    gap = lambda i: F.greatest(F.lit(0.0), F.col("y.low")[i] - F.col("x.high")[i], F.col("x.low")[i] - F.col("y.high")[i])
    close = sum((gap(i) * gap(i) for i in range(AXES)), F.lit(0.0)) <= distance * distance + 1e-9
    pairs, above = None, None
    for level in LEVELS:
        boxes = stored(
            blocks.groupBy("group", F.shiftright("code", level).alias("interval")).agg(
                F.array(*[F.min(F.col("low")[i]) for i in range(AXES)]).alias("low"), F.array(*[F.max(F.col("high")[i]) for i in range(AXES)]).alias("high"),
            )
        )
        x, y = boxes.alias("x"), boxes.alias("y")
        if pairs is None:
            found = x.join(y, F.col("x.group") == F.col("y.group"))
        else:
            within = lambda side, end: (F.col(f"{side}.group") == F.col("p.group")) & (F.shiftright(f"{side}.interval", above - level) == F.col(f"p.{end}"))
            found = pairs.alias("p").join(x, within("x", "a")).join(y, within("y", "b"))
        pairs = stored(
            found.where(close & (F.col("x.interval") <= F.col("y.interval")))
            .select("x.group", F.col("x.interval").alias("a"), F.col("y.interval").alias("b"))
        )
        above = level
    return pairs


def _compare(threshold: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cuts in whole_groups(batches, "unit"):
            for a, b in zip(cuts, cuts[1:]):
                sides = batch.slice(a, b - a)
                nodes, copies = (np.concatenate([x.values.to_numpy() for x in sides.column(c)]) for c in ("nodes", "copies"))
                values = unit([v for x in sides.column("vectors").to_pylist() for v in x])
                linked = values @ values.T >= threshold
                if b - a == 2:  # pairs within a block are counted where it meets itself
                    first = len(sides.column("nodes")[0])
                    linked[:first, :first] = linked[first:, first:] = False
                np.fill_diagonal(linked, False)
                least = nodes.copy()
                for i, j in spread(lambda i, left: np.flatnonzero(linked[i, left]), len(nodes)):
                    least[j] = least[i]
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(least), pa.array(linked @ copies)], names=["a", "b", "n_links"])
    return scan


def similar_vectors(
    vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", block: int = BLOCK_VECTORS,
) -> DataFrame:
    """Groups of vectors that links of cosine `threshold` or more connect, among vectors of equal label and length.

    Returns one row per row of `vectors`: `vec_id`, `n_links` (other rows
    directly linked with it), `component_id` (the least id that links lead to)
    and `kept` (whether that is its own id). Rows with a NULL label and vectors
    that are NULL, empty or zero or hold a NULL or a number that is not finite
    are linked with nothing. A component whose ids are all NULL has a NULL id
    and is not kept. Other columns are left out.
    """
    raw = vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("vector"),
    )
    schema = T.StructType([*raw.schema.fields[:-1], T.StructField("vector", T.BinaryType())])
    rows = stored(
        raw.mapInArrow(_raw, schema)
        .withColumn("group", F.when(F.col("vector").isNotNull(), F.concat(F.octet_length("vector").cast("string"), F.lit(" "), "label")))
        .withColumn("key", F.md5("vector"))
    )
    classes = stored(
        rows.where("group is not null").groupBy("group", "key")
        .agg(F.min("row").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    )
    sizes = [r.n for r in classes.select(F.octet_length("vector").alias("n")).distinct().collect()]
    axes = {n: _axes([r.vector for r in classes.where(F.octet_length("vector") == n).select("vector").limit(AXES_SAMPLE).collect()]) for n in sizes}
    distance = float(np.sqrt(2 - 2 * threshold))
    placed = stored(classes.mapInArrow(_cells(axes, distance), T.StructType([*classes.schema.fields, T.StructField("cells", T.ArrayType(T.IntegerType())), T.StructField("places", T.ArrayType(T.DoubleType()))])))
    order = ["group", "cells", F.xxhash64("node")]
    blocks = stored(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_blocks(block), BLOCK))

    pairs = near_blocks(blocks, distance).withColumn("unit", F.xxhash64("a", "b"))
    sides = pairs.select("unit", F.explode(F.array_distinct(F.array("a", "b"))).alias("code"))
    compared = stored(
        sides.join(blocks, "code").select("unit", "code", "nodes", "copies", "vectors").repartition("unit").sortWithinPartitions("unit", "code")
        .mapInArrow(_compare(threshold), "a long, b long, n_links long")
    )
    linked = compared.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("to_others"))
    found = (
        classes.select("group", "key", "node", "copies").join(linked, "node").join(components(compared.select("a", "b")), "node")
        .select("group", "key", (F.col("to_others") + F.col("copies") - 1).alias("n_links"), "component")
    )
    joined = stored(
        rows.select("row", "id", "group", "key").join(found, ["group", "key"], "left")
        .select("row", "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "row").alias("component"))
    )
    least = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    return joined.join(least, "component").select(
        F.col("id").alias("vec_id"), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"),
    )
