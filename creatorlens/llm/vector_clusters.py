"""Cluster vectors of whole numbers around centroids, exactly, with an n-simplex projection.

A few pivots span a simplex. From its distances to them alone, a vector gets
the coordinates of the apex that it forms over that simplex: its place in the
pivots' plane, and its height above it. The distance of two vectors lies
between that of their apexes on the same side of the plane and that with one of
them mirrored. The projection is stored with each vector. In every round these
bounds tell which centroids can't be the nearest, and only the others are
compared in full, in whole numbers, so results don't depend on rounding.

Tasks pass on one sum per cluster and component. The driver holds the
centroids, whose number is a parameter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.frames import unused
from creatorlens.plans.lineage import stored

PIVOTS = 8
#: Components below this keep squared distances of up to 1,024 components within 64 bits.
SMALL = 1 << 25
#: Components must lie below this, so that a task can sum them.
LARGEST = 1 << 40
FARTHEST = np.iinfo(np.int64).max
#: Bounds are widened by this share of the distances they come from. A height near zero is the root of a difference and has few right digits.
SLACK = 1e-4


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of rows of whole numbers; those beyond 64 bits are `FARTHEST`."""
    if all(not x.size or (x.min() > -SMALL and x.max() < SMALL) for x in (a, b)):
        return ((a - b) ** 2).sum(axis=-1)
    return np.minimum(((a.astype(object) - b.astype(object)) ** 2).sum(axis=-1), FARTHEST).astype(np.int64)


class Simplex:
    """Pivots in a position of their own, and the apexes of other vectors over them."""

    def __init__(self, candidates: np.ndarray, most: int = PIVOTS) -> None:
        """The first candidates that add height to the simplex of those before them, `most` at most."""
        self.pivots, self.base = candidates[:1], np.zeros((1, 0))
        self.scale = float(np.sqrt(squared(candidates, candidates[0]).max()))
        for pivot in candidates[1:]:
            apex = self.apexes(pivot[None])[0]
            if len(self.pivots) < most and apex[-1] > 0.1 * self.scale:
                self.pivots = np.vstack((self.pivots, pivot))
                self.base = np.vstack((np.pad(self.base, ((0, 0), (0, 1))), apex))

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of each vector over the base, from its distances to the pivots; the last one is its height."""
        far = np.stack([squared(vectors, p).astype(np.float64) for p in self.pivots], axis=1)
        sides = (far[:, :1] - far[:, 1:] + (self.base[1:] ** 2).sum(axis=1)) / 2
        flat = np.linalg.solve(self.base[1:], sides.T).T if len(self.pivots) > 1 else sides
        return np.column_stack((flat, np.sqrt(np.maximum(far[:, 0] - (flat**2).sum(axis=1), 0))))


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of several, and its squared distance."""
    tops = simplex.apexes(centroids)
    flat = ((apexes[:, None, :-1] - tops[None, :, :-1]) ** 2).sum(axis=2)
    low = np.sqrt(flat + (apexes[:, None, -1] - tops[None, :, -1]) ** 2)
    high = np.sqrt(flat + (apexes[:, None, -1] + tops[None, :, -1]) ** 2)
    slack = SLACK * (1 + simplex.scale + np.sqrt((apexes**2).sum(axis=1))[:, None] + np.sqrt((tops**2).sum(axis=1)))
    possible = low - slack <= (high + slack).min(axis=1, keepdims=True)
    best, found = np.full(len(vectors), FARTHEST), np.zeros(len(vectors), np.int32)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        far = squared(vectors[rows], centroid)
        closer = far < best[rows]
        best[rows[closer]], found[rows[closer]] = far[closer], number
    if (best == FARTHEST).any():
        raise OverflowError("a vector's squared distance to every centroid is beyond 64 bits")
    return found, best


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """`id` and `vector`, the largest whole numbers up to `scale` times each component.

    Vectors that are NULL, of another size than `size`, or with a component
    that is NULL or not finite are left out.
    """
    x = F.col("vector").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return (
        vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where((F.size("vector") == size) & finite)
        .select("id", F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))
    )


def drawn_vectors(vectors: DataFrame, n: int, salt: str) -> list[list[int]]:
    """`n` vectors, those with the least SHA-256 of `salt` and their id. They depend on no order of rows. Equal ids: the lesser vector first."""
    order = F.sha2(F.concat(F.lit(salt), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    return [row.vector for row in vectors.orderBy(order, "vector").limit(n).collect()]


def _rows(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def _project(simplex: Simplex):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            vectors = _rows(batch, "vector")
            if vectors.min() <= -LARGEST or vectors.max() >= LARGEST:
                raise OverflowError(f"a component is {LARGEST} or more")
            apexes = simplex.apexes(vectors)
            starts = pa.array(np.arange(0, apexes.size + 1, apexes.shape[1], dtype=np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(starts, pa.array(apexes.ravel()))], names=["id", "vector", "apex"])
    return scan


def _assign(centroids: np.ndarray, simplex: Simplex):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found, far = nearest(_rows(batch, "vector"), _rows(batch, "apex"), centroids, simplex)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found), pa.array(far)], names=["id", "cluster", "distance"])
    return scan


def _sums(centroids: np.ndarray, simplex: Simplex):
    """Each task's number of vectors and sum of components per cluster."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = _rows(batch, "vector")
                found, _ = nearest(vectors, _rows(batch, "apex"), centroids, simplex)
                np.add.at(sums, found, vectors)
                counts += np.bincount(found, minlength=len(centroids))
        for number in np.flatnonzero(counts):
            size = centroids.shape[1]
            yield pa.RecordBatch.from_pydict({
                "cluster": np.full(size, number, np.int32), "place": np.arange(size, dtype=np.int32),
                "total": sums[number], "n": np.full(size, counts[number]),
            })
    return scan


def cluster_vectors(vectors: DataFrame, centroids: list[list[int]], rounds: int) -> tuple[DataFrame, list[list[int]]]:
    """Move the centroids `rounds` times to the middle of their vectors, then assign every vector.

    `vectors` has `id` and `vector`, an array of whole numbers as long as the
    centroids, without NULL. A vector belongs to the nearest centroid, of equally near ones
    to the first. Components of a moved centroid are rounded down; one without
    vectors stays. Repeated rows count each time. Numbers that can't be summed
    or compared within 64 bits raise an error.

    Returns `id`, `cluster` (the centroid's position) and the squared
    `distance`, and the last centroids. Without centroids, there are no rows.
    """
    id_type = vectors.schema["id"].dataType.simpleString()
    if not centroids:
        return vectors.limit(0).select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    now = np.array(centroids, np.int64)
    simplex = Simplex(now)
    kept = stored(vectors.mapInArrow(_project(simplex), f"id {id_type}, vector array<long>, apex array<double>"))
    for _ in range(rounds):
        last = now.copy()
        partial = kept.select("vector", "apex").mapInArrow(_sums(last, simplex), "cluster int, place int, total long, n long")
        for row in partial.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            now[row.cluster, row.place] = row.total // row.n
        if (now == last).all():  # all further rounds would repeat this one
            break
    return stored(kept.mapInArrow(_assign(now, simplex), f"id {id_type}, cluster int, distance long")), now.tolist()


def with_inertia(assigned: DataFrame) -> DataFrame:
    """`assigned` with the sum of distances over each row's cluster and over all rows."""
    cluster = unused("of", assigned)
    sums = assigned.groupBy(F.col("cluster").alias(cluster)).agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia"))
    # One row per cluster.
    return assigned.join(F.broadcast(sums), F.col("cluster") == F.col(cluster)).drop(cluster).withColumn("inertia", total.scalar())
