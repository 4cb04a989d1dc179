"""A keyed table maintained by merging batches of changes.

Each merged batch is stored in its own folder `<path>/batch=<id>` and holds
the new totals of only the keys that batch touched; the current table is the
latest stored row per key. Merging a batch reads the stored rows of its keys
from earlier batches only, so replaying a batch (after a stop, or a
re-executed streaming micro-batch) rewrites the same folder with the same
rows and never double counts. The batch folders are the record of which
batches were merged.

Stored rows can also be split into parts by a coarse value of the key (for
example the month of a date); a merge then reads only the parts its batch
touches, so its cost follows the batch, not the table.

For each merged batch a small file in `<path>/_live` says which batch folders
hold the current rows of each part. It is written last and marks the batch as
merged. A part that `snapshot_every` folders hold is stored whole by the next
batch that touches it. So the folders to read stay bounded however long the
table is maintained, and parts that no batch touches are never rewritten.
Folders that no longer hold current rows can be removed by their owner.

Keys may be NULL; a NULL key is a group of its own, as in GROUP BY.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.functions.columns import money_sum

_COMBINE = {"sum": F.sum, "max": F.max, "money": money_sum}
PART = "kpart"
Live = dict[str | None, list[int]]


def _combine(df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[_COMBINE[how](m).alias(m) for m, how in measures.items()])


def _latest(stored: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    latest = stored.groupBy(*keys).agg(F.max_by(F.struct(*measures), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{m}").alias(m) for m in measures])


def read_current(
    spark: SparkSession, path: str, keys: Sequence[str], measures: Sequence[str], empty_schema: str | None = None
) -> DataFrame:
    """The latest stored row per key, from completely written batches only.

    A table with no stored row reads as an empty frame of `empty_schema`.
    """
    live = live_parts(spark, path)
    if not live:
        if empty_schema is None:
            raise FileNotFoundError(f"no merged batches in {path}")
        return spark.createDataFrame([], empty_schema)
    return _latest(_stored(spark, path, live), keys, measures)


def _stored(spark: SparkSession, path: str, live: Live) -> DataFrame:
    """All rows of the given parts in the given batches."""
    folder = {p: "" if p == "" else f"/{PART}={'__HIVE_DEFAULT_PARTITION__' if p is None else p}" for p in live}
    return spark.read.option("basePath", path).parquet(*[f"{path}/batch={b}{folder[p]}" for p, batches in live.items() for b in batches])


def _live_file(spark: SparkSession, path: str, name: str = ""):
    """A path in the table's `_live` folder and its file system."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_live/{name}")
    return file, file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def merged_batches(spark: SparkSession, path: str) -> list[int]:
    """Ids of the batches already merged into the table."""
    folder, fs = _live_file(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(name) for name in names if name.isdigit())


def live_parts(spark: SparkSession, path: str, before: int | None = None) -> Live:
    """For each part, the batches that hold its current rows (as they were before batch `before`, if given).

    The part of a table without parts is "".
    """
    last = None if before is None else before - 1
    if last is None or not _exists(spark, path, last):
        last = max((b for b in merged_batches(spark, path) if before is None or b < before), default=None)
    if last is None:
        return {}
    file, fs = _live_file(spark, path, str(last))
    stream = fs.open(file)
    try:
        return {part: batches for part, batches in json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))}
    finally:
        stream.close()


def live_batches(spark: SparkSession, path: str) -> list[int]:
    """Batches that hold current rows of any part."""
    return sorted({b for batches in live_parts(spark, path).values() for b in batches})


def _exists(spark: SparkSession, path: str, batch_id: int) -> bool:
    file, fs = _live_file(spark, path, str(batch_id))
    return fs.exists(file)


def _mark_merged(spark: SparkSession, path: str, batch_id: int, live: Live) -> None:
    """Record what holds the current rows from this batch on. The file gets its name once it is complete; that of a replayed batch stays."""
    if _exists(spark, path, batch_id):
        return
    file, fs = _live_file(spark, path, str(batch_id))
    unfinished, _ = _live_file(spark, path, f"_{batch_id}")
    out = fs.create(unfinished, True)
    out.write(bytearray(json.dumps(list(live.items())), "utf-8"))
    out.close()
    fs.rename(unfinished, file)


def merge_batch(
    spark: SparkSession,
    path: str,
    batch_id: int,
    changes: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    partition: Callable[[], Column] | None = None,
    snapshot_every: int | None = None,
) -> None:
    """Merge one batch of per-row changes into the keyed table at `path`.

    `measures` maps each measure to how changes combine with stored values:
    "sum" adds them, "money" adds amounts exactly (see money_sum), "max"
    keeps the larger. `partition` gives the part of a row from its keys, as a
    text that can name a folder. Only keys the batch touches are written, and
    all keys of a touched part that `snapshot_every` batches hold.
    """
    with_part = (lambda df: df) if partition is None else (lambda df: df.withColumn(PART, partition()))
    # The aggregated batch is read twice (touched parts, then the merge).
    batch = with_part(_combine(changes, keys, measures)).persist()
    try:
        parts = [""] if partition is None else [r[0] for r in batch.select(PART).distinct().collect()]
        live = live_parts(spark, path, before=batch_id)
        full = {p: live[p] for p in parts if snapshot_every and len(live.get(p, [])) >= snapshot_every}
        others = {p: live[p] for p in parts if p in live and p not in full}
        merged = batch.select(*keys, *measures)
        if others:
            touched = batch.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
            stored = _stored(spark, path, others)
            cond = [stored[k].eqNullSafe(touched[f"_k_{k}"]) for k in keys]
            merged = merged.unionByName(_latest(stored.join(touched, cond, "left_semi"), keys, list(measures)))
        if full:
            merged = merged.unionByName(_latest(_stored(spark, path, full), keys, list(measures)))
        if parts:
            writer = with_part(_combine(merged, keys, measures)).write.mode("overwrite")
            (writer if partition is None else writer.partitionBy(PART)).parquet(f"{path}/batch={int(batch_id)}")
        _mark_merged(spark, path, batch_id, live | {p: [*others.get(p, []), int(batch_id)] for p in parts})
    finally:
        batch.unpersist()


def compact(
    spark: SparkSession,
    path: str,
    new_path: str,
    keys: Sequence[str],
    measures: Sequence[str],
    partition: Callable[[], Column] | None = None,
) -> int:
    """Write the current table at `path` as one batch of a new keyed table at `new_path`.

    The new table holds the latest row of every key in a single batch folder
    numbered like the last merged batch, so merging can continue into
    `new_path` with the following batch ids and readers touch one folder
    instead of one per batch. The old table is left in place for its owner
    to remove. Returns the id of the compacted batch.
    """
    batches = merged_batches(spark, path)
    if not batches:
        raise FileNotFoundError(f"no merged batches in {path}")
    current = read_current(spark, path, keys, measures)
    if partition is not None:
        current = current.withColumn(PART, partition())
    writer = current.write.mode("overwrite")
    if partition is not None:
        writer = writer.partitionBy(PART)
    writer.parquet(f"{new_path}/batch={batches[-1]}")
    _mark_merged(spark, new_path, batches[-1], {part: [batches[-1]] for part in live_parts(spark, path)})
    return batches[-1]
