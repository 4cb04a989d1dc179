"""Streaming maintenance of the creator-day fact and the funnel stage flags.

Sources are read with Structured Streaming's file source, so the streaming
checkpoint records which input files were processed: a restart resumes
after the last committed micro-batch without losing or re-reading rows. Each
micro-batch is pre-aggregated by key and merged into a keyed table
(`creatorlens.sources.keyed_table`), which rewrites only the keys it touched,
and a touched month as a whole once `snapshot_every` batches hold rows of it;
late rows update the day they belong to. No watermark is used, because no
row may be dropped for lateness, and no streaming state is kept: the stored
table is the state, so memory does not grow with the number of keys.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creatorlens.operators.daily import creator_day_increments
from creatorlens.operators.funnel import FLAG_COLUMNS, funnel_stage_flags
from creatorlens.plans.warehouse import STAGING
from creatorlens.sources.keyed_table import merge_batch, merged_batches, read_current
from creatorlens.sources.schemas import schema_of
from creatorlens.sources.tables import conform

DAY_KEYS = ("ds", "creator_id")


def day_month() -> Column:
    """Month of a creator-day, the coarse partition of the stored creator-day table."""
    return F.date_format(F.col("ds"), "yyyy-MM")
FLAG_KEYS = ("creator_id",)


def stream_table(
    spark: SparkSession, name: str, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A staged streaming DataFrame over the files of raw table `name` at `path`."""
    reader = spark.readStream.schema(schema_of(name)).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    folder, pattern = _stream_location(spark, path)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return STAGING[name](conform(reader.load(folder), name))


def _stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A folder to watch and a file-name filter: a table stored as one file streams from its folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return str(hpath.getParent().toString()), str(hpath.getName())
    return path, None


def _start(stream: DataFrame, merge, table_path: str, checkpoint_path: str, available_now: bool, name: str) -> StreamingQuery:
    """Start the stream, unless its checkpoint is lost: batches would be numbered anew and merged a second time."""
    spark = stream.sparkSession
    progress = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(checkpoint_path, "metadata")
    known = progress.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(progress)
    if not known and merged_batches(spark, table_path):
        raise ValueError(f"{table_path} holds merged batches, but {checkpoint_path} has no record of them")
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_creator_daily(
    spark: SparkSession,
    sources: Mapping[str, str],
    table_path: str,
    checkpoint_path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    snapshot_every: int = 50,
) -> StreamingQuery:
    """Keep creator-day totals current from streams of listening, revenue and episode rows.

    `sources` maps raw table names (listening_events, revenue_events and
    optionally episodes) to their folders. The table at `table_path` holds
    listens and revenue_usd per (ds, creator_id), plus episodes_published when
    episodes are streamed.
    """
    frames = {n: stream_table(spark, n, p, fmt, max_files_per_trigger) for n, p in sources.items()}
    rows = creator_day_increments(
        frames.get("listening_events"), frames.get("revenue_events"), frames.get("episodes")
    )
    measures = {"listens": "sum", "revenue_usd": "money"}
    if "episodes" in frames:
        measures = {"episodes_published": "sum", **measures}

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, table_path, batch_id, batch, DAY_KEYS, measures, partition=day_month,
                    snapshot_every=snapshot_every)

    return _start(rows, merge, table_path, checkpoint_path, available_now, f"creator_daily_{zlib.crc32(table_path.encode())}")


def read_creator_daily(spark: SparkSession, table_path: str, with_episodes: bool = False) -> DataFrame:
    """The maintained creator-day table; absent measures read as 0."""
    measures = ["episodes_published", "listens", "revenue_usd"] if with_episodes else ["listens", "revenue_usd"]
    schema = ", ".join(["ds date", "creator_id bigint", *[f"{m} {'double' if m == 'revenue_usd' else 'bigint'}" for m in measures]])
    cur = read_current(spark, table_path, DAY_KEYS, measures, empty_schema=schema)
    return cur.fillna(0, subset=[m for m in measures if m != "revenue_usd"]).fillna(0.0, subset=["revenue_usd"])


def start_funnel_flags(
    spark: SparkSession,
    events_path: str,
    table_path: str,
    checkpoint_path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    snapshot_every: int = 50,
) -> StreamingQuery:
    """Keep per-creator funnel stage flags current as lifecycle events stream in.

    Flags only rise from 0 to 1, so a micro-batch's flags merge with the
    stored ones by maximum.
    """
    events = stream_table(spark, "creator_events", events_path, fmt, max_files_per_trigger)
    measures = {c: "max" for c in FLAG_COLUMNS}

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, table_path, batch_id, funnel_stage_flags(batch), FLAG_KEYS, measures,
                    snapshot_every=snapshot_every)

    return _start(events, merge, table_path, checkpoint_path, available_now, f"funnel_flags_{zlib.crc32(table_path.encode())}")


def read_funnel_flags(spark: SparkSession, table_path: str) -> DataFrame:
    schema = ", ".join(["creator_id bigint", *[f"{c} int" for c in FLAG_COLUMNS]])
    return read_current(spark, table_path, FLAG_KEYS, list(FLAG_COLUMNS), empty_schema=schema)
