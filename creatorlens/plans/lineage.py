"""Cutting lineage for frames that iterative jobs read many times.

A frame read by several passes (model training, quantile search) is written
out once so that a lost executor recomputes from the written copy, not from
the raw tables. The folder is the one the session names in
spark.checkpoint.dir; without it the frame is persisted to memory and disk.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame

TRAINING_PARTITION_ROWS = 100_000


def checkpoint_dir(df: DataFrame) -> str | None:
    spark = df.sparkSession
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    return None


def reusable(df: DataFrame, spread: bool = False) -> DataFrame:
    """Materialize `df` for repeated reads, checkpointed when a checkpoint folder is configured.

    With `spread=True` rows are dealt out by `creator_id` into sorted
    partitions, whose number depends on the number of rows alone. Model training draws its samples per partition, so
    the same rows then give the same model on any cluster.
    """
    out = _materialize(df)
    if spread:
        parts = max(8, -(-out.count() // TRAINING_PARTITION_ROWS))
        out = _materialize(out.repartition(parts, "creator_id").sortWithinPartitions("creator_id"))
    return out


def _materialize(df: DataFrame) -> DataFrame:
    if checkpoint_dir(df):
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def stored(df: DataFrame) -> DataFrame:
    """`df` written to a new folder beside the session's checkpoints and read back.

    Unlike a checkpoint, the result carries nothing of the plan that made it.
    In a loop, the conditions that the optimizer derives from earlier rounds
    would otherwise pile up on the driver.
    """
    conf = df.sparkSession.conf
    folder = (conf.get("spark.checkpoint.dir", None) or conf.get("spark.sql.warehouse.dir")).rstrip("/")
    path = f"{folder}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
