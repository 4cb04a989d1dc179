"""Typed staging projections and the two dimensions.

Staging only casts: nothing is trimmed, case-folded, filtered, deduplicated or
filled, so data checks downstream see the raw values. Each function is a pure
projection that Catalyst collapses into the scan (column pruning reaches the
Parquet reader).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _typed(df: DataFrame, ddl: str) -> DataFrame:
    cols = []
    for part in ddl.split(","):
        name, typ = part.split()
        cols.append(F.col(name).cast(typ).alias(name))
    return df.select(*cols)


def stg_creators(raw: DataFrame) -> DataFrame:
    return _typed(
        raw,
        "creator_id bigint, created_at timestamp_ntz, tier string, country string, "
        "experiment_group string, eligible int, enrolled int, first_payout int",
    )


def stg_podcasts(raw: DataFrame) -> DataFrame:
    return _typed(raw, "podcast_id bigint, creator_id bigint, category string, created_at timestamp_ntz")


def stg_episodes(raw: DataFrame) -> DataFrame:
    """Episodes with the publish time reduced to its calendar date (no zone shift)."""
    return raw.select(
        F.col("episode_id").cast("bigint").alias("episode_id"),
        F.col("podcast_id").cast("bigint").alias("podcast_id"),
        F.col("creator_id").cast("bigint").alias("creator_id"),
        F.to_date(F.col("published_at")).alias("published_date"),
        F.col("duration_min").cast("int").alias("duration_min"),
    )


def stg_creator_events(raw: DataFrame) -> DataFrame:
    return _typed(raw, "event_ts timestamp_ntz, creator_id bigint, event_name string")


def stg_listening_events(raw: DataFrame) -> DataFrame:
    return _typed(
        raw, "event_date date, episode_id bigint, podcast_id bigint, creator_id bigint, listens bigint"
    )


def stg_revenue_events(raw: DataFrame) -> DataFrame:
    """Revenue rows; columns are taken by name, whatever their order in the file."""
    return _typed(
        raw, "event_date date, creator_id bigint, podcast_id bigint, episode_id bigint, revenue_usd double"
    )


def dim_creator(stg: DataFrame) -> DataFrame:
    """All staged creator attributes, no history; repeated rows stay repeated."""
    return stg.select(
        "creator_id", "created_at", "tier", "country", "experiment_group", "eligible", "enrolled", "first_payout"
    )


def dim_podcast(stg: DataFrame) -> DataFrame:
    return stg.select("podcast_id", "creator_id", "category", "created_at")


def one_per_creator(creators: DataFrame, *cols: str) -> DataFrame:
    """One row per creator_id with the given attributes.

    Repeated creator rows are exact copies, so dropping duplicate rows of
    the selected columns leaves one row per creator. The distinct is a hash
    aggregate with map-side combining, so copies collapse before the shuffle.
    """
    names = ["creator_id", *[c for c in cols if c != "creator_id"]]
    return creators.select(*names).distinct()
