"""Declared schemas of the six raw creator-platform tables and the category seed.

Columns are always matched by name, so a file whose columns come in another
order (revenue puts creator_id before episode_id) still loads correctly.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW_SCHEMAS: dict[str, str] = {
    "creators": (
        "creator_id bigint, created_at timestamp_ntz, tier string, country string, "
        "experiment_group string, eligible int, enrolled int, first_payout int"
    ),
    "podcasts": "podcast_id bigint, creator_id bigint, category string, created_at timestamp_ntz",
    "episodes": (
        "episode_id bigint, podcast_id bigint, creator_id bigint, published_at timestamp_ntz, "
        "duration_min int"
    ),
    "creator_events": "event_ts timestamp_ntz, creator_id bigint, event_name string",
    "listening_events": (
        "event_date date, episode_id bigint, podcast_id bigint, creator_id bigint, listens bigint"
    ),
    "revenue_events": (
        "event_date date, creator_id bigint, podcast_id bigint, episode_id bigint, revenue_usd double"
    ),
}

# Tables read by single reports, not loaded into the warehouse.
DETAIL_SCHEMAS: dict[str, str] = {
    "experiment_exposures": "exposed_at timestamp_ntz, creator_id bigint",
    "listener_plays": "event_date date, episode_id bigint, creator_id bigint, listener_id bigint, plays bigint",
}

SEED_SCHEMAS: dict[str, str] = {"categories": "category string"}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def schema_of(name: str) -> StructType:
    return StructType.fromDDL((RAW_SCHEMAS | DETAIL_SCHEMAS | SEED_SCHEMAS)[name])
