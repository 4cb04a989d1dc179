"""A small hand-made creator platform whose reports can be worked out by hand.

Six creators, three shows and three episodes; every sign-up and stage event
happens at 2024-01-01 00:00. The values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from creatorlens.sources.schemas import RAW_SCHEMAS

T0 = dt.datetime(2024, 1, 1)

CREATORS = [
    (1, T0, "Small", "US", "control", 1, 1, 1),
    (2, T0, "Small", "US", "control", 1, 0, 0),
    (3, T0, "Small", "GB", "treatment", 1, 1, 0),
    (4, T0, "Small", "GB", "treatment", 0, 1, 1),
    (5, T0, "Mid", "CA", "treatment", 1, 1, 0),
    (6, T0, "Large", "DE", "control", 0, 0, 0),
]


def _events():
    rows = []
    for cid, _, _, _, _, eligible, enrolled, payout in CREATORS:
        rows.append((T0, cid, "signup"))
        if eligible:
            rows.append((T0, cid, "eligible"))
        if enrolled:
            rows.append((T0, cid, "enroll"))
        if payout:
            rows.append((T0, cid, "first_payout"))
    rows.append((T0, 1, "enroll"))
    return rows


PODCASTS = [(10, 1, "News", T0), (20, 2, "Comedy", T0), (30, 3, "Sports", T0)]
EPISODES = [
    (100, 10, 1, dt.datetime(2024, 3, 31, 8, 0), 40),
    (101, 20, 2, dt.datetime(2024, 3, 1, 8, 0), 40),
    (102, 30, 3, dt.datetime(2024, 2, 29, 8, 0), 40),
]
LISTENING = [
    (dt.date(2024, 3, 31), 100, 10, 1, 1000),
    (dt.date(2024, 4, 1), 100, 10, 1, 500),
    (dt.date(2024, 3, 1), 101, 20, 2, 200),
]
REVENUE = [(dt.date(2024, 3, 31), 1, 10, 100, 18.0), (dt.date(2024, 4, 2), 1, 10, 100, 9.0)]


def tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The raw fixture tables keyed by raw table name."""
    data = {
        "creators": CREATORS, "podcasts": PODCASTS, "episodes": EPISODES,
        "creator_events": _events(), "listening_events": LISTENING, "revenue_events": REVENUE,
    }
    return {name: spark.createDataFrame(rows, RAW_SCHEMAS[name]) for name, rows in data.items()}


def write(spark: SparkSession, folder: str, overrides: dict[str, list] | None = None) -> str:
    """Write the fixture (with some tables replaced) as `<folder>/<name>.parquet` files."""
    frames = tables(spark)
    for name, rows in (overrides or {}).items():
        frames[name] = spark.createDataFrame(rows, RAW_SCHEMAS[name])
    for name, df in frames.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([("News",), ("Comedy",), ("Sports",)], "category string").write.mode(
        "overwrite").parquet(f"{folder}/categories.parquet")
    return folder
