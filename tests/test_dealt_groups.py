"""Grouping of rows that are dealt beforehand, on a few listening rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from creatorlens.operators import joins
from creatorlens.operators.daily import daily_monitoring
from creatorlens.operators.reach import listener_reach

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
LISTENING = [(D1, 10, 1, 5), (D1, 10, 1, 5), (D1, 11, 2, 1), (D2, None, 2, 4)]
REVENUE = [(D1, 10, 1.5), (D1, 10, 1.0), (D1, 11, None), (D2, 10, 9.0), (D2, None, 9.0)]
PLAYS = [(D1, 1, 7, 2), (D1, 2, 7, 1), (D1, 2, None, 3), (D1, 1, None, 1), (D2, 2, 8, 1)]


def test_partitions_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "PARTITION_ROWS", 10)
    df = joins.dealt(spark.range(1_000), 1_000, "id")
    assert df.rdd.getNumPartitions() == 100 and df.count() == 1_000


def test_reports_on_dealt_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "PARTITION_ROWS", 1)
    listening = spark.createDataFrame(LISTENING, "event_date date, episode_id long, creator_id long, listens long")
    revenue = spark.createDataFrame(REVENUE, "event_date date, episode_id long, revenue_usd double")
    days = daily_monitoring(listening, revenue, match="episode_day")
    assert [tuple(r) for r in days.collect()] == [(D1, 2, 11, 2.5, 1.25), (D2, 1, 4, None, None)]
    plays = spark.createDataFrame(PLAYS, "event_date date, creator_id long, listener_id long, plays long")
    creators = spark.createDataFrame([(1, "small"), (2, "big")], "creator_id long, tier string")
    assert {tuple(r) for r in listener_reach(plays, listening, creators).collect()} == {
        (D1, True, None, 1, 1, 1, 7, 11), (D1, False, "small", 1, 1, 1, 3, 10), (D1, False, "big", 1, 1, 1, 4, 1),
        (D2, True, None, 1, 2, 2, 1, 4), (D2, False, "big", 1, 2, 2, 1, 4),
    }
