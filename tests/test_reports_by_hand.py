"""Reports on the hand-made platform, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from creatorlens import jobs
from creatorlens.functions.stats import diff_in_proportions
from tests import fixture_tables as FX

FEB29, MAR1, MAR31, APR1, APR2 = (dt.date(2024, *d) for d in ((2, 29), (3, 1), (3, 31), (4, 1), (4, 2)))
ATTRIBUTES = {c[0]: c[2:5] for c in FX.CREATORS}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return FX.write(spark, str(tmp_path_factory.mktemp("platform")))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_churn_features(spark, folder):
    """The label window starts on 1 March, 30 days before the latest episode: creators 1 and 2 published in it, 3 the day before."""
    measures = {1: (1, 1, 1500, 0), 2: (1, 1, 200, 0), 3: (0, 1, 0, 1), 4: (0, 0, 0, 1), 5: (0, 0, 0, 1), 6: (0, 0, 0, 1)}
    assert rows(jobs.churn_features(spark, folder)) == [(i, *ATTRIBUTES[i], *m) for i, m in measures.items()]
    earlier = {1: (0, 0, 0, 0), 2: (0, 0, 0, 0), 3: (1, 1, 0, 1), 4: (0, 0, 0, 1), 5: (0, 0, 0, 1), 6: (0, 0, 0, 1)}
    assert rows(jobs.churn_features_leak_free(spark, folder)) == [(i, *ATTRIBUTES[i], *m) for i, m in earlier.items()]
    assert rows(jobs.creator_retention(spark, folder)) == [("Large", 1, 0, 0.0), ("Mid", 1, 0, 0.0), ("Small", 4, 2, 0.5)]


def test_funnel_by_category_and_nested_flags(spark, folder):
    assert rows(jobs.funnel_by_category(spark, folder)) == [
        ("Comedy", 1, 1, 0, 0, 0.0, None), ("News", 1, 1, 1, 1, 1.0, 1.0), ("Sports", 1, 1, 1, 0, 1.0, 0.0),
    ]
    # Creator 4 enrolled and was paid without ever being eligible.
    assert rows(jobs.funnel_nested_flags(spark, folder)) == [
        (1, 1, 1, 1, 1), (2, 1, 1, 0, 0), (3, 1, 1, 1, 0), (4, 1, 0, 0, 0), (5, 1, 1, 1, 0), (6, 1, 0, 0, 0),
    ]


def test_daily_kpis(spark, folder):
    """Four creators are eligible, four enrolled and two were paid, on every day."""
    days = [(FEB29, 1, 0, 0.0, 0.0, 1), (MAR1, 1, 200, 0.0, 0.0, 1), (MAR31, 1, 1000, 18.0, 18.0, 1), (APR1, 1, 500, 0.0, 0.0, 0), (APR2, 1, 0, 9.0, 9.0, 0)]
    assert rows(jobs.metric_daily_kpis(spark, folder)) == [(*d, 4, 4, 1.0, 2) for d in days]
    assert rows(jobs.segment_daily_kpis(spark, folder)) == [(d[0], "Small", *d[1:]) for d in days]
    arms = ["treatment", "control", "control", "control", "control"]
    assert rows(jobs.arm_daily_kpis(spark, folder)) == [(d[0], arm, *d[1:]) for d, arm in zip(days, arms)]


def test_scorecard(spark, folder):
    activity = {1: (1, 1500, 27.0, 3, MAR31, APR2), 2: (1, 200, 0.0, 1, MAR1, MAR1), 3: (1, 0, 0.0, 1, FEB29, FEB29)}
    stages = {1: (1, 1, 1, 0), 2: (1, 0, 0, 0), 3: (1, 1, 0, 1), 4: (0, 1, 1, 1), 5: (1, 1, 0, 1), 6: (0, 0, 0, 1)}
    assert rows(jobs.creator_scorecard(spark, folder)) == [
        (i, *ATTRIBUTES[i], *activity.get(i, (0, 0, 0.0, 0, None, None)), *s) for i, s in stages.items()
    ]


def test_checks_count_each_fault(spark, scratch_dir, folder):
    """A repeated creator, one with a miscased tier and a flag without its event, a show of nobody, and listens to an unknown episode."""
    broken = FX.write(spark, scratch_dir, {
        "creators": [*FX.CREATORS, FX.CREATORS[0], (7, FX.T0, "small", "US", "control", 0, 1, 0)],
        "podcasts": [*FX.PODCASTS, (40, 99, "News", FX.T0)], "listening_events": [*FX.LISTENING, (MAR1, 999, 10, 1, 5)],
    })
    assert jobs.quality_report(spark, folder).where("not passed").count() == 0
    report = jobs.quality_report(spark, broken)
    assert report.count() == 25
    assert rows(report.where("not passed").select("model", "column_name", "check_name", "failures")) == [
        ("dim_creator", "creator_id", "unique", 1), ("dim_podcast", "creator_id", "relationships", 1), ("stg_creators", "creator_id", "unique", 1),
        ("stg_creators", "tier", "accepted_values", 1), ("stg_listening_events", "episode_id", "relationships", 1), ("stg_podcasts", "creator_id", "relationships", 1),
    ]
    assert rows(jobs.flag_event_mismatches(spark, folder)) == []
    assert rows(jobs.flag_event_mismatches(spark, broken)) == [(7, "enroll", 1, 0)]


def test_difference_of_proportions(spark):
    df = spark.createDataFrame([(0.5, 100, 0.6, 100), (0.5, 0, 0.6, 100)], "p1 double, n1 int, p2 double, n2 int")
    first, empty = diff_in_proportions(df, "p1", "n1", "p2", "n2").collect()
    half = 1.959963985 * (0.25 / 100 + 0.24 / 100) ** 0.5
    assert tuple(first)[4:] == pytest.approx((0.1, 0.1 - half, 0.1 + half))
    assert tuple(empty)[5:] == (None, None)
    (wide,) = diff_in_proportions(df.limit(1), "p1", "n1", "p2", "n2", alpha=0.01).collect()
    assert wide.ci_high - wide.diff == pytest.approx(half * 2.5758293 / 1.959963985)
