"""Experiment outcomes, listener reach and payouts on small tables, with results worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from creatorlens.operators.payouts import payout_reconciliation
from creatorlens.operators.reach import listener_reach
from creatorlens.plans.experiments import guardrail_trend, outcomes_after_exposure

DAY = dt.date(2026, 3, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def at(n, hour=12):
    return dt.datetime.combine(day(n), dt.time(hour))


CREATORS = "creator_id long, experiment_group string, eligible int, enrolled int, tier string"
DAILY = "ds date, creator_id long, episodes_published long, listens long, revenue_usd double"
LISTENING = "event_date date, episode_id long, podcast_id long, creator_id long, listens long"


@pytest.fixture(scope="module")
def creators(spark):
    return spark.createDataFrame([
        (1, "control", 1, 0, "Small"), (1, "control", 1, 0, "Small"), (2, "control", 1, 1, "Large"), (3, "treatment", 1, 1, None),
        (4, "treatment", 0, 0, "Small"), (5, "holdout", 1, 0, "Large"),
    ], CREATORS)


@pytest.fixture(scope="module")
def daily(spark):
    return spark.createDataFrame([
        (day(0), 1, 2, 0, 1.5), (day(0), 2, 1, 0, 0.0), (day(1), 4, 9, 0, 9.0), (day(8), 1, 1, 0, 2.0), (day(8), 3, 1, 0, 4.0),
    ], DAILY)


def test_guardrail_trend(creators, daily):
    got = {(r.ds, r.experiment_group): tuple(r)[2:] for r in guardrail_trend(creators, daily).collect()}
    assert got == {
        (day(0), "control"): (2, 3, 1.5, 1.5, 1.5, 0.75), (day(0), "treatment"): (0, 0, 0.0, 0.0, 0.0, None),
        (day(1), "control"): (0, 0, 0.0, 0.0, 0.75, None), (day(1), "treatment"): (0, 0, 0.0, 0.0, 0.0, None),
        (day(8), "control"): (1, 1, 2.0, 0.5, 0.5, 2.0), (day(8), "treatment"): (1, 1, 4.0, 1.0, 1.0, 4.0),
    }


def test_outcomes_after_exposure(spark, creators, daily):
    exposures = spark.createDataFrame([(at(0), 1), (at(3), 1), (at(0), 2), (at(9), 3), (at(0), 5), (at(0), None)], "exposed_at timestamp_ntz, creator_id long")
    events = spark.createDataFrame([(at(0, 11), 2, "enroll"), (at(5), 2, "enroll"), (at(9), 3, "enroll"), (at(9), 1, "Enroll")], "event_ts timestamp_ntz, creator_id long, event_name string")
    listening = spark.createDataFrame([(day(0), 1, 1, 1, 1), (day(9), 1, 1, 1, 1)], LISTENING)
    got = {r.metric: tuple(r)[1:] for r in outcomes_after_exposure(creators, exposures, events, daily, listening).collect()}
    assert got["enroll_rate"] == (1, 1, 0.0, 1.0, 1.0, 1.0, 1.0)
    assert got["episodes_per_day"][:5] == (2, 0, pytest.approx(1 / 18), None, None)
    assert got["revenue_per_active_day"] == (1, 0, 2.0, None, None, None, None)
    none = outcomes_after_exposure(creators.limit(0), exposures, events, daily, listening.limit(0)).collect()
    assert [tuple(r)[1:] for r in none] == [(0, 0, None, None, None, None, None)] * 3


def test_reach_matches_brute_force(spark, creators):
    rng = random.Random(8)
    plays = [(day(rng.randrange(60)), 1, rng.choice([1, 2, 3, 4, 77]), rng.choice([None, *range(12)]), rng.randint(1, 3)) for _ in range(150)]
    heard = [(day(rng.randrange(70)), 1, 1, rng.choice([1, 2, 77]), rng.randint(1, 5)) for _ in range(40)]
    got = listener_reach(
        spark.createDataFrame(plays, "event_date date, episode_id long, creator_id long, listener_id long, plays long"), spark.createDataFrame(heard, LISTENING), creators,
    ).collect()
    tier = {1: "Small", 2: "Large", 4: "Small"}
    expected = set()
    for total in (False, True):
        of = lambda creator: None if total else tier.get(creator)
        for ds, group in {(r[0], of(r[2])) for r in plays} | {(r[0], of(r[3])) for r in heard}:
            reach = [len({r[3] for r in plays if r[3] is not None and of(r[2]) == group and 0 <= (ds - r[0]).days < span}) for span in (1, 7, 28)]
            expected.add((ds, total, group, *reach, sum(r[4] for r in plays if r[0] == ds and of(r[2]) == group), sum(r[4] for r in heard if r[0] == ds and of(r[3]) == group)))
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_payouts(spark, creators):
    listening = [(day(0), 10, 1, 2, 1000), (day(0), 10, 1, 2, 1000), (day(1), 11, 1, 2, 500), (day(1), None, 1, 2, 500), (day(40), 12, 1, 1, 1000), (day(0), 13, 1, 88, 100)]
    revenue = [(day(0), 2, 1, 10, 20.0), (day(0), 2, 1, 10, 20.0), (day(2), 2, 1, 10, -3.0), (day(2), 2, 1, 11, None), (day(0), 3, 1, 12, 5.0)]
    got = payout_reconciliation(
        spark.createDataFrame(listening, LISTENING),
        spark.createDataFrame(revenue, "event_date date, creator_id long, podcast_id long, episode_id long, revenue_usd double"), creators,
    ).collect()
    assert {tuple(r) for r in got} == {
        (DAY, 2, 2000, 36.0, 20.0, 3.0, 19.0, 1), (dt.date(2026, 4, 1), 1, 1000, 6.0, 0.0, 0.0, 6.0, 0),
        (DAY, 88, 100, 0.6, 0.0, 0.0, 0.6, 1), (DAY, 3, 0, 0.0, 5.0, 0.0, -5.0, 0),
    }
