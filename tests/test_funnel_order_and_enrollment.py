"""Stages in order and the enrollment curve, against brute force and a table worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from creatorlens.operators.funnel import STAGES, funnel_in_order
from creatorlens.operators.lifecycle import enrollment_curve

T0 = dt.datetime(2026, 1, 1)
EVENTS = "event_ts timestamp_ntz, creator_id long, event_name string"
CREATORS = "creator_id long, tier string, experiment_group string"


def reached(events: list[tuple], creator: int) -> tuple[int, dt.datetime | None]:
    """Try every choice of one event per stage."""
    times = {s: {t for t, c, name in events if c == creator and name == s} for s in STAGES}
    best = (0, None)
    for start in times["signup"]:
        chains = [[start]]
        for stage, days in (("", 0), ("eligible", 60), ("enroll", 90), ("first_payout", 120)):
            if stage:
                chains = [[*c, t] for c in chains for t in times[stage] if c[-1] <= t <= start + dt.timedelta(days=days)]
            for c in chains:
                if len(c) > best[0] or len(c) == best[0] and c[-1] < best[1]:
                    best = (len(c), c[-1])
    return best


def test_every_choice_of_events(spark):
    rng = random.Random(3)
    events = [
        (T0 + dt.timedelta(days=rng.randrange(0, 130, 10), hours=rng.choice([0, 0, 1])), rng.choice([None, *range(60), 99]), rng.choice([*STAGES, *STAGES, "Enroll"]))
        for _ in range(500)
    ]
    events += events[:50]
    creators = [(i, rng.choice(["Small", None]), "control") for i in range(62)]
    found = funnel_in_order(spark.createDataFrame(events, EVENTS).repartition(5), spark.createDataFrame(creators + creators[:3], CREATORS)).collect()
    assert sorted((r.creator_id, r.tier, r.stages_reached, r.reached_at) for r in found) == sorted(
        (i, tier, *reached(events, i)) for i, tier, _ in creators
    )
    assert {r.stages_reached for r in found} == {0, 1, 2, 3, 4}


def test_limits_are_whole_days_after_the_signup(spark):
    at = lambda days, seconds=0: T0 + dt.timedelta(days=days, seconds=seconds)
    events = [(at(0), 1, "signup"), (at(60), 1, "eligible"), (at(90), 1, "enroll"), (at(120), 1, "first_payout"), (at(0), 2, "signup"), (at(60, 1), 2, "eligible")]
    creators = spark.createDataFrame([(1, None, None), (2, None, None)], CREATORS)
    found = {r.creator_id: (r.stages_reached, r.reached_at) for r in funnel_in_order(spark.createDataFrame(events, EVENTS), creators).collect()}
    assert found == {1: (4, at(120)), 2: (1, at(0))}


def test_curve_counts_creators_still_undecided(spark):
    """Five control creators observed for 2 (undecided), 3 (enrolled), 3 (undecided), 5 and 5 (enrolled) days; the table's shares are worked out by hand."""
    day = lambda n: T0 + dt.timedelta(days=n)
    events = [
        (day(8), 1, "eligible"), (day(0), 2, "eligible"), (day(3), 2, "enroll"), (day(4), 2, "eligible"), (day(7), 3, "eligible"), (day(12), 3, "enroll"),
        (day(1), 4, "eligible"), (day(6), 4, "enroll"), (day(5), 5, "eligible"), (day(10), 5, "enroll"),
        (day(3), 6, "eligible"), (day(2), 6, "enroll"), (day(11), 7, "eligible"), (day(1), 8, "eligible"), (day(2), 9, "Eligible"), (day(2), 10, "eligible"),
    ]
    creators = [(i, "Small", "control") for i in (1, 1, 2, 3, 4, 5, 6, 7, 9)] + [(8, "Small", "holdout"), (10, None, "treatment")]
    listening = spark.createDataFrame([(day(10).date(),), (day(2).date(),)], "event_date date")
    found = enrollment_curve(spark.createDataFrame(creators, CREATORS), spark.createDataFrame(events, EVENTS), listening).collect()
    rows = {(r.experiment_group, r.day): tuple(r)[2:] for r in found}
    assert {k: v[:3] for k, v in rows.items()} == {("control", 2): (5, 0, 1), ("control", 3): (4, 1, 1), ("control", 5): (2, 2, 0), ("treatment", 8): (1, 0, 1)}
    assert rows["control", 2][3:] == (0, 0, 0) and rows["treatment", 8][3:] == (0, 0, 0)
    half = 1.959963985 * 0.75 * (1 / 12) ** 0.5
    assert rows["control", 3][3:] == pytest.approx((0.25, 0.25 - half, 0.25 + half))
    assert rows["control", 5][3:] == (1.0, None, None)
    assert enrollment_curve(spark.createDataFrame([], CREATORS), spark.createDataFrame(events, EVENTS), listening.limit(0)).collect() == []
