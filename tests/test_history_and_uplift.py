"""Attribute history against the deliveries themselves, and what may enter an uplift score."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from creatorlens.plans.uplift import banner_uplift, uplift_features
from creatorlens.sources.history import applied, apply_delivery, attributes_on, read_history, with_attributes_of_the_day

SCHEMA = "id long, tier string, n int"
DAYS = [dt.date(2026, m, 1) for m in range(1, 7)]


def test_any_date_returns_the_delivery_of_that_day(spark, scratch_dir):
    rng = random.Random(5)
    deliveries = [{i: (rng.choice(["a", "a", None]), rng.randrange(2)) for i in range(40) if rng.random() < 0.8} for _ in DAYS]
    frame = lambda d: spark.createDataFrame([(i, *v) for i, v in d.items()] + [(i, *d[i]) for i in list(d)[:3]] + [(None, "a", 1)], SCHEMA)
    for on, rows in zip(DAYS, deliveries):
        apply_delivery(spark, scratch_dir, frame(rows), on, "id")
    history = read_history(spark, scratch_dir)
    before = sorted(map(str, history.collect()))
    apply_delivery(spark, scratch_dir, frame(deliveries[-1]), DAYS[-1], "id")
    assert sorted(map(str, read_history(spark, scratch_dir).collect())) == before
    assert applied(spark, scratch_dir) == [d.isoformat() for d in DAYS]
    with pytest.raises(ValueError):
        apply_delivery(spark, scratch_dir, frame(deliveries[0]), DAYS[0], "id")
    for date, rows in [(DAYS[0] - dt.timedelta(days=1), {}), *zip(DAYS, deliveries), (DAYS[2] + dt.timedelta(days=9), deliveries[2])]:
        held = attributes_on(history, F.lit(date)).collect()
        assert {r.id: (r.tier, r.n) for r in held} == rows and len(held) == len(rows)
    runs = 0  # a new row whenever a creator appears or changes
    for earlier, rows in zip([{}, *deliveries], deliveries):
        runs += sum(earlier.get(i) != v for i, v in rows.items())
    assert history.count() == runs
    facts = spark.createDataFrame([(i, DAYS[3] + dt.timedelta(days=i % 28)) for i in range(45)], "id long, day date")
    assert {r.id: (r.tier, r.n) for r in with_attributes_of_the_day(facts, "day", history, "id").collect()} == {
        i: deliveries[3].get(i, (None, None)) for i in range(45)
    }


def test_empty_delivery_closes_all(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "a", 1)], SCHEMA)
    apply_delivery(spark, scratch_dir, rows, DAYS[0], "id")
    apply_delivery(spark, scratch_dir, rows.limit(0), DAYS[1], "id")
    assert [(r.valid_from, r.valid_to) for r in read_history(spark, scratch_dir).collect()] == [(DAYS[0], DAYS[1])]
    with pytest.raises(FileNotFoundError):
        read_history(spark, f"{scratch_dir}/none")


@pytest.fixture(scope="module")
def platform(spark):
    """Made-up creators whose enrollment depends on the banner in tier Small only."""
    rng, t0 = random.Random(6), dt.datetime(2026, 1, 1)
    creators, exposures, events = [], [], []
    for i in range(900):
        tier, arm = rng.choice(["Small", "Large"]), rng.choice(["control", "treatment"])
        creators.append((i, t0 - dt.timedelta(days=rng.randrange(300)), tier, rng.choice(["US", None]), arm, 1, 0))
        exposures += [(t0, i), (t0 + dt.timedelta(days=3), i)]
        if rng.random() < (0.8 if (tier, arm) == ("Small", "treatment") else 0.3):
            events.append((t0 + dt.timedelta(days=5), i, "enroll"))
    events.append((t0 - dt.timedelta(days=1), 899, "enroll"))
    daily = [((t0 + dt.timedelta(days=d)).date(), i, 1, 10, 2.0) for i in range(0, 900, 3) for d in (-2, 0, 4)]
    return (
        spark.createDataFrame(creators, "creator_id long, created_at timestamp_ntz, tier string, country string, experiment_group string, eligible int, enrolled int"),
        spark.createDataFrame(exposures, "exposed_at timestamp_ntz, creator_id long"),
        spark.createDataFrame(events, "event_ts timestamp_ntz, creator_id long, event_name string"),
        spark.createDataFrame(daily, "ds date, creator_id long, episodes_published long, listens long, revenue_usd double"),
    )


def test_scores_find_whom_the_banner_moves(platform):
    features = uplift_features(*platform)
    rows = sorted(banner_uplift(features).collect(), key=lambda r: r.uplift_rank)
    assert [r.uplift_rank for r in rows] == list(range(1, 900)) and 899 not in {r.creator_id for r in rows}
    assert [(-r.uplift, r.creator_id) for r in rows] == sorted((-r.uplift, r.creator_id) for r in rows)
    mean = lambda tier: sum(r.uplift for r in rows if r.tier == tier) / sum(r.tier == tier for r in rows)
    assert mean("Small") > mean("Large") + 0.2  # with few creators, the penalty draws both towards their mean


def test_neither_own_outcome_nor_later_activity_enters_a_score(platform):
    creators, exposures, events, daily = platform
    features = uplift_features(creators, exposures, events, daily)
    later = uplift_features(creators, exposures, events, daily.where("ds < date'2026-01-01'"))
    assert features.exceptAll(later).count() == 0
    flipped = features.withColumn("enrolled_after", F.when(F.col("creator_id") == 7, 1 - F.col("enrolled_after")).otherwise(F.col("enrolled_after")))
    score = lambda df: next(r.uplift for r in banner_uplift(df).where("creator_id = 7").collect())
    assert score(features) == pytest.approx(score(flipped), abs=1e-12)


def test_one_outcome_only(platform):
    creators, exposures, events, daily = platform
    rows = banner_uplift(uplift_features(creators, exposures, events.limit(0), daily)).collect()
    assert all(0 < r.p_treatment < 0.01 and 0 < r.p_control < 0.01 for r in rows)
