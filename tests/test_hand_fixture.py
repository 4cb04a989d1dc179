"""Reports on the hand-made fixture, checked against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from creatorlens.operators import daily as K
from creatorlens.operators import funnel as FN
from creatorlens.operators.lifecycle import stage_timing
from creatorlens.plans import experiments as E
from creatorlens.plans import features as FT
from creatorlens.plans.warehouse import STAGING
from creatorlens.sources.sinks import export_csv
from tests import fixture_tables


@pytest.fixture(scope="module")
def stg(spark):
    return {name: STAGING[name](df) for name, df in fixture_tables.tables(spark).items()}


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_funnel_summary_counts_repeats_once(stg):
    flags = FN.funnel_stage_flags(stg["creator_events"])
    assert rows(FN.funnel_summary(flags)) == [(6, 4, 4, 2)]


def test_funnel_by_segment_rates_and_zero_divisors(stg):
    funnel = FN.fct_creator_funnel(FN.funnel_stage_flags(stg["creator_events"]), stg["creators"])
    got = [tuple(r) for r in FN.funnel_by_segment(funnel).collect()]
    assert got == [
        ("Large", "control", 1, 0, 0, 0, None, None),
        ("Mid", "treatment", 1, 1, 1, 0, 1.0, 0.0),
        ("Small", "control", 2, 2, 1, 1, 0.5, 1.0),
        ("Small", "treatment", 2, 1, 2, 1, 2.0, 0.5),
    ]


def test_ab_counts_and_effect(stg):
    assert rows(E.ab_summary_counts(stg["creators"])) == [("control", 3, 2, 1), ("treatment", 3, 2, 2)]
    (row,) = E.ab_effect_estimate(stg["creators"]).collect()
    assert row["control_rate"] == 0.5 and row["treatment_rate"] == 1.0
    assert row["diff_treat_minus_control"] == 0.5
    assert row["ci95_low"] == pytest.approx(-0.192952, abs=1e-6)
    assert row["ci95_high"] == pytest.approx(1.192952, abs=1e-6)


def test_creator_daily_keeps_days_from_any_source(stg):
    daily = K.fct_creator_daily(stg["listening_events"], stg["revenue_events"], stg["episodes"])
    d = dt.date
    assert rows(daily) == [
        (d(2024, 2, 29), 3, 1, 0, 0.0),
        (d(2024, 3, 1), 2, 1, 200, 0.0),
        (d(2024, 3, 31), 1, 1, 1000, 18.0),
        (d(2024, 4, 1), 1, 0, 500, 0.0),
        (d(2024, 4, 2), 1, 0, 0, 9.0),
    ]


def test_monitoring_by_episode_fans_out(stg):
    got = rows(K.daily_monitoring(stg["listening_events"], stg["revenue_events"], match="episode"))
    d = dt.date
    assert got == [
        (d(2024, 3, 1), 1, 200, None, None),
        (d(2024, 3, 31), 1, 2000, 27.0, 27.0),
        (d(2024, 4, 1), 1, 1000, 27.0, 27.0),
    ]


def test_monitoring_by_episode_day_does_not_fan_out(stg):
    got = rows(K.daily_monitoring(stg["listening_events"], stg["revenue_events"], match="episode_day"))
    d = dt.date
    assert got == [
        (d(2024, 3, 1), 1, 200, None, None),
        (d(2024, 3, 31), 1, 1000, 18.0, 18.0),
        (d(2024, 4, 1), 1, 500, None, None),
    ]


def test_churn_label_window_boundary(stg):
    churn = FT.churn_features(stg["creators"], stg["episodes"], stg["listening_events"])
    labels = {r["creator_id"]: r["label_churn"] for r in churn.collect()}
    assert labels == {1: 0, 2: 0, 3: 1, 4: 1, 5: 1, 6: 1}


def test_guardrails_share_one_span(stg):
    """The fact spans 2024-02-29 to 2024-04-02, 34 days; creators 1 and 2 (control) published once, of 3 and 5 only 3 did."""
    daily = K.fct_creator_daily(stg["listening_events"], stg["revenue_events"], stg["episodes"])
    found = {r.metric: r for r in E.ab_guardrails(stg["creators"], daily).collect()}
    assert found["episodes_per_day"].control_mean == pytest.approx(1 / 34)
    assert found["episodes_per_day"].treatment_mean == pytest.approx(0.5 / 34)
    assert found["revenue_per_active_day"].control_mean == pytest.approx((27 / 3 + 0) / 2)


def test_stage_timing_counts_redelivered_creators_once(stg):
    once = rows(stage_timing(stg["creator_events"], stg["creators"]))
    assert rows(stage_timing(stg["creator_events"], stg["creators"].union(stg["creators"]))) == once


def test_exported_doubles_read_back_equal(spark, scratch_dir):
    values = [1e-12, 1.2345678901234567e-7, 0.1, -3.5e-5, 123456789.12345679, 1.0, 0.0, 2.5e15]
    export_csv(spark.createDataFrame([(v,) for v in values], "v double"), f"{scratch_dir}/v")
    text = [r.value for r in spark.read.text(f"{scratch_dir}/v").collect()][1:]
    assert sorted(map(float, text)) == sorted(values) and not any("E" in t for t in text)
