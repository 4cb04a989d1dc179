"""Edge inputs: empty logs, missing arms, NaN samples, unseen levels, ties and gaps."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from creatorlens.functions.stats import welch_ttest
from creatorlens.operators import daily as K
from creatorlens.operators import funnel as FN
from creatorlens.plans import experiments as E
from creatorlens.plans import features as FT
from creatorlens.plans.warehouse import STAGING
from creatorlens.sources.schemas import RAW_SCHEMAS
from tests import fixture_tables


def test_empty_event_log(spark):
    events = spark.createDataFrame([], RAW_SCHEMAS["creator_events"])
    creators = STAGING["creators"](fixture_tables.tables(spark)["creators"])
    flags = FN.funnel_stage_flags(events)
    assert [tuple(r) for r in FN.funnel_summary(flags).collect()] == [(None, None, None, None)]
    funnel = FN.fct_creator_funnel(flags, creators)
    assert FN.funnel_by_segment(funnel).count() == 0
    assert FN.check_funnel_monotonic(funnel).count() == 0


def test_no_eligible_event_makes_enroll_rate_null(spark):
    t = fixture_tables.tables(spark)
    events = t["creator_events"].filter(F.col("event_name") != "eligible")
    funnel = FN.fct_creator_funnel(FN.funnel_stage_flags(events), t["creators"])
    assert FN.check_funnel_monotonic(funnel).count() == 1
    rates = [r["enroll_rate_given_eligible"] for r in FN.funnel_by_segment(funnel).collect()]
    assert rates == [None, None, None, None]


def test_missing_arm_gives_null_interval(spark):
    creators = fixture_tables.tables(spark)["creators"].filter(F.col("experiment_group") == "control")
    (row,) = E.ab_effect_estimate(creators).collect()
    assert row["control_rate"] == 0.5
    assert row["treatment_rate"] is None and row["ci95_low"] is None and row["diff_treat_minus_control"] is None


def test_arm_without_eligible_creators_has_rate_zero(spark):
    creators = fixture_tables.tables(spark)["creators"].withColumn(
        "eligible", F.when(F.col("experiment_group") == "treatment", 0).otherwise(F.col("eligible")))
    (row,) = E.ab_effect_estimate(creators).collect()
    assert row["treatment_rate"] == 0.0 and row["ci95_low"] is None


def test_welch_omits_nan_and_null(spark):
    # Made-up samples: arm a = 1, 2, 3 (plus NaN and NULL), arm b = 2, 4, 6, 8.
    data = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", float("nan")), ("a", None),
            ("b", 2.0), ("b", 4.0), ("b", 6.0), ("b", 8.0)]
    df = spark.createDataFrame(data, "arm string, v double")
    (row,) = welch_ttest(df, "v", "arm", a="a", b="b").collect()
    se = 1.0 / 3 + (20.0 / 3) / 4
    assert row["n_a"] == 3 and row["n_b"] == 4
    assert row["t_stat"] == pytest.approx((2.0 - 5.0) / math.sqrt(se))
    dof = se ** 2 / ((1.0 / 3) ** 2 / 2 + ((20.0 / 3) / 4) ** 2 / 3)
    assert row["dof"] == pytest.approx(dof)


def test_student_t_p_value_known_point(spark):
    from creatorlens.functions.stats import student_t_two_sided_p
    (row,) = spark.range(1).select(student_t_two_sided_p(F.lit(2.0), F.lit(10.0)).alias("p")).collect()
    assert row["p"] == pytest.approx(0.073388, abs=1e-6)


def test_unseen_level_encodes_as_zeros(spark):
    train = spark.createDataFrame([("US", 1), ("CA", 2)], "country string, x long")
    levels = FT.segment_levels(train, ("country",))
    assert levels == {"country": ["CA", "US"]}
    other = spark.createDataFrame([("FR", 5), (None, 6)], "country string, x long")
    got = [r["features"] for r in FT.encode_features(other, levels, ("x",)).orderBy("x").collect()]
    assert got == [[0.0, 0.0, 5.0], [0.0, 0.0, 6.0]]


def test_week_over_week_uses_calendar_days(spark):
    d = dt.date
    kpis = spark.createDataFrame(
        [(d(2024, 1, 1), 10), (d(2024, 1, 3), 20), (d(2024, 1, 8), 30), (d(2024, 1, 10), 40)],
        "ds date, listens long",
    )
    got = {r["ds"]: (r["prior"], r["pct_change"]) for r in K.kpi_week_over_week(kpis, ("listens",)).collect()}
    assert got[d(2024, 1, 8)] == (10.0, 2.0)
    assert got[d(2024, 1, 10)] == (20.0, 1.0)
    assert got[d(2024, 1, 3)] == (None, None)
    trend = {r["ds"]: r["moving_avg"] for r in K.kpi_trend(kpis, ("listens",)).collect()}
    assert trend[d(2024, 1, 8)] == pytest.approx(25.0)


def test_dropoff_ranks_ties_with_gaps(spark):
    # Made-up funnel: 4 creators reached signup, 2 eligible, 0 enroll, 0 payout.
    rows = [(i, "Small", "US", "control", 1, int(i < 2), 0, 0) for i in range(4)]
    funnel = spark.createDataFrame(rows, "creator_id long, tier string, country string, experiment_group string, "
                                         "did_signup int, did_eligible int, did_enroll int, did_first_payout int")
    got = {r["stage"]: (r["lost"], r["loss_rank"]) for r in FN.funnel_dropoff(funnel).collect()}
    assert got == {"signup": (None, None), "eligible": (2, 1), "enroll": (2, 1), "first_payout": (0, 3)}


def test_lookup_join_splits_hot_keys_without_changing_rows(spark):
    from creatorlens.operators.joins import hot_keys, lookup_join
    # Made-up facts: key 1 carries most rows, key None and an unknown key 9 are present.
    facts = spark.createDataFrame([(1, i) for i in range(60)] + [(2, 0), (3, 1), (None, 2), (9, 3)], "k long, v long")
    lookup = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, name string")
    assert hot_keys(facts, "k", hot_share=0.5) == [1]
    got = sorted(map(tuple, lookup_join(facts, lookup, "k", "left", hot_share=0.5).collect()), key=str)
    want = sorted(map(tuple, facts.join(lookup, "k", "left").collect()), key=str)
    assert got == want and len(got) == 64


def test_propensity_lookback_limits_activity(spark):
    t = {n: STAGING[n](df) for n, df in fixture_tables.tables(spark).items()}
    all_time = {r["creator_id"]: r for r in FT.propensity_features(
        t["creators"], t["episodes"], t["listening_events"], t["revenue_events"]).collect()}
    recent = {r["creator_id"]: r for r in FT.propensity_features(
        t["creators"], t["episodes"], t["listening_events"], t["revenue_events"], lookback_days=2).collect()}
    assert all_time[1]["listens_180d"] == 1500 and all_time[1]["revenue_180d"] == 27.0
    assert recent[1]["listens_180d"] == 500 and recent[1]["revenue_180d"] == 9.0
    assert recent[2]["episodes_180d"] == 0 and all_time[2]["episodes_180d"] == 1


def test_kpi_anomalies_flags_a_spike_against_its_baseline(spark):
    base = dt.date(2024, 1, 1)
    # Made-up daily listens: alternating 100/110 for four weeks, then a spike of 1,000.
    rows = [(base + dt.timedelta(days=i), 100 + 10 * (i % 2)) for i in range(28)] + [(base + dt.timedelta(days=28), 1000)]
    kpis = spark.createDataFrame(rows, "ds date, listens long")
    got = [(r["ds"], r["metric"]) for r in K.kpi_anomalies(kpis, ("listens",)).collect()]
    assert got == [(base + dt.timedelta(days=28), "listens")]


def test_lookup_join_spreads_hot_and_null_keys_over_tasks(spark):
    from creatorlens.operators.joins import lookup_join
    # Made-up facts: key 1 and NULL carry most rows.
    facts = spark.createDataFrame([(k, i) for k in (1, None) for i in range(300)] + [(2, 0), (3, 1)], "k long, v long")
    lookup = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, name string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    previous = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for hot in (None, [1]):
            joined = lookup_join(facts, lookup, "k", "left", hot_share=0.3, hot=hot).withColumn("task", F.spark_partition_id())
            tasks = {r.k: r.n for r in joined.groupBy("k").agg(F.countDistinct("task").alias("n")).collect()}
            assert tasks[1] > 2 and tasks[None] > 2 and tasks[2] == 1
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def test_daily_monitoring_rejects_unknown_match(spark):
    t = {n: STAGING[n](df) for n, df in fixture_tables.tables(spark).items()}
    with pytest.raises(ValueError):
        K.daily_monitoring(t["listening_events"], t["revenue_events"], match="day")


def test_lookup_join_inner_drops_unmatched_rows(spark):
    from creatorlens.operators.joins import lookup_join
    # Made-up facts with a hot key 1, a NULL key and a key without a lookup row.
    facts = spark.createDataFrame([(1, i) for i in range(30)] + [(2, 0), (None, 1), (9, 2)], "k long, v long")
    lookup = spark.createDataFrame([(1, "a"), (2, "b")], "k long, name string")
    got = lookup_join(facts, lookup, "k", "inner", hot_share=0.5)
    assert got.count() == 31 and got.filter(F.col("k").isNull() | (F.col("k") == 9)).count() == 0
