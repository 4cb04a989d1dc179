"""Positions over a whole table, and quantile intervals against real resamples."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from creatorlens.operators.ranking import with_position
from creatorlens.plans.experiments import ab_guardrails, bootstrap_quantile_ci, bootstrap_revenue_quantiles


def test_positions_follow_the_order(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, 1, 1, 1, 2, 5]), i) for i in range(400)]
    df = spark.createDataFrame(rows, "v int, id long").repartition(7)
    found = with_position(df, "at", F.col("v").desc_nulls_last(), F.col("id")).collect()
    expected = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert [(r.v, r.id) for r in sorted(found, key=lambda r: r["at"])] == expected
    assert sorted(r["at"] for r in found) == list(range(400))
    assert with_position(df.limit(0), "at", F.col("id")).collect() == []


def test_intervals_match_resampling(spark):
    """Endpoints lie within the spread that resampling the same units shows, and quantiles are exact."""
    rng = np.random.default_rng(2)
    groups = {"a": rng.lognormal(3, 2, 800).round(2), "b": rng.integers(0, 4, 60).astype(float), None: np.array([7.5])}
    rows = [(g, i, float(v)) for g, values in groups.items() for i, v in enumerate(values)] + [("a", -1, None)]
    df = spark.createDataFrame(rows, "arm string, id long, v double")
    found = {(r.arm, r.q): r for r in bootstrap_quantile_ci(df, "v", ("arm",), "id", (0.25, 0.5, 0.9)).collect()}
    assert len(found) == 9
    for (arm, q), r in found.items():
        values = groups[arm]
        n = len(values)
        assert r.n == n and r.value == pytest.approx(np.quantile(values, q)) and values.min() <= r.ci_low <= r.ci_high <= values.max()
        s = math.sqrt(q * (1 - q) / n)
        for end, level in ((r.ci_low, q - 1.96 * s), (r.ci_high, q + 1.96 * s)):
            error = 0.3 * s + 2 / n
            low, high = np.quantile(values, np.clip([level - error, level + error], 0, 1))
            assert low - 1e-9 <= end <= high + 1e-9
        resampled = np.quantile(rng.choice(values, (4000, n)), q, axis=1)
        assert np.mean(resampled < r.ci_low) <= 0.04 and np.mean(resampled > r.ci_high) <= 0.04


def test_only_earning_units_count(spark):
    creators = spark.createDataFrame(
        [(1, "control", 1), (1, "control", 1), (2, "control", 1), (3, "treatment", 1), (4, "treatment", 0), (5, "holdout", 1)],
        "creator_id long, experiment_group string, eligible int",
    )
    revenue = spark.createDataFrame([(1, 2.0), (1, 3.0), (2, None), (3, 1.25), (4, 9.0), (5, 9.0)], "creator_id long, revenue_usd double")
    rows = bootstrap_revenue_quantiles(creators, revenue, n_boot=50).collect()
    assert {(r.experiment_group, r.n, r.value, r.ci_low, r.ci_high) for r in rows} == {("control", 1, 5.0, 5.0, 5.0), ("treatment", 1, 1.25, 1.25, 1.25)}
    assert len(rows) == 8


def test_guardrails_keep_a_row_per_metric_without_activity(spark):
    creators = spark.createDataFrame([(1, "control", 1), (2, "treatment", 1)], "creator_id long, experiment_group string, eligible int")
    daily = spark.sql("select date'2026-01-01' ds, 9L creator_id, 1L episodes_published, 0L listens, 0D revenue_usd")
    found = {r.metric: tuple(r)[1:] for r in ab_guardrails(creators, daily).collect()}
    assert found == {"episodes_per_day": (0.0, 0.0, 0.0, None, None), "revenue_per_active_day": (None,) * 5}
    assert [tuple(r)[1:] for r in ab_guardrails(creators, daily.limit(0)).collect()][1] == (None,) * 5
