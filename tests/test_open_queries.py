"""Reports whose rows are partly open: assignment, samples, splits, bootstrap and models."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creatorlens import jobs
from creatorlens.operators import sampling as SM
from creatorlens.plans import experiments as E
from creatorlens.plans import logistic as L


def test_assignment_is_repeatable_and_fair(spark):
    ids = spark.range(0, 20000).withColumnRenamed("id", "creator_id")
    a = SM.assign_experiment(ids)
    b = SM.assign_experiment(ids.repartition(7).union(ids.limit(100)))
    joined = a.join(b.withColumnRenamed("experiment_group", "other"), "creator_id")
    assert joined.filter(F.col("experiment_group") != F.col("other")).count() == 0
    n = a.count()
    treated = a.filter(F.col("experiment_group") == "treatment").count()
    assert abs(treated - n / 2) <= 3 * math.sqrt(n) / 2


def test_sample_per_group_sizes_and_repeatability(spark):
    # Made-up groups: day 0 has 50 items, day 1 has 5, day 2 has 300.
    rows = [(d, i) for d, m in ((0, 50), (1, 5), (2, 300)) for i in range(m)]
    df = spark.createDataFrame(rows + rows[:20], "ds int, item long")
    s = SM.sample_per_group(df, "ds", "item", n=40, seed=7)
    sizes = {r["ds"]: r["count"] for r in s.groupBy("ds").count().collect()}
    assert sizes == {0: 40, 1: 5, 2: 40}
    again = SM.sample_per_group(df.repartition(5), "ds", "item", n=40, seed=7)
    assert sorted(map(tuple, s.collect())) == sorted(map(tuple, again.collect()))


def test_sample_per_group_rescues_groups_short_of_candidates(spark):
    rows = [(0, i) for i in range(400)]
    df = spark.createDataFrame(rows, "ds int, item long")
    s = SM.sample_per_group(df, "ds", "item", n=300, seed=3, slack_sd=-30.0)
    assert s.count() == 300 and s.distinct().count() == 300


def test_stratified_split_exact_counts_and_repeatable(spark):
    rows = [(i, int(i % 3 == 0), float(i % 7)) for i in range(1001)]
    df = spark.createDataFrame(rows, "creator_id long, label int, x double")
    a = SM.stratified_split(df, "label", 0.25, seed=7, buckets=16)
    counts = {r["label"]: (r["m"], r["t"]) for r in a.groupBy("label").agg(
        F.count("*").alias("m"), F.sum(F.col("is_test").cast("int")).alias("t")).collect()}
    for m, t in counts.values():
        assert t == math.floor(0.25 * m + 0.5)
    b = SM.stratified_split(df.repartition(9), "label", 0.25, seed=7, buckets=16)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_bootstrap_interval_near_exact_bootstrap(spark):
    rng = np.random.default_rng(11)
    # Made-up skewed revenue per unit for two arms.
    vals = {"control": rng.lognormal(3, 1.0, 300), "treatment": rng.lognormal(3.2, 1.2, 200)}
    rows = [(f"{g}-{i}", g, float(v)) for g, arr in vals.items() for i, v in enumerate(arr)]
    df = spark.createDataFrame(rows, "creator_id string, experiment_group string, value double")
    got = {r["experiment_group"]: r for r in E.bootstrap_mean_ci(df, "value", ("experiment_group",)).collect()}
    for g, arr in vals.items():
        means = np.array([rng.choice(arr, len(arr)).mean() for _ in range(4000)])
        lo, hi = np.quantile(means, [0.025, 0.975])
        tol = max(0.15 * arr.std(ddof=1) / math.sqrt(len(arr)), 0.05 * abs(lo))
        assert got[g]["n"] == len(arr) and got[g]["mean"] == pytest.approx(arr.mean())
        assert abs(got[g]["ci_low"] - lo) <= tol and abs(got[g]["ci_high"] - hi) <= tol


def test_bootstrap_single_unit_collapses(spark):
    df = spark.createDataFrame([("a", "control", 5.0)], "creator_id string, experiment_group string, value double")
    (row,) = E.bootstrap_mean_ci(df, "value", ("experiment_group",), n_boot=200).collect()
    assert row["ci_low"] == row["ci_high"] == 5.0


def _numpy_logistic(x, y):
    x = np.column_stack([x, np.ones(len(y))])
    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        g = x.T @ (p - y) + np.r_[w[:-1], 0]
        h = (x.T * (p * (1 - p))) @ x + np.diag(np.r_[np.ones(x.shape[1] - 1), 0])
        w -= np.linalg.solve(h, g)
    return w


def test_newton_logistic_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.integers(0, 2, 500), rng.normal(0, 1, 500), rng.exponential(1000, 500)])
    y = (rng.random(500) < 1 / (1 + np.exp(-(0.5 * x[:, 0] - x[:, 1] + 0.0005 * x[:, 2] - 0.7)))).astype(float)
    df = spark.createDataFrame([([float(v) for v in row], float(t)) for row, t in zip(x, y)], "f array<double>, y double")
    fit = L.fit_logistic(df.repartition(4).cache(), "f", "y")
    want = _numpy_logistic(x, y)
    np.testing.assert_allclose(np.r_[fit.coefficients, fit.intercept], want, rtol=1e-6, atol=1e-9)
    probs = df.select(L.probability("f", fit).alias("p")).toPandas()["p"].to_numpy()
    np.testing.assert_allclose(probs, 1 / (1 + np.exp(-(np.column_stack([x, np.ones(500)]) @ want))), rtol=1e-6)


def test_newton_passes_read_only_features_and_label(spark):
    rows = spark.createDataFrame([([0.0], 0), ([1.0], 1), ([1.0], 0), ([0.0], 0)], "f array<double>, y int")
    fit = L.fit_logistic(rows.withColumn("other", F.raise_error(F.lit("was read")).cast("string")), "f", "y")
    want = _numpy_logistic(np.array([[0.0], [1.0], [1.0], [0.0]]), np.array([0.0, 1.0, 0.0, 0.0]))
    np.testing.assert_allclose(np.r_[fit.coefficients, fit.intercept], want, rtol=1e-6)


def test_propensity_report_and_targets_on_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    report = {r["label"]: r for r in jobs.propensity_model_report(spark, folder).collect()}
    assert set(report) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert report["1"]["roc_auc"] > 0.6
    targets = jobs.propensity_targets_not_enrolled(spark, folder)
    ids = [r["creator_id"] for r in targets.select("creator_id").collect()]
    creators = spark.read.parquet(f"{folder}/creators.parquet")
    enrolled = creators.filter(F.col("creator_id").isin(ids) & (F.col("enrolled") == 1)).count()
    assert enrolled == 0 and len(ids) <= 2000
    scores = [r["p_enroll"] for r in targets.collect()]
    assert scores == sorted(scores, reverse=True) and all(0 <= s <= 1 for s in scores)


def test_churn_forest_separates_the_leaking_label(spark, data_root):
    report = {r["label"]: r for r in jobs.churn_model_report(spark, f"{data_root}/sf0.001").collect()}
    assert report["accuracy"]["roc_auc"] >= 0.98


def test_dated_propensity_report_and_rows(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = jobs.propensity_features_dated(spark, folder)
    assert rows.filter(F.col("episodes_before") < 0).count() == 0
    report = {r["label"]: r for r in jobs.propensity_model_report_dated(spark, folder).collect()}
    assert set(report) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert 0.5 <= report["1"]["roc_auc"] <= 1.0
    assert report["accuracy"]["support"] == report["0"]["support"] + report["1"]["support"]


def test_sample_per_group_picks_every_item_equally_often(spark):
    # Made-up: 300 days with the same 40 shows each; 10 are sampled per day.
    rows = [(d, i) for d in range(300) for i in range(40)]
    s = SM.sample_per_group(spark.createDataFrame(rows, "ds int, item long"), "ds", "item", n=10, seed=7)
    freq = [r["count"] / 300 for r in s.groupBy("item").count().collect()]
    assert len(freq) == 40 and all(abs(f - 0.25) < 0.1 for f in freq)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2), min_size=1, max_size=120), st.floats(0.05, 0.95))
def test_stratified_split_counts_for_any_label_mix(spark, labels, fraction):
    df = spark.createDataFrame([(i, lab) for i, lab in enumerate(labels)], "creator_id long, label int")
    got = {r["label"]: (r["m"], r["t"]) for r in SM.stratified_split(df, "label", fraction, seed=3, buckets=8).groupBy(
        "label").agg(F.count("*").alias("m"), F.sum(F.col("is_test").cast("int")).alias("t")).collect()}
    for m, t in got.values():
        assert t == math.floor(fraction * m + 0.5)
