"""Models that are stored, loaded and applied to creators the fit never saw."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from creatorlens.plans import model_store as MS

SCHEMA = "creator_id long, tier string, country string, experiment_group string, episodes_180d long, listens_180d long, revenue_180d double, label_enrolled int"


@pytest.fixture(scope="module")
def features(spark):
    """Made-up creators: those with many episodes enroll more often."""
    rng = random.Random(4)
    rows = []
    for i in range(400):
        episodes = rng.randrange(20)
        rows.append((i, rng.choice(["Small", "Mid", None]), rng.choice(["US", "DE"]), "control", episodes, episodes * 10, float(rng.randrange(50)), int(rng.random() < episodes / 20)))
    return spark.createDataFrame(rows, SCHEMA)


def test_loaded_model_scores_like_the_fitted_one(spark, features, scratch_dir):
    model = MS.fit_to_store(features, "label_enrolled")
    MS.save_model(spark, model, f"{scratch_dir}/model")
    loaded = MS.load_model(spark.newSession(), f"{scratch_dir}/model")
    assert loaded == model
    first = {r.creator_id: r.p for r in MS.score(features, model, "p").collect()}
    for creator in (3, 77):
        alone = features.where(F.col("creator_id") == creator).withColumn("label_enrolled", F.lit(None).cast("int"))
        assert [r.p for r in MS.score(alone, loaded, "p").collect()] == [first[creator]]
    assert all(0 <= p <= 1 for p in first.values()) and len(set(first.values())) > 100


def test_unseen_values_contribute_nothing(spark, features):
    model = MS.fit_to_store(features, "label_enrolled")
    rows = spark.createDataFrame([(1, "Large", "XX", None, 5, 50, 1.0, None), (2, "Tiny", "YY", "other", 5, 50, 1.0, 1)], SCHEMA)
    scores = [r.p for r in MS.score(rows, model, "p").collect()]
    assert scores[0] == scores[1]


def test_other_inputs_are_refused(features):
    model = MS.fit_to_store(features, "label_enrolled")
    with pytest.raises(ValueError, match="tier is missing"):
        MS.score(features.drop("tier"), model, "p")
    with pytest.raises(ValueError, match="listens_180d is string, not bigint"):
        MS.score(features.withColumn("listens_180d", F.col("listens_180d").cast("string")), model, "p")


@pytest.mark.parametrize("label,expected", [(1, 10.5 / 11), (0, 0.5 / 11), (None, 0.5)])
def test_one_label_alone_gives_its_share(features, label, expected):
    rows = features.limit(10).withColumn("label_enrolled", F.lit(label).cast("int"))
    assert {round(r.p, 9) for r in MS.score(rows, MS.fit_to_store(rows, "label_enrolled"), "p").collect()} == {round(expected, 9)}
