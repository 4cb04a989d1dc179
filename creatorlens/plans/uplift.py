"""How much the enrollment banner raises each creator's chance to enroll.

Each arm has its own model of enrollment, so every creator gets a chance with
and one without the banner. Creators are dealt into folds, and nobody's outcome
is used by the models that score them. All features lie before the exposure.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.functions.columns import money_sum
from creatorlens.operators.ranking import with_position
from creatorlens.operators.staging import one_per_creator
from creatorlens.plans.experiments import CONTROL, TREATMENT, enrolled_after, exposed_units
from creatorlens.plans.features import encode_features, segment_levels
from creatorlens.plans.lineage import reusable
from creatorlens.plans.logistic import fit_logistic, probability

SEGMENTS = ("tier", "country")
NUMERIC = ("age_at_exposure", "episodes_before", "listens_before", "revenue_before")
FOLDS = 3
#: Weight of the data against the penalty. Few creators enroll because of what they are, so weak evidence is held back.
DATA_WEIGHT = 0.05


def uplift_features(creators: DataFrame, exposures: DataFrame, events: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per exposed creator who had not enrolled before: outcome, segment, account age, and activity dated before the exposure.

    Numbers are on a logarithmic scale, on which a few huge accounts don't outweigh all others.
    """
    units = enrolled_after(exposed_units(creators, exposures), events).where(F.col("enrolled_after").isNotNull())
    before = daily.join(units.select("creator_id", F.to_date("exposed_at").alias("_on")), "creator_id").where(F.col("ds") < F.col("_on"))
    active = before.groupBy("creator_id").agg(
        F.sum("episodes_published").alias("_episodes"), F.sum("listens").alias("_listens"), money_sum("revenue_usd").alias("_revenue")
    )
    scaled = lambda c: F.log1p(F.greatest(F.coalesce(c, F.lit(0)).cast("double"), F.lit(0.0)))
    about = one_per_creator(creators, "created_at", *SEGMENTS)
    return units.join(about, "creator_id").join(active, "creator_id", "left").select(
        "creator_id", *SEGMENTS, "experiment_group", "enrolled_after",
        scaled(F.datediff("exposed_at", "created_at")).alias("age_at_exposure"),
        *[scaled(F.col(f"_{c}")).alias(f"{c}_before") for c in ("episodes", "listens", "revenue")],
    )


def _chance(rows: DataFrame, others: F.Column) -> F.Column:
    """The chance of outcome 1 by a model fitted on the rows where `others` holds; the smoothed share if they have one outcome only."""
    train = rows.where(others)
    n, ones = train.agg(F.count("*"), F.coalesce(F.sum("enrolled_after"), F.lit(0))).first()
    if not 0 < ones < n:
        return F.lit((ones + 0.5) / (n + 1))
    return probability("features", fit_logistic(train, "features", "enrolled_after", DATA_WEIGHT))


def banner_uplift(features: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Chances with and without the banner, their difference `uplift`, and `uplift_rank` from the largest down.

    `features` comes from `uplift_features`. Ties rank by creator_id.
    """
    rows = reusable(features.withColumn("_fold", F.pmod(F.xxhash64(F.lit("uplift"), "creator_id"), F.lit(folds))), spread=True)
    rows = encode_features(rows, segment_levels(rows, SEGMENTS), NUMERIC)
    for arm, name in ((TREATMENT, "p_treatment"), (CONTROL, "p_control")):
        chances = [(k, _chance(rows, (F.col("experiment_group") == arm) & (F.col("_fold") != k))) for k in range(folds)]
        rows = rows.withColumn(name, reduce(lambda c, fit: c.when(F.col("_fold") == fit[0], fit[1]), chances, F.when(F.lit(False), F.lit(0.0))))
    scored = rows.withColumn("uplift", F.col("p_treatment") - F.col("p_control")).select(
        "creator_id", *SEGMENTS, "experiment_group", "enrolled_after", "p_treatment", "p_control", "uplift"
    )
    return with_position(scored, "_before", F.desc("uplift"), F.asc("creator_id")).withColumn("uplift_rank", F.col("_before") + 1).drop("_before")
