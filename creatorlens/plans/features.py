"""Model features: propensity and churn rows per creator, and their encoding.

Per-creator measures come from one union of the activity tables and one
aggregate, so each feature table costs a single shuffle of the facts (partial
aggregation folds a hot creator's rows per task) and one join to creators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.functions.columns import money_sum, scalar_literal

SEGMENTS: tuple[str, ...] = ("tier", "country", "experiment_group")
PROPENSITY_NUMERIC: tuple[str, ...] = ("episodes_180d", "listens_180d", "revenue_180d")
CHURN_NUMERIC: tuple[str, ...] = ("episodes_last_30d", "episodes_180d", "listens_180d")
CHURN_NUMERIC_LEAK_FREE: tuple[str, ...] = ("episodes_prior_30d", "episodes_before", "listens_before")


def _activity_rows(episodes: DataFrame, listening: DataFrame, revenue: DataFrame | None) -> DataFrame:
    """Dated activity rows per creator: one per episode, listening row and revenue row."""
    parts = [
        episodes.select("creator_id", F.col("published_date").alias("_d"), F.lit(1).alias("_ep"),
                        F.lit(0).cast("bigint").alias("_li"), F.lit(None).cast("double").alias("_rev")),
        listening.select("creator_id", F.col("event_date").alias("_d"), F.lit(0).alias("_ep"),
                         F.col("listens").alias("_li"), F.lit(None).cast("double").alias("_rev")),
    ]
    if revenue is not None:
        parts.append(revenue.select("creator_id", F.col("event_date").alias("_d"), F.lit(0).alias("_ep"),
                                    F.lit(0).cast("bigint").alias("_li"), F.col("revenue_usd").alias("_rev")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows


def _per_creator(rows: DataFrame) -> DataFrame:
    return rows.groupBy("creator_id").agg(
        F.sum("_ep").cast("bigint").alias("_episodes"),
        F.sum("_li").cast("bigint").alias("_listens"),
        money_sum("_rev").alias("_revenue"),
    )


def _activity(
    episodes: DataFrame, listening: DataFrame, revenue: DataFrame | None, lookback_days: int | None = None
) -> DataFrame:
    rows = _activity_rows(episodes, listening, revenue)
    if lookback_days is not None:
        # Keep activity dated within `lookback_days` of the latest date in any source.
        latest = scalar_literal(rows.agg(F.max("_d")))
        rows = rows.filter(F.col("_d") > F.date_sub(latest, int(lookback_days)))
    return _per_creator(rows)


def propensity_features(
    creators: DataFrame, episodes: DataFrame, listening: DataFrame, revenue: DataFrame,
    lookback_days: int | None = None,
) -> DataFrame:
    """One row per eligible creators row: lifetime episodes, listens, revenue and the enrollment label.

    Despite the `_180d` names, all history counts by default; with
    `lookback_days` only activity dated within that many days of the latest
    activity date counts. Absent measures are 0. The eligibility filter is
    pushed below the join.
    """
    eligible = creators.filter(F.col("eligible") == 1)
    act = _activity(episodes, listening, revenue, lookback_days)
    return eligible.join(act, "creator_id", "left").select(
        "creator_id", *SEGMENTS,
        F.coalesce("_episodes", F.lit(0)).cast("bigint").alias("episodes_180d"),
        F.coalesce("_listens", F.lit(0)).cast("bigint").alias("listens_180d"),
        F.coalesce("_revenue", F.lit(0.0)).alias("revenue_180d"),
        F.col("eligible").cast("int").alias("eligible"),
        F.col("enrolled").cast("int").alias("label_enrolled"),
    )


PROPENSITY_NUMERIC_DATED: tuple[str, ...] = ("episodes_before", "listens_before", "revenue_before")


def propensity_features_dated(
    creators: DataFrame, episodes: DataFrame, listening: DataFrame, revenue: DataFrame,
    events: DataFrame, horizon_days: int = 60,
) -> DataFrame:
    """Propensity rows whose features predate the enrollment they predict.

    cut = the latest listening or revenue date minus `horizon_days`; episodes
    can be scheduled ahead, so their dates don't move it. Rows: eligible
    creators rows with no 'enroll' event dated before cut. Enrolled creators
    without such an event at all are left out, since they may have enrolled
    before it. Features: episodes, listens and revenue dated before
    cut (0 when absent), so revenue earned after enrolling cannot leak into
    the features. label_enrolled = the snapshot's enrolled flag.
    """
    acts = _activity_rows(episodes, listening, revenue)
    measured = listening.select("event_date").unionByName(revenue.select("event_date"))
    cut = scalar_literal(measured.agg(F.date_sub(F.max("event_date"), int(horizon_days))))
    before = _per_creator(acts.filter(F.col("_d") < cut))
    enrolled = (
        events.filter(F.col("event_name") == "enroll").groupBy("creator_id").agg(F.min(F.to_date("event_ts")).alias("_enrolled_on"))
    )
    pool = creators.filter(F.col("eligible") == 1).join(enrolled, "creator_id", "left").filter(
        F.coalesce(F.col("_enrolled_on") >= cut, F.coalesce(F.col("enrolled"), F.lit(0)) == 0)
    )
    return pool.join(before, "creator_id", "left").select(
        "creator_id", *SEGMENTS,
        F.coalesce("_episodes", F.lit(0)).cast("bigint").alias("episodes_before"),
        F.coalesce("_listens", F.lit(0)).cast("bigint").alias("listens_before"),
        F.coalesce("_revenue", F.lit(0.0)).alias("revenue_before"),
        F.col("enrolled").cast("int").alias("label_enrolled"),
    )


def latest_publish_date(episodes: DataFrame) -> Column:
    """The latest publish date over all episodes (future dates included), as a literal."""
    return scalar_literal(episodes.agg(F.max("published_date")))


def churn_features(creators: DataFrame, episodes: DataFrame, listening: DataFrame, days: int = 30) -> DataFrame:
    """One row per creators row: recent and lifetime publishing, lifetime listens, churn label.

    The label window ends at the latest publish date over all episodes and
    spans `days` + 1 dates; label_churn = 1 when the creator has no episode in
    it (creators who never published are churned). The window count is a
    feature, so the label leaks into the features by design; see
    churn_features_leak_free for a version that does not.
    """
    anchor = latest_publish_date(episodes)
    eps = episodes.groupBy("creator_id").agg(
        F.count(F.lit(1)).alias("_episodes"),
        F.count_if(F.col("published_date") >= F.date_sub(anchor, days)).alias("_recent"),
    )
    lis = listening.groupBy("creator_id").agg(F.sum("listens").alias("_listens"))
    out = creators.join(eps, "creator_id", "left").join(lis, "creator_id", "left")
    recent = F.coalesce("_recent", F.lit(0)).cast("bigint")
    return out.select(
        "creator_id", *SEGMENTS,
        recent.alias("episodes_last_30d"),
        F.coalesce("_episodes", F.lit(0)).cast("bigint").alias("episodes_180d"),
        F.coalesce("_listens", F.lit(0)).cast("bigint").alias("listens_180d"),
        F.when(recent == 0, 1).otherwise(0).cast("int").alias("label_churn"),
    )


def churn_features_leak_free(creators: DataFrame, episodes: DataFrame, listening: DataFrame, days: int = 30) -> DataFrame:
    """Churn features measured only before the label window, so the label is not a feature.

    cut = anchor - `days`; features count episodes in [cut - days, cut),
    episodes before cut and listens dated before cut. label_churn = 1 when the
    creator has no episode dated on or after cut.
    """
    cut = F.date_sub(latest_publish_date(episodes), days)
    pd = F.col("published_date")
    eps = episodes.groupBy("creator_id").agg(
        F.count_if((pd >= F.date_sub(cut, days)) & (pd < cut)).alias("_prior"),
        F.count_if(pd < cut).alias("_before"),
        F.count_if(pd >= cut).alias("_after"),
    )
    lis = listening.filter(F.col("event_date") < cut).groupBy("creator_id").agg(
        F.sum("listens").alias("_listens")
    )
    out = creators.join(eps, "creator_id", "left").join(lis, "creator_id", "left")
    return out.select(
        "creator_id", *SEGMENTS,
        F.coalesce("_prior", F.lit(0)).cast("bigint").alias("episodes_prior_30d"),
        F.coalesce("_before", F.lit(0)).cast("bigint").alias("episodes_before"),
        F.coalesce("_listens", F.lit(0)).cast("bigint").alias("listens_before"),
        F.when(F.coalesce("_after", F.lit(0)) == 0, 1).otherwise(0).cast("int").alias("label_churn"),
    )


NULL_LEVEL = None


def segment_levels(df: DataFrame, cat_cols: Sequence[str] = SEGMENTS) -> dict[str, list[str | None]]:
    """Levels of each categorical column: distinct stored values by code point, NULL last.

    The levels define the layout of the feature vector, so they are brought
    to the driver; their number is the number of distinct segment values,
    not the number of rows.
    """
    exprs = [F.collect_set(F.col(c)).alias(c) for c in cat_cols]
    nulls = [F.max(F.col(c).isNull().cast("int")).alias(f"_null_{c}") for c in cat_cols]
    row = df.agg(*exprs, *nulls).collect()[0]
    levels = {}
    for c in cat_cols:
        vals = sorted(row[c] or [])
        if row[f"_null_{c}"]:
            vals.append(NULL_LEVEL)
        levels[c] = vals
    return levels


def feature_names(levels: dict[str, list[str | None]], num_cols: Sequence[str]) -> list[str]:
    names = []
    for c, vals in levels.items():
        names += [f"{c}=<null>" if v is None else f"{c}={v}" for v in vals]
    return names + list(num_cols)


def encode_features(df: DataFrame, levels: dict[str, list[str | None]], num_cols: Sequence[str]) -> DataFrame:
    """Add `features`: one-hot blocks of each categorical column plus unscaled numbers.

    No level is dropped; a value that is not among the levels gives an
    all-zero block. All JVM-side expressions.
    """
    slots = []
    for c, vals in levels.items():
        for v in vals:
            hit = F.col(c).isNull() if v is None else F.col(c).eqNullSafe(F.lit(v))
            slots.append(F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0)))
    slots += [F.col(n).cast("double") for n in num_cols]
    return df.withColumn("features", F.array(*slots))
