"""Enrichment: creator attributes on episodes, revenue estimates and milestone events."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.functions.columns import round_half_away
from creatorlens.operators.joins import lookup_join
from creatorlens.operators.staging import one_per_creator


def with_creator_attributes(episodes: DataFrame, creators: DataFrame) -> DataFrame:
    """Owner tier, sign-up time and account age in days at publication, per episode row.

    age_days counts calendar days from the sign-up date to the publish date,
    negative when the show published before its owner signed up; the
    attributes are NULL for unknown creators.
    """
    owners = one_per_creator(creators, "creator_id", "tier", "created_at").select(
        "creator_id", "tier", F.col("created_at").alias("creator_created_at")
    )
    return lookup_join(episodes, owners, "creator_id", "left").select(
        "episode_id", "creator_id", "published_date", "tier", "creator_created_at",
        F.datediff(F.col("published_date"), F.to_date("creator_created_at")).cast("int").alias("age_days"),
    )


# Mean payout per thousand listens, in dollars, for enrolled and other creators.
DEFAULT_RATES = {"enrolled": 18.0, "other": 6.0}


def estimated_usd(rate: Column) -> Column:
    """What a row's listens should earn at `rate` dollars per thousand, to cents."""
    return round_half_away(F.greatest(F.col("listens") / 1000.0 * rate, F.lit(0.0)), 2)


def estimate_revenue(listening: DataFrame, creators: DataFrame, rates: Mapping[str, float] = DEFAULT_RATES) -> DataFrame:
    """Estimated revenue per listening row: max(0, listens / 1000 * rate), to cents.

    The rate depends on whether the creator is enrolled; unknown creators get
    the non-enrolled rate. The creator lookup is a skew-safe left join: a
    creator carrying a large share of listening rows is spread over tasks.
    """
    enrolled = one_per_creator(creators, "creator_id", "enrolled")
    rate = F.when(F.col("enrolled") == 1, F.lit(rates["enrolled"])).otherwise(F.lit(rates["other"]))
    return lookup_join(listening, enrolled, "creator_id", "left").select(
        "event_date", "creator_id", "podcast_id", "episode_id",
        estimated_usd(rate).alias("revenue_usd"),
    )


# Snapshot flag column for each lifecycle stage after sign-up.
MILESTONE_FLAGS = (("eligible", "eligible"), ("enroll", "enrolled"), ("first_payout", "first_payout"))


def milestones_to_events(creators: DataFrame, milestones=MILESTONE_FLAGS) -> DataFrame:
    """One lifecycle event per stage a creator reached, from the account snapshot.

    Sign-up happens at created_at; the snapshot has no times for later
    stages, so their event_ts is NULL.
    """
    snap = one_per_creator(creators, "creator_id", "created_at", *[flag for _, flag in milestones])
    events = F.array(
        F.struct(F.col("created_at").alias("event_ts"), F.lit("signup").alias("event_name"), F.lit(True).alias("reached")),
        *[
            F.struct(F.lit(None).cast("timestamp_ntz").alias("event_ts"), F.lit(stage).alias("event_name"),
                     (F.col(flag) == 1).alias("reached"))
            for stage, flag in milestones
        ],
    )
    return (
        snap.select("creator_id", F.inline(events))
        .filter(F.col("reached"))
        .select("event_ts", "creator_id", "event_name")
    )
