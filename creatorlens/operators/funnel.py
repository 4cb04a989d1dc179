"""Lifecycle funnel: stage flags, the creator funnel fact and its summaries.

Stage flags are computed once per creator with a single conditional
aggregate (map-side combined, so a creator with many events costs one row per
task in the shuffle) and every funnel report is built from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions.columns import ratio, round_half_away
from creatorlens.operators.staging import one_per_creator

# Monetization stages in funnel order, as named in the lifecycle log.
STAGES: tuple[str, ...] = ("signup", "eligible", "enroll", "first_payout")
FLAG_COLUMNS: tuple[str, ...] = tuple(f"did_{s}" for s in STAGES)


def funnel_stage_flags(
    events: DataFrame, key: str = "creator_id", stages: Sequence[str] = STAGES, nested: bool = False
) -> DataFrame:
    """One row per key: did_<stage> = 1 if the key ever logged that exact event name.

    Names match exactly (case, spaces and invisible characters matter); event
    time and order are ignored and repeats count once. All NULL keys form one
    row. With `nested=True` a stage counts only if every earlier stage was
    also reached, so the funnel can never widen.
    """
    flags = events.groupBy(key).agg(
        *[F.max(F.when(F.col("event_name") == s, 1).otherwise(0)).cast("int").alias(f"did_{s}") for s in stages]
    )
    if not nested:
        return flags
    out, running = [F.col(key)], None
    for s in stages:
        running = F.col(f"did_{s}") if running is None else F.least(running, F.col(f"did_{s}"))
        out.append(running.cast("int").alias(f"did_{s}"))
    return flags.select(*out)


def fct_creator_funnel(flags: DataFrame, creators: DataFrame) -> DataFrame:
    """Stage flags inner-joined to creator tier, country and experiment arm.

    Creators without events and events of unknown creators drop out; a
    creator repeated in `creators` yields one row per copy.
    """
    attrs = creators.select("creator_id", "tier", "country", "experiment_group")
    return flags.join(attrs, "creator_id", "inner").select(
        "creator_id", "tier", "country", "experiment_group", *FLAG_COLUMNS
    )


def funnel_summary(flags: DataFrame) -> DataFrame:
    """One row of stage totals over every flags row (all NULL when there are none)."""
    return flags.agg(*[F.sum(f"did_{s}").cast("bigint").alias(s) for s in STAGES])


def funnel_by(funnel: DataFrame, by: Sequence[str]) -> DataFrame:
    """Funnel counts and conversion rates per segment, ordered by segment, NULLs last.

    enroll_rate_given_eligible = enroll / eligible and payout_rate_given_enroll =
    first_payout / enroll, to 4 places, NULL on a zero divisor and never
    clipped: enrolling does not require eligibility, so a rate can exceed 1.
    """
    agg = funnel.groupBy(*by).agg(
        F.count(F.lit(1)).alias("creators"),
        F.sum("did_eligible").cast("bigint").alias("eligible"),
        F.sum("did_enroll").cast("bigint").alias("enroll"),
        F.sum("did_first_payout").cast("bigint").alias("first_payout"),
    )
    return agg.withColumn(
        "enroll_rate_given_eligible", round_half_away(ratio("enroll", "eligible"), 4)
    ).withColumn(
        "payout_rate_given_enroll", round_half_away(ratio("first_payout", "enroll"), 4)
    ).orderBy(*[F.asc_nulls_last(c) for c in by])


def funnel_by_segment(funnel: DataFrame) -> DataFrame:
    return funnel_by(funnel, ("tier", "experiment_group"))


def funnel_by_category(funnel: DataFrame, podcasts: DataFrame) -> DataFrame:
    """Funnel per podcast category; a creator counts once in each category they own a show in."""
    owned = podcasts.select("creator_id", "category").distinct()
    return funnel_by(funnel.join(owned, "creator_id", "inner"), ("category",))


def funnel_dropoff(funnel: DataFrame, by: Sequence[str] = ("tier", "experiment_group")) -> DataFrame:
    """Creators lost between consecutive stages per segment, ranked by size of loss.

    Four rows per segment in stage order. `lost` is negative when a stage
    widens; `loss_rank` ranks the three non-signup losses, largest first, with
    ties sharing a rank (1, 1, 3). The window runs over the aggregated
    segments only, four rows each.
    """
    totals = funnel.groupBy(*by).agg(
        *[F.sum(f"did_{s}").cast("bigint").alias(s) for s in STAGES]
    )
    stages = F.array(
        *[F.struct(F.lit(i).alias("stage_no"), F.lit(s).alias("stage"), F.col(s).alias("creators")) for i, s in enumerate(STAGES)]
    )
    long = totals.select(*by, F.inline(stages))
    seg = Window.partitionBy(*by).orderBy("stage_no")
    long = long.withColumn("previous", F.lag("creators").over(seg))
    long = long.withColumn("lost", F.col("previous") - F.col("creators"))
    ranked = Window.partitionBy(*by, F.col("stage_no") == 0).orderBy(F.desc("lost"))
    return long.select(
        *by,
        "stage",
        "creators",
        "previous",
        "lost",
        round_half_away(ratio("lost", "previous"), 4).alias("dropoff_rate"),
        F.when(F.col("stage_no") > 0, F.rank().over(ranked)).cast("int").alias("loss_rank"),
    )


# Days after the sign-up within which each later stage must happen to count in order.
STAGE_LIMITS: tuple[int, ...] = (60, 90, 120)


def funnel_in_order(
    events: DataFrame, creators: DataFrame, stages: Sequence[str] = STAGES, limit_days: Sequence[int] = STAGE_LIMITS
) -> DataFrame:
    """How many stages each creator went through in order and in time, and when they had.

    A stage counts if it follows the one before it, or happens at the same
    time, within its limit of days (24 hours each) after the sign-up. Of
    repeated events any may serve, sign-ups included. After a given sign-up
    the earliest next event leaves most room for the later ones, so each event
    carries the times of the stages that follow it soonest. Creators without a
    sign-up have 0 stages. A re-delivered creator counts once.
    """
    number = sum((F.when(F.col("event_name") == s, i).otherwise(0) for i, s in enumerate(stages)), F.lit(0))
    rows = (
        events.where(F.col("creator_id").isNotNull() & F.col("event_name").isin(list(stages)))
        .select("creator_id", "event_ts", number.alias("_stage")).distinct().withColumn("_next", F.array().cast("array<timestamp_ntz>"))
    )
    times = F.concat(F.array("event_ts"), "_next")
    from_the_end = Window.partitionBy("creator_id").orderBy(F.desc("event_ts"), F.desc("_stage"))
    for stage in range(len(stages) - 1, 0, -1):
        soonest = F.last(F.when(F.col("_stage") == stage, times), ignorenulls=True).over(from_the_end.rowsBetween(Window.unboundedPreceding, 0))
        rows = rows.withColumn("_next", F.coalesce(soonest, F.array().cast("array<timestamp_ntz>")))
    in_time, reached = F.lit(True), F.lit(1)
    for i, days in enumerate(limit_days):
        in_time = in_time & F.coalesce(F.get("_next", F.lit(i)) <= F.col("event_ts") + F.make_dt_interval(F.lit(days)), F.lit(False))
        reached = reached + in_time.cast("int")
    best = rows.where("_stage = 0").select("creator_id", (-reached).alias("_n"), F.get(times, reached - 1).alias("_at")).groupBy("creator_id").agg(
        F.min(F.struct("_n", "_at")).alias("_best")
    )
    return one_per_creator(creators, "tier", "experiment_group").join(best, "creator_id", "left").select(
        "creator_id", "tier", "experiment_group", F.coalesce(-F.col("_best._n"), F.lit(0)).alias("stages_reached"), F.col("_best._at").alias("reached_at")
    )


def check_funnel_monotonic(funnel: DataFrame) -> DataFrame:
    """The stage totals, only if signup >= eligible >= enroll >= first_payout fails."""
    totals = funnel_summary(funnel)
    ok = (
        (F.col("signup") >= F.col("eligible"))
        & (F.col("eligible") >= F.col("enroll"))
        & (F.col("enroll") >= F.col("first_payout"))
    )
    return totals.filter(~ok)


def flag_event_mismatches(creators: DataFrame, flags: DataFrame) -> DataFrame:
    """Creators whose snapshot stage flags disagree with the lifecycle log.

    One row per (creator_id, stage) where the snapshot flag differs from the
    logged stage (0 when the creator has no events).
    """
    snap = one_per_creator(creators, "creator_id", "eligible", "enrolled", "first_payout")
    joined = snap.join(flags.filter(F.col("creator_id").isNotNull()), "creator_id", "left")
    pairs = [("eligible", "eligible", "did_eligible"), ("enroll", "enrolled", "did_enroll"),
             ("first_payout", "first_payout", "did_first_payout")]
    stacked = F.array(
        *[
            F.struct(F.lit(stage).alias("stage"), F.col(flag).cast("int").alias("flag"),
                     F.coalesce(F.col(logged), F.lit(0)).cast("int").alias("logged"))
            for stage, flag, logged in pairs
        ]
    )
    return joined.select("creator_id", F.inline(stacked)).filter(~F.col("flag").eqNullSafe(F.col("logged")))
