"""Lifecycle timing and event-date checks beyond the stage flags.

The funnel flags ignore when stages happened; these reports use the event
times of the lifecycle log and the publish dates of episodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions.columns import ratio, round_half_away, scalar_literal
from creatorlens.functions.stats import Z_975
from creatorlens.operators.funnel import STAGES
from creatorlens.operators.staging import one_per_creator


def stage_timing(events: DataFrame, creators: DataFrame) -> DataFrame:
    """Days from sign-up to each later stage per tier and arm.

    For each creator with a sign-up event, the first event of each stage
    (exact name) is measured in calendar days from the first sign-up; a stage
    logged before sign-up gives negative days. Creators join their tier and
    arm as stored; a re-delivered creator counts once. Output
    per (tier, experiment_group, stage): creators who reached it, mean days,
    and how many reached it within 30 and 90 days. All exact aggregates.
    """
    firsts = events.filter(F.col("creator_id").isNotNull()).groupBy("creator_id").agg(
        *[F.min(F.when(F.col("event_name") == s, F.col("event_ts"))).alias(s) for s in STAGES]
    ).filter(F.col("signup").isNotNull())
    later = STAGES[1:]
    long = firsts.select(
        "creator_id",
        F.inline(F.array(*[
            F.struct(F.lit(i).alias("stage_no"), F.lit(s).alias("stage"),
                     F.datediff(F.to_date(s), F.to_date("signup")).alias("days"))
            for i, s in enumerate(later, start=1)
        ])),
    ).filter(F.col("days").isNotNull())
    attrs = one_per_creator(creators, "tier", "experiment_group")
    return long.join(attrs, "creator_id").groupBy("tier", "experiment_group", "stage_no", "stage").agg(
        F.count(F.lit(1)).alias("creators"),
        F.avg("days").alias("mean_days"),
        F.count_if(F.col("days") <= 30).alias("within_30d"),
        F.count_if(F.col("days") <= 90).alias("within_90d"),
    ).orderBy(F.asc_nulls_last("tier"), F.asc_nulls_last("experiment_group"), "stage_no").drop("stage_no")


def listens_before_publish(listening: DataFrame, episodes: DataFrame) -> DataFrame:
    """Episodes with listening rows dated before the episode's publish date.

    A repeated episode row takes its earliest publish date. One row per such
    episode: episode_id, creator_id of the episode, published_date, the
    earliest listening date, and the number and listens of the early rows.
    Listening rows are aggregated per (episode, day) before the join, so a
    hot episode shuffles one row per day and task.
    """
    published = episodes.filter(F.col("episode_id").isNotNull()).groupBy("episode_id").agg(
        F.min("published_date").alias("published_date"), F.min("creator_id").alias("creator_id")
    )
    per_day = listening.filter(F.col("episode_id").isNotNull()).groupBy("episode_id", "event_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("listens").alias("listens")
    )
    early = per_day.join(published, "episode_id").filter(F.col("event_date") < F.col("published_date"))
    return early.groupBy("episode_id", "creator_id", "published_date").agg(
        F.min("event_date").alias("first_listen_date"),
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum("listens").cast("bigint").alias("listens"),
    )


def creator_cohorts(creators: DataFrame, episodes: DataFrame) -> DataFrame:
    """Publishing activity of monthly sign-up cohorts, by months since sign-up.

    A creator's cohort is the calendar month of its sign-up. For each cohort
    and each month offset at which any of its creators published an episode
    (negative when a show published before its owner signed up):
    cohort_size, active_creators (distinct creators publishing in that
    month) and active_share = active / size to 4 places. Episodes are
    reduced to distinct (creator, month) pairs before the join, so a prolific
    creator adds at most one row per month.
    """
    cohort = one_per_creator(creators, "creator_id", "created_at").select(
        "creator_id", F.trunc(F.to_date("created_at"), "month").alias("cohort_month")
    )
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = episodes.select("creator_id", F.trunc("published_date", "month").alias("_m")).distinct()
    active = months.join(cohort, "creator_id").select(
        "cohort_month",
        "creator_id",
        F.months_between("_m", "cohort_month").cast("int").alias("months_since"),
    )
    # One row per (creator, month) and one cohort per creator, so rows are distinct creators.
    counts = active.groupBy("cohort_month", "months_since").agg(
        F.count("creator_id").alias("active_creators")
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_creators",
        round_half_away(ratio("active_creators", "cohort_size"), 4).alias("active_share"),
    )


def enrollment_curve(creators: DataFrame, events: DataFrame, listening: DataFrame, arms: tuple[str, ...] = ("control", "treatment"), z: float = Z_975) -> DataFrame:
    """Share of eligible creators enrolled by each day since eligibility, per arm.

    The observation ends with the latest listening date. Creators who had not
    enrolled by then count as undecided for as long as they were observed (the
    product-limit estimate), with Greenwood's interval, not clipped. Creators
    eligible after the end, or enrolled before they were eligible, are left out.
    """
    end = scalar_literal(listening.agg(F.max("event_date")))
    firsts = events.groupBy("creator_id").agg(
        *[F.to_date(F.min(F.when(F.col("event_name") == s, F.col("event_ts")))).alias(s) for s in ("eligible", "enroll")]
    )
    units = one_per_creator(creators, "experiment_group").where(F.col("experiment_group").isin(*arms)).join(firsts, "creator_id")
    observed = units.where((F.col("eligible") <= end) & F.coalesce(F.col("enroll") >= F.col("eligible"), F.lit(True)))
    done = F.coalesce(F.col("enroll") <= end, F.lit(False))
    # From here on, one row per arm and day.
    days = observed.groupBy("experiment_group", F.datediff(F.when(done, F.col("enroll")).otherwise(end), "eligible").alias("day")).agg(
        F.count_if(done).alias("enrolled"), F.count_if(~done).alias("undecided")
    )
    arm = Window.partitionBy("experiment_group")
    so_far = arm.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = F.sum(F.col("enrolled") + F.col("undecided")).over(arm.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0))
    left = F.col("at_risk") - F.col("enrolled")
    curve = days.withColumn("at_risk", at_risk).withColumn("_open", F.product(left / F.col("at_risk")).over(so_far)).withColumn(
        "_half", z * F.col("_open") * F.sqrt(F.sum(ratio("enrolled", F.col("at_risk") * left)).over(so_far))
    )
    half, share = F.when(left > 0, F.col("_half")), 1 - F.col("_open")
    return curve.select(
        "experiment_group", "day", "at_risk", "enrolled", "undecided", share.alias("share_enrolled"), (share - half).alias("ci95_low"), (share + half).alias("ci95_high")
    )
