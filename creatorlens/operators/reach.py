"""Unique listeners over trailing days, next to plays and listens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creatorlens.operators.joins import dealt, lookup_join
from creatorlens.operators.staging import one_per_creator

REACH_DAYS = {"listeners": 1, "listeners_7d": 7, "listeners_28d": 28}


def listener_reach(plays: DataFrame, listening: DataFrame, creators: DataFrame) -> DataFrame:
    """Per day, overall and per creator tier: exact unique listeners of the last 1, 7 and 28 days, plays and listens.

    A listener is counted from a day they listened until the span has passed
    or they listen again, so each of their days adds one to the count and
    takes one away later. Running sums of these changes give every day's
    reach without copying a play to the days it counts for.
    """
    tiers = one_per_creator(creators, "creator_id", "tier")
    day = F.col("event_date").alias("ds")
    groups = F.explode(F.array(
        F.struct(F.lit(False).alias("is_total"), F.col("tier")), F.struct(F.lit(True).alias("is_total"), F.lit(None).cast("string").alias("tier")),
    )).alias("of")

    n_plays = plays.count()
    played = dealt(plays.select(day, "creator_id", "listener_id", "plays"), n_plays, "ds", "creator_id", "listener_id")
    played = lookup_join(played.groupBy("ds", "creator_id", "listener_id").agg(F.sum("plays").alias("plays")), tiers, "creator_id")
    # Plays without a listener are spread, so that they don't meet in one task.
    anyone = F.when(F.col("listener_id").isNull(), F.pmod(F.xxhash64("ds", "creator_id"), F.lit(1024))).alias("anyone")
    listener = ("of", "listener_id", "anyone")
    played = dealt(played.select("ds", "listener_id", "plays", anyone, groups), 2 * n_plays, *listener)
    played = played.groupBy(*listener, "ds").agg(F.sum("plays").alias("plays"))
    heard = dealt(listening.select(day, "creator_id", "listens"), listening.count(), "ds", "creator_id")
    heard = heard.groupBy("ds", "creator_id").agg(F.sum("listens").alias("listens")).join(tiers, "creator_id", "left")

    again = F.lead("ds").over(Window.partitionBy(*listener).orderBy("ds"))
    days = played.where("listener_id is not null").select("of", "ds", again.alias("again"))
    changes = F.array(
        F.struct(F.col("ds"), *[F.lit(1).alias(c) for c in REACH_DAYS]),
        *[
            F.struct(F.least(F.date_add("ds", span), F.col("again")).alias("ds"), *[F.lit(-1 if c == name else 0).alias(c) for c in REACH_DAYS])
            for name, span in REACH_DAYS.items()
        ],
    )
    rows = (
        days.select("of", F.inline(changes))
        .unionByName(played.select("of", "ds", "plays"), allowMissingColumns=True)
        .unionByName(heard.select(groups, "ds", "listens"), allowMissingColumns=True)
    )
    traffic = ("plays", "listens")
    per_day = rows.groupBy("of", "ds").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*REACH_DAYS, *traffic)],
        F.count(F.coalesce(*traffic)).alias("rows"),
    )
    so_far = Window.partitionBy("of").orderBy("ds")
    return (
        per_day.select("of", "ds", *[F.sum(c).over(so_far).alias(c) for c in REACH_DAYS], *traffic, "rows").where("rows > 0")
        .select("ds", "of.is_total", "of.tier", *REACH_DAYS, *traffic)
    )
