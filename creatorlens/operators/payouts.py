"""Payouts compared with what listens should have earned."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.functions.columns import money_sum, round_half_away
from creatorlens.operators.enrich import DEFAULT_RATES, estimated_usd
from creatorlens.operators.joins import lookup_join
from creatorlens.operators.staging import one_per_creator


def payout_reconciliation(
    listening: DataFrame, revenue: DataFrame, creators: DataFrame, rates: Mapping[str, float] = DEFAULT_RATES
) -> DataFrame:
    """Per creator and month: expected and actual payouts, and episodes that were never paid.

    Rows that are equal in every column are re-deliveries and count once.
    gap_usd is above 0 where a creator got too little. An episode is unpaid if
    no revenue row of any date or creator has an amount for it. Listens are
    summed at both rates before creators are looked up, so no raw row is joined.
    """
    month = F.trunc("event_date", "month").alias("month")
    heard = listening.distinct().groupBy(month, "creator_id", "episode_id").agg(
        F.sum("listens").alias("listens"),
        money_sum(estimated_usd(F.lit(rates["enrolled"]))).alias("if_enrolled"),
        money_sum(estimated_usd(F.lit(rates["other"]))).alias("if_other"),
    )
    amounts = revenue.distinct().groupBy(month, "creator_id").agg(
        money_sum(F.greatest("revenue_usd", F.lit(0.0))).alias("paid"),
        money_sum(F.greatest(-F.col("revenue_usd"), F.lit(0.0))).alias("clawed_back"),
    )
    paid = revenue.where("revenue_usd is not null and episode_id is not null").select("episode_id").distinct().withColumn("is_paid", F.lit(True))
    unpaid = F.count_if(F.col("episode_id").isNotNull() & F.col("is_paid").isNull())
    earned = lookup_join(heard, paid, "episode_id", hot=[]).groupBy("month", "creator_id").agg(
        F.sum("listens").alias("listens"), money_sum("if_enrolled").alias("if_enrolled"), money_sum("if_other").alias("if_other"),
        unpaid.alias("unpaid_episodes"),
    )
    both = earned.unionByName(amounts, allowMissingColumns=True).groupBy("month", "creator_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("listens", "if_enrolled", "if_other", "paid", "clawed_back", "unpaid_episodes")]
    )
    expected = F.when(F.col("enrolled") == 1, F.col("if_enrolled")).otherwise(F.col("if_other"))
    return both.join(one_per_creator(creators, "creator_id", "enrolled"), "creator_id", "left").select(
        "month", "creator_id", "listens", expected.alias("expected_usd"), F.col("paid").alias("paid_usd"),
        F.col("clawed_back").alias("clawed_back_usd"),
        round_half_away(expected - F.col("paid") + F.col("clawed_back"), 2).alias("gap_usd"), "unpaid_episodes",
    )
