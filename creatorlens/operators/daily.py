"""Daily facts and KPIs: the creator-day fact, platform KPIs and monitoring.

The creator-day fact is one union and one aggregate (a single shuffle on
(ds, creator_id)) instead of three aggregates and two full outer joins. A key
found in any source gets a row; absent measures are 0. Partial aggregation
collapses a hot creator's rows per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions.columns import money_sum, ratio, round_half_away
from creatorlens.operators.funnel import FLAG_COLUMNS, funnel_summary
from creatorlens.operators.joins import dealt, lookup_join
from creatorlens.operators.staging import one_per_creator

DAILY_COLUMNS = ("ds", "creator_id", "episodes_published", "listens", "revenue_usd")

# Headline KPIs tracked over time for week-over-week change and trend lines.
HEADLINE_KPIS: tuple[str, ...] = (
    "active_creators",
    "listens",
    "revenue_usd",
    "revenue_per_active_creator",
    "episodes_published",
)


def creator_day_increments(
    listening: DataFrame | None = None,
    revenue: DataFrame | None = None,
    episodes: DataFrame | None = None,
) -> DataFrame:
    """Per-row contributions of staged sources to the creator-day fact, as one union.

    Each row carries (ds, creator_id, episodes_published, listens, revenue_usd,
    revenue_rows); revenue_rows counts non-NULL amounts so a day with only
    NULL amounts still sums to 0.
    """
    parts = []
    if episodes is not None:
        parts.append(episodes.select(
            F.col("published_date").alias("ds"), "creator_id",
            F.lit(1).cast("bigint").alias("episodes_published"),
            F.lit(0).cast("bigint").alias("listens"),
            F.lit(None).cast("double").alias("revenue_usd"),
        ))
    if listening is not None:
        parts.append(listening.select(
            F.col("event_date").alias("ds"), "creator_id",
            F.lit(0).cast("bigint").alias("episodes_published"),
            F.col("listens").cast("bigint").alias("listens"),
            F.lit(None).cast("double").alias("revenue_usd"),
        ))
    if revenue is not None:
        parts.append(revenue.select(
            F.col("event_date").alias("ds"), "creator_id",
            F.lit(0).cast("bigint").alias("episodes_published"),
            F.lit(0).cast("bigint").alias("listens"),
            F.col("revenue_usd").cast("double").alias("revenue_usd"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sum_creator_days(rows: DataFrame, measures: Sequence[str] = ("episodes_published", "listens", "revenue_usd")) -> DataFrame:
    """Aggregate increment rows to one row per (ds, creator_id), absent measures 0."""
    aggs = []
    for m in measures:
        if m == "revenue_usd":
            aggs.append(F.coalesce(money_sum("revenue_usd"), F.lit(0.0)).alias("revenue_usd"))
        else:
            aggs.append(F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m))
    return rows.groupBy("ds", "creator_id").agg(*aggs)


def fct_creator_daily(listening: DataFrame, revenue: DataFrame, episodes: DataFrame) -> DataFrame:
    """Episodes published, listens and revenue per creator and day, keeping days found in any source."""
    return sum_creator_days(creator_day_increments(listening, revenue, episodes)).select(*DAILY_COLUMNS)


def publish_creator_daily(daily: DataFrame, path: str) -> DataFrame:
    """Write the creator-day fact partitioned by month of ds and return it with its own columns.

    The stored table carries a `ds_month` partition column (yyyy-MM), so
    readers of a date range can prune whole months; about 30 days per folder
    keeps files large. The returned frame reads the stored table back.
    """
    stored = daily.withColumn("ds_month", F.date_format("ds", "yyyy-MM"))
    stored.write.mode("overwrite").partitionBy("ds_month").parquet(path)
    return daily.sparkSession.read.parquet(path).select(*DAILY_COLUMNS)


def _day_totals(daily: DataFrame, by: Sequence[str]) -> DataFrame:
    # The creator-day fact has one row per (ds, creator_id), so counting rows
    # with a creator counts distinct creators without a distinct aggregate.
    agg = daily.groupBy(*by).agg(
        F.count("creator_id").alias("active_creators"),
        F.sum("listens").cast("bigint").alias("listens"),
        money_sum("revenue_usd").alias("revenue_usd"),
        F.sum("episodes_published").cast("bigint").alias("episodes_published"),
    )
    return agg.withColumn(
        "revenue_per_active_creator", round_half_away(ratio("revenue_usd", "active_creators"), 4)
    )


def metric_daily_kpis(daily: DataFrame, funnel: DataFrame) -> DataFrame:
    """Daily platform KPIs with all-time funnel totals repeated on every day.

    Funnel totals are one aggregated row, read once as a scalar subquery of
    one struct (no join). Days without rows are absent.
    """
    days = _day_totals(daily, ("ds",))
    totals = funnel_summary(funnel).select(F.struct("eligible", "enroll", "first_payout").alias("t")).scalar()
    return (
        days.withColumn("_t", totals)
        .withColumn("eligible_creators", F.col("_t.eligible"))
        .withColumn("enrolled_creators", F.col("_t.enroll"))
        .withColumn("first_payout_creators", F.col("_t.first_payout"))
        .select(
            "ds", "active_creators", "listens", "revenue_usd", "revenue_per_active_creator",
            "episodes_published", "eligible_creators", "enrolled_creators",
            round_half_away(ratio("enrolled_creators", "eligible_creators"), 4).alias("enroll_rate_given_eligible"),
            "first_payout_creators",
        )
        .orderBy(F.asc_nulls_last("ds"))
    )


def segment_daily_kpis(daily: DataFrame, creators: DataFrame, segment: str = "tier") -> DataFrame:
    """Daily KPIs per creator segment; unknown creators fall in the NULL segment."""
    seg = one_per_creator(creators, "creator_id", segment)
    joined = daily.join(seg, "creator_id", "left")
    return _day_totals(joined, ("ds", segment)).select(
        "ds", segment, "active_creators", "listens", "revenue_usd", "revenue_per_active_creator",
        "episodes_published",
    )


def _listening_day_totals(listening: DataFrame) -> DataFrame:
    """Per listening date: distinct listening creators and total listens, summed per creator first."""
    rows = listening.select(F.col("event_date").alias("ds"), "creator_id", "listens")
    per_creator = dealt(rows, listening.count(), "ds", "creator_id").groupBy("ds", "creator_id").agg(F.sum("listens").alias("listens"))
    return per_creator.groupBy("ds").agg(
        F.count("creator_id").alias("active_creators"),
        F.sum("listens").cast("bigint").alias("listens"),
    )


def daily_monitoring(listening: DataFrame, revenue: DataFrame, match: str = "episode") -> DataFrame:
    """Daily active listening creators, listens and matched revenue, by listening date.

    match="episode" reproduces a join of every listening row to every revenue
    row of the same episode regardless of date: listens of an episode with k
    revenue rows count k times and each listening row adds the episode's whole
    revenue. It is computed from per-episode revenue aggregates, so the k-fold
    pair expansion is never materialized.

    match="episode_day" matches revenue to listening by (episode, date) with
    no fan-out: a day's revenue is the revenue of that day's listened episodes.

    revenue_usd is NULL when no amount matched; rev_per_active_creator is the
    ratio to 2 places.
    """
    if match == "episode":
        per_episode = revenue.filter(F.col("episode_id").isNotNull()).groupBy("episode_id").agg(
            F.count(F.lit(1)).alias("rev_rows"),
            money_sum("revenue_usd").alias("rev_sum"),
        )
        # An episode has one row per day and creator here, so no episode is hot.
        listened = listening.groupBy("episode_id", F.col("event_date").alias("ds"), "creator_id").agg(
            F.sum("listens").alias("listens"), F.count(F.lit(1)).alias("listen_rows")
        )
        paired = lookup_join(listened, per_episode, "episode_id", "left", hot=[]).select(
            "ds",
            "creator_id",
            (F.col("listens") * F.greatest(F.coalesce(F.col("rev_rows"), F.lit(0)), F.lit(1))).alias("listens"),
            (F.col("rev_sum") * F.col("listen_rows")).alias("revenue_usd"),
        )
        per_creator = paired.groupBy("ds", "creator_id").agg(
            F.sum("listens").alias("listens"), money_sum("revenue_usd").alias("revenue_usd")
        )
        out = per_creator.groupBy("ds").agg(
            F.count("creator_id").alias("active_creators"),
            F.sum("listens").cast("bigint").alias("listens"),
            money_sum("revenue_usd").alias("revenue_usd"),
        )
    elif match == "episode_day":
        rows = listening.select("episode_id", "event_date", F.lit(None).cast("double").alias("revenue_usd"), F.lit(True).alias("listened"))
        rows = rows.unionAll(revenue.select("episode_id", "event_date", "revenue_usd", F.lit(False))).where("episode_id is not null")
        matched = (
            dealt(rows, listening.count() + revenue.count(), "episode_id", "event_date")
            .groupBy("episode_id", "event_date")
            .agg(money_sum("revenue_usd").alias("revenue_usd"), F.max("listened").alias("listened"))
            .where("listened")
            .groupBy(F.col("event_date").alias("ds"))
            .agg(money_sum("revenue_usd").alias("revenue_usd"))
        )
        out = _listening_day_totals(listening).join(matched, "ds", "left")
    else:
        raise ValueError(f"match must be 'episode' or 'episode_day', not {match!r}")
    return out.select(
        "ds", "active_creators", "listens", "revenue_usd",
        round_half_away(ratio("revenue_usd", "active_creators"), 2).alias("rev_per_active_creator"),
    ).orderBy(F.asc_nulls_last("ds"))


def kpis_long(kpis: DataFrame, metrics: Sequence[str] = HEADLINE_KPIS) -> DataFrame:
    """Unpivot daily KPIs to (ds, metric, value double)."""
    return kpis.select("ds", *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        "ds", list(metrics), "metric", "value"
    )


def _by_day_number(days_back: int, days_fwd: int) -> Window:
    return Window.partitionBy("metric").orderBy(F.unix_date("ds")).rangeBetween(days_back, days_fwd)


def kpi_week_over_week(kpis: DataFrame, metrics: Sequence[str] = HEADLINE_KPIS) -> DataFrame:
    """Change of each KPI against exactly seven calendar days earlier.

    prior is NULL when that date has no row; the frame is a date range, not a
    row offset, so gaps never shift the comparison. The window runs over the
    daily KPI table, one row per day and metric.
    """
    long = kpis_long(kpis, metrics)
    prior = F.max("value").over(_by_day_number(-7, -7))
    return long.withColumn("prior", prior).select(
        "ds", "metric", "value", "prior",
        (F.col("value") - F.col("prior")).alias("delta"),
        ratio(F.col("value") - F.col("prior"), "prior").alias("pct_change"),
    )


def kpi_trend(kpis: DataFrame, metrics: Sequence[str] = HEADLINE_KPIS, days: int = 7) -> DataFrame:
    """Trailing mean of each KPI over the `days` calendar days ending on ds (absent days skipped)."""
    long = kpis_long(kpis, metrics)
    return long.select(
        "ds", "metric", "value", F.avg("value").over(_by_day_number(-(days - 1), 0)).alias("moving_avg")
    )


def kpi_anomalies(
    kpis: DataFrame, metrics: Sequence[str] = HEADLINE_KPIS, baseline_days: int = 28, min_days: int = 7,
    threshold: float = 3.0,
) -> DataFrame:
    """Days on which a KPI lies `threshold` or more standard deviations from its trailing baseline.

    The baseline is the mean and sample standard deviation of the metric
    over the `baseline_days` calendar days before ds (the day itself
    excluded, absent days skipped); days with fewer than `min_days` baseline
    values or a zero deviation are not judged. Output: ds, metric, value,
    baseline_mean, baseline_sd, z.
    """
    long = kpis_long(kpis, metrics)
    w = _by_day_number(-baseline_days, -1)
    judged = long.select(
        "ds", "metric", "value",
        F.avg("value").over(w).alias("baseline_mean"),
        F.stddev_samp("value").over(w).alias("baseline_sd"),
        F.count("value").over(w).alias("_n"),
    )
    z = (F.col("value") - F.col("baseline_mean")) / F.col("baseline_sd")
    return (
        judged.filter((F.col("_n") >= min_days) & (F.col("baseline_sd") > 0))
        .withColumn("z", z)
        .filter(F.abs(F.col("z")) >= threshold)
        .select("ds", "metric", "value", "baseline_mean", "baseline_sd", "z")
    )


def creator_activity(daily: DataFrame) -> DataFrame:
    """Lifetime activity per creator from the creator-day fact."""
    return daily.groupBy("creator_id").agg(
        F.sum("episodes_published").cast("bigint").alias("episodes"),
        F.sum("listens").cast("bigint").alias("listens"),
        money_sum("revenue_usd").alias("revenue_usd"),
        F.count(F.lit(1)).alias("active_days"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
    )


def creator_scorecard(creators: DataFrame, daily: DataFrame, flags: DataFrame, churn_label: DataFrame) -> DataFrame:
    """One row per creator: lifetime activity, funnel stages and churn label."""
    base = one_per_creator(creators, "creator_id", "tier", "country", "experiment_group")
    out = (
        base.join(creator_activity(daily), "creator_id", "left")
        .join(flags.filter(F.col("creator_id").isNotNull()), "creator_id", "left")
        .join(churn_label, "creator_id", "left")
    )
    return out.select(
        "creator_id", "tier", "country", "experiment_group",
        F.coalesce("episodes", F.lit(0)).cast("bigint").alias("episodes"),
        F.coalesce("listens", F.lit(0)).cast("bigint").alias("listens"),
        F.coalesce("revenue_usd", F.lit(0.0)).alias("revenue_usd"),
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
        "first_ds", "last_ds",
        *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in FLAG_COLUMNS if c != "did_signup"],
        F.coalesce("label_churn", F.lit(1)).cast("int").alias("label_churn"),
    )


def retention_by(churn_features: DataFrame, by: Sequence[str] = ("tier",)) -> DataFrame:
    """Share of creators not churned (published within the label window) per segment."""
    return churn_features.groupBy(*by).agg(
        F.count(F.lit(1)).alias("creators"),
        F.count_if(F.col("label_churn") == 0).alias("retained"),
    ).withColumn("retention_rate", round_half_away(ratio("retained", "creators"), 4))
