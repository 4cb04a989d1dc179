"""A/B readouts of the enrollment-banner experiment.

Arms are compared on aggregated counts and moments, so every readout is one
or two aggregation passes; no sample is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from creatorlens.functions.columns import money_sum, ratio, round_half_away, scalar_literal
from creatorlens.functions.stats import (
    Z_975,
    proportion,
    wald_halfwidth,
    welch_from_moments,
    welch_ttest,
)
from creatorlens.operators.ranking import with_position
from creatorlens.operators.staging import one_per_creator

CONTROL, TREATMENT = "control", "treatment"


def ab_summary_counts(creators: DataFrame, arm: str = "experiment_group") -> DataFrame:
    """Per arm as stored: creators, eligible creators and creators both eligible and enrolled."""
    return creators.groupBy(arm).agg(
        F.count(F.lit(1)).alias("n_creators"),
        F.sum("eligible").cast("bigint").alias("n_eligible"),
        F.count_if((F.col("eligible") == 1) & (F.col("enrolled") == 1)).alias("n_enrolled_given_eligible"),
    )


def _arm_counts(creators: DataFrame, by: Sequence[str], arm: str) -> DataFrame:
    """Per group: eligible rows n and successes per arm, and whether each arm appears."""
    rows = creators.filter(F.col(arm).isin(CONTROL, TREATMENT))
    elig = F.col("eligible") == 1
    succ = elig & (F.col("enrolled") == 1)
    aggs = []
    for name, label in (("c", CONTROL), ("t", TREATMENT)):
        in_arm = F.col(arm) == label
        aggs += [
            F.count_if(in_arm).alias(f"rows_{name}"),
            F.count_if(in_arm & elig).alias(f"n_{name}"),
            F.count_if(in_arm & succ).alias(f"s_{name}"),
        ]
    return rows.groupBy(*by).agg(*aggs)


def _effect(counts: DataFrame, by: Sequence[str], z: float, lift: bool) -> DataFrame:
    has_c, has_t = F.col("rows_c") > 0, F.col("rows_t") > 0
    pc = F.when(has_c, proportion("s_c", "n_c"))
    pt = F.when(has_t, proportion("s_t", "n_t"))
    half = wald_halfwidth(pc, F.col("n_c"), pt, F.col("n_t"), z)
    diff = pt - pc
    cols = [
        round_half_away(pc, 6).alias("control_rate"),
        round_half_away(pt, 6).alias("treatment_rate"),
        round_half_away(diff, 6).alias("diff_treat_minus_control"),
        round_half_away(diff - half, 6).alias("ci95_low"),
        round_half_away(diff + half, 6).alias("ci95_high"),
    ]
    if lift:
        cols.append(round_half_away(ratio(diff, pc), 6).alias("relative_lift"))
    return counts.select(*by, *cols)


def ab_effect_estimate(creators: DataFrame, arm: str = "experiment_group", z: float = Z_975) -> DataFrame:
    """One row: enroll rate among eligible creators per arm, difference and 95% interval.

    rate = successes / max(eligible, 1); the interval is the unpooled Wald
    interval, not clipped. A missing arm makes its rate, the difference and
    the interval NULL; an arm with no eligible creator has rate 0 and a NULL
    interval. Values to 6 places.
    """
    counts = _arm_counts(creators, (), arm)
    return _effect(counts, (), z, lift=False).select(
        F.lit("enroll_rate_given_eligible").alias("metric"), "*"
    )


def ab_effect_by_segment(creators: DataFrame, by: Sequence[str], arm: str = "experiment_group", z: float = Z_975) -> DataFrame:
    """The enrollment effect within each segment, with relative lift = diff / control rate."""
    return _effect(_arm_counts(creators, by, arm), by, z, lift=True)


def eligible_units(creators: DataFrame, arm: str = "experiment_group") -> DataFrame:
    """Distinct eligible creators in the control or treatment arm (copies count once)."""
    units = creators.filter((F.col("eligible") == 1) & F.col(arm).isin(CONTROL, TREATMENT))
    return one_per_creator(units, "creator_id", arm)


def revenue_per_unit(creators: DataFrame, revenue: DataFrame, arm: str = "experiment_group") -> DataFrame:
    """Total non-NULL revenue per eligible experiment creator, 0 if none."""
    totals = revenue.groupBy("creator_id").agg(money_sum("revenue_usd").alias("value"))
    return eligible_units(creators, arm).join(totals, "creator_id", "left").select(
        "creator_id", arm, F.coalesce("value", F.lit(0.0)).alias("value")
    )


def revenue_welch_ttest(creators: DataFrame, revenue: DataFrame, arm: str = "experiment_group") -> DataFrame:
    """Welch's t-test of total revenue per eligible creator, treatment against control."""
    units = revenue_per_unit(creators, revenue, arm)
    t = welch_ttest(units, "value", arm, a=TREATMENT, b=CONTROL)
    return t.select(
        F.col("n_b").cast("bigint").alias("n_control"),
        F.col("n_a").cast("bigint").alias("n_treatment"),
        F.col("mean_b").alias("mean_control"),
        F.col("mean_a").alias("mean_treatment"),
        "t_stat", "dof", "p_value",
    )


def _resampled(n_boot: int):
    """Per group and resample, the sums of a task's weights and of weight times value."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        kinds: list[pa.DataType] = []
        for batch in batches:
            kinds = batch.schema.types
            for *group, value, copies, seed in zip(*[c.to_pylist() for c in batch.columns]):
                weights = np.random.default_rng(seed).poisson(copies, n_boot)
                total = sums.setdefault(tuple(group), np.zeros((2, n_boot)))
                total += np.stack([weights, weights * value])
        for group, (weight, weighted) in sums.items():
            columns = [pa.array([g] * n_boot, kind) for g, kind in zip(group, kinds)]
            columns += [pa.array(np.arange(n_boot, dtype=np.int32)), pa.array(weight), pa.array(weighted)]
            yield pa.RecordBatch.from_arrays(columns, names=[*map(str, range(len(group))), "_rep", "_w", "_wv"])
    return scan


def bootstrap_mean_ci(
    units: DataFrame, value: str, by: Sequence[str], n_boot: int = 2000, alpha: float = 0.05, seed: int = 7,
) -> DataFrame:
    """Percentile bootstrap interval of the mean of `value` per group.

    In each resample a unit has a Poisson(1) weight, the Poisson bootstrap, so
    resamples need no join and no sort. Units of equal value are drawn
    together, as the weights of n units sum to a Poisson(n) number. Draws are
    seeded by group and value and so don't depend on how rows are partitioned.
    A task passes on one row per group and resample. NULL values are left out
    of the mean. The interval endpoints are exact percentiles of the resamples'
    means. Output: by columns, n, mean, ci_low, ci_high.
    """
    equal = units.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("double").alias("_v")).agg(F.count("*").alias("_n"))
    drawn = equal.withColumn("_seed", F.xxhash64(F.lit(seed), *by, "_v").bitwiseAND(2**63 - 1))
    schema = T.StructType([units.schema[c] for c in by]).add("_rep", T.IntegerType()).add("_w", T.DoubleType()).add("_wv", T.DoubleType())
    per_rep = drawn.mapInArrow(_resampled(n_boot), schema).groupBy(*by, "_rep").agg(
        ratio(F.sum("_wv"), F.sum("_w")).alias("_mean")
    )
    lo, hi = alpha / 2, 1 - alpha / 2
    ci = per_rep.groupBy(*by).agg(
        F.percentile("_mean", lo).alias("ci_low"), F.percentile("_mean", hi).alias("ci_high")
    )
    exact = units.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"))
    return exact.join(ci, list(by), "left").select(*by, "n", "mean", "ci_low", "ci_high")


def bootstrap_revenue_ci(
    creators: DataFrame, revenue: DataFrame, arm: str = "experiment_group", n_boot: int = 2000, seed: int = 7
) -> DataFrame:
    """Bootstrap 95% interval of mean revenue per eligible creator in each arm."""
    units = revenue_per_unit(creators, revenue, arm)
    return bootstrap_mean_ci(units, "value", (arm,), n_boot=n_boot, seed=seed)


def _resampled_ranks(quantiles: Sequence[float], n_boot: int):
    """Which order statistics make up each quantile of each resample; resample 0 is the group itself.

    Drawing n units with replacement is placing n uniform numbers on the
    sorted units. A quantile needs two neighbouring ones of those numbers in
    sorted order, and their joint distribution is known, so they are drawn directly.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, seed in zip(*[c.to_pylist() for c in batch.columns]):
                rng = np.random.default_rng(seed)
                for q in quantiles:
                    below = int(q * (n - 1))
                    low = rng.beta(below + 1, n - below, n_boot)
                    high = 1 - (1 - low) * rng.random(n_boot) ** (1 / max(n - below - 1, 1))
                    ranks = np.minimum(np.floor(n * np.stack([low, high])).astype(np.int64), n - 1)
                    ranks = np.column_stack([[below, min(below + 1, n - 1)], ranks])
                    size = 2 * (n_boot + 1)
                    yield pa.RecordBatch.from_pydict({
                        "_first": np.full(size, first), "q": np.full(size, q), "_rep": np.tile(np.arange(n_boot + 1, dtype=np.int32), 2),
                        "_upper": pa.array(np.repeat([False, True], n_boot + 1)), "_share": np.full(size, q * (n - 1) - below),
                        "_position": first + ranks.ravel(),
                    })
    return scan


def bootstrap_quantile_ci(
    units: DataFrame, value: str, by: Sequence[str], key: str, quantiles: Sequence[float], n_boot: int = 2000, alpha: float = 0.05, seed: int = 7,
) -> DataFrame:
    """Percentile bootstrap intervals of quantiles of `value` per group.

    Units are sorted once, over all tasks. Each resample then takes only the
    two order statistics that its quantile lies between, so the work after the
    sort doesn't grow with the data. Draws are seeded by group. `key` orders
    units of equal value. NULL values are left out. Quantiles are interpolated
    linearly. Output: by columns, q, n, value, ci_low, ci_high.
    """
    rows = units.where(F.col(value).isNotNull()).select(*by, key, F.col(value).cast("double").alias("_v"))
    placed = with_position(rows, "_position", *[F.col(c).asc_nulls_first() for c in (*by, "_v", key)])
    groups = placed.groupBy(*by).agg(F.min("_position").alias("_first"), F.count("*").alias("n"))
    drawn = groups.select("_first", "n", F.xxhash64(F.lit(seed), *by).bitwiseAND(2**63 - 1)).mapInArrow(
        _resampled_ranks(quantiles, n_boot), "_first long, q double, _rep int, _upper boolean, _share double, _position long"
    )
    side = lambda upper: F.max(F.when(F.col("_upper") == upper, F.col("_v")))
    found = drawn.join(placed.select("_position", "_v"), "_position").groupBy("_first", "q", "_rep").agg(
        F.least(side(True), side(False) + F.max("_share") * (side(True) - side(False))).alias("_stat")
    )
    resampled = F.when(F.col("_rep") > 0, F.col("_stat"))
    ci = found.groupBy("_first", "q").agg(
        F.max(F.when(F.col("_rep") == 0, F.col("_stat"))).alias("value"),
        F.percentile(resampled, alpha / 2).alias("ci_low"), F.percentile(resampled, 1 - alpha / 2).alias("ci_high"),
    )
    return groups.join(ci, "_first").select(*by, "q", "n", "value", "ci_low", "ci_high")


REVENUE_QUANTILES = (0.25, 0.5, 0.75, 0.9)


def bootstrap_revenue_quantiles(creators: DataFrame, revenue: DataFrame, arm: str = "experiment_group", n_boot: int = 2000, seed: int = 7) -> DataFrame:
    """Bootstrap 95% intervals of quantiles of revenue per eligible creator with revenue, in each arm."""
    totals = revenue.groupBy("creator_id").agg(money_sum("revenue_usd").alias("value"))
    units = eligible_units(creators, arm).join(totals, "creator_id")
    return bootstrap_quantile_ci(units, "value", (arm,), "creator_id", REVENUE_QUANTILES, n_boot=n_boot, seed=seed)


def ab_guardrails(creators: DataFrame, daily: DataFrame, arm: str = "experiment_group") -> DataFrame:
    """Guardrail metrics per arm among eligible creators, with Welch t statistics. One row per metric; what can't be computed is NULL.

    episodes_per_day = episodes published / days from the first to the last
    date of the whole creator-day fact (0 for creators without rows);
    revenue_per_active_day = revenue / creator-day rows, for creators with
    rows only.
    """
    span = scalar_literal(daily.agg(F.datediff(F.max("ds"), F.min("ds")) + 1))
    units = eligible_units(creators, arm)
    per = daily.groupBy("creator_id").agg(
        F.sum("episodes_published").alias("_eps"),
        money_sum("revenue_usd").alias("_rev"),
        F.count(F.lit(1)).alias("_rows"),
    )
    joined = units.join(per, "creator_id", "left")
    values = {"episodes_per_day": F.coalesce(F.col("_eps") / span, F.lit(0.0)), "revenue_per_active_day": F.col("_rev") / F.col("_rows")}
    moments = []
    for metric, value in values.items():
        sides = []
        for side in (CONTROL, TREATMENT):
            of = F.when(F.col(arm) == side, value)
            sides += [F.count(of).alias(f"n_{side}"), F.avg(of).alias(f"{side}_mean"), F.var_samp(of).alias(f"var_{side}")]
        moments.append(F.struct(F.lit(metric).alias("metric"), *sides).alias(metric))
    t, dof = welch_from_moments(*[F.col(c) for side in (TREATMENT, CONTROL) for c in (f"n_{side}", f"{side}_mean", f"var_{side}")])
    return joined.agg(*moments).select(F.inline(F.array(*values))).select(
        "metric", "control_mean", "treatment_mean", (F.col("treatment_mean") - F.col("control_mean")).alias("diff"),
        t.alias("t_stat"), dof.alias("dof"),
    )


def guardrail_trend(creators: DataFrame, daily: DataFrame, arm: str = "experiment_group") -> DataFrame:
    """Publishing and revenue of eligible creators per day and arm, with the mean of the last seven days.

    Every date of the creator-day fact has a row for each arm that has
    creators, also if that arm did nothing. Rates are per creator of the arm,
    active or not. Dates without a row are left out of the mean.
    """
    units = eligible_units(creators, arm)
    sizes = units.groupBy(arm).agg(F.count("*").alias("_units"))
    days = daily.join(units, "creator_id", "left").groupBy("ds").agg(*[
        F.struct(
            F.lit(a).alias(arm), F.count_if(F.col(arm) == a).alias("active_creators"),
            F.coalesce(F.sum(F.when(F.col(arm) == a, F.col("episodes_published"))), F.lit(0)).cast("bigint").alias("episodes_published"),
            F.coalesce(money_sum(F.when(F.col(arm) == a, F.col("revenue_usd"))), F.lit(0.0)).alias("revenue_usd"),
        ).alias(a) for a in (CONTROL, TREATMENT)
    ])
    week = Window.partitionBy(arm).orderBy(F.unix_date("ds")).rangeBetween(-6, 0)
    return (
        days.select("ds", F.inline(F.array(CONTROL, TREATMENT))).join(sizes, arm)
        .withColumn("episodes_per_creator", F.col("episodes_published") / F.col("_units"))
        .select(
            "ds", arm, "active_creators", "episodes_published", "revenue_usd", "episodes_per_creator",
            F.avg("episodes_per_creator").over(week).alias("episodes_per_creator_7d"),
            ratio("revenue_usd", "active_creators").alias("revenue_per_active_creator"),
        )
    )


def exposed_units(creators: DataFrame, exposures: DataFrame, arm: str = "experiment_group") -> DataFrame:
    """Distinct eligible creators of both arms with the time at which they first met the experiment."""
    exposed = exposures.groupBy("creator_id").agg(F.min("exposed_at").alias("exposed_at"))
    return eligible_units(creators, arm).join(exposed, "creator_id")


def enrolled_after(units: DataFrame, events: DataFrame) -> DataFrame:
    """`exposed_units` with `enrolled_after`: 1 if they enrolled at or after their exposure, 0 if never, NULL if before."""
    enrolled = events.where(F.col("event_name") == "enroll").groupBy("creator_id").agg(F.min("event_ts").alias("_enrolled_at"))
    outcome = F.when(F.col("_enrolled_at").isNull(), 0).when(F.col("_enrolled_at") >= F.col("exposed_at"), 1)
    return units.join(enrolled, "creator_id", "left").withColumn("enrolled_after", outcome).drop("_enrolled_at")


def outcomes_after_exposure(
    creators: DataFrame, exposures: DataFrame, events: DataFrame, daily: DataFrame, listening: DataFrame, arm: str = "experiment_group", z: float = Z_975,
) -> DataFrame:
    """Enrollment, publishing and revenue per arm, counted only after a creator first met the experiment.

    Creators who enrolled before are left out of the enrollment rate. The
    other metrics cover the dates after the exposure on which listening is
    recorded: episodes per such date, and revenue per date with activity.
    What can't be computed, as for an arm without creators, is NULL.
    """
    first, last = (F.lit(d).cast("date") for d in listening.agg(F.min("event_date"), F.max("event_date")).first())
    units = exposed_units(creators, exposures, arm).withColumn("_from", F.greatest(F.date_add(F.to_date("exposed_at"), 1), first))
    active = (
        daily.join(units.select("creator_id", "_from"), "creator_id").where(F.col("ds").between(F.col("_from"), last)).groupBy("creator_id")
        .agg(F.sum("episodes_published").alias("_episodes"), money_sum("revenue_usd").alias("_revenue"), F.count("*").alias("_days"))
    )
    n_dates = F.datediff(last, "_from") + 1
    values = {
        "enroll_rate": F.col("enrolled_after").cast("double"),
        "episodes_per_day": F.when(n_dates > 0, F.coalesce("_episodes", F.lit(0)) / n_dates),
        "revenue_per_active_day": F.when(F.col("_days") > 0, F.coalesce("_revenue", F.lit(0.0)) / F.col("_days")),
    }
    per_unit = enrolled_after(units, events).join(active, "creator_id", "left").select(arm, *[v.alias(m) for m, v in values.items()])
    moments = []
    for metric in values:
        sides = []
        for side in (CONTROL, TREATMENT):
            value = F.when(F.col(arm) == side, F.col(metric))
            var = F.avg(value) * (1 - F.avg(value)) if metric == "enroll_rate" else F.var_samp(value)
            sides += [F.count(value).alias(f"n_{side}"), F.avg(value).alias(f"{side}_mean"), var.alias(f"_var_{side}")]
        moments.append(F.struct(F.lit(metric).alias("metric"), *sides).alias(metric))
    diff = F.col("treatment_mean") - F.col("control_mean")
    half = z * F.sqrt(ratio("_var_control", "n_control") + ratio("_var_treatment", "n_treatment"))
    return per_unit.agg(*moments).select(F.inline(F.array(*values))).select(
        "metric", "n_control", "n_treatment", "control_mean", "treatment_mean", diff.alias("diff"),
        (diff - half).alias("ci95_low"), (diff + half).alias("ci95_high"),
    )
