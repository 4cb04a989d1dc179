"""Statistics as Spark expressions: intervals for proportions and Welch's test.

Everything works on aggregated columns, so a comparison table with many
segments is evaluated in one pass and no sample leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.functions.columns import col_of

# 0.975 quantile of the standard normal distribution (two-sided 95% interval).
Z_975 = 1.959963985


def proportion(successes: str | Column, n: str | Column) -> Column:
    """successes / max(n, 1): a rate that is 0 rather than undefined for an empty arm."""
    return col_of(successes).cast("double") / F.greatest(col_of(n), F.lit(1)).cast("double")


def wald_halfwidth(p1: Column, n1: Column, p2: Column, n2: Column, z: float = Z_975) -> Column:
    """z * sqrt(p1(1-p1)/n1 + p2(1-p2)/n2), NULL when either n is 0 or NULL.

    This is the unpooled interval for a difference of two proportions; it is
    not clipped to [-1, 1].
    """
    var = p1 * (1 - p1) / n1.cast("double") + p2 * (1 - p2) / n2.cast("double")
    return F.when((n1 > 0) & (n2 > 0), F.lit(z) * F.sqrt(var))


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value P(|T| >= |t|) for Student's t with `dof` degrees of freedom.

    Uses the identity p = I_x(dof/2, 1/2) with x = dof / (dof + t^2), where I
    is the regularized incomplete beta function from Commons Math, which ships
    with Spark.
    """
    x = dof / (dof + t * t)
    beta = F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        (dof / 2.0).cast("double"),
        F.lit(0.5).cast("double"),
    ).cast("double")
    return F.when(t.isNotNull() & dof.isNotNull(), F.when(t == 0, F.lit(1.0)).otherwise(beta))


def welch_from_moments(
    n_a: Column, mean_a: Column, var_a: Column, n_b: Column, mean_b: Column, var_b: Column
) -> tuple[Column, Column]:
    """Welch t statistic of (a - b) and Welch-Satterthwaite degrees of freedom.

    Both are NULL when an arm has fewer than two units or both variances are 0.
    """
    se_a = var_a / n_a.cast("double")
    se_b = var_b / n_b.cast("double")
    valid = (n_a >= 2) & (n_b >= 2) & ((var_a > 0) | (var_b > 0))
    t = F.when(valid, (mean_a - mean_b) / F.sqrt(se_a + se_b))
    dof = F.when(
        valid,
        (se_a + se_b) * (se_a + se_b)
        / (se_a * se_a / (n_a.cast("double") - 1) + se_b * se_b / (n_b.cast("double") - 1)),
    )
    return t, dof


def welch_ttest(
    df: DataFrame,
    value: str,
    arm: str,
    a: str = "treatment",
    b: str = "control",
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Two-sided unequal-variance t-test of arm `a` against arm `b` per `by` group.

    NaN and NULL values are omitted. Output: by columns, n_a, n_b, mean_a,
    mean_b, t_stat, dof, p_value. One aggregation pass; the arms are moments.
    """
    v = F.col(value).cast("double")
    clean = df.filter(F.col(value).isNotNull() & ~F.isnan(v) & F.col(arm).isin(a, b))

    def moments(name: str, label: str) -> list[Column]:
        x = F.when(F.col(arm) == label, v)
        return [
            F.count(x).alias(f"n_{name}"),
            F.avg(x).alias(f"mean_{name}"),
            F.var_samp(x).alias(f"var_{name}"),
        ]

    agg = clean.groupBy(*by).agg(*moments("a", a), *moments("b", b))
    t, dof = welch_from_moments(
        F.col("n_a"), F.col("mean_a"), F.col("var_a"), F.col("n_b"), F.col("mean_b"), F.col("var_b")
    )
    return (
        agg.withColumn("t_stat", t)
        .withColumn("dof", dof)
        .withColumn("p_value", student_t_two_sided_p(F.col("t_stat"), F.col("dof")))
        .drop("var_a", "var_b")
    )


def diff_in_proportions(
    df: DataFrame, p1: str, n1: str, p2: str, n2: str, alpha: float = 0.05
) -> DataFrame:
    """Add diff = p2 - p1 and its unpooled Wald interval (ci_low, ci_high) to a table of comparisons.

    Each row is one comparison of two proportions with their sample sizes;
    the interval is not clipped and is NULL when either size is 0.
    """
    z = Z_975 if alpha == 0.05 else _normal_quantile(1 - alpha / 2)
    half = wald_halfwidth(F.col(p1), F.col(n1), F.col(p2), F.col(n2), z)
    diff = F.col(p2) - F.col(p1)
    return df.withColumn("diff", diff).withColumn("ci_low", diff - half).withColumn("ci_high", diff + half)


def _normal_quantile(q: float) -> float:
    from statistics import NormalDist

    return NormalDist().inv_cdf(q)
