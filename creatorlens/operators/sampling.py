"""Repeatable assignment, per-group sampling and exact stratified splits.

Every random choice is a seeded hash of row values, so results never depend
on row order or partitioning. None of the operators sends an unbounded group
to one task: samples and splits rank only a bounded candidate set.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions.columns import seeded_hash, seeded_unit


def assign_experiment(
    df: DataFrame, key: str = "creator_id", seed: int = 7,
    arms: Sequence[tuple[str, float]] = (("control", 0.5), ("treatment", 0.5)),
) -> DataFrame:
    """One row per distinct key with an arm drawn from the seeded hash of the key.

    The arm is a function of (seed, key) alone; arm weights are cumulative
    cut points on a uniform draw.
    """
    total = float(sum(w for _, w in arms))
    u = seeded_unit(seed, key)
    expr, cut = None, 0.0
    for name, weight in arms[:-1]:
        cut += weight / total
        expr = F.when(u < cut, F.lit(name)) if expr is None else expr.when(u < cut, F.lit(name))
    last = F.lit(arms[-1][0])
    arm = last if expr is None else expr.otherwise(last)
    return df.select(key).filter(F.col(key).isNotNull()).distinct().select(key, arm.alias("experiment_group"))


def sample_per_group(
    df: DataFrame, by: str, item: str, n: int, seed: int = 7, slack_sd: float = 10.0
) -> DataFrame:
    """Up to `n` distinct items per group, without replacement, chosen by seeded hash.

    The sample keeps the n items with the smallest hash of (seed, group,
    item), so it is repeatable and uniform. To keep every ranked group
    bounded, each group first keeps candidates under a cut-off that holds
    about n + slack_sd * sqrt(n) items; a group whose cut-off yields fewer
    than needed is re-run with all its items, so the result is exact.
    """
    items = df.select(by, item).filter(F.col(item).isNotNull()).distinct()
    items = items.withColumn("_u", seeded_unit(seed, by, item))
    sizes = items.groupBy(by).agg(F.count(F.lit(1)).alias("_m"))
    want = n + slack_sd * math.sqrt(n) + 10.0
    sizes = sizes.withColumn("_cut", F.least(F.lit(1.0), F.lit(want) / F.col("_m")))
    cand = items.join(sizes, by).filter(F.col("_u") < F.col("_cut"))
    short = (
        sizes.join(cand.groupBy(by).agg(F.count(F.lit(1)).alias("_c")), by, "left")
        .filter(F.coalesce(F.col("_c"), F.lit(0)) < F.least(F.col("_m"), F.lit(n)))
        .select(by)
    )
    rescue = items.join(short, by, "left_semi").withColumn("_m", F.lit(None)).withColumn("_cut", F.lit(None))
    pool = cand.join(short, by, "left_anti").unionByName(rescue)
    w = Window.partitionBy(by).orderBy("_u", item)
    return pool.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).select(by, item)


def stratified_split(
    df: DataFrame, label: str, test_fraction: float = 0.25, seed: int = 7,
    order_cols: Sequence[str] | None = None, buckets: int | None = None, rows_per_bucket: int = 10_000,
) -> DataFrame:
    """Add is_test: exactly round(test_fraction * m) rows of each label value (halves up).

    Rows are ranked within their label by a seeded hash of their values, and
    the lowest ranks are the test set. The ranking is exact but bounded: rows
    fall into hash buckets, bucket counts give each bucket's rank offset, and
    only the one bucket per label that straddles the cut-off is ranked row by
    row. Without `buckets`, their number is sized from the row count so a
    bucket holds about `rows_per_bucket` rows (between 2^10 and 2^20
    buckets). Identical rows share a hash and may swap.
    """
    cols = list(order_cols) if order_cols is not None else list(df.columns)
    if buckets is None:
        buckets = min(1 << 20, max(1 << 10, df.count() // max(1, rows_per_bucket)))
    bits = max(1, int(math.ceil(math.log2(buckets))))
    keyed = df.withColumn("_h", seeded_hash(seed, *cols)).withColumn(
        "_b", F.shiftrightunsigned(F.col("_h"), 64 - bits)
    )
    counts = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    by_label = Window.partitionBy(label).orderBy("_b")
    offsets = counts.select(
        label, "_b",
        (F.sum("_n").over(by_label.rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
        F.sum("_n").over(by_label.rowsBetween(Window.unboundedPreceding, 0)).alias("_end"),
        F.round(F.sum("_n").over(Window.partitionBy(label)) * float(test_fraction)).alias("_k"),
    ).fillna(0, subset=["_start"])
    # Null-safe join so a NULL label is a class of its own.
    cond = [keyed[label].eqNullSafe(offsets[label]), keyed["_b"] == offsets["_b"]]
    placed = keyed.join(offsets, cond).drop(offsets[label]).drop(offsets["_b"])
    whole = placed.filter((F.col("_end") <= F.col("_k")) | (F.col("_start") >= F.col("_k")))
    whole = whole.withColumn("is_test", F.col("_end") <= F.col("_k"))
    edge = placed.filter((F.col("_end") > F.col("_k")) & (F.col("_start") < F.col("_k")))
    # Within a bucket all hashes share their top bits, so signed order is hash order.
    in_bucket = Window.partitionBy(label, "_b").orderBy("_h", *cols)
    edge = edge.withColumn("is_test", (F.col("_start") + F.row_number().over(in_bucket)) <= F.col("_k"))
    out_cols = [*df.columns, "is_test"]
    return whole.select(*out_cols).unionByName(edge.select(*out_cols))

