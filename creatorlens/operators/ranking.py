"""Positions of rows in a total order over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.plans.lineage import reusable

ROW_BITS = 33


def with_position(df: DataFrame, name: str, *order_by: Column) -> DataFrame:
    """Add `name`: how many rows come before each row in the given order.

    Rows are dealt into ranges of the order, which tasks sort on their own. A
    row's position is its place in its range plus the sizes of the ranges
    before, so no task sees more than one range. Rows that are equal in the
    order get different positions; include a key where that matters.
    """
    dealt = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    dealt = reusable(dealt.withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", ROW_BITS)
    sizes = dealt.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    # One row per range, so this window is small however large the table is.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_place").bitwiseAND((1 << ROW_BITS) - 1) + F.col("_before")
    return dealt.join(F.broadcast(offsets), part == F.col("_part")).select(*df.columns, place.alias(name))
