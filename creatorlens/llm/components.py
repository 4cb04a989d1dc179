"""Connected components of a graph given as links, by contraction.

Each round every node joins the neighbour with the least random rank, and the
links between what remains are carried on. Ranks are drawn anew each round, so
chains and stars alike shrink by a constant factor. A node's links are only
ever summed up, never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.plans.lineage import stored


def components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the least node that links lead to, for every node in columns `a` and `b` of `links`.

    Nodes are 64-bit integers. Links may be repeated and lead either way; rows
    with a NULL are left out. A node linked only with itself is a component.
    """
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a is not null and b is not null")
    links = stored(links.union(links.select("b", "a")).distinct())
    joined: list[DataFrame] = []
    while not links.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(len(joined))).alias("rank"), F.col(c).alias("node"))
        leaders = stored(
            links.groupBy("a").agg(F.min(rank("b")).alias("best"))
            .select(F.col("a").alias("node"), F.least(F.col("best"), rank("a"))["node"].alias("leader"))
        )
        joined.append(leaders)
        links = stored(
            links.where("a != b").join(leaders.select(F.col("node").alias("a"), F.col("leader").alias("to_a")), "a")
            .join(leaders.select(F.col("node").alias("b"), F.col("leader").alias("to_b")), "b")
            .where("to_a != to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct()
        )
    if not joined:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = joined.pop()
    for leaders in reversed(joined):
        last = found.select(F.col("node").alias("leader"), F.col("leader").alias("root"))
        found = leaders.join(last, "leader", "left").select("node", F.coalesce("root", "leader").alias("leader"))
    found = stored(found)
    least = found.groupBy("leader").agg(F.min("node").alias("component"))
    return found.join(least, "leader").select("node", "component")
