"""Joins of large fact rows to per-key lookup tables that stay balanced under skew.

A fact table may carry a large share of its rows on one key (one network
account can own a tenth or more of all listening rows). In a shuffle join all
rows of a key meet in one task, so such a key would make one task as large as
a third of the job. `lookup_join` finds the hot keys first, with a partially
aggregated count per key. It deals their rows over several salts and repeats
their lookup rows for each salt, so the facts are joined in one pass. The
hot-key list is bounded: at most 1 / hot_share keys can each hold hot_share of
the rows, however large the data grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 64
PARTITION_ROWS = 2_000_000


def dealt(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Deal the `n_rows` rows of `df` by `keys` into partitions of about 2 million rows, before they are grouped.

    Where most keys are distinct, summing up before the shuffle saves
    nothing, and a task has to hold the groups of a whole split of a file.
    Dealt rows are grouped where they are, a bounded number in each task.
    """
    at_least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(at_least, -(-n_rows // PARTITION_ROWS)), *keys)


def hot_keys(facts: DataFrame, key: str, hot_share: float = 0.001) -> list:
    """Keys holding at least `hot_share` of the fact rows (at most 1 / hot_share keys)."""
    counts = facts.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    hot = counts.filter(F.col("_n") >= F.greatest(F.lit(1.0), total * hot_share))
    return [r[key] for r in hot.select(key).collect()]


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "left", hot_share: float = 0.001, hot: list | None = None
) -> DataFrame:
    """Join fact rows to a lookup with at most one row per key, spreading hot keys.

    `how` is "left" or "inner". Rows with a NULL key match nothing; they are
    spread like those of hot keys, so that they don't meet in one task. Hot
    keys are searched for unless `hot` lists them; it is empty for facts that
    were summed up so far that no key has many rows.
    """
    hot = hot_keys(facts, key, hot_share) if hot is None else hot
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    dealt = F.pmod(F.xxhash64(*facts.columns), F.lit(SALTS)).cast("int")
    salted = facts.withColumn("_salt", F.when(F.col(key).isNull() | is_hot, dealt).otherwise(F.lit(0)))
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    return salted.join(lookup.withColumn("_salt", F.explode(salts)), [key, "_salt"], how).drop("_salt")
