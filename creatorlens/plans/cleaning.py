"""Splitting the raw tables into clean tables and quarantined rows.

Tables are judged in the order in which they refer to each other, so a child
row stays only if its parents stayed. A quarantined row keeps the first rule
that it broke.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.operators.quality import ACCEPTED_ARMS, ACCEPTED_EVENTS, ACCEPTED_TIERS
from creatorlens.plans.lineage import stored
from creatorlens.sources.sinks import write_table

NULL_KEY, UNACCEPTED, MISSING_PARENT, REPEATED = RULES = ("null_key", "unaccepted_value", "missing_parent", "repeated")


@dataclass(frozen=True)
class TableRules:
    """What rows of a table must satisfy. Without a key, rows are repeated if they are equal in all columns."""

    key: str | None = None
    accepted: Mapping[str, Sequence[str]] = field(default_factory=dict)
    #: Column of the table -> the earlier table whose key it must be among.
    parents: Mapping[str, str] = field(default_factory=dict)


def warehouse_rules(categories: Sequence[str]) -> dict[str, TableRules]:
    """The rules of the raw tables, in the order in which they are applied."""
    return {
        "creators": TableRules("creator_id", {"tier": ACCEPTED_TIERS, "experiment_group": ACCEPTED_ARMS}),
        "podcasts": TableRules("podcast_id", {"category": categories}, {"creator_id": "creators"}),
        "episodes": TableRules("episode_id", {}, {"creator_id": "creators", "podcast_id": "podcasts"}),
        "creator_events": TableRules(None, {"event_name": ACCEPTED_EVENTS}, {"creator_id": "creators"}),
        "listening_events": TableRules(None, {}, {"creator_id": "creators", "episode_id": "episodes"}),
        "revenue_events": TableRules(None, {}, {"creator_id": "creators", "episode_id": "episodes"}),
    }


def judge(rows: DataFrame, rules: TableRules, parents: Mapping[str, DataFrame]) -> DataFrame:
    """`rows` with `rule`, the first rule that a row breaks, NULL for those to keep, and `_copies`, how many such rows there are.

    `parents` has for each column in `rules.parents` a frame whose only column
    holds the keys that remain, each once. NULL passes all rules but that of the key.
    """
    broken = F.when(F.lit(False), "")
    if rules.key:
        broken = broken.when(F.col(rules.key).isNull(), NULL_KEY)
    for column, values in rules.accepted.items():
        broken = broken.when(~F.col(column).isin(list(values)), UNACCEPTED)
    found, known = rows, []
    for i, (column, keys) in enumerate(parents.items()):
        found = found.join(keys.select(F.col(keys.columns[0]).alias(f"_parent{i}")), F.col(column) == F.col(f"_parent{i}"), "left")
        broken = broken.when(F.col(column).isNotNull() & F.col(f"_parent{i}").isNull(), MISSING_PARENT)
        known.append(f"_parent{i}")
    found = found.withColumn("rule", broken).drop(*known)
    if not rules.key:
        # One of equal rows stays, so counting them is enough to tell them apart.
        counted = found.groupBy(*rows.columns, "rule").agg(F.count("*").alias("_n"))
        first = F.struct(F.col("rule"), F.when(F.col("rule").isNull(), 1).otherwise(F.col("_n")).alias("_copies"))
        others = F.struct(F.lit(REPEATED).alias("rule"), (F.col("_n") - 1).alias("_copies"))
        parts = F.when(F.col("rule").isNull() & (F.col("_n") > 1), F.array(first, others)).otherwise(F.array(first))
        return counted.select(*rows.columns, F.inline(parts))
    # Numbered and stored, so that of rows with the same key the same one stays wherever they are read.
    judged = stored(found.withColumn("_row", F.monotonically_increasing_id()))
    firsts = judged.where("rule is null").groupBy(rules.key).agg(F.min("_row").alias("_first")).select("_first")
    # Joined by row and not by value, so that many equal rows don't meet in one task.
    return judged.join(firsts, F.col("_row") == F.col("_first"), "left").withColumn(
        "rule", F.coalesce("rule", F.when(F.col("_first").isNull(), REPEATED))
    ).drop("_row", "_first").withColumn("_copies", F.lit(1).cast("long"))


def repeated(counted: DataFrame) -> DataFrame:
    """Each row as often as its `_copies` say, made in blocks so that no array holds them all."""
    block = 10_000
    blocks = counted.withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / block))))
    left = F.least(F.lit(block), F.col("_copies") - F.col("_block") * block)
    return blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), left))).drop("_copies", "_block", "_copy")


def clean_warehouse(spark: SparkSession, raw: Mapping[str, DataFrame], categories: DataFrame, out: str) -> DataFrame:
    """Write the rows to keep of each raw table to `<out>/<name>.parquet` and the others, with their rule, to `<out>/quarantine/<name>`.

    Both replace what an earlier run wrote there. The kept tables and the
    categories beside them can be read like the raw tables, to build the
    warehouse from them. Output: table_name, n_rows, n_kept and the number of rows per rule.
    """
    accepted = [r[0] for r in write_table(categories, f"{out}/categories.parquet").collect()]
    kept: dict[str, DataFrame] = {}
    counts = []
    all_rules = warehouse_rules(accepted)
    for name, rules in all_rules.items():
        parents = {column: kept[parent].select(all_rules[parent].key) for column, parent in rules.parents.items()}
        judged = stored(judge(raw[name], rules, parents))
        kept[name] = write_table(judged.where("rule is null").drop("rule", "_copies"), f"{out}/{name}.parquet")
        write_table(repeated(judged.where("rule is not null")), f"{out}/quarantine/{name}")
        n_rows = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("_copies"))), F.lit(0))
        counts.append((name, *judged.agg(n_rows(F.lit(True)), n_rows(F.col("rule").isNull()), *[n_rows(F.col("rule") == r) for r in RULES]).first()))
    return spark.createDataFrame(counts, "table_name string, n_rows long, n_kept long, " + ", ".join(f"n_{r} long" for r in RULES))
