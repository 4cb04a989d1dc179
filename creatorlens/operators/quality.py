"""Data checks: not-null, unique, accepted values, relationships and the report.

Each check returns its violations, so an empty result is a pass. Keys are
aggregated before any join (map-side combined), so a key carried by a third
of the rows shuffles as one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose `column` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Every non-NULL value of `column` found in more than one row, with n_rows."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Every distinct non-NULL value outside `values` (exact comparison), with n_rows."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Every non-NULL child key absent from the parent, with the child rows carrying it."""
    keys = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    parents = parent.select(F.col(field).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return keys.join(parents, column, "left_anti")


# Accepted domains of the checked columns.
ACCEPTED_TIERS = ("Small", "Mid", "Large")
ACCEPTED_ARMS = ("control", "treatment")
ACCEPTED_EVENTS = ("signup", "eligible", "enroll", "first_payout")


def _labelled(df: DataFrame, model: str, column: str, value_col: str, value_type: str) -> DataFrame:
    return df.select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"),
        F.col(value_col).cast(value_type).alias("value"), F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def accepted_values_report(stg_creators: DataFrame, stg_creator_events: DataFrame) -> DataFrame:
    """Unaccepted tier, arm and event-name values with their row counts."""
    parts = [
        _labelled(check_accepted_values(stg_creators, "tier", ACCEPTED_TIERS), "stg_creators", "tier", "tier", "string"),
        _labelled(check_accepted_values(stg_creators, "experiment_group", ACCEPTED_ARMS),
                  "stg_creators", "experiment_group", "experiment_group", "string"),
        _labelled(check_accepted_values(stg_creator_events, "event_name", ACCEPTED_EVENTS),
                  "stg_creator_events", "event_name", "event_name", "string"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def unique_report(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Repeated key values of each (model -> (table, key column)), as (model, key_value, n_rows)."""
    out = None
    for model, (df, column) in tables.items():
        part = check_unique(df, column).select(
            F.lit(model).alias("model"), F.col(column).cast("bigint").alias("key_value"), "n_rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def relationships_report(checks: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Orphan child keys of each (model, child, column, parent, field) check."""
    out = None
    for model, child, column, parent, field in checks:
        part = check_relationships(child, column, parent, field).select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"),
            F.col(column).cast("bigint").alias("key_value"), F.col("n_rows").cast("bigint").alias("n_rows"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def failure_count(check_name: str, model: str, column: str | None, failures: DataFrame) -> DataFrame:
    """One report row: the number of failures a check found."""
    return failures.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(model).alias("model"),
        F.lit(column).cast("string").alias("column_name"),
        F.lit(check_name).alias("check_name"),
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )


def relationships_failures(model: str, child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """A report row whose failures are the child rows with an orphan key."""
    orphans = check_relationships(child, column, parent, field)
    return orphans.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"),
        F.lit("relationships").alias("check_name"), "failures", (F.col("failures") == 0).alias("passed"),
    )
