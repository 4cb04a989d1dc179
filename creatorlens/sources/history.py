"""A history of attributes, kept from successive full deliveries.

Every delivery holds the current attributes of all keys that exist. The history
has one row per key and longest run of deliveries with equal attributes, with
the dates between which they held.

Each delivery's folder holds the rows that are open after it, and those that it
closed. Applying a delivery reads the open rows of the one before and writes
its own folder only, so its cost doesn't grow with the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def applied(spark: SparkSession, path: str) -> list[str]:
    """Dates of the deliveries applied in full, in order."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/delivery=*/open/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(s.getPath().getParent().getParent().getName().removeprefix("delivery=") for s in found or ())


def apply_delivery(spark: SparkSession, path: str, delivery: DataFrame, on: dt.date, key: str) -> None:
    """Bring the history at `path` up to the delivery of date `on`.

    Repeated rows count once; rows with a NULL key are left out. A delivery that
    was applied in full is not applied again. One that is older than the latest raises a ValueError.
    """
    dates = applied(spark, path)
    if dates and dates[-1] > on.isoformat():
        raise ValueError(f"the delivery of {on} comes before the latest one, of {dates[-1]}")
    if on.isoformat() in dates:
        return
    folder, values = f"{path}/delivery={on.isoformat()}", [c for c in delivery.columns if c != key]
    rows = delivery.where(F.col(key).isNotNull()).distinct()
    if dates:
        before = spark.read.parquet(f"{path}/delivery={dates[-1]}/open")
        old = before.select(F.col(key).alias("_key"), F.struct(*values).alias("_values"), "valid_from")
        same = F.struct(*values).eqNullSafe(F.col("_values"))
        # One row per key on either side, so no key is hot.
        opened = rows.join(old, F.col(key) == F.col("_key"), "left").withColumn("valid_from", F.when(same, F.col("valid_from")).otherwise(F.lit(on)))
        closed = before.join(rows, [before[key].eqNullSafe(rows[key]), *[before[c].eqNullSafe(rows[c]) for c in values]], "left_anti")
        closed.withColumn("valid_to", F.lit(on)).write.mode("overwrite").parquet(f"{folder}/closed")
        rows = opened.drop("_key", "_values")
    else:
        rows = rows.withColumn("valid_from", F.lit(on))
        rows.limit(0).withColumn("valid_to", F.lit(on)).write.mode("overwrite").parquet(f"{folder}/closed")
    rows.write.mode("overwrite").parquet(f"{folder}/open")  # written last: its success marks the delivery as applied


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the history; `valid_to` is the first date on which they no longer held, NULL if they still do."""
    dates = applied(spark, path)
    if not dates:
        raise FileNotFoundError(f"no deliveries in {path}")
    closed = spark.read.parquet(*[f"{path}/delivery={d}/closed" for d in dates])
    return closed.unionByName(spark.read.parquet(f"{path}/delivery={dates[-1]}/open"), allowMissingColumns=True)


def attributes_on(history: DataFrame, date: F.Column) -> DataFrame:
    """The rows of a history that held on `date`."""
    return history.where((F.col("valid_from") <= date) & (F.col("valid_to").isNull() | (F.col("valid_to") > date)))


def with_attributes_of_the_day(facts: DataFrame, date_col: str, history: DataFrame, key: str) -> DataFrame:
    """Each fact row with the attributes that its key had on the row's date, NULL if none."""
    past = history.withColumnRenamed(key, "_key")
    held = (F.col(key) == F.col("_key")) & (F.col("valid_from") <= F.col(date_col)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col(date_col)))
    return facts.join(past, held, "left").drop("_key", "valid_from", "valid_to")
