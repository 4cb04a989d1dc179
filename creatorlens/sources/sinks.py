"""Writing tables, CSV reports and text reports.

Tables are replaced in full on every write, so a rerun after a stop yields
the same result. Reports are small, bounded outputs and are written as one
file each.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace the Parquet table at `path` with `df` and return the stored table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str, kind: str = "table", warehouse_dir: str | None = None) -> DataFrame:
    """Publish a model: a temporary view ("view"), or a fully rebuilt table plus its view ("table")."""
    if kind == "table":
        if warehouse_dir is None:
            raise ValueError("a table needs a warehouse_dir")
        df = write_table(df, f"{warehouse_dir}/{name}")
    elif kind != "view":
        raise ValueError(f"kind must be 'view' or 'table', not {kind!r}")
    df.createOrReplaceTempView(name)
    return df


def plain_number(value: Column) -> Column:
    """A double with all its digits and without an exponent, so that reading it back gives the same double."""
    text = value.cast("string")
    whole = F.regexp_replace(value.cast(DecimalType(38, 10)).cast("string"), r"\.?0+$", "")
    digits = F.regexp_replace(F.regexp_replace(F.regexp_extract(text, r"^-?([\d.]+)E-", 1), r"\.", ""), "(?<=.)0+$", "")
    zeros = F.repeat(F.lit("0"), F.regexp_extract(text, r"E-(\d+)$", 1).try_cast("int") - 1)
    return (
        F.when(text.contains("E-"), F.concat(F.when(value < 0, "-").otherwise(""), F.lit("0."), zeros, digits))
        .when(text.contains("E") & (F.abs(value) < 1e27), whole)
        .otherwise(F.regexp_replace(text, r"\.0$", ""))
    )


def export_csv(df: DataFrame, path: str, order_by: Sequence[str] = (), descending: Sequence[str] = ()) -> None:
    """Write a bounded report as one CSV file with a header, replacing `path`.

    Rows are sorted by the columns `order_by` (those in `descending` from
    high to low, NULLs last) inside the single output file; a sort placed
    before the coalesce would be dropped by the optimizer. Doubles are
    written in plain notation (no exponent), so large money amounts stay
    readable. Values keep their leading and trailing spaces.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(plain_number(F.col(f.name).cast("double")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    keys = [F.col(c).desc_nulls_last() if c in descending else F.col(c).asc_nulls_last() for c in order_by]
    single = df.coalesce(1)
    if keys:
        single = single.sortWithinPartitions(*keys)
    (
        single.select(*cols).write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


class Report(NamedTuple):
    """Rows of a report and the columns that sort it, some of them from high to low."""

    rows: DataFrame
    order_by: Sequence[str] = ()
    descending: Sequence[str] = ()


def publish_csv(reports: Mapping[str, Report], folder: str) -> dict[str, str]:
    """Write bounded reports as single files `<folder>/<name>.csv` with a header, and return their paths.

    All reports are first written aside; then each takes the place of its
    earlier file in one step. Readers thus always find a whole file, and a run that fails early changes nothing.
    """
    if not reports:
        return {}
    spark = next(iter(reports.values())).rows.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    aside = f"{folder}/_new-{uuid.uuid4().hex}"
    for name, report in reports.items():
        export_csv(report.rows, f"{aside}/{name}", report.order_by, report.descending)
    files = path(aside).getFileSystem(conf)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), conf)
    kind = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    replace = spark.sparkContext._gateway.new_array(kind, 1)
    replace[0] = kind.OVERWRITE
    published = {}
    for name in reports:
        (part,) = files.globStatus(path(f"{aside}/{name}/part-*"))
        published[name] = f"{folder}/{name}.csv"
        context.rename(part.getPath(), files.makeQualified(path(published[name])), replace)
    files.delete(path(aside), True)
    return published


def write_text(spark: SparkSession, lines: DataFrame | list[str], path: str) -> None:
    """Write a small text report, one line per row of a one-column DataFrame."""
    if isinstance(lines, list):
        lines = spark.createDataFrame([(line,) for line in lines], "value string")
    lines.coalesce(1).write.mode("overwrite").text(path)


def job_folder(spark: SparkSession, job: str, data_dir: str = "") -> str:
    """The folder of a job's outputs for one input folder, the same on every call, under the session's warehouse folder."""
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{base}/creatorlens/{job}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def run_folder(spark: SparkSession, job: str, data_dir: str = "") -> str:
    """A fresh folder for one run's outputs within the job's folder; names of later runs sort after earlier ones."""
    return f"{job_folder(spark, job, data_dir)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_output(spark: SparkSession, job: str, data_dir: str, name: str) -> str | None:
    """Path of the table or report `name` that a job wrote last, None if it never did.

    A new run takes the place of the last one as soon as its output is
    complete. Older runs stay readable until their owner removes them.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{job_folder(spark, job, data_dir)}/*/{name}/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((status.getPath().getParent().toString() for status in found or ()), default=None)
