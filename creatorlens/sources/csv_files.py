"""Loading the raw tables from CSV files, with malformed records kept apart.

Files have a header. Text is quoted where needed, with quotes doubled; an empty
field is NULL and a quoted empty one is empty text. A record is malformed if it
has too few or too many fields, or a value that its column's type can't hold.
Such a record is never loaded padded, cut or with NULLs in place of values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from creatorlens.plans.lineage import reusable
from creatorlens.sources.schemas import RAW_TABLES, schema_of
from creatorlens.sources.sinks import write_table

RECORD = "_record"
#: Stands for a quoted empty field while a file is read.
EMPTY = "\x01empty\x01"
REASONS = ("too_short", "too_long", "uncastable")


def read_records(spark: SparkSession, path: str, name: str) -> DataFrame:
    """All records of the files of table `name`, with its columns, `record` and `reason`.

    For a malformed record `record` is its text as it stands in the file and
    `reason` is too_short, too_long or uncastable; both are NULL for others.
    Columns are matched to the header by name. Files with different headers
    and headers without one of the table's columns raise an error.
    """
    declared = schema_of(name)
    header = spark.read.option("header", True).csv(path).columns
    if sorted(header) != sorted(declared.names):
        raise ValueError(f"{name}: the header has the columns {header}, not {declared.names}")
    schema = StructType([*[declared[c] for c in header], StructField(RECORD, StringType())])
    # Whole records can span lines. All columns are parsed, also those that a query leaves out: else malformed records would pass.
    rows = (
        spark.read.schema(schema).option("header", True).option("enforceSchema", False).option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", RECORD).option("multiLine", True).option("quote", '"').option("escape", '"').option("emptyValue", EMPTY).csv(path)
    )
    n_fields = F.size(F.split(F.regexp_replace(RECORD, '"[^"]*+"', ""), ","))
    reason = F.when(n_fields < len(header), "too_short").when(n_fields > len(header), "too_long").otherwise("uncastable")
    text = lambda c: F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)).alias(c)
    return rows.select(
        *[text(f.name) if isinstance(f.dataType, StringType) else f.name for f in declared],
        F.col(RECORD).alias("record"), F.when(F.col(RECORD).isNotNull(), reason).alias("reason"),
    )


def ingest_csv_files(
    spark: SparkSession, source_dir: str, warehouse_dir: str, strict: bool = False, tables: Sequence[str] = RAW_TABLES
) -> DataFrame:
    """Load tables from the folders `<source_dir>/<name>.csv` and report how many records were rejected, and why.

    Good records replace `<warehouse_dir>/raw_<name>`, malformed ones with
    their reason replace `<warehouse_dir>/rejected_<name>`. With `strict`, any
    malformed record in any table raises a ValueError, and all tables stay as they were.

    Output: table_name, n_records, n_loaded, n_too_short, n_too_long, n_uncastable.
    """
    # Every file is parsed once, before any table is replaced.
    parsed = {name: reusable(read_records(spark, f"{source_dir.rstrip('/')}/{name}.csv", name)) for name in tables}
    counts = [
        (name, *rows.agg(F.count("*"), F.count_if(F.col("reason").isNull()), *[F.count_if(F.col("reason") == r) for r in REASONS]).first())
        for name, rows in parsed.items()
    ]
    if strict and any(n > loaded for _, n, loaded, *_ in counts):
        raise ValueError("malformed records: " + ", ".join(f"{name} {n - loaded}" for name, n, loaded, *_ in counts if n > loaded))
    for name, rows in parsed.items():
        write_table(rows.where("reason is null").drop("record", "reason"), f"{warehouse_dir}/raw_{name}")
        write_table(rows.where("reason is not null").select("record", "reason"), f"{warehouse_dir}/rejected_{name}")
    return spark.createDataFrame(counts, "table_name string, n_records long, n_loaded long, " + ", ".join(f"n_{r} long" for r in REASONS))
