"""Reading raw tables by name with their declared schemas.

Tables are stored as `<data_dir>/<name>.parquet` (a file or a folder of
files) or as CSV with a header. Every reader selects the declared columns by
name and casts them, so column order in the file never matters and the
Parquet scan reads only the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.sources.schemas import schema_of


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table `name` by name, cast to their types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(name).fields])


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table `name` from `data_dir` with its declared schema."""
    return read_raw(spark, table_path(data_dir, name, fmt), name, fmt)


def read_raw(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table file with the declared schema of `name`.

    CSV is read with a header and all columns as strings, then cast by name;
    a file with only a header loads as an empty table with the declared schema.
    """
    if fmt == "csv":
        df = spark.read.option("header", True).option("inferSchema", False).csv(path)
        if not df.columns:
            return spark.createDataFrame([], schema_of(name))
        return conform(df, name)
    return conform(spark.read.format(fmt).load(path), name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def missing_inputs(
    spark: SparkSession, data_dir: str, names: tuple[str, ...], fmt: str = "parquet"
) -> list[str]:
    """Names in `names` whose table files are absent from `data_dir`."""
    return [n for n in names if not path_exists(spark, table_path(data_dir, n, fmt))]


def read_csv(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read a CSV with a header: with a table `name`, its declared schema by column name; else inferred types."""
    if name is not None:
        return read_raw(spark, path, name, "csv")
    return spark.read.option("header", True).option("inferSchema", True).csv(path)
