"""Reading the input tables and making small frames from literals."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table: ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in whatever store it names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one Parquet input table. Filters and column choices of the caller
    reach the scan (pushed filters, pruned read schema)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan an upstream catalog table, or the load's own target."""
    return spark.table(name)


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType | str) -> DataFrame:
    """A table of literal rows, as a model that returns inline tuples does."""
    return spark.createDataFrame(list(rows), schema)


def with_parameter(df: DataFrame, name: str, value: str | None, default: str) -> DataFrame:
    """Add a run-time setting as a constant string column, falling back to a
    default when the setting is absent. The value is a literal, never spliced
    into SQL text."""
    return df.withColumn(name, F.lit(default if value is None else str(value)))
