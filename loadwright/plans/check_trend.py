"""How the failures of the configured checks develop from load to load.

Failures only ever grow as a table gains rows: a NULL fails from its load on, and a value
fails a uniqueness check from the load that brings its second row. So each failure is
counted once, in the load where it appears, and a running sum over the loads gives what a
check would have reported after any of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.functions.columns import percent_change, variance_failures
from loadwright.operators.quality import Check
from loadwright.plans.checks import configured_checks
from loadwright.plans.load_history import loads
from loadwright.sources.tables import path_exists, read_table, table_path

#: Tables that are loaded file by file; the others are loaded once, in full.
LOADED_BY_FILE = ("dispense_feed", "csv_batch_rows")
TREND_COLUMNS = ["table_name", "column_name", "check_name", "load_id", "loaded_at", "failures", "change"]


def file_loads(rows: DataFrame) -> DataFrame:
    """The loads of a table, one for each delivered file (``batch_id``), numbered in the order
    of their latest arrival: load_id, loaded_at, load_no."""
    per_file = rows.groupBy(F.col("batch_id").alias("load_id")).agg(F.max("received_at").alias("loaded_at"))
    # one row for each file, not for each data row
    return per_file.withColumn("load_no", F.row_number().over(Window.orderBy("loaded_at", "load_id")))


def null_failures_by_load(rows: DataFrame, columns: list[str]) -> DataFrame:
    """New not-null failures of each load: load_no, column_name, new. One scan for all columns."""
    counts = rows.groupBy("load_no").agg(*(F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(columns)))
    pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("new")) for i, c in enumerate(columns)))
    return counts.select("load_no", F.explode(pairs).alias("p")).select("load_no", "p.*")


def repeated_values_by_load(rows: DataFrame, column: str) -> DataFrame:
    """New uniqueness failures of each load: the values whose second row it brings."""
    value = F.col(f"`{column}`")
    per_load = rows.where(value.isNotNull()).groupBy(value.alias("value"), "load_no").agg(F.count(F.lit(1)).alias("n"))
    # of each value only its first two loads matter, also where a value stands in every load
    place = F.row_number().over(Window.partitionBy("value").orderBy("load_no"))
    early = per_load.withColumn("place", place).where("place <= 2")
    second = F.min(F.when((F.col("n") > 1) | (F.col("place") == 2), F.col("load_no")))
    return early.groupBy("value").agg(second.alias("load_no")).where("load_no IS NOT NULL").groupBy("load_no").agg(
        F.lit(column).alias("column_name"), F.count(F.lit(1)).alias("new")
    )


def column_check_trend(rows: DataFrame, table_loads: DataFrame, checks: list[Check]) -> DataFrame:
    """Failures of not-null and uniqueness checks after every load. ``rows`` carry ``load_no``."""
    parts = []
    not_null = sorted({c.column_name for c in checks if c.check_name == "not_null"})
    if not_null:
        parts.append(null_failures_by_load(rows, not_null).withColumn("check_name", F.lit("not_null")))
    for column in sorted({c.column_name for c in checks if c.check_name == "unique"}):
        parts.append(repeated_values_by_load(rows, column).withColumn("check_name", F.lit("unique")))
    new = reduce(DataFrame.unionByName, parts)
    asked = sorted({(c.column_name, c.check_name) for c in checks})
    each = F.explode(F.array(*(F.struct(F.lit(a).alias("column_name"), F.lit(b).alias("check_name")) for a, b in asked)))
    every = table_loads.withColumn("c", each).select(*table_loads.columns, "c.*")
    so_far = Window.partitionBy("column_name", "check_name").orderBy("load_no")
    return every.join(new, ["load_no", "column_name", "check_name"], "left").withColumn(
        "failures", F.coalesce(F.sum("new").over(so_far), F.lit(0))
    )


def variance_trend(history: DataFrame) -> DataFrame:
    """Append-variance failures of every load against the one before it; the first load is
    compared with itself."""
    order = Window.partitionBy("table_name").orderBy("committed_at", "snapshot_id")
    previous = F.coalesce(F.lag("added_rows").over(order), F.col("added_rows"))
    return history.withColumn("previous", previous).select(
        "table_name", F.lit(None).cast("string").alias("column_name"), F.lit("append_variance").alias("check_name"),
        F.col("snapshot_id").alias("load_id"), F.col("committed_at").alias("loaded_at"),
        variance_failures(percent_change("added_rows", "previous")).alias("failures"),
        F.row_number().over(order).alias("load_no"),
    )


def _named(table: str) -> Column:
    return F.lit(table).alias("table_name")


def failure_trend(spark: SparkSession, tables_dir: str, checks: list[Check]) -> DataFrame:
    """Failures of every check after each load of its table, and the change since the load
    before. Checks of tables or columns that do not exist are left out."""
    parts = []
    variance = sorted({c.table_name for c in checks if c.check_name == "append_variance"})
    if variance:
        parts.append(variance_trend(loads(spark, tables_dir).where(F.col("table_name").isin(variance))))
    for table in sorted({c.table_name for c in checks if c.check_name in ("unique", "not_null")}):
        if not path_exists(spark, table_path(tables_dir, table)):
            continue
        rows = read_table(spark, tables_dir, table)
        mine = [c for c in checks if c.table_name == table and c.column_name in rows.columns and c.check_name in ("unique", "not_null")]
        if not mine:
            continue
        if table in LOADED_BY_FILE:
            table_loads = file_loads(rows)
            numbers = table_loads.select(F.col("load_id").alias("_load"), "load_no")
            rows = rows.join(numbers, rows["batch_id"] == F.col("_load")).drop("_load")
        else:
            table_loads = spark.range(1).selectExpr("CAST(NULL AS bigint) AS load_id", "CAST(NULL AS timestamp) AS loaded_at", "1 AS load_no")
            rows = rows.withColumn("load_no", F.lit(1))
        parts.append(column_check_trend(rows, table_loads, mine).select(
            _named(table), "column_name", "check_name", "load_id", "loaded_at", "failures", "load_no"
        ))
    if not parts:
        return spark.createDataFrame([], "table_name string, column_name string, check_name string, load_id bigint, loaded_at timestamp, failures bigint, change bigint")
    trend = reduce(DataFrame.unionByName, parts)
    before = F.lag("failures").over(Window.partitionBy("table_name", "column_name", "check_name").orderBy("load_no"))
    return trend.withColumn("change", F.col("failures") - before).select(*TREND_COLUMNS)


def check_failure_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures of every configured check after each load of its table, to see data quality
    getting better or worse."""
    return failure_trend(spark, tables_dir, configured_checks(spark, tables_dir))
