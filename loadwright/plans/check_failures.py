"""The failures behind the configured checks as rows, to trace and repair them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.loads import replace_table
from loadwright.operators.quality import Check, not_null_failures, unique_failures
from loadwright.plans.checks import configured_checks
from loadwright.plans.load_history import loads, variance_by_table, variance_failure_rows
from loadwright.sources.tables import path_exists, read_table, table_path
from loadwright.workspace import new_workspace

FAILURE_SCHEMA = (
    "table_name string, column_name string, check_name string, value string, failing_rows bigint, record string, "
    "change decimal(20,2), generated_record int"
)


def variance_rows(history: DataFrame) -> DataFrame:
    """The failures of the variance check; a change that cannot be told (from no rows to some)
    is one row without values."""
    variances = variance_by_table(history)
    unknown = variances.where("change_pct IS NULL").select("table_name", "change_pct", F.lit(None).cast("int").alias("generated_record"))
    return variance_failure_rows(variances).unionByName(unknown).withColumnRenamed("change_pct", "change")


def check_failure_rows(spark: SparkSession, tables_dir: str, checks: list[Check]) -> DataFrame:
    """One row for each failure: a repeated value with its rows, a row with a NULL (``record``, as
    JSON), or an element of the variance check's sequence. Checks of tables or columns that do
    not exist give none."""
    parts = []
    for table, column, kind in sorted({(c.table_name, c.column_name, c.check_name) for c in checks}, key=str):
        found = None
        if kind == "append_variance":
            found = variance_rows(loads(spark, tables_dir).where(F.col("table_name") == table)).drop("table_name")
        elif path_exists(spark, table_path(tables_dir, table)) and column in (rows := read_table(spark, tables_dir, table)).columns:
            if kind == "unique":
                found = unique_failures(rows, column).select(F.col(f"`{column}`").cast("string").alias("value"), F.col("count").alias("failing_rows"))
            elif kind == "not_null":
                record = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
                found = not_null_failures(rows, column).select(F.lit(1).cast("bigint").alias("failing_rows"), record.alias("record"))
        if found is not None:
            parts.append(found.withColumns({"table_name": F.lit(table), "column_name": F.lit(column).cast("string"), "check_name": F.lit(kind)}))
    nothing = spark.createDataFrame([], FAILURE_SCHEMA)
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts, nothing)


def store_check_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the failures of every configured check to a table."""
    table = new_workspace(spark, "store_check_failures").table("check_failures")
    replace_table(check_failure_rows(spark, tables_dir, configured_checks(spark, tables_dir)), table)
    return spark.table(table)
