"""The configured check suite: every ``check_rules`` row run over its table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.operators.loads import replace_table
from loadwright.operators.quality import (
    Check,
    CheckSuiteFailed,
    count_not_null_failures,
    count_unique_failures,
    grade_checks,
    variance_failures_for,
)
from loadwright.plans.load_history import loads
from loadwright.sources.tables import path_exists, read_table, table_path
from loadwright.workspace import new_workspace

RESULT_COLUMNS = ["table_name", "column_name", "check_name", "severity", "failures", "status"]
RULE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("warn_above", T.LongType()),
        T.StructField("error_above", T.LongType()),
    ]
)


def configured_checks(spark: SparkSession, tables_dir: str) -> list[Check]:
    """The check configuration. It is a short list of rules (not data), so it
    is read to the driver to plan one aggregate per check."""
    rows = read_table(spark, tables_dir, "check_rules").collect()
    return [Check(r.table_name, r.column_name, r.check_name, r.severity, r.warn_above, r.error_above) for r in rows]


def check_failures(spark: SparkSession, tables_dir: str, checks: list[Check]) -> DataFrame:
    """One row per check with its failure count (NULL when it cannot run).

    Not-null checks of one table share one scan; each uniqueness check is one
    grouped count; variance checks read the load history once.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        by_table.setdefault(c.table_name, []).append(c)
    history = None
    for table_name, table_checks in by_table.items():
        exists = path_exists(spark, table_path(tables_dir, table_name))
        df = read_table(spark, tables_dir, table_name) if exists else None
        columns = set(df.columns) if df is not None else set()
        not_null = [c.column_name for c in table_checks if c.check_name == "not_null" and c.column_name in columns]
        if not_null:
            parts.append(
                count_not_null_failures(df, sorted(set(not_null))).select(
                    F.lit(table_name).alias("table_name"), "column_name", F.lit("not_null").alias("check_name"), "failures"
                )
            )
        for c in table_checks:
            if c.check_name == "unique" and c.column_name in columns:
                part = count_unique_failures(df, c.column_name)
            elif c.check_name == "append_variance":
                history = history if history is not None else loads(spark, tables_dir)
                part = variance_failures_for(history, table_name)
            elif c.check_name == "not_null" and c.column_name in columns:
                continue
            else:
                part = spark.range(1).select(F.lit(None).cast("bigint").alias("failures"))
            parts.append(
                part.select(
                    F.lit(table_name).alias("table_name"),
                    F.lit(c.column_name).cast("string").alias("column_name"),
                    F.lit(c.check_name).alias("check_name"),
                    F.col("failures").cast("bigint").alias("failures"),
                )
            )
    nothing = spark.createDataFrame([], "table_name string, column_name string, check_name string, failures bigint")
    return reduce(DataFrame.unionByName, parts, nothing)


def run_checks(spark: SparkSession, tables_dir: str, results_table: str, checks: list[Check]) -> DataFrame:
    """Run ``checks``, write their verdicts to ``results_table`` and raise
    ``CheckSuiteFailed`` when any verdict is 'error'. Returns the verdicts."""
    rules = spark.createDataFrame(
        [(c.table_name, c.column_name, c.check_name, c.severity, c.warn_above, c.error_above) for c in checks],
        RULE_SCHEMA,
    )
    failures = check_failures(spark, tables_dir, checks).dropDuplicates(["table_name", "column_name", "check_name"])
    keys = ["table_name", "column_name", "check_name"]
    cond = [rules[k].eqNullSafe(failures[k]) for k in keys]
    joined = rules.join(failures, cond, "left").select(*[rules[k] for k in keys], "severity", "warn_above", "error_above", "failures")
    verdicts = grade_checks(joined).select(*RESULT_COLUMNS)
    replace_table(verdicts, results_table)
    written = spark.table(results_table)
    errors = written.where(F.col("status") == "error").count()
    if errors:
        raise CheckSuiteFailed(f"{errors} check(s) ended in error", written)
    return written


def run_check_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every configured check and return the verdicts table.

    The suite fails the run (``CheckSuiteFailed``) when a verdict is 'error';
    the verdicts are written before that and are returned here either way,
    since reporting them is this job's result.
    """
    results = new_workspace(spark, "run_check_suite").table("check_results")
    try:
        return run_checks(spark, tables_dir, results, configured_checks(spark, tables_dir))
    except CheckSuiteFailed as failed:
        return failed.verdicts
