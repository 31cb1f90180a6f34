"""Data checks: failure counts and pass / warn / error verdicts.

A check yields a number of failures; thresholds turn it into a verdict:

* severity ``error``: 'error' above the error threshold, else 'warn' above the
  warn threshold, else 'pass';
* severity ``warn``: 'warn' above the warn threshold, else 'pass' (it never
  errors);
* a NULL threshold means 0 (any failure counts); unknown failures give 'error'.

Each check is an aggregate over its table; the not-null checks of one table
share a single scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.columns import percent_change, variance_failures


@dataclass(frozen=True)
class Check:
    table_name: str
    column_name: str | None
    check_name: str
    severity: str
    warn_above: int | None = None
    error_above: int | None = None


class CheckSuiteFailed(RuntimeError):
    """At least one check ended in 'error'. ``verdicts`` holds all results."""

    def __init__(self, message: str, verdicts: DataFrame):
        super().__init__(message)
        self.verdicts = verdicts


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One row per repeated non-NULL value of ``column`` (with its count)."""
    c = F.col(f"`{column}`")
    return df.where(c.isNotNull()).groupBy(c).count().where(F.col("count") > 1)


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is NULL."""
    return df.where(F.col(f"`{column}`").isNull())


def count_unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One-row frame: failures = repeated non-NULL values."""
    return unique_failures(df, column).agg(F.count(F.lit(1)).alias("failures"))


def count_not_null_failures(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: (column_name, failures = NULL rows), one scan."""
    one = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"f{i}") for i, c in enumerate(columns)])
    return one.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"f{i}").alias("failures")) for i, c in enumerate(columns)])
        ).alias("r")
    ).select("r.*")


def variance_failures_for(history: DataFrame, table_name: str) -> DataFrame:
    """One-row frame: append-variance failures of one table's loads.

    ``history`` has table_name, snapshot_id, committed_at and added_rows.
    No load gives 0 failures.
    """
    from loadwright.plans.load_history import variance_by_table

    mine = variance_by_table(history.where(F.col("table_name") == table_name))
    return mine.agg(
        F.when(F.count(F.lit(1)) == 0, F.lit(0).cast("bigint")).otherwise(F.max("failures")).alias("failures")
    )


def verdict(failures: Column, severity: Column, warn_above: Column, error_above: Column) -> Column:
    warn_t = F.coalesce(warn_above, F.lit(0))
    error_t = F.coalesce(error_above, F.lit(0))
    is_error = F.lower(severity) == "error"
    return (
        F.when(failures.isNull(), F.lit("error"))
        .when(is_error & (failures > error_t), F.lit("error"))
        .when(failures > warn_t, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )


def grade_checks(results: DataFrame) -> DataFrame:
    """Add ``status`` to rows carrying failures, severity and thresholds."""
    return results.withColumn(
        "status", verdict(F.col("failures"), F.col("severity"), F.col("warn_above"), F.col("error_above"))
    )


__all__ = [
    "Check",
    "CheckSuiteFailed",
    "count_not_null_failures",
    "count_unique_failures",
    "grade_checks",
    "not_null_failures",
    "percent_change",
    "unique_failures",
    "variance_failures",
    "variance_failures_for",
    "verdict",
]
