"""Jobs over the load history of target tables.

``load_commits`` has one row per committed load; ``load_manifests`` lists the
files each commit added. A load's rows are the sum of ``added_rows_count``
over the manifests naming its snapshot (NULL counts 0, no manifest gives 0);
manifests of commits no longer listed are ignored.

Load history is metadata: one row per load, not per data row. Windows over a
table's loads are therefore cheap even for the busiest table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.functions.columns import percent_change, utc_day, variance_failures
from loadwright.sources.tables import read_table


def loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every commit with the rows it added and deleted."""
    commits = read_table(spark, tables_dir, "load_commits")
    manifests = read_table(spark, tables_dir, "load_manifests")
    return commit_row_counts(commits, manifests)


def commit_row_counts(commits: DataFrame, manifests: DataFrame) -> DataFrame:
    """Join commits to the row counts their manifests added: one total per
    commit. Columns: the commit columns, added_rows, deleted_rows."""
    per_commit = manifests.groupBy(F.col("added_snapshot_id").alias("snapshot_id")).agg(
        F.sum(F.coalesce("added_rows_count", F.lit(0))).alias("added"),
        F.sum(F.coalesce("deleted_rows_count", F.lit(0))).alias("deleted"),
    )
    joined = commits.join(per_commit, "snapshot_id", "left")
    return joined.select(
        *commits.columns,
        F.coalesce("added", F.lit(0)).cast("bigint").alias("added_rows"),
        F.coalesce("deleted", F.lit(0)).cast("bigint").alias("deleted_rows"),
    )


def newest_first() -> Window:
    """Loads of a table, newest first; ties by the larger snapshot id."""
    return Window.partitionBy("table_name").orderBy(F.col("committed_at").desc(), F.col("snapshot_id").desc())


def ranked_loads(history: DataFrame) -> DataFrame:
    """Adds ``load_rank`` (1 = newest) and ``previous_rows`` (rows of the next
    older load, NULL for the oldest)."""
    w = newest_first()
    return history.withColumn("load_rank", F.row_number().over(w)).withColumn(
        "previous_rows", F.lead("added_rows").over(w)
    )


def load_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every load with its rows, its rank from newest and the previous load's rows."""
    return ranked_loads(loads(spark, tables_dir)).select(
        "table_name", "snapshot_id", "committed_at", "operation", "added_rows", "load_rank", "previous_rows"
    )


def variance_by_table(history: DataFrame) -> DataFrame:
    """Per table: rows of the two newest loads (one load compares with itself),
    the percentage change and the failure count (``grade`` turns it into a
    verdict)."""
    top2 = ranked_loads(history).where(F.col("load_rank") <= 2)
    per_table = top2.groupBy("table_name").agg(
        F.max(F.when(F.col("load_rank") == 1, F.col("added_rows"))).alias("latest_rows"),
        F.max(F.when(F.col("load_rank") == 2, F.col("added_rows"))).alias("prev"),
    )
    change = percent_change("latest_rows", "previous_rows")
    return (
        per_table.withColumn("previous_rows", F.coalesce("prev", "latest_rows"))
        .withColumn("change_pct", change)
        .withColumn("failures", variance_failures("change_pct"))
        .select("table_name", "latest_rows", "previous_rows", "change_pct", "failures")
    )


def variance_failure_rows(variances: DataFrame) -> DataFrame:
    """The failures of the variance check as rows, one per element of
    ``sequence(1, n)`` with n the percentage rounded to an integer (a sequence
    counts down when n < 1). Their number per table equals ``failures``; a
    table with an unknown change yields no rows. Columns: table_name,
    change_pct, generated_record."""
    n = F.round(F.col("change_pct"), 0).cast("int")
    return variances.where(F.col("change_pct").isNotNull()).select(
        "table_name", "change_pct", F.explode(F.sequence(F.lit(1), n)).alias("generated_record")
    )


def grade(failures, warn_above=5, error_above=10) -> F.Column:
    """'error' when failures are unknown or above ``error_above``, 'warn' above
    ``warn_above``, else 'pass'."""
    f = F.col(failures) if isinstance(failures, str) else failures
    return (
        F.when(f.isNull() | (f > error_above), F.lit("error"))
        .when(f > warn_above, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )


def append_variance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade the change in rows added between the two newest loads of every
    table: warn above 5 failures, error above 10."""
    return variance_by_table(loads(spark, tables_dir)).withColumn("status", grade("failures"))


def load_anomalies(spark: SparkSession, tables_dir: str, threshold: float = 10) -> DataFrame:
    """Loads whose rows differ from the previous load of the same table by more
    than ``threshold`` percent, or whose previous load added nothing."""
    w = Window.partitionBy("table_name").orderBy("committed_at", "snapshot_id")
    history = loads(spark, tables_dir).withColumn("previous_rows", F.lag("added_rows").over(w))
    change = F.when(F.col("previous_rows") != 0, percent_change("added_rows", "previous_rows"))
    flagged = history.where(F.col("previous_rows").isNotNull()).withColumn("change_pct", change)
    return flagged.where(F.col("change_pct").isNull() | (F.abs("change_pct") > F.lit(threshold))).select(
        "table_name", "snapshot_id", "committed_at", F.col("added_rows").alias("rows"), "previous_rows", "change_pct"
    )


def load_volume_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads, rows added and deleted, and operations per table and load day."""
    return loads(spark, tables_dir).groupBy("table_name", utc_day("committed_at").alias("load_day")).agg(
        F.count(F.lit(1)).alias("loads"),
        F.sum("added_rows").alias("added_rows"),
        F.sum("deleted_rows").alias("deleted_rows"),
        F.sort_array(F.collect_set("operation")).alias("operations"),
    )


def stale_tables(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Tables whose newest load is more than ``days`` days older than the
    newest load of any table. The reference instant comes from a window over
    the one-row-per-table summary."""
    commits = read_table(spark, tables_dir, "load_commits")
    per_table = commits.groupBy("table_name").agg(
        F.max("committed_at").alias("last_committed_at"), F.count(F.lit(1)).alias("loads")
    )
    behind = F.max(F.unix_micros("last_committed_at")).over(Window.partitionBy()) - F.unix_micros("last_committed_at")
    day = 86_400_000_000
    return (
        per_table.withColumn("behind", behind)
        .where(F.col("behind") > F.lit(days * day))
        .select(
            "table_name",
            "last_committed_at",
            F.floor(F.col("behind") / F.lit(day)).cast("int").alias("days_behind"),
            "loads",
        )
    )
