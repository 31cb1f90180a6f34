"""Staging loads of delivered dispense and status rows.

* ``stage_vendor_dispense`` appends one vendor's delivered batches to that
  vendor's staging table, tags it, runs its uniqueness and not-null checks and
  logs the load;
* ``stage_dispense_status`` appends status rows to the status staging table
  and tags the table and its columns;
* ``resume_dispense_backfill`` backfills every delivered batch exactly once,
  and can be stopped and restarted at any point;
* ``merge_status_incremental`` keeps a current-status table by stamping,
  filtering by a cursor and upserting.
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.functions.columns import vendor_of
from loadwright.operators import tags
from loadwright.operators.audit import with_load_time
from loadwright.operators.loads import (
    append_table,
    merge_table,
    quoted,
    record_load,
    table_exists,
)
from loadwright.operators.quality import Check, CheckSuiteFailed
from loadwright.operators.versions import latest_per_key
from loadwright.plans.dispense_reports import FEED_COLUMNS, STATUS_COLUMNS, STATUS_ORDER
from loadwright.sources.tables import read_table
from loadwright.workspace import new_workspace

DEFAULT_VENDOR = "ravenrx"


def vendor_rows(feed: DataFrame, vendor: str) -> DataFrame:
    """Feed rows of one vendor (source trimmed and lower-cased); rows with a
    NULL source belong to no vendor."""
    return feed.where(vendor_of("source") == vendor.strip().lower())


def stage_batches(
    feed: DataFrame,
    vendor: str,
    staging: str,
    log_table: str,
    results_table: str,
    rules: DataFrame,
    checks: Sequence[Check],
    batch_ids: Sequence[int] | None = None,
    rule_table_name: str = "dispense_feed",
    at: dt.datetime | None = None,
) -> int:
    """One staging run: append the vendor's rows of the given batches (all of
    its batches when ``batch_ids`` is None) unchanged, tag the table from the
    rules, run the table's unique and not-null checks and log each batch.

    Nothing is de-duplicated: rerunning a batch appends it again. Raises
    ``CheckSuiteFailed`` after writing the verdicts when a check errors.
    Returns the rows appended.
    """
    from loadwright.operators.quality import count_not_null_failures, count_unique_failures, grade_checks

    spark = feed.sparkSession
    rows = vendor_rows(feed, vendor)
    if batch_ids is not None:
        rows = rows.where(F.col("batch_id").isin(list(batch_ids)))
    added = append_table(rows, staging)
    tags.apply_rules(spark, staging, rules, rule_table_name)
    # one log row for each batch, as if each were a run of its own
    at = at or dt.datetime.now(dt.timezone.utc)
    batches = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("added_rows")).select(
        F.lit(staging).alias("table_name"), F.col("batch_id").cast("string").alias("load_id"),
        F.lit(at).alias("committed_at"), F.lit("append").alias("mode"), "added_rows",
    )
    append_table(batches, log_table)

    staged = spark.table(quoted(staging))
    parts = []
    mine = [c for c in checks if c.table_name == rule_table_name and c.column_name in staged.columns]
    not_null = sorted({c.column_name for c in mine if c.check_name == "not_null"})
    if not_null:
        parts.append(count_not_null_failures(staged, not_null).withColumn("check_name", F.lit("not_null")))
    for c in mine:
        if c.check_name == "unique":
            parts.append(
                count_unique_failures(staged, c.column_name).select(
                    F.lit(c.column_name).alias("column_name"), "failures", F.lit("unique").alias("check_name")
                )
            )
    if parts:
        failures = parts[0]
        for p in parts[1:]:
            failures = failures.unionByName(p)
        config = spark.createDataFrame(
            [(c.column_name, c.check_name, c.severity, c.warn_above, c.error_above) for c in mine],
            "column_name string, check_name string, severity string, warn_above bigint, error_above bigint",
        )
        verdicts = grade_checks(config.join(failures, ["column_name", "check_name"], "left")).select(
            F.lit(staging).alias("table_name"), "column_name", "check_name", "severity", "failures", "status"
        )
        # one row for each configured check; only this run's verdicts decide
        now = spark.createDataFrame(verdicts.collect(), verdicts.schema)
        append_table(now, results_table)
        if not now.where("status = 'error'").isEmpty():
            raise CheckSuiteFailed(f"staging checks failed for {staging}", spark.table(quoted(results_table)))
    return added


def staging_check_rules(spark: SparkSession, tables_dir: str) -> list[Check]:
    from loadwright.plans.checks import configured_checks

    return [c for c in configured_checks(spark, tables_dir) if c.check_name in ("unique", "not_null")]


def stage_vendor_dispense(spark: SparkSession, tables_dir: str, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """Stage every delivered batch of one vendor in one run and return the
    staging table. The checks' verdicts go to a results table; an 'error'
    verdict fails the run after the data and verdicts are written."""
    ws = new_workspace(spark, "stage_vendor_dispense")
    staging = ws.table(f"dispense_stg_{vendor}")
    try:
        stage_batches(
            read_table(spark, tables_dir, "dispense_feed"),
            vendor,
            staging,
            ws.table("load_log"),
            ws.table("check_results"),
            read_table(spark, tables_dir, "tag_rules"),
            staging_check_rules(spark, tables_dir),
        )
    except CheckSuiteFailed:
        pass
    return spark.table(staging).select(*FEED_COLUMNS)


def stage_dispense_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append all delivered status rows to the status staging table, tag it
    and its columns from the rules, and log the load."""
    ws = new_workspace(spark, "stage_dispense_status")
    staging = ws.table("status_stg")
    status = read_table(spark, tables_dir, "dispense_status")
    added = append_table(status, staging)
    tags.apply_rules(spark, staging, read_table(spark, tables_dir, "tag_rules"), "dispense_status")
    record_load(spark, ws.table("load_log"), staging, "append", added)
    return spark.table(staging).select(*STATUS_COLUMNS)


# --------------------------------------------------------------------------- resumable backfill

BACKFILL_LOG_SCHEMA = "batch_id bigint, rows_added bigint, loaded_at timestamp"


def backfill_batches(
    feed: DataFrame,
    staging: str,
    log_table: str,
    rows_per_step: int = 20_000_000,
    after_write: Callable[[int], None] | None = None,
) -> int:
    """Append every batch of ``feed`` to ``staging`` exactly once, in
    ascending batch order, resuming where an earlier run stopped.

    Each step appends a run of consecutive batches holding about
    ``rows_per_step`` rows (at least one batch) and then logs them as done.
    On start, rows of batches the log does not list can only come from a step
    stopped between its write and its log rows; they are removed first (the
    staging table is rewritten without them), so a restart neither repeats nor
    skips a batch. The normal path is plain appends. ``after_write`` is called
    with the step number after each data write. Returns the steps run.
    """
    from loadwright.operators.loads import replace_table
    from loadwright.workspace import materialize

    spark = feed.sparkSession
    if not table_exists(spark, log_table):
        spark.createDataFrame([], BACKFILL_LOG_SCHEMA).write.format("parquet").saveAsTable(quoted(log_table))
    done = spark.table(quoted(log_table)).select("batch_id")
    if table_exists(spark, staging):
        current = spark.table(quoted(staging))
        if not current.join(done, "batch_id", "left_anti").isEmpty():
            replace_table(current.join(done, "batch_id", "left_semi"), staging)
    pending = feed.join(done, "batch_id", "left_anti")
    counts = pending.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_added"))
    before = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    # one row per delivered batch: the step plan is small next to the rows
    steps = materialize(
        counts.withColumn(
            "step", F.floor(F.coalesce(F.sum("rows_added").over(before), F.lit(0)) / F.lit(rows_per_step))
        )
    )
    planned = steps.groupBy("step").agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("last")).orderBy("step").collect()
    for number, (step, first, last) in enumerate(planned):
        mine = steps.where(F.col("step") == step).select("batch_id", "rows_added")
        # a range of batches reaches the scan, so that a step reads its own files only
        rows = feed.where(F.col("batch_id").between(first, last)).join(done, "batch_id", "left_anti")
        append_table(rows.select(*feed.columns), staging)
        if after_write is not None:
            after_write(number)
        mine.withColumn("loaded_at", F.current_timestamp()).write.format("parquet").mode("append").saveAsTable(
            quoted(log_table)
        )
    return len(planned)


def resume_dispense_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill every delivered dispense batch into staging once and return
    the staging table."""
    ws = new_workspace(spark, "resume_dispense_backfill")
    staging, log = ws.table("dispense_backfill_stg"), ws.table("backfill_log")
    backfill_batches(read_table(spark, tables_dir, "dispense_feed"), staging, log)
    return spark.table(staging).select(*FEED_COLUMNS)


# --------------------------------------------------------------------------- incremental merge

FIRST_RUN_AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def high_water_mark(df: DataFrame, column: str) -> F.Column:
    """Greatest value of ``column`` as a scalar subquery (NULL when empty)."""
    return df.agg(F.max(column)).scalar()


def since_high_water_mark(source: DataFrame, target: str, column: str, target_column: str | None = None) -> DataFrame:
    """Rows at or after the target's greatest ``column``; every row when the
    target is missing or empty."""
    spark = source.sparkSession
    if not table_exists(spark, target):
        return source
    mark = high_water_mark(spark.table(quoted(target)), target_column or column)
    return source.where(mark.isNull() | (F.col(column) >= mark))


def merge_latest_status(source: DataFrame, target: str, at: dt.datetime) -> int:
    """One incremental run: stamp, filter by the cursor, reduce to the top
    row per dispense id (NULL ids kept, copies included) and upsert."""
    stamped = with_load_time(source, at)
    fresh = since_high_water_mark(stamped, target, "updated_at")
    keyed = latest_per_key(fresh.where(F.col("dispense_id").isNotNull()), ["dispense_id"], STATUS_ORDER)
    reduced = keyed.unionByName(fresh.where(F.col("dispense_id").isNull()))
    return merge_table(reduced, target, ["dispense_id"])


def merge_status_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the current-status table: one run over all status rows into an
    empty target, stamped 2026-01-01T00:00:00Z."""
    target = new_workspace(spark, "merge_status_incremental").table("current_status")
    merge_latest_status(read_table(spark, tables_dir, "dispense_status"), target, FIRST_RUN_AT)
    return spark.table(target).select(*STATUS_COLUMNS, "dl_load_date")


def main(argv: list[str] | None = None) -> None:
    """Job entry point: stage delivered batches of one vendor.

    python -m loadwright.plans.dispense_staging --vendor ravenrx \\
        --batch-ids 500000174,500000175 --tables /data/raw --database stg
    """
    p = argparse.ArgumentParser(description=main.__doc__)
    p.add_argument("--vendor", default=DEFAULT_VENDOR)
    p.add_argument("--batch-ids", required=True, help="comma-separated batch ids")
    p.add_argument("--tables", required=True, help="folder of the input tables")
    p.add_argument("--database", required=True, help="database of the staging tables")
    args = p.parse_args(argv)
    from loadwright.session import get_session

    spark = get_session("stage_vendor_dispense")
    db = args.database
    stage_batches(
        read_table(spark, args.tables, "dispense_feed"),
        args.vendor,
        f"{db}.dispense_stg_{args.vendor}",
        f"{db}.load_log",
        f"{db}.check_results",
        read_table(spark, args.tables, "tag_rules"),
        staging_check_rules(spark, args.tables),
        batch_ids=[int(b) for b in args.batch_ids.split(",") if b],
    )


if __name__ == "__main__":
    main()
