"""Jobs over delivered CSV rows (``csv_batch_rows``: one row per CSV line, with
the delivered file's ``batch_id``, ``file_name`` and arrival time).

A date field is valid when, trimmed, it is ``YYYY-MM-DD`` or ``DD/MM/YYYY`` in
digits and names a real calendar day.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.columns import parsed_date
from loadwright.operators.audit import ingest_audited, ingest_audited_backfill
from loadwright.operators.loads import merge_table, quoted, replace_table, table_exists
from loadwright.operators.versions import latest_per_key
from loadwright.plans.dispense_reports import takes_several_values
from loadwright.sources.tables import read_table
from loadwright.workspace import new_workspace

CSV_COLUMNS = ["id", "name", "date", "amount", "category", "note", "batch_id", "file_name", "received_at"]
CONTENT_COLUMNS = ["name", "date", "amount", "category", "note"]
DELIVERY_ORDER = ["received_at", "batch_id", "file_name"]
# Files received before this instant were delivered without the note column.
NOTE_COLUMN_SINCE = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_batch_rows")


def checked_rows(rows: DataFrame) -> DataFrame:
    """Every row with its parsed date and the rules it fails, in order:
    missing_id, bad_date, missing_amount."""
    with_date = rows.withColumn("parsed_date", parsed_date("date"))
    reasons = F.array_compact(
        F.array(
            F.when(F.col("id").isNull(), F.lit("missing_id")),
            F.when(F.col("parsed_date").isNull(), F.lit("bad_date")),
            F.when(F.col("amount").isNull(), F.lit("missing_amount")),
        )
    )
    return with_date.withColumn("reasons", reasons)


def quarantine_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split delivered rows into a clean table and a quarantine table with
    reasons; together they hold every row once."""
    from pyspark import StorageLevel

    checked = checked_rows(csv_rows(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    ws = new_workspace(spark, "quarantine_csv_rows")
    clean, quarantine = ws.table("csv_clean"), ws.table("csv_quarantine")
    try:
        replace_table(checked.where(F.size("reasons") == 0), clean)
        replace_table(checked.where(F.size("reasons") > 0), quarantine)
    finally:
        checked.unpersist()
    return spark.table(clean).unionByName(spark.table(quarantine))


def csv_batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: rows, missing ids, distinct ids, invalid dates,
    amount total and arrival span."""
    rows = csv_rows(spark, tables_dir)
    return rows.groupBy("batch_id").agg(
        F.min("file_name").alias("file_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(parsed_date("date").isNull()).alias("invalid_dates"),
        F.sum("amount").alias("total_amount"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def resent_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row ids delivered in more than one file, and whether their content
    changed between deliveries."""
    rows = csv_rows(spark, tables_dir).where(F.col("id").isNotNull())
    changed = None
    for c in CONTENT_COLUMNS:
        changed = takes_several_values(c) if changed is None else changed | takes_several_values(c)
    return (
        rows.groupBy("id")
        .agg(
            F.size(F.collect_set("batch_id")).cast("bigint").alias("batches"),
            F.count(F.lit(1)).alias("rows"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            changed.alias("content_changed"),
        )
        .where(F.col("batches") >= 2)
    )


def schema_drift_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each column first carried values, and in how many files it did.

    One aggregate reduces the rows to one row per file with a flag per column;
    the per-column summary then runs over that small table.
    """
    columns = ["id", "name", "date", "amount", "category", "note"]
    per_batch = csv_rows(spark, tables_dir).groupBy("batch_id").agg(
        F.min("received_at").alias("t"), *[(F.count(c) > 0).alias(f"has_{c}") for c in columns]
    )
    stacked = per_batch.select(
        "batch_id",
        "t",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"has_{c}").alias("carried")) for c in columns])
        ).alias("p"),
    ).select("batch_id", "t", "p.*")
    first = F.min(F.when(F.col("carried"), F.struct(F.col("t"), F.col("batch_id"))))
    return (
        stacked.groupBy("column_name")
        .agg(first.alias("first"), F.count_if("carried").alias("batches_with_values"), F.count(F.lit(1)).alias("batches"))
        .select(
            "column_name",
            F.col("first.batch_id").alias("first_batch_id"),
            F.col("first.t").alias("first_received_at"),
            "batches_with_values",
            "batches",
        )
    )


def delivered_columns(batch: DataFrame, target: str | None = None, optional: tuple[str, ...] = ("note",)) -> DataFrame:
    """Drop the ``optional`` columns a delivery does not carry: those with no value in
    any of its rows, unless the target already has them."""
    spark = batch.sparkSession
    existing = set()
    if target is not None and table_exists(spark, target):
        existing = {c.lower() for c in spark.table(quoted(target)).columns}
    doubtful = [c for c in batch.columns if c in optional and c.lower() not in existing]
    filled = batch.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in doubtful]).first() if doubtful else {}
    keep = [c for c in batch.columns if c not in doubtful or filled[c] > 0]
    return batch.select(*[F.col(f"`{c}`") for c in keep])


def upsert_latest(batch: DataFrame, target: str, key: str = "id") -> int:
    """One merge run: reduce the batch to its latest row per non-NULL key,
    keep NULL-key rows as they are, and upsert into the target by key."""
    keyed = latest_per_key(batch.where(F.col(key).isNotNull()), [key], DELIVERY_ORDER)
    reduced = keyed.unionByName(batch.where(F.col(key).isNull()))
    return merge_table(reduced, target, [key])


def merge_csv_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the latest CSV row per id by upserting two delivery runs: files
    received before 2025-07-01 (without the note column), then the rest."""
    rows = csv_rows(spark, tables_dir)
    target = new_workspace(spark, "merge_csv_latest").table("csv_latest")
    cutoff = F.lit(NOTE_COLUMN_SINCE)
    for run in (rows.where(F.col("received_at") < cutoff), rows.where(F.col("received_at") >= cutoff)):
        upsert_latest(delivered_columns(run, target), target)
    merged = spark.table(target)
    absent = {c: F.lit(None).cast(rows.schema[c].dataType) for c in CSV_COLUMNS if c not in merged.columns}
    return merged.withColumns(absent).select(*CSV_COLUMNS)


# --------------------------------------------------------------------------- audited ingest

RUN_NAME = "manual_dag"
SCHEMA_NAME = "raw_finance_ledger"
MODEL_NAME = "csv_ingest"


def ingest_csv_audited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every delivered file as one audited run into a stamped target and
    return the audit table (one row per run).

    The runs are replayed set-wise (``ingest_audited_backfill``): stamped
    rows go to the target in two appends, before and after files had the note column, and each run's audit counts are
    derived from the per-file table, exactly as file-by-file runs would record
    them. ``main`` runs a single file.
    """
    ws = new_workspace(spark, "ingest_csv_audited")
    target, audit = ws.table(f"{SCHEMA_NAME}__{MODEL_NAME}"), ws.table("dq_audit")
    ingest_audited_backfill(
        csv_rows(spark, tables_dir), "batch_id", "received_at", target, audit, RUN_NAME, SCHEMA_NAME, MODEL_NAME,
        columns_since={"note": NOTE_COLUMN_SINCE},
    )
    return spark.table(audit)


def main(argv: list[str] | None = None) -> None:
    """Job entry point: ingest one delivered CSV file with an audit row.

    python -m loadwright.plans.csv_batches --run-name manual_dag \\
        --schema raw_finance_ledger --batch s3://bucket/file.csv \\
        --target db.csv_ingest --audit-table db.dq_audit
    """
    p = argparse.ArgumentParser(description=main.__doc__)
    p.add_argument("--run-name", required=True)
    p.add_argument("--schema", required=True)
    p.add_argument("--batch", required=True, help="path of the delivered CSV file")
    p.add_argument("--target", required=True)
    p.add_argument("--audit-table", required=True)
    p.add_argument("--model", default=MODEL_NAME)
    p.add_argument("--at", help="load time (ISO-8601); defaults to now")
    args = p.parse_args(argv)
    from loadwright.session import get_session
    from loadwright.sources.files import read_csv

    spark = get_session("ingest_csv_audited")
    at = dt.datetime.fromisoformat(args.at) if args.at else dt.datetime.now(dt.timezone.utc)
    batch = delivered_columns(read_csv(spark, args.batch), args.target)
    ingest_audited(batch, args.target, args.audit_table, args.run_name, args.schema, args.model, at)


if __name__ == "__main__":
    main()
