"""Audit rows for loads: how many rows a batch brought, next to how many rows
the target already held for the same day.

An audit row only records; it never compares or blocks. The target is counted
before the batch is written, so the count reflects what earlier runs of the
same day loaded (0 when the target does not exist yet).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.functions.columns import col_, utc_day
from loadwright.operators.loads import append_table, quoted, table_exists
from loadwright.workspace import materialize

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("dag_name", T.StringType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("source_count", T.LongType()),
        T.StructField("target_table_name", T.StringType()),
        T.StructField("audit_datetime", T.TimestampType()),
        T.StructField("target_count", T.LongType()),
    ]
)
LOAD_STAMP = "dl_load_date"


def schema_domain(schema_name) -> Column:
    """Second '_'-separated part of a schema name ('' when there is none)."""
    return F.split_part(col_(schema_name), F.lit("_"), F.lit(2))


def schema_vendor(schema_name) -> Column:
    """Last '_'-separated part of a schema name (the whole name without '_')."""
    return F.split_part(col_(schema_name), F.lit("_"), F.lit(-1))


def audit_names(schema_name: str) -> tuple[str, str]:
    """(domain, vendor) of a schema name given as a run parameter."""
    parts = schema_name.split("_")
    return (parts[1] if len(parts) > 1 else ""), parts[-1]


def with_load_time(df: DataFrame, at: dt.datetime | None = None, column: str = LOAD_STAMP) -> DataFrame:
    """Stamp every row of a batch with one load time (the run clock, or ``at``
    for repeatable runs)."""
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(column, stamp)


def loaded_on(df: DataFrame, day: dt.date, column: str = LOAD_STAMP) -> DataFrame:
    """Rows loaded on one UTC calendar day, as a half-open range on the stamp so
    the filter reaches the scan."""
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    return df.where((F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end)))


def count_loaded_on(spark: SparkSession, table: str, day: dt.date, column: str = LOAD_STAMP) -> int:
    """Target rows stamped on ``day``; 0 when the table does not exist."""
    if not table_exists(spark, table):
        return 0
    return loaded_on(spark.table(quoted(table)), day, column).count()


def audit_row(
    spark: SparkSession,
    run_name: str,
    schema_name: str,
    model_name: str,
    source_count: int,
    at: dt.datetime,
    target_count: int,
) -> DataFrame:
    _, vendor = audit_names(schema_name)
    row = [(run_name, vendor, model_name, int(source_count), f"{schema_name}.{model_name}", at, int(target_count))]
    return spark.createDataFrame(row, AUDIT_SCHEMA)


def ingest_audited(
    batch: DataFrame,
    target: str,
    audit_table: str,
    run_name: str,
    schema_name: str,
    model_name: str,
    at: dt.datetime,
) -> tuple[int, int]:
    """One audited run: stamp the batch, count the target's rows of the day,
    append the batch (adding new columns), then append the audit row.

    Returns (source_count, target_count).
    """
    spark = batch.sparkSession
    at = at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)
    target_count = count_loaded_on(spark, target, at.astimezone(dt.timezone.utc).date())
    source_count = append_table(with_load_time(batch, at), target)
    append_table(audit_row(spark, run_name, schema_name, model_name, source_count, at, target_count), audit_table)
    return source_count, target_count


def ingest_audited_backfill(
    rows: DataFrame,
    batch_column: str,
    at_column: str,
    target: str,
    audit_table: str,
    run_name: str,
    schema_name: str,
    model_name: str,
    columns_since: dict[str, dt.datetime] | None = None,
) -> None:
    """Many audited runs at once, with the same result as running
    ``ingest_audited`` batch after batch.

    Each batch's load time is the greatest ``at_column`` of its rows; runs are
    taken in order of that time, ties by batch. A run's target count is what
    the target held for its day before it: rows stamped that day before the
    backfill, plus the rows of earlier runs of the same day - a running sum
    over the one-row-per-batch table, computed by a window. All stamped rows
    are then appended in one write and all audit rows in another. Columns that
    files only have from some time on (``columns_since``) start a write of their own,
    so the target gets them when they first appear.
    """
    spark = rows.sparkSession
    _, vendor = audit_names(schema_name)
    batches = rows.groupBy(batch_column).agg(
        F.max(at_column).alias("at"), F.count(F.lit(1)).alias("source_count")
    ).withColumn("day", utc_day("at"))
    if table_exists(spark, target):
        existing = (
            spark.table(quoted(target))
            .groupBy(utc_day(LOAD_STAMP).alias("day"))
            .agg(F.count(F.lit(1)).alias("already"))
        )
        batches = batches.join(existing, "day", "left")
    else:
        batches = batches.withColumn("already", F.lit(None).cast("bigint"))
    earlier = Window.partitionBy("day").orderBy("at", batch_column).rowsBetween(Window.unboundedPreceding, -1)
    audit = batches.select(
        F.col(batch_column),
        F.lit(run_name).alias("dag_name"),
        F.lit(vendor).alias("vendor"),
        F.lit(model_name).alias("model_name"),
        F.col("source_count"),
        F.lit(f"{schema_name}.{model_name}").alias("target_table_name"),
        F.col("at").alias("audit_datetime"),
        (F.coalesce(F.col("already"), F.lit(0)) + F.coalesce(F.sum("source_count").over(earlier), F.lit(0)))
        .cast("bigint")
        .alias("target_count"),
    )
    # the audit reads the target as it was: fix it before the target changes
    audit = materialize(audit)
    stamps = audit.select(batch_column, F.col("audit_datetime").alias(LOAD_STAMP))
    stamped = rows.join(stamps, batch_column, "inner").select(*rows.columns, LOAD_STAMP)
    later = sorted((columns_since or {}).items(), key=lambda c: c[1])
    stamp = F.col(LOAD_STAMP)
    for number in range(len(later) + 1):
        part = stamped.drop(*(c for c, _ in later[number:]))
        if number:
            part = part.where(stamp >= F.lit(later[number - 1][1]))
        if number < len(later):
            part = part.where(stamp < F.lit(later[number][1]))
        append_table(part, target)
    append_table(audit.drop(batch_column), audit_table)
