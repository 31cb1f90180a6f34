"""Appending what is new in repeated full extracts of a table that marks no changes.

A ledger keeps a digest of every distinct row with the copies appended of it. An extract is
compared with the ledger as a multiset: of each row as many copies are new as the extract
holds beyond those known. A row that arrives late is found like any other, which a cursor
on its date would miss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.operators.loads import quoted, replace_partitions, table_exists
from loadwright.workspace import materialize

#: Copies of one row that a single task writes.
COPIES_PER_BLOCK = 100_000
DIGEST = ["digest_high", "digest_low"]


def _digest(columns: list[str]) -> list:
    """128 bits of the values of a row; equal numbers give equal digests."""
    values = [F.col(f"`{c}`") for c in columns]
    return [F.xxhash64(*values).alias(DIGEST[0]), F.xxhash64(F.lit("low"), *values).alias(DIGEST[1])]


def repeat_rows(rows: DataFrame, copies: str) -> DataFrame:
    """Each row as often as ``copies`` says; many copies of one row are dealt out over tasks."""
    block = F.sequence(F.lit(1).cast("long"), F.col(copies).cast("long"), F.lit(COPIES_PER_BLOCK).cast("long"))
    blocks = rows.withColumn("_from", F.explode(block))
    if not blocks.where("_from > 1").isEmpty():
        blocks = blocks.repartition(F.xxhash64(*(F.col(f"`{c}`") for c in rows.columns)), "_from")
    last = F.least(F.col(copies).cast("long"), F.col("_from") + (COPIES_PER_BLOCK - 1))
    return blocks.withColumn("_copy", F.explode(F.sequence("_from", last))).drop("_from", "_copy", copies)


def append_new_rows(extract: DataFrame, target: str, ledger: str, log: str, day_column: str) -> int:
    """Append the rows of ``extract`` that ``target`` lacks, with the number of the ``run`` and
    whether ``day_column`` lies below the greatest day known before (``below_cursor``).

    Nothing is changed or deleted, and a repeated extract appends nothing. The run is logged last
    (run, appended_rows, rows_below_cursor); one that was stopped before is repeated under its
    number and replaces what it had written. Returns the rows appended.
    """
    spark = extract.sparkSession
    run = 1 + (spark.table(quoted(log)).agg(F.max("run")).first()[0] or 0) if table_exists(spark, log) else 1
    counted = extract.groupBy(*_digest(extract.columns)).agg(F.count(F.lit(1)).alias("copies"), F.first(F.struct(*extract.columns)).alias("row"))
    new, newest = counted, None
    if table_exists(spark, ledger):
        known = spark.table(quoted(ledger)).where(F.col("run") < run).groupBy(*DIGEST).agg(F.sum("copies").alias("known"))
        new = counted.join(known, DIGEST, "left").withColumn("copies", F.col("copies") - F.coalesce("known", F.lit(0))).where("copies > 0")
        newest = spark.table(quoted(target)).where(F.col("run") < run).agg(F.max(day_column)).first()[0]
    new = materialize(new.select(*DIGEST, "copies", "row"))

    below = F.coalesce(F.col(day_column) < F.lit(newest), F.lit(False)) if newest is not None else F.lit(False)
    found = new.select("row.*", "copies").withColumns({"run": F.lit(run), "below_cursor": below})
    replace_partitions(repeat_rows(found, "copies"), target, ["run"])
    replace_partitions(new.select(*DIGEST, "copies", F.lit(run).alias("run")), ledger, ["run"])
    counts = found.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("appended_rows"), F.coalesce(F.sum(F.when(F.col("below_cursor"), F.col("copies"))), F.lit(0)).alias("rows_below_cursor"))
    counts = materialize(counts.withColumn("run", F.lit(run)))
    replace_partitions(counts, log, ["run"])
    return counts.first()["appended_rows"]
