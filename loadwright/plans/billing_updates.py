"""Keeping the billing items current while the ERP system sends items again.

An item is identified by client, document and position (``ITEM_KEY``) and dated by its
document day ``erdat``, a text that sorts by day. Every run starts at the latest day of
the target, so a stopped or repeated run changes nothing that is already right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.extracts import append_new_rows
from loadwright.operators.loads import append_table, merge_table, quoted, record_load, table_exists
from loadwright.plans.billing import ITEM_KEY
from loadwright.plans.dispense_staging import since_high_water_mark
from loadwright.sources.tables import read_table
from loadwright.workspace import new_workspace

SECOND_HALF_YEAR = "20250701"


def merge_latest_items(source: DataFrame, target: str, quarantine: str, log_table: str) -> int:
    """One run: put the latest row of every item into ``target`` and log the rows merged.

    Exact copies count once. Different rows of one item and day contradict each other:
    all of them go to ``quarantine``, each once over all runs, and none to the target. So
    do rows with a NULL in their key, which name no item. Rows without a day are not
    taken. Returns the number of rows merged.
    """
    spark = source.sparkSession
    rows = since_high_water_mark(source.where("erdat IS NOT NULL"), target, "erdat").distinct()
    has_key = F.expr(" AND ".join(f"{k} IS NOT NULL" for k in ITEM_KEY))
    days = rows.where(has_key).groupBy(*ITEM_KEY, "erdat").agg(F.count(F.lit(1)).alias("versions"), F.first(F.struct(*rows.columns)).alias("item"))

    contradicted = days.where("versions > 1").select(*ITEM_KEY, "erdat")
    refused = rows.join(contradicted, [*ITEM_KEY, "erdat"], "left_semi").select(rows.columns).unionByName(rows.where(~has_key))
    if table_exists(spark, quarantine):
        refused = refused.subtract(spark.table(quoted(quarantine)).select(rows.columns))
    append_table(refused, quarantine)

    latest = days.where("versions = 1").groupBy(*ITEM_KEY).agg(F.max_by("item", "erdat").alias("item")).select("item.*")
    merged = merge_table(latest, target, ITEM_KEY)
    record_load(spark, log_table, target, "merge", merged)
    return merged


def billing_items_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current billing items after two runs: the first half of 2025 and what
    came before it, then everything from the target's latest day on."""
    ws = new_workspace(spark, "billing_items_incremental")
    target, quarantine, log = ws.table("billing_current"), ws.table("billing_quarantine"), ws.table("load_log")
    items = read_table(spark, tables_dir, "billing_items")
    source = items.unionByName(read_table(spark, tables_dir, "billing_changes"))
    merge_latest_items(source.where(F.col("erdat") < SECOND_HALF_YEAR), target, quarantine, log)
    merge_latest_items(source, target, quarantine, log)
    return spark.table(target).select(items.columns)


def append_billing_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append what two full extracts of the billing items bring: the items, then the same with
    all later changes, of which some are dated before the newest item."""
    ws = new_workspace(spark, "append_billing_extracts")
    target, ledger, log = ws.table("billing_extracted"), ws.table("extract_ledger"), ws.table("extract_log")
    items = read_table(spark, tables_dir, "billing_items")
    for extract in (items, items.unionByName(read_table(spark, tables_dir, "billing_changes"))):
        append_new_rows(extract, target, ledger, log, "erdat")
    return spark.table(target).select(*items.columns, "run", "below_cursor")
