"""Statuses as they were known at the time, for audits that must not look ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.columns import normalized
from loadwright.operators.moments import greatest_until
from loadwright.sources.tables import read_table


def dispense_status_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered row with the status of its dispense when it was dispensed and when the
    row arrived."""
    feed = read_table(spark, tables_dir, "dispense_feed").select("id", "source", "batch_id", "dispensed_at", "received_at")
    statuses = read_table(spark, tables_dir, "dispense_status")
    known = greatest_until(
        feed, "id", {"dispensed": "dispensed_at", "arrival": "received_at"}, statuses, "dispense_id", "updated_at", ["status_id", "status"]
    )
    found = [(normalized(f"{m}.status").alias(f"{m}_status"), F.col(f"{m}.status_id").alias(f"{m}_status_id")) for m in ("dispensed", "arrival")]
    return known.select(*feed.columns, *found[0], *found[1])
