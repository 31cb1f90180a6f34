"""The dispense feed as a history: what was known about each dispense, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.columns import vendor_of
from loadwright.operators.history import HOT_ROWS, versions
from loadwright.operators.loads import replace_table
from loadwright.operators.versions import latest_per_key
from loadwright.sources.tables import read_table
from loadwright.workspace import materialize, new_workspace

CONTENT = ["store_code", "dispense_type", "product_code", "quantity", "amount", "dispensed_at", "note"]


def dispense_versions(feed: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Every version of each dispense (id and vendor) with its period of validity.

    Of rows received at the same moment the one from the larger batch counts, then from the
    larger file name, then with the greater content. Copies collapse before the shuffle.
    """
    keyed = feed.where(F.col("id").isNotNull()).withColumn("vendor", vendor_of("source"))
    keys = ["id", "vendor", "received_at"]
    observed = latest_per_key(keyed.select(*keys, "batch_id", "file_name", *CONTENT), keys, ["batch_id", "file_name", *CONTENT])
    found = versions(materialize(observed.drop("batch_id", "file_name")), ["id", "vendor"], "received_at", CONTENT, hot_rows)
    return found.select(
        "id", "vendor", "version", *CONTENT[:6], "note", F.col("received_at").alias("valid_from"), "valid_to"
    )


def dispense_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history of all delivered dispenses, to read the sales data as of any moment."""
    table = new_workspace(spark, "dispense_version_history").table("dispense_history")
    replace_table(dispense_versions(read_table(spark, tables_dir, "dispense_feed")), table)
    return spark.table(table)
