"""Reports that hold the delivered dispense files against the log of staging loads.

A load in ``staging_loads`` is completed when it has a ``committed_at``, else it
failed. Rows without a ``batch_id`` name no file; they are reported together,
under NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.functions.columns import MICROS_PER_HOUR, vendor_of
from loadwright.sources.tables import read_table

MICROS_PER_MINUTE = 60_000_000


def reconcile_staging_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file that was delivered or loaded, with its rows, its loads and
    what is wrong with them: never loaded, loaded again, incomplete or surplus."""
    delivered = read_table(spark, tables_dir, "dispense_feed").groupBy("batch_id").agg(F.count(F.lit(1)).alias("delivered_rows"))
    completed = F.col("committed_at").isNotNull()
    loads = read_table(spark, tables_dir, "staging_loads").groupBy("batch_id").agg(
        F.count_if(completed).alias("completed_loads"),
        F.count_if(~completed).alias("failed_loads"),
        F.sum(F.when(completed, F.col("added_rows"))).alias("staged_rows"),
    )
    counts = ["delivered_rows", "completed_loads", "failed_loads", "staged_rows"]
    files = delivered.unionByName(loads, allowMissingColumns=True).groupBy("batch_id").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts)
    )
    outcome = (
        F.when(F.col("delivered_rows") == 0, "not_delivered")
        .when(F.col("completed_loads") == 0, "not_loaded")
        .when(F.col("completed_loads") > 1, "loaded_again")
        .when(F.col("staged_rows") < F.col("delivered_rows"), "incomplete")
        .when(F.col("staged_rows") > F.col("delivered_rows"), "surplus")
        .otherwise("ok")
    )
    return files.select("batch_id", *counts, outcome.alias("outcome"))


def load_freshness_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from dispensing to the first completed load of the row's file, per vendor.

    The median is exact. Rows are counted by minute first, so that only those of
    the minutes around the middle are sorted, however many a vendor has.
    """
    loads = read_table(spark, tables_dir, "staging_loads").where("committed_at IS NOT NULL")
    first_loads = loads.groupBy("batch_id").agg(F.min("committed_at").alias("loaded_at"))
    feed = read_table(spark, tables_dir, "dispense_feed").select("batch_id", "dispensed_at", vendor_of().alias("vendor"))
    lag = F.unix_micros("loaded_at") - F.unix_micros("dispensed_at")
    rows = feed.join(first_loads, "batch_id", "left").select("vendor", "loaded_at", lag.alias("lag"))
    rows = rows.withColumn("minute", F.floor(F.col("lag") / MICROS_PER_MINUTE))

    minutes = rows.groupBy("vendor", "minute").agg(
        F.count(F.lit(1)).alias("rows"), F.count("loaded_at").alias("staged"), F.count("lag").alias("n"),
        F.sum("lag").alias("total"), F.max("lag").alias("longest"),
    )
    vendors = minutes.groupBy("vendor").agg(
        F.sum("rows").alias("rows"),
        F.sum("staged").alias("staged_rows"),
        (F.sum(F.col("total").cast("double")) / F.nullif(F.sum("n"), F.lit(0)) / MICROS_PER_HOUR).alias("mean_hours"),
        (F.max("longest") / MICROS_PER_HOUR).alias("max_hours"),
    )

    by_vendor = Window.partitionBy("vendor")
    up_to = F.sum("n").over(by_vendor.orderBy("minute"))
    middle = minutes.where("n > 0").withColumn("up_to", up_to).withColumn("all", F.sum("n").over(by_vendor))
    middle = middle.selectExpr("vendor AS v", "minute AS m", "up_to", "up_to - n AS before", "(all + 1) DIV 2 AS low", "all DIV 2 + 1 AS high")
    middle = middle.where("up_to >= low AND before < high")
    near = rows.join(middle, F.col("vendor").eqNullSafe(F.col("v")) & (F.col("minute") == F.col("m")))
    place = F.col("before") + F.row_number().over(Window.partitionBy("vendor", "minute").orderBy("lag"))
    medians = near.withColumn("place", place).where("place BETWEEN low AND high").groupBy(F.col("vendor").alias("v")).agg(
        (F.avg("lag") / MICROS_PER_HOUR).alias("median_hours")
    )
    return vendors.join(medians, F.col("vendor").eqNullSafe(F.col("v")), "left").select(
        "vendor", "rows", "staged_rows", "mean_hours", "median_hours", "max_hours"
    )
