"""Alerts on days whose deliveries do not fit the vendor's usual week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.functions.columns import utc_day, vendor_of
from loadwright.sources.tables import read_table

BASELINE_WEEKS, LEAST_WEEKS = 8, 4


def median_of(values: Column) -> Column:
    """Median of an array of numbers without NULLs; the mean of the middle two if their number is even."""
    ordered, n = F.sort_array(values), F.size(values)
    middle = lambda place: F.get(ordered, F.floor(place).cast("int")).cast("double")
    return (middle((n - 1) / 2) + middle(n / 2)) / 2


def delivery_volume_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that each vendor delivered on each day, and whether they are unusual against the
    same weekday of the eight weeks before: by more than half of their median and more than
    five times their median deviation."""
    vendor = vendor_of("source")
    feed = read_table(spark, tables_dir, "dispense_feed").where(vendor.isNotNull())
    counts = feed.groupBy(vendor.alias("vendor"), utc_day("received_at").alias("received_day")).agg(F.count(F.lit(1)).alias("rows"))
    span = counts.groupBy("vendor").agg(F.min("received_day").alias("first"), F.max("received_day").alias("last"))
    days = span.select("vendor", F.explode(F.sequence("first", "last")).alias("received_day"))
    rows = days.join(counts, ["vendor", "received_day"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)))

    # every day has a row, so the rows before a day's own weekday are the weeks before
    weekday = Window.partitionBy("vendor", F.weekday("received_day")).orderBy("received_day").rowsBetween(-BASELINE_WEEKS, -1)
    rows = rows.withColumn("weeks", F.collect_list("rows").over(weekday))
    rows = rows.withColumn("expected_rows", F.when(F.size("weeks") >= LEAST_WEEKS, median_of(F.col("weeks"))))
    apart = F.transform("weeks", lambda n: F.abs(n - F.col("expected_rows")))
    rows = rows.withColumn("deviation", F.when(F.col("expected_rows").isNotNull(), median_of(apart)))
    difference = F.abs(F.col("rows") - F.col("expected_rows"))
    unusual = (difference > F.col("expected_rows") / 2) & (difference > 5 * F.col("deviation"))
    return rows.select("vendor", "received_day", "rows", "expected_rows", "deviation", F.coalesce(unusual, F.lit(False)).alias("unusual"))
