"""Jobs over wide ERP billing-document items (``billing_items``).

Exact copies of an item row (equal in all 21 columns, binary byte for byte,
decimals by value) count once. Group keys are compared exactly as text.
Decimal sums stay exact; rounding is half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.sources.tables import read_table

ITEM_KEY = ["mandt", "vbeln", "posnr"]
# Kilograms per unit of the weight units that convert.
KG_PER_UNIT = {"KG": Decimal("1"), "G": Decimal("0.001"), "LB": Decimal("0.45359237")}


def billing_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "billing_items")


def weight_in_kg(weight, unit) -> F.Column:
    """Net weight converted to kilograms; NULL for other or blank units."""
    w, u = F.col(weight), F.col(unit)
    return (
        F.when(u == "KG", w)
        .when(u == "G", w / F.lit(1000))
        .when(u == "LB", w * F.lit(KG_PER_UNIT["LB"]))
    )


def billing_net_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net value, item count, weight in kg and currency of every billing
    document, exact copies counted once.

    Copies are removed by one aggregate over all columns, which spreads even a
    very large document over many tasks; the per-document aggregate then
    combines partial results before its own shuffle.
    """
    items = billing_items(spark, tables_dir).dropDuplicates()
    return items.groupBy("mandt", "vbeln", "waerk").agg(
        F.count_distinct("posnr").alias("items"),
        F.sum("netwr").cast("decimal(25,2)").alias("net_value"),
        F.round(F.sum(weight_in_kg("ntgew", "gewei")), 3).cast("decimal(25,3)").alias("gross_weight_kg"),
        (F.sum("netwr") < 0).alias("credit"),
    )


def local_value(netwr: str = "netwr", rate: str = "kursk") -> F.Column:
    """Net value in local currency: direct quotation (rate > 0) multiplies,
    indirect quotation (rate < 0) divides by the rate's magnitude, a zero rate
    gives NULL. Rounded half away from zero to 2 places."""
    n, r = F.col(netwr), F.col(rate)
    converted = F.when(r > 0, n * r).when(r < 0, n / F.abs(r))
    return F.round(converted, 2)


def billing_day(erdat: str = "erdat") -> F.Column:
    """The document day from ``YYYYMMDD`` text; NULL when it names no day."""
    s = F.col(erdat)
    return F.when(s.rlike(r"^[0-9]{8}$") & ~s.startswith("0000"), F.try_to_date(s, "yyyyMMdd"))


def billing_value_in_local_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net and local-currency value of the distinct items per client,
    document day and currency."""
    items = billing_items(spark, tables_dir).dropDuplicates()
    return items.groupBy("mandt", billing_day().alias("billing_day"), "waerk").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("netwr").cast("decimal(25,2)").alias("net_value"),
        F.sum(local_value()).cast("decimal(25,2)").alias("local_value"),
    )


def billing_duplicate_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item keys found in more than one row, telling exact copies (one distinct
    row) from conflicting rows."""
    items = billing_items(spark, tables_dir)
    copies = items.groupBy(*items.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        copies.groupBy(*ITEM_KEY)
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
        .withColumn("identical", F.col("distinct_rows") == 1)
    )
