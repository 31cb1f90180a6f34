"""The whole sales load into named tables that live on from run to run.

A refresh appends the delivered feed rows to one staging table for each vendor and the
delivered statuses to theirs, then rebuilds the fact from all that is staged, and logs every
table it loaded. A later refresh finds the tables by name and extends them.

All vendors are staged by a single write, which deals the rows out to a folder for each
vendor; a vendor's table is its folder. Each run's rows are a partition of their own, so a
run that was stopped is simply repeated: it replaces what it had written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.columns import vendor_of
from loadwright.operators.loads import create_table, evolve_schema, quoted, replace_partitions, table_exists
from loadwright.plans.dispense_reports import build_fact
from loadwright.sources.tables import path_exists, read_table
from loadwright.workspace import new_workspace

STAGING = "dispense_stg_"
#: Partition of the vendor tables' common folder: the table that a row belongs to.
TABLE = "staging_table"
LOG_SCHEMA = "run int, table_name string, mode string, added_rows bigint, total_rows bigint"
#: The second run of the job starts with rows of this day.
SECOND_DELIVERY = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def staging_name(vendor: Column) -> Column:
    """Catalog name of a vendor's staging table. Characters that a name cannot hold are
    replaced, and a digest then keeps such vendors apart."""
    plain = F.regexp_replace(vendor, "[^a-z0-9_]", "_")
    return F.concat(F.lit(STAGING), F.when(plain == vendor, vendor).otherwise(F.concat(plain, F.lit("_"), F.substring(F.md5(vendor), 1, 8))))


def _folder(spark: SparkSession, database: str) -> str:
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/vendor_staging"


def stage_vendors(feed: DataFrame, database: str, run: int) -> DataFrame:
    """Append feed rows to their vendors' staging tables; rows without a vendor are left out.
    Returns the log rows: one for each table that got rows in this run."""
    spark, folder = feed.sparkSession, _folder(feed.sparkSession, database)
    vendor = vendor_of("source")
    dealt = feed.where(vendor.isNotNull()).withColumn(TABLE, staging_name(vendor)).withColumn("run", F.lit(run))
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(TABLE, "run").parquet(folder)
    if not path_exists(spark, folder):
        return spark.createDataFrame([], LOG_SCHEMA)
    staged = spark.read.schema(dealt.schema).parquet(folder)
    now = F.col("run") == run
    tables = staged.groupBy(TABLE).agg(
        F.min(vendor).alias("vendor"), F.count_if(now).alias("added_rows"), F.count(F.lit(1)).alias("total_rows")
    ).where("added_rows > 0").collect()  # one row for each vendor
    for t in tables:
        name = f"{database}.{t[TABLE]}"
        create_table(spark, name, dealt.drop(TABLE).schema, ["run"], f"{folder}/{TABLE}={t[TABLE]}")
        evolve_schema(feed, name)
        spark.catalog.refreshTable(quoted(name))
    rows = [(run, STAGING + t["vendor"], "append", t["added_rows"], t["total_rows"]) for t in tables]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def stage_statuses(statuses: DataFrame, database: str, run: int) -> DataFrame:
    """Append status rows to their staging table. Returns its log row, if it got rows."""
    spark, table = statuses.sparkSession, f"{database}.status_stg"
    replace_partitions(statuses.withColumn("run", F.lit(run)), table, ["run"])
    counts = spark.table(quoted(table)).agg(F.count_if(F.col("run") == run).alias("added_rows"), F.count(F.lit(1)).alias("total_rows"))
    return counts.where("added_rows > 0").select(
        F.lit(run).alias("run"), F.lit("status_stg").alias("table_name"), F.lit("append").alias("mode"), "added_rows", "total_rows"
    )


def vendor_tables(spark: SparkSession, database: str) -> list[DataFrame]:
    """The staging tables of all vendors, without the number of the run."""
    names = spark.sql(f"SHOW TABLES IN `{database}` LIKE '{STAGING}*'").collect()
    return [spark.table(quoted(f"{database}.{r['tableName']}")).drop("run") for r in names]


def refresh_mart(feed: DataFrame, statuses: DataFrame, database: str) -> int:
    """Load one delivery: stage it, rebuild the fact ``sales_fact`` and log the loads in
    ``load_history``, each after its write. The fact is rebuilt last, so a run is finished
    once its fact is logged; one that is not is repeated under its old number, with the same
    delivery. Returns the number of the run."""
    spark, log = feed.sparkSession, f"{database}.load_history"
    finished = None
    if table_exists(spark, log):
        finished = spark.table(quoted(log)).where("table_name = 'sales_fact'").agg(F.max("run")).first()[0]
    run = (finished or 0) + 1

    def record(loads: DataFrame) -> None:
        replace_partitions(loads, log, ["run", "table_name"])

    record(stage_vendors(feed, database, run))
    record(stage_statuses(statuses, database, run))
    feeds = vendor_tables(spark, database) or [feed.where(F.lit(False))]
    rows = build_fact(feeds, spark.table(quoted(f"{database}.status_stg")).drop("run"), f"{database}.sales_fact")
    record(spark.createDataFrame([(run, "sales_fact", "replace", rows, rows)], LOG_SCHEMA))
    return run


def refresh_sales_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the sales mart with two deliveries, the rows before July 2025 and the rest, and
    return the log: the rows that each run added to each table, and those it held then."""
    database = new_workspace(spark, "sales_mart").database
    feed, statuses = read_table(spark, tables_dir, "dispense_feed"), read_table(spark, tables_dir, "dispense_status")
    border = F.lit(SECOND_DELIVERY)
    for delivered in (lambda at: F.col(at) < border, lambda at: F.col(at) >= border):
        refresh_mart(feed.where(delivered("received_at")), statuses.where(delivered("updated_at")), database)
    return spark.table(quoted(f"{database}.load_history")).select("run", "table_name", "mode", "added_rows", "total_rows")
