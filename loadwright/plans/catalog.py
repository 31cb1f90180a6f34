"""Jobs over table catalogs and classification tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.audit import schema_domain, schema_vendor
from loadwright.operators import tags
from loadwright.sources.tables import read_table, table_path
from loadwright.workspace import new_workspace

# Input tables that classification rules may name.
CLASSIFIABLE_TABLES = [
    "dispense_feed",
    "dispense_status",
    "catalog_tables",
    "people_a",
    "people_b",
    "billing_items",
    "csv_batch_rows",
]


def catalog_tables_by_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remote tables per catalog, schema and type, with the domain and vendor
    read from the schema name (``layer_domain_vendor``)."""
    cat = read_table(spark, tables_dir, "catalog_tables")
    return cat.groupBy("table_catalog", "table_schema", "table_type").agg(F.count(F.lit(1)).alias("tables")).select(
        "table_catalog",
        "table_schema",
        "table_type",
        schema_domain("table_schema").alias("domain"),
        schema_vendor("table_schema").alias("vendor"),
        "tables",
    )


def column_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the input tables in the catalog, attach the classification
    tags of ``tag_rules`` to them and their columns, and list every column's
    effective tag as read back from the catalog.

    Only tables named by a rule are registered; rules naming unknown tables or
    columns are ignored. The tables are registered as external tables over
    their files, so tagging writes no data.
    """
    rules = read_table(spark, tables_dir, "tag_rules")
    named = {r["table_name"] for r in tags.classification_rules(rules).select("table_name").distinct().collect()}
    ws = new_workspace(spark, "column_tags")
    results = []
    for name in CLASSIFIABLE_TABLES:
        if name not in named:
            continue
        table = ws.table(name)
        spark.catalog.createTable(table.replace("`", ""), path=table_path(tables_dir, name), source="parquet")
        tags.apply_rules(spark, table, rules, name)
        results.append(tags.column_tags(spark, table, table_name=name))
    if not results:
        return spark.createDataFrame([], tags.COLUMN_TAGS_SCHEMA)
    out = results[0]
    for df in results[1:]:
        out = out.unionByName(df)
    return out
