"""Classification that follows columns from their source tables into the sales fact.

The tags of a source column are put into its metadata. Spark hands metadata on through joins
and unions and stores it with the written table, so the fact's columns tell where they come
from and how their source is classified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.loads import replace_table
from loadwright.operators.tags import CLASSIFICATION, classification_rules, column_tags, tag_columns, tag_table
from loadwright.plans.dispense_reports import enrich
from loadwright.sources.tables import read_table
from loadwright.workspace import new_workspace

#: Classifications from the weakest to the strongest.
STRENGTH = ["public", "sensitive", "restricted"]
FACT = "sales_fact"


def strongest_tags(rules: DataFrame, table: str) -> dict[str | None, str]:
    """The strongest classification that the rules give a table (under None) and its columns."""
    # a few rules for each table
    rows = classification_rules(rules).where((F.col("table_name") == table) & F.col("value").isin(STRENGTH)).collect()
    tags: dict[str | None, str] = {}
    for r in sorted(rows, key=lambda r: STRENGTH.index(r["value"])):
        tags[r["column_name"]] = r["value"]
    return tags


def with_origin(df: DataFrame, table: str, rules: DataFrame) -> DataFrame:
    """Note in each column's metadata its ``source_table``, and its own tag and its table's."""
    tags = strongest_tags(rules, table)
    for c in df.columns:
        known = {"source_table": table, "column_tag": tags.get(c), "table_tag": tags.get(None)}
        df = df.withMetadata(c, {k: v for k, v in known.items() if v})
    return df


def classify_fact(fact: DataFrame, table: str, rules: DataFrame) -> None:
    """Write the fact and tag it: a column by its own rule, else by its source column's tag;
    what is left has the fact's own tag. A tag of a whole source table is not handed on."""
    spark, own = fact.sparkSession, strongest_tags(rules, FACT)
    replace_table(fact, table)
    if None in own:
        tag_table(spark, table, {CLASSIFICATION: own[None]})
    tags = {f.name: own.get(f.name) or f.metadata.get("column_tag") for f in fact.schema.fields}
    tag_columns(spark, table, {c: {CLASSIFICATION: tag} for c, tag in tags.items() if tag})


def tag_lineage(spark: SparkSession, table: str) -> DataFrame:
    """For every column of a stored fact its source, the classification there and here, and
    whether it is ``weaker`` here."""
    strength = lambda tag: STRENGTH.index(tag) if tag in STRENGTH else -1
    here = {r["column_name"]: r["classification"] for r in column_tags(spark, table).collect()}
    rows = []
    for f in spark.table(table).schema.fields:
        source = f.metadata.get("column_tag") or f.metadata.get("table_tag")
        rows.append((f.name, f.metadata.get("source_table"), source, here[f.name], strength(source) > strength(here[f.name])))
    return spark.createDataFrame(rows, "column_name string, source_table string, source_classification string, classification string, weaker boolean")


def sales_fact_tag_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the sales fact with the tags of its sources and report where it is classified more
    weakly than they are."""
    rules = read_table(spark, tables_dir, "tag_rules")
    feed, statuses = (with_origin(read_table(spark, tables_dir, t), t, rules) for t in ("dispense_feed", "dispense_status"))
    table = new_workspace(spark, "sales_fact_tag_lineage").table(FACT)
    classify_fact(enrich(feed, statuses, "id", "dispense_id"), table, rules)
    return tag_lineage(spark, table)
