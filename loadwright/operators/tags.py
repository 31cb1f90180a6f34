"""Classification tags on tables and columns.

Tags are key/value labels (for the key ``classification``: public, sensitive
or restricted). They are stored as table properties, so they survive the
staging swap of a refresh or merge and show on any later read of the catalog:

* ``tag.<key>``                 - the table's tag
* ``tag.<key>.column.<column>`` - a column's own tag

A column's effective tag is its own tag, else the table's tag. Tags are labels,
not access control.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.functions.columns import normalized
from loadwright.operators.loads import quoted, set_table_properties, table_properties

CLASSIFICATION = "classification"

COLUMN_TAGS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("classification", T.StringType()),
        T.StructField("tag_level", T.StringType()),
    ]
)


def table_tag_key(key: str) -> str:
    return f"tag.{key}"


def column_tag_key(key: str, column: str) -> str:
    return f"tag.{key}.column.{column}"


def tag_table(spark: SparkSession, table: str, tags: Mapping[str, str]) -> None:
    """Attach table-level tags."""
    set_table_properties(spark, table, {table_tag_key(k): v for k, v in tags.items()})


def tag_columns(spark: SparkSession, table: str, tags: Mapping[str, Mapping[str, str]]) -> None:
    """Attach column tags: ``{column: {key: value}}``. Unknown columns are skipped."""
    columns = {f.name for f in spark.table(quoted(table)).schema.fields}
    props = {
        column_tag_key(k, col): v
        for col, kv in tags.items()
        if col in columns
        for k, v in kv.items()
    }
    set_table_properties(spark, table, props)


def classification_rules(rules: DataFrame, key: str = CLASSIFICATION) -> DataFrame:
    """Normalise tag rules of one key: values trimmed and lower-cased, repeats
    removed. Columns: table_name, column_name (NULL for the table), value."""
    return (
        rules.where(F.col("tag_key") == key)
        .select("table_name", "column_name", normalized("tag_value").alias("value"))
        .dropDuplicates()
    )


def rules_for_table(rules: DataFrame, table_name: str, key: str = CLASSIFICATION):
    """Resolve the rules of one table to ``(table_value, {column: value})``.

    The rule set is configuration (a handful of rows per table), so it is
    brought to the driver to issue the catalog statements.
    """
    picked = (
        classification_rules(rules, key)
        .where(F.col("table_name") == table_name)
        .groupBy("column_name")
        .agg(F.max("value").alias("value"))
        .collect()
    )
    table_value = next((r["value"] for r in picked if r["column_name"] is None), None)
    columns = {r["column_name"]: r["value"] for r in picked if r["column_name"] is not None}
    return table_value, columns


def apply_rules(spark: SparkSession, table: str, rules: DataFrame, rule_table_name: str, key: str = CLASSIFICATION) -> None:
    """Tag a stored table and its columns from the rules naming ``rule_table_name``."""
    table_value, columns = rules_for_table(rules, rule_table_name, key)
    if table_value is not None:
        tag_table(spark, table, {key: table_value})
    tag_columns(spark, table, {c: {key: v} for c, v in columns.items()})


def column_tags(spark: SparkSession, table: str, table_name: str | None = None, key: str = CLASSIFICATION) -> DataFrame:
    """Effective tag of every column of a stored table, read from the catalog.

    Columns: table_name, column_name, classification, tag_level ('column',
    'table' or NULL).
    """
    props = table_properties(spark, table)
    table_value = props.get(table_tag_key(key))
    rows = []
    for field in spark.table(quoted(table)).schema.fields:
        own = props.get(column_tag_key(key, field.name))
        if own is not None:
            rows.append((table_name or table, field.name, own, "column"))
        elif table_value is not None:
            rows.append((table_name or table, field.name, table_value, "table"))
        else:
            rows.append((table_name or table, field.name, None, None))
    return spark.createDataFrame(rows, COLUMN_TAGS_SCHEMA)
