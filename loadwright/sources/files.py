"""File sources: headed CSV and JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.functions.nested import as_type, with_mixed_numbers
from loadwright.operators.loads import replace_table


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, multi_line: bool = False) -> DataFrame:
    """Scan headed CSV files.

    With a schema the values are parsed to the declared types; without one the
    types are inferred from the values and integral columns are widened to
    bigint, so the type of a key does not change with the batch. Text keeps
    its spaces; an empty field reads as NULL. With ``multi_line`` quoted values may span lines,
    but then each file is read by one task.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = reader.option("inferSchema", True).csv(path)
    widened = [
        df[f"`{f.name}`"].cast("bigint").alias(f.name)
        if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType))
        else df[f"`{f.name}`"]
        for f in df.schema.fields
    ]
    return df.select(*widened)


def load_seed(
    spark: SparkSession, path: str, table: str, schema: T.StructType | str | None = None, multi_line: bool = False
) -> int:
    """Load a headed CSV export as a typed table, replacing what it held.

    Loading the same files twice leaves the same table. Texts that hold line breaks need
    ``multi_line``. Returns rows loaded.
    """
    return replace_table(read_csv(spark, path, schema, multi_line), table)


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Scan JSON documents (one object or array per file), keeping nesting."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def blank_text_as_null(df: DataFrame) -> DataFrame:
    """Read empty text fields as NULL, as a CSV writer without quoting would."""
    cols = [
        F.when(F.col(f"`{f.name}`") == "", F.lit(None)).otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)


def refresh_from_csv(spark: SparkSession, path: str, table: str, multi_line: bool = False) -> int:
    """Replace ``table`` with the rows of headed CSV files, types inferred from
    the values; empty text reads as NULL. Texts that hold line breaks need
    ``multi_line``. Returns rows loaded."""
    return replace_table(blank_text_as_null(read_csv(spark, path, multi_line=multi_line)), table)


def refresh_from_json(spark: SparkSession, path: str, table: str, expected: T.StructType) -> int:
    """Replace ``table`` with the documents of JSON files, each holding one document or an
    array of them, over any number of lines.

    The fields are found in the files, all of them together, so the result does not depend
    on how documents are spread over files. The ``expected`` fields come first and have their
    types whatever the files hold (``functions.nested.as_type``); further fields follow as
    they were found. A file that is not JSON stops the load, and the table keeps its rows.
    Returns documents loaded.
    """
    reader = spark.read.option("multiLine", True).option("mode", "FAILFAST")
    fields = reader.json(path).schema
    found = reader.schema(with_mixed_numbers(fields, expected)).json(path)
    there = {f.name.lower(): f for f in found.schema.fields}
    columns = []
    for f in expected.fields:
        source = there.pop(f.name.lower(), None)
        columns.append((as_type(found[source.name], source.dataType, f.dataType) if source else F.lit(None).cast(f.dataType)).alias(f.name))
    return replace_table(found.select(*columns, *(found[f"`{f.name}`"] for f in there.values())), table)
