"""Exactly-once micro-batch sinks for Structured Streaming.

A ``foreachBatch`` function may run again for the same epoch after a restart
(the epoch was processed but not yet committed to the checkpoint). The sinks
here make that harmless: each micro-batch is written to a folder named by its
query's id and its epoch, replacing whatever an interrupted attempt of that epoch
left there. The query's id comes from the checkpoint, so a stream that starts with a
new checkpoint adds to the table and replaces nothing.
A table is the union of its epoch folders, read with recursive file lookup so
the folder names add no column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loadwright.sources.tables import path_exists

def stream_id(spark: SparkSession) -> str:
    """Id of the streaming query whose micro-batch is being written; it belongs to the
    checkpoint and outlives restarts. Outside a stream it is 'batch'."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


def epoch_folder(base: str, epoch_id: int, stream: str) -> str:
    return f"{base.rstrip('/')}/stream_{stream}/epoch_{int(epoch_id):012d}"


def write_epoch(df: DataFrame, base: str, epoch_id: int) -> None:
    """Write one micro-batch's rows; a repeated epoch replaces its own folder."""
    df.write.mode("overwrite").parquet(epoch_folder(base, epoch_id, stream_id(df.sparkSession)))


def read_epochs(spark: SparkSession, base: str, schema: T.StructType | str) -> DataFrame:
    """All rows written so far (empty before the first micro-batch)."""
    if not path_exists(spark, base):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return reader.parquet(base)


def register_table(spark: SparkSession, table: str, base: str, schema: T.StructType) -> None:
    """Expose an epoch-folder sink as a catalog table, created once; later calls make the
    session see the files written since."""
    from loadwright.operators.loads import quoted, table_exists

    if table_exists(spark, table):
        spark.catalog.refreshTable(quoted(table))
        return
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE {quoted(table)} ({cols}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true', pathGlobFilter '*.parquet') LOCATION '{base}'"
    )
