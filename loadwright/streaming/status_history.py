"""An append-only status history from a stream, with the current statuses alongside.

Every arriving row is appended to the history unchanged. It is late when a row of its
dispense that ranks above it came in an earlier micro-batch. What earlier micro-batches
brought is kept as small changes: the rows with which a micro-batch raised the top-ranked
row of a dispense. Every few epochs the changes are put together, so a micro-batch reads one
such table and few changes, however long the stream has run.

All folders are named by stream and epoch. A micro-batch that is repeated after a stop reads
what came before its own epoch and replaces what it had written, so nothing is counted
twice and no row is late because of itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.operators.loads import quoted, replace_table
from loadwright.operators.versions import latest_per_key
from loadwright.plans.dispense_reports import STATUS_COLUMNS, STATUS_ORDER, enrich
from loadwright.sources.tables import path_exists
from loadwright.streaming.jobs import arriving, run
from loadwright.streaming.sinks import epoch_folder, read_epochs, stream_id, write_epoch

#: Epochs after which the changes are put together.
EPOCHS_TOGETHER = 20
STATUS_SCHEMA = "dispense_id bigint, status string, status_id int, status_date date, updated_at timestamp"
TOP_SCHEMA = "dispense_id bigint, updated_at timestamp, status_id int, status string"


def _top_rows(rows: DataFrame) -> DataFrame:
    """The highest-ranked row of every dispense."""
    keyed = rows.where(F.col("dispense_id").isNotNull()).select("dispense_id", *STATUS_ORDER)
    return latest_per_key(keyed, ["dispense_id"], STATUS_ORDER)


def _rank(prefix: str = "") -> Column:
    """Compares like the rows: newest first, then the higher code, then the greater label."""
    return F.struct(*(F.col(prefix + c).alias(c) for c in STATUS_ORDER))


@dataclass(frozen=True)
class StatusHistory:
    """The folders of one history, below ``base``."""

    base: str

    def rows(self, spark: SparkSession) -> DataFrame:
        """Every row that arrived, with ``late``."""
        return read_epochs(spark, f"{self.base}/history", f"{STATUS_SCHEMA}, late boolean")

    def current(self, spark: SparkSession) -> DataFrame:
        """The top-ranked row of every dispense so far."""
        return _top_rows(read_epochs(spark, f"{self.base}/changes", TOP_SCHEMA))

    def before(self, spark: SparkSession, epoch_id: int) -> DataFrame:
        """The same as of the start of an epoch of the stream that is running."""
        stream, nothing = stream_id(spark), spark.createDataFrame([], TOP_SCHEMA)
        if epoch_id == 0:  # what streams with other checkpoints have brought
            own = F.col("_metadata.file_path").contains(epoch_folder("", 0, stream).rsplit("/", 1)[0])
            changes = f"{self.base}/changes"
            return _top_rows(read_epochs(spark, changes, TOP_SCHEMA).where(~own)) if path_exists(spark, changes) else nothing
        together = (epoch_id - 1) // EPOCHS_TOGETHER * EPOCHS_TOGETHER
        folders = [epoch_folder(f"{self.base}/together", together, stream)]
        folders += [epoch_folder(f"{self.base}/changes", e, stream) for e in range(together + 1, epoch_id)]
        there = [f for f in folders if path_exists(spark, f)]  # an epoch without rows may have left none
        return _top_rows(reduce(DataFrame.unionByName, (spark.read.schema(TOP_SCHEMA).parquet(f) for f in there), nothing))

    def add(self, batch: DataFrame, epoch_id: int) -> None:
        """Take in one micro-batch."""
        spark = batch.sparkSession
        rows = batch.select(*STATUS_COLUMNS)
        earlier = self.before(spark, epoch_id).select(F.col("dispense_id").alias("_id"), *(F.col(c).alias(f"_{c}") for c in STATUS_ORDER))
        outranked = F.col("_id").isNotNull() & (_rank("_") > _rank())
        write_epoch(enrich(rows, earlier, "dispense_id", "_id").select(*STATUS_COLUMNS, outranked.alias("late")), f"{self.base}/history", epoch_id)

        tops = _top_rows(rows)
        raised = tops.join(earlier, tops["dispense_id"] == earlier["_id"], "left").where(F.col("_id").isNull() | (_rank() > _rank("_")))
        write_epoch(raised.select(tops.columns), f"{self.base}/changes", epoch_id)
        if epoch_id % EPOCHS_TOGETHER == 0:
            changes = spark.read.schema(TOP_SCHEMA).parquet(epoch_folder(f"{self.base}/changes", epoch_id, stream_id(spark)))
            write_epoch(_top_rows(self.before(spark, epoch_id).unionByName(changes)), f"{self.base}/together", epoch_id)


def keep_status_history(
    spark: SparkSession, landing: str, schema: T.StructType, base: str, checkpoint: str, current_table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append the status rows that have arrived in ``landing`` to the history below ``base`` and
    bring ``current_table``, one row for each dispense, up to date.

    Returns every row of the history with ``late`` and the current status of its dispense.
    Rows without a dispense stay in the history; they are never late and have no current status.
    """
    history = StatusHistory(base)
    run(arriving(spark, landing, schema, files_per_batch), checkpoint, history.add)
    replace_table(history.current(spark), current_table)
    current = spark.table(quoted(current_table)).select(
        F.col("dispense_id").alias("_id"), F.col("status").alias("current_status"),
        F.col("status_id").alias("current_status_id"), F.col("updated_at").alias("current_updated_at"),
    )
    return enrich(history.rows(spark), current, "dispense_id", "_id").drop("_id")
