"""Intermediate tables in the shared folder, and broadcasts behind a size check."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.workspace import SHUFFLE_CLEANUP, shared_dir

#: Rows sent to a Python function at a time.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return the table read
    back. Later steps then survive the loss of any executor without repeating
    this one, and the shuffle files behind it are released. ``batch_rows`` bounds what a
    Python function gets at a time where rows are large."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/loadwright/llm/{name}-{uuid.uuid4().hex}"
    settings = {SHUFFLE_CLEANUP: "true"} | ({BATCH_ROWS: str(batch_rows)} if batch_rows else {})
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast when ``df``, a stored table, has at most ``max_rows``
    rows. Beyond that the join shuffles both sides; the rows are the same."""
    return F.broadcast(df) if df.count() <= max_rows else df


def in_portions(batches: Iterator[pa.RecordBatch], column: str, most_rows: int, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``most_rows`` rows, in which the texts of ``column`` take about
    ``most_bytes`` or there is just one."""
    for batch in batches:
        texts = batch.column(column)
        sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int32 if pa.types.is_string(texts.type) or pa.types.is_binary(texts.type) else np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ])
        start = total = 0
        for row, size in enumerate(sizes.tolist()):
            if row > start and (row - start == most_rows or total + size > most_bytes):
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += size
        if start < len(batch):
            yield batch.slice(start)
