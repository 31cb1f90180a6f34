"""Consecutive pairs in an ordered sequence per key, safe for hot keys.

The plain plan is a ``lead`` window partitioned by the key: every row of a key
is ordered in one task. That is fine for ordinary keys, but a key holding a
large share of all rows would make one task do most of the work. Keys with
more than ``hot_threshold`` rows therefore take a second path: their rows are
range-partitioned on (key, order), which splits a hot key into sorted chunks
across many tasks; pairs are taken inside each chunk, and the pair that
crosses from one chunk to the next is recovered from each chunk's first and
last row (one small row per chunk).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_HOT_THRESHOLD = 1_000_000


def _pairs_in_window(rows: DataFrame, partition: list[str], order: list[Column], value: str) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    return rows.select(
        F.col(value).alias("from_value"),
        F.lead(value).over(w).alias("to_value"),
        F.lead(F.lit(True)).over(w).alias("has_next"),
    ).where(F.col("has_next")).drop("has_next")


def consecutive_pairs(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    hot_threshold: int = DEFAULT_HOT_THRESHOLD,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """(from_value, to_value) for every pair of consecutive rows of a key,
    rows ordered by ``order`` ascending with NULL first, then ``value``.

    ``sizes`` (key, n) may give an upper bound of each key's row count from a
    cheaper source (say, before copies are removed); by default the rows are
    counted."""
    sort_cols = list(order) + [value]
    order_exprs = [F.col(c).asc_nulls_first() for c in sort_cols]
    if sizes is None:
        sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    hot = sizes.where(F.col("n") > hot_threshold).select(key)
    if hot.isEmpty():
        return _pairs_in_window(rows, [key], order_exprs, value)
    normal = rows.join(hot, key, "left_anti")
    heavy = rows.join(hot, key, "left_semi")
    chunks = heavy.sparkSession.conf.get("spark.sql.shuffle.partitions")
    chunked = heavy.repartitionByRange(int(chunks), F.col(key), *order_exprs).withColumn(
        "chunk", F.spark_partition_id()
    )
    inside = _pairs_in_window(chunked, [key, "chunk"], order_exprs, value)
    packed = F.struct(*[F.col(c) for c in sort_cols])
    ends = chunked.groupBy(key, "chunk").agg(F.min(packed).alias("first"), F.max(packed).alias("last"))
    across = ends.select(
        F.col("last")[value].alias("from_value"),
        F.lead(F.col("first")[value]).over(Window.partitionBy(key).orderBy("first")).alias("to_value"),
        F.lead(F.lit(True)).over(Window.partitionBy(key).orderBy("first")).alias("has_next"),
    ).where(F.col("has_next")).drop("has_next")
    return _pairs_in_window(normal, [key], order_exprs, value).unionByName(inside).unionByName(across)
