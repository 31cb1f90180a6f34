"""Periods of validity from an ordered sequence of observations per key.

Neighbouring observations with equal content are one version. It is valid from its first
observation until the next version begins. One window over each key finds them. Keys
with very many observations would make a single task order them all, so those are
split by time into chunks first: versions are found in every chunk, and a small row for each
chunk tells the next one what came before it and the one before it what follows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.workspace import materialize

#: Observations of one key that a single task may order.
HOT_ROWS = 1_000_000


def _same(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Equal keys, where NULL equals NULL."""
    return reduce(lambda x, y: x & y, [left[k].eqNullSafe(right[k]) for k in keys])


def _starts(rows: DataFrame, keys: Sequence[str], at: str, content: Sequence[str]) -> DataFrame:
    """The first observation of every version, and whether it is the first of all."""
    order = Window.partitionBy(*keys).orderBy(at)
    packed = F.struct(*content)
    marked = rows.withColumn("_first", F.lag(F.lit(False), 1, True).over(order)).withColumn(
        "_changed", ~packed.eqNullSafe(F.lag(packed).over(order))
    )
    return marked.where(F.col("_first") | F.col("_changed")).drop("_changed")


def _numbered(starts: DataFrame, keys: Sequence[str], at: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(at)
    return starts.withColumn("version", F.row_number().over(order)).withColumn("valid_to", F.lead(at).over(order))


def _split_by_time(rows: DataFrame, keys: Sequence[str], at: str, content: Sequence[str]) -> DataFrame:
    """The versions of keys whose observations are too many for one task."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(parts, *(F.col(k) for k in keys), F.col(at)).withColumn("_chunk", F.spark_partition_id())
    dealt = materialize(dealt)  # every step below sees the same chunks
    chunk_keys, order = [*keys, "_chunk"], Window.partitionBy(*keys).orderBy("_chunk")

    last = dealt.groupBy(*chunk_keys).agg(F.max_by(F.struct(*content), at).alias("_content"))
    before = last.withColumn("_before", F.lag("_content").over(order)).withColumn("_follows", F.lag(F.lit(True), 1, False).over(order))
    starts = _starts(dealt, chunk_keys, at, content)
    starts = starts.join(before.drop("_content").alias("b"), _same(starts, before, chunk_keys), "left").select(
        *(starts[c] for c in starts.columns), "_before", "_follows"
    )
    # a chunk's first row is no start when the chunk before it ends alike
    starts = starts.where(~(F.col("_first") & F.col("_follows") & F.struct(*content).eqNullSafe(F.col("_before"))))
    starts = materialize(starts.drop("_before", "_follows", "_first"))

    chunks = starts.groupBy(*chunk_keys).agg(F.count(F.lit(1)).alias("_n"), F.min(at).alias("_start"))
    chunks = chunks.withColumn("_earlier", F.coalesce(F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    chunks = chunks.withColumn("_next", F.lead("_start").over(order))
    numbered = _numbered(starts, chunk_keys, at)
    return numbered.join(chunks, _same(numbered, chunks, chunk_keys)).select(
        *(numbered[c] for c in rows.columns),
        (F.col("version") + F.col("_earlier")).cast("int").alias("version"), F.coalesce("valid_to", "_next").alias("valid_to"),
    )


def versions(rows: DataFrame, keys: Sequence[str], at: str, content: Sequence[str], hot_rows: int = HOT_ROWS) -> DataFrame:
    """One row for each version: the keys, ``at`` (when it began), its content, ``version`` (from 1)
    and ``valid_to`` (NULL for the last). ``rows`` has one observation for each key and time.
    NULL keys are keys like any other; contents are equal when all columns are, NULL included."""
    rows = rows.select(*keys, at, *content)
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > hot_rows)
    hot = materialize(sizes.drop("n"))
    if hot.isEmpty():
        return _numbered(_starts(rows, keys, at, content).drop("_first"), keys, at)
    usual = rows.join(hot, _same(rows, hot, keys), "left_anti")
    many = rows.join(hot, _same(rows, hot, keys), "left_semi")
    found = _numbered(_starts(usual, keys, at, content).drop("_first"), keys, at)
    return found.unionByName(_split_by_time(many, keys, at, content))
