"""What was known of a key at given moments: an as-of join by one shuffle of both tables.

The rows that ask and the rows that tell are ordered together by key and time; the greatest
value told so far answers each question. Both tables are shuffled once, whatever the number of
moments asked for. Keys with too many rows for one task are cut into chunks of time,
and each chunk starts from the greatest value of those before it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.operators.history import HOT_ROWS
from loadwright.workspace import materialize

#: Rows that a task orders by key and time, about; more rows make more tasks.
ROWS_PER_TASK = 500_000
#: Keys are counted in so many groups first, so that the counts stay few.
KEY_GROUPS = 1 << 16


def _told(events: DataFrame, keys: list[str], at: str, name: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(at, F.col("_value").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    return events.withColumn(name, F.max("_value").over(order))


def _told_in_chunks(events: DataFrame, key: str, at: str, name: str, parts: int) -> DataFrame:
    asks = F.col("_value").isNull()
    dealt = events.repartitionByRange(parts, F.col(key), F.col(at), asks).withColumn("_chunk", F.spark_partition_id())
    dealt = materialize(dealt)  # every step below sees the same chunks
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy(key, "_chunk").agg(F.max("_value").alias("_most")).withColumn("_before", F.max("_most").over(earlier))
    out = _told(dealt, [key, "_chunk"], at, name).join(before.drop("_most"), [key, "_chunk"])
    return out.withColumn(name, F.greatest(name, "_before")).select(*events.columns, name)


def _hot_keys(keys: DataFrame, key: str, hot_rows: int) -> tuple[DataFrame | None, int]:
    """Keys with more than ``hot_rows`` rows, None if there are none, and the number of all rows."""
    grouped = keys.withColumn("_group", F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS)))
    sizes = materialize(grouped.groupBy("_group").agg(F.count(F.lit(1)).alias("n")))
    rows = sizes.agg(F.sum("n")).first()[0] or 0
    crowded = sizes.where(F.col("n") > hot_rows).select("_group")
    if crowded.isEmpty():
        return None, rows
    counted = grouped.join(F.broadcast(crowded), "_group", "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    hot = materialize(counted.where(F.col("n") > hot_rows).select(key))
    return None if hot.isEmpty() else hot, rows


def greatest_until(
    asking: DataFrame, key: str, moments: Mapping[str, str], telling: DataFrame, telling_key: str, told_at: str, value: list[str],
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Add to every row of ``asking`` a column for each of the ``moments`` (new name: time column):
    a struct of ``told_at`` and ``value`` from the row of ``telling`` with the same key that has the
    newest ``told_at`` at or before the moment, then the greatest ``value`` (NULL lowest).

    The column is NULL where there is no such row, and where the key is NULL.
    """
    told = telling.where(F.col(telling_key).isNotNull() & F.col(told_at).isNotNull())
    told = told.groupBy(telling_key, told_at).agg(F.max(F.struct(*value)).alias("_v"))  # copies collapse before the shuffle
    struct = F.struct(told_at, *(F.col("_v")[c].alias(c) for c in value))
    ats = {name: f"_at{n}" for n, name in enumerate(moments)}
    asks = asking.where(F.col(key).isNotNull()).withColumns({ats[name]: F.col(at) for name, at in moments.items()})
    told = told.select(F.col(telling_key).alias(key), struct.alias("_value"), *(F.col(told_at).alias(at) for at in ats.values()))
    events = asks.withColumn("_asks", F.lit(True)).unionByName(told, allowMissingColumns=True)

    hot, rows = _hot_keys(events.select(key), key, hot_rows)
    usually = int(asking.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(usually, -(-rows // ROWS_PER_TASK))
    split = hot is not None
    usual = events.join(hot, key, "left_anti").select(events.columns) if split else events
    many = events.join(hot, key, "left_semi").select(events.columns) if split else None
    if parts > usually:
        usual = usual.repartition(parts, key)
    for name, at in ats.items():
        usual = _told(usual, [key], at, name)
        many = _told_in_chunks(many, key, at, name, parts) if split else many
    found = (usual.unionByName(many) if split else usual).where("_asks").select(*asking.columns, *moments)
    return found.unionByName(asking.where(F.col(key).isNull()), allowMissingColumns=True)
