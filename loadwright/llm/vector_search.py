"""Exact top-k search by inner product, block at a time.

Vectors are kept as blocks of neighbouring ids, each with a forward index (its
vectors) and the greatest and smallest value of every term (dimension). For a
query, the summed term maxima bound what any vector of a block can score. Blocks
are visited in order of that bound and scored in full, until the bounds fall below
the query's k-th best score. A first pass over the block that holds the query gives
a k-th score to start from, so that other blocks can be skipped at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loadwright.llm.storage import stored

BLOCK_ROWS = 1024
BLOCKS_PER_GROUP = 8
#: Below every score.
LOWEST = -(2**63)


def usable(vector: Column) -> Column:
    """Neither NULL nor holding NULL or non-finite components."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad)


def quantise(vector: Column, scale: int = 64) -> Column:
    """Each component times ``scale``, rounded down to a whole number."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def _matrix(vectors: list, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows; in floating point where no sum can round."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**52:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def search_blocks(queries: list, blocks: list[tuple[list, list]], k: int, floor: np.ndarray) -> tuple[np.ndarray, ...]:
    """The best ``k`` rows of ``blocks`` for each query, as query row, vector id and score.

    ``queries`` and each block are pairs of ids and vectors. ``floor`` holds a score for
    each query below which results are not wanted. A query never finds its own id; ties
    go to the smaller id.
    """
    ids, vectors = np.array(queries[0], np.int64), queries[1]
    width = max((len(v) for _, rows in [(0, vectors), *blocks] for v in rows), default=0)
    q = _matrix(vectors, width)
    index = [(np.array(i, np.int64), _matrix(rows, width)) for i, rows in blocks]
    above, below = np.maximum(q, 0), np.minimum(q, 0)
    bounds = np.stack([
        (_products(above, m.max(0, keepdims=True)) + _products(below, m.min(0, keepdims=True)))[:, 0] for _, m in index
    ], 1)
    order, floor = np.argsort(-bounds, 1, kind="stable"), floor.copy()
    best = tuple(np.zeros(0, np.int64) for _ in range(3))
    for step in range(len(index)):
        for block, (block_ids, rows) in enumerate(index):
            asked = np.flatnonzero((order[:, step] == block) & (bounds[:, block] >= floor))
            if not len(asked):
                continue
            scores = _products(q[asked], rows)
            at, row = np.nonzero((scores >= floor[asked][:, None]) & (block_ids[None, :] != ids[asked][:, None]))
            found = (asked[at], block_ids[row], scores[at, row])
            best = tuple(np.concatenate(x) for x in zip(best, found))
        keep = np.lexsort((best[1], -best[2], best[0]))
        best = tuple(x[keep] for x in best)
        first = np.searchsorted(best[0], best[0])
        best = tuple(x[np.arange(len(first)) - first < k] for x in best)
        full, counts = np.unique(best[0], return_counts=True)
        last = np.cumsum(counts) - 1
        full, last = full[counts == k], last[counts == k]
        floor[full] = np.maximum(floor[full], best[2][last])
    return best


def _blocks(vectors: DataFrame) -> DataFrame:
    """Rows of at most BLOCK_ROWS vectors with neighbouring ids, in groups of blocks."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                rows = batch.slice(at, BLOCK_ROWS)
                group = (part << 32) + number // BLOCKS_PER_GROUP
                number += 1
                yield pa.RecordBatch.from_pylist([{
                    "group": group, "ids": rows.column("vec_id").to_pylist(), "vectors": rows.column("vector").to_pylist()
                }], pa.schema([("group", pa.int64()), ("ids", pa.list_(pa.int64())), ("vectors", pa.list_(pa.list_(pa.int64())))]))

    ordered = vectors.repartitionByRange("vec_id").sortWithinPartitions("vec_id")
    return ordered.mapInArrow(gather, "group long, ids array<long>, vectors array<array<long>>")


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """For every row where ``is_query`` holds, the ``k`` other rows with the highest inner
    product: query_id, ``rank`` (from 1), vec_id and score.

    ``vectors`` has vec_id (long) and ``vector`` (whole numbers). Ties go to the smaller
    vec_id. Queries with fewer than ``k`` other rows get all of them. Rows with a NULL id or
    vector take no part; vectors of different length count as filled up with zeros.
    """
    vectors = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").select("vec_id", "vector", is_query.alias("asks"))
    blocks = stored(_blocks(vectors.select("vec_id", "vector")), "vector-blocks")
    queries = _blocks(vectors.where("asks").select("vec_id", "vector")).withColumnRenamed("group", "query_group")
    # one entry for each 8192 vectors
    groups = blocks.groupBy("group").agg(F.min(F.get("ids", F.lit(0))).alias("low")).collect()
    if not groups:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))
    known = F.array(*(F.struct(F.lit(g["low"]).alias("low"), F.lit(g["group"]).alias("group")) for g in groups))

    def meet(pairs: DataFrame, score, schema: str) -> DataFrame:
        """Bring each query block together with one group of vector blocks at a time."""
        wanted = pairs.select("group", F.col("query_group").alias("asked_by")).distinct()
        wanted = blocks.join(wanted, "group").withColumnRenamed("group", "block_group")
        return pairs.groupBy("group", "query_group").cogroup(wanted.groupBy("block_group", "asked_by")).applyInArrow(score, schema)

    def search(left: pa.Table, right: pa.Table):
        index = list(zip(right.column("ids").to_pylist(), right.column("vectors").to_pylist()))
        for row in left.to_pylist():
            floor = np.array(row.get("floors") or [LOWEST] * len(row["ids"]), np.int64)
            yield row, search_blocks((row["ids"], row["vectors"]), index, k, floor)

    def first_floors(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        for row, (query, _, scores) in search(left, right):
            floors = np.full(len(row["ids"]), LOWEST)
            full, first, counts = np.unique(query, return_index=True, return_counts=True)
            floors[full[counts == k]] = scores[(first + counts - 1)[counts == k]]
            rows.append({**{c: row[c] for c in ("query_group", "ids", "vectors")}, "floors": floors.tolist()})
        vector = pa.list_(pa.int64())
        return pa.Table.from_pylist(rows, pa.schema([("query_group", pa.int64()), ("ids", vector), ("vectors", pa.list_(vector)), ("floors", vector)]))

    def results(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.array(row["ids"], np.int64)[query], ids, scores) for row, (query, ids, scores) in search(left, right)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (np.concatenate(x) for x in zip(*found)))))

    # the group around the block's own ids
    home = F.coalesce(F.array_max(F.filter(known, lambda g: g["low"] <= F.get("ids", F.lit(0)))), F.get(known, F.lit(0)))["group"]
    seeded = stored(meet(
        queries.withColumn("group", home), first_floors,
        "query_group long, ids array<long>, vectors array<array<long>>, floors array<long>",
    ), "seeded-queries")
    everywhere = seeded.withColumn("group", F.explode(known["group"]))
    found = meet(everywhere, results, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
