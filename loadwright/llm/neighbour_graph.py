"""Approximate nearest vectors by inner product, with a small-world graph for each shard.

Distinct vectors are dealt to shards of bounded size. Each shard is indexed by a
hierarchical navigable small-world graph: every vector is linked to near ones in
different directions, and a falling share of the vectors also stands on higher, sparser
layers. A search walks greedily down the layers and then keeps a list of the best
vectors found on the lowest one. Vectors are numbered from the highest layer down, so a
layer holds the first vectors of a shard, and its links are one flat array.

The greatest inner product is made a nearest neighbour by one more dimension, which
gives all vectors of a shard the same length. Shards hold vectors of like length, so
that this dimension does not drown the others.

Searches go through every shard and their results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loadwright.llm.storage import stored
from loadwright.llm.vector_search import usable

#: Vectors in one graph, about.
SHARD_VECTORS = 1 << 14
#: Links of a vector on the upper layers; the lowest has twice as many.
LINKS = 16
#: Vectors kept in mind while linking and while searching.
BUILD_WIDTH, SEARCH_WIDTH = 64, 128
#: Vectors linked or searched for at a time.
BATCH = 1024


def _best_first(scores: np.ndarray, count: int) -> np.ndarray:
    """Columns of the ``count`` highest scores of each row, best first."""
    if scores.shape[1] > count:
        top = np.argpartition(-scores, count - 1, 1)[:, :count]
        return np.take_along_axis(top, np.argsort(-np.take_along_axis(scores, top, 1), 1, kind="stable"), 1)
    return np.argsort(-scores, 1, kind="stable")


def _search_layer(
    points: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The best ``width`` vectors that each query finds along the links from its entries
    (a row for each query), best first; -1 fills up."""
    rows = np.arange(len(queries))
    # the last column stands for missing links
    seen = np.zeros((len(queries), len(links) + 1), bool)
    seen[:, -1] = True
    seen[rows[:, None], entries] = True
    scores = np.matmul(points[entries], queries[:, :, None])[:, :, 0]
    nodes, waiting = entries, np.ones(entries.shape, bool)
    if nodes.shape[1] < width:
        more = ((0, 0), (0, width - nodes.shape[1]))
        nodes, waiting = np.pad(nodes, more, constant_values=-1), np.pad(waiting, more)
        scores = np.pad(scores, more, constant_values=-np.inf)
    while True:
        rows = np.flatnonzero(waiting.any(1))
        if not len(rows):
            order = np.argsort(-scores, 1, kind="stable")
            return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)
        best = np.where(waiting[rows], scores[rows], -np.inf).argmax(1)
        waiting[rows, best] = False
        near = links[nodes[rows, best]]
        fresh = ~seen[rows[:, None], near]
        seen[rows[:, None], near] = True
        found = np.where(fresh, np.matmul(points[near], queries[rows, :, None])[:, :, 0], -np.inf)
        every = np.concatenate([scores[rows], found], 1)
        keep = np.argpartition(-every, width - 1, 1)[:, :width]
        scores[rows] = np.take_along_axis(every, keep, 1)
        nodes[rows] = np.take_along_axis(np.concatenate([nodes[rows], near], 1), keep, 1)
        waiting[rows] = np.take_along_axis(np.concatenate([waiting[rows], fresh], 1), keep, 1)


def _choose_links(points: np.ndarray, own: np.ndarray, near: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """For each vector ``count`` of its candidates ``near`` (best first, -1 for none): first
    those nearer to it than to any chosen before, then the best of the others."""
    there = (near >= 0) & (near != own[:, None])
    between = np.matmul(points[near], points[near].transpose(0, 2, 1))
    chosen = np.zeros(near.shape, bool)
    for place in range(near.shape[1]):
        hidden = (chosen & (between[:, place] >= scores[:, place, None])).any(1)
        chosen[:, place] = there[:, place] & ~hidden & (chosen.sum(1) < count)
    rank = np.where(chosen, 0, np.where(there, 1, 2))
    order = np.argsort(rank, 1, kind="stable")[:, :count]
    links = np.where(np.take_along_axis(there, order, 1), np.take_along_axis(near, order, 1), -1)
    return np.pad(links, ((0, 0), (0, count - links.shape[1])), constant_values=-1)


def _link_back(points: np.ndarray, links: np.ndarray, start: int, end: int) -> None:
    """Let the vectors that new ones link to link back, as far as that helps."""
    count = links.shape[1]
    source, target = np.repeat(np.arange(start, end), count), links[start:end].ravel()
    source, target = source[target >= 0], target[target >= 0]
    scores = np.einsum("ij,ij->i", points[source], points[target])
    order = np.lexsort((-scores, target))
    source, target = source[order], target[order]
    touched, first = np.unique(target, return_index=True)
    place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
    source, target, place = (x[place < count // 2] for x in (source, target, place))
    new = np.full((len(touched), count // 2), -1)
    new[np.searchsorted(touched, target), place] = source
    for at in range(0, len(touched), BATCH):
        own = touched[at : at + BATCH]
        near = np.concatenate([links[own], new[at : at + BATCH]], 1)
        scores = np.where(near >= 0, np.matmul(points[near], points[own][:, :, None])[:, :, 0], -np.inf)
        near[:, count:][(near[:, count:, None] == near[:, None, :count]).any(2)] = -1  # linked already
        order = np.argsort(np.where(near >= 0, -scores, np.inf), 1, kind="stable")
        near, scores = np.take_along_axis(near, order, 1), np.take_along_axis(scores, order, 1)
        links[own] = _choose_links(points, own, near, scores, count)


def layer_sizes(count: int, links: int = LINKS) -> list[int]:
    """Vectors on each layer, lowest first; each has one in ``links`` of those below."""
    sizes = [count]
    while sizes[-1] > links:
        sizes.append(-(-sizes[-1] // links))
    return sizes


def build_graph(points: np.ndarray, links: int = LINKS, lowest: int = 2 * LINKS, width: int = BUILD_WIDTH) -> list[np.ndarray]:
    """The links of every layer, lowest first. ``points`` are of equal length and in random
    order; a layer holds the first of them."""
    sizes = layer_sizes(len(points), links)
    layers = [np.full((size, links if layer else lowest), -1) for layer, size in enumerate(sizes)]
    start = 0
    while start < len(points):
        # batches end where a layer ends, and never hold more than stood there before
        end = min(start + min(max(start, links), BATCH), min(s for s in sizes if s > start))
        new = points[start:end]
        entries = np.zeros((end - start, 1), np.int64)
        for layer in reversed(range(len(layers))):
            on_layer = end <= sizes[layer]
            near = np.full((end - start, 0), -1)
            if start:
                known = layers[layer][: min(start, sizes[layer])]
                near, scores = _search_layer(points, known, new, entries, width if on_layer else 1)
                entries = near[:, :1]
            if on_layer:
                among = np.where(np.eye(end - start, dtype=bool), -np.inf, new @ new.T)
                beside = _best_first(among, min(width, end - start))
                near = np.concatenate([near, np.where(np.isinf(np.take_along_axis(among, beside, 1)), -1, beside + start)], 1)
                scores = np.where(near >= 0, np.matmul(points[near], new[:, :, None])[:, :, 0], -np.inf)
                order = _best_first(scores, width)
                own = np.arange(start, end)
                layers[layer][start:end] = _choose_links(
                    points, own, np.take_along_axis(near, order, 1), np.take_along_axis(scores, order, 1), layers[layer].shape[1]
                )
                _link_back(points, layers[layer], start, end)
        start = end
    return layers


def search_graph(points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int) -> np.ndarray:
    """The vectors found for each query, ``width`` at most; -1 fills up."""
    entries = np.zeros((len(queries), 1), np.int64)
    for links in reversed(layers[1:]):
        entries = _search_layer(points, links, queries, entries, 1)[0]
    return _search_layer(points, layers[0], queries, entries, width)[0]


def as_queries(vectors: np.ndarray, width: int) -> np.ndarray:
    """Queries for a shard whose vectors have ``width`` dimensions; their scale is left out."""
    filled = _filled(vectors, width)
    largest = np.abs(filled).max(1, initial=0, keepdims=True)
    return np.pad(filled / np.where(largest, largest, 1), ((0, 0), (0, 1)))


def of_equal_length(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more dimension that makes them equally long."""
    vectors = vectors / np.abs(vectors).max(initial=np.finfo(float).tiny)
    squares = np.einsum("ij,ij->i", vectors, vectors)
    longest = squares.max(initial=np.finfo(float).tiny)
    rest = np.sqrt(1 - squares / longest)
    return np.concatenate([vectors / np.sqrt(longest), rest[:, None]], 1)


def _filled(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1]))))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of numbers as rows; shorter ones are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


@dataclass(frozen=True)
class Shard:
    """Vectors in the order of their graph, its layers, and the ids that have each vector."""

    vectors: np.ndarray
    layers: list[np.ndarray]
    ids: np.ndarray
    copies: np.ndarray

    SCHEMA = "n long, vectors array<double>, links array<int>, ids array<long>, copies array<int>"

    @classmethod
    def build(cls, vectors: np.ndarray, ids: pa.Array) -> Shard:
        copies = np.diff(ids.offsets.to_numpy())
        # the same graph however the rows arrive; the layers want a random order
        smallest = np.array([i[0] for i in ids.to_pylist()])
        order = np.argsort(smallest, kind="stable")[np.random.default_rng(0).permutation(len(ids))]
        return cls(vectors[order], build_graph(of_equal_length(vectors[order])), ids.take(pa.array(order)).flatten().to_numpy(), copies[order])

    def to_row(self) -> dict[str, pa.Array]:
        flat = lambda x, kind: pa.array([x], pa.list_(kind))
        links = np.concatenate([layer.ravel() for layer in self.layers])
        return {
            "n": pa.array([len(self.vectors)]), "vectors": flat(self.vectors.ravel(), pa.float64()),
            "links": flat(links.astype(np.int32), pa.int32()), "ids": flat(self.ids, pa.int64()),
            "copies": flat(self.copies.astype(np.int32), pa.int32()),
        }

    @classmethod
    def from_row(cls, batch: pa.RecordBatch, row: int) -> Shard:
        flat = lambda name: batch.column(name)[row].values.to_numpy()
        n, links, layers = batch.column("n")[row].as_py(), flat("links"), []
        for layer, size in enumerate(layer_sizes(n)):
            count = LINKS if layer else 2 * LINKS
            layers.append(links[: size * count].reshape(size, count))
            links = links[size * count :]
        return cls(flat("vectors").reshape(n, -1), layers, flat("ids"), flat("copies"))

    def nearest(self, ids: np.ndarray, queries: np.ndarray, k: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """At most ``k`` rows for each query: its place, the row's id and the exact score."""
        dimensions = self.vectors.shape[1]
        found = search_graph(of_equal_length(self.vectors), self.layers, as_queries(queries, dimensions), width)
        query, column = np.nonzero(found >= 0)
        node = found[query, column]
        scores = np.einsum("ij,ij->i", _filled(queries, dimensions)[query], self.vectors[node])
        # one row for each id that has the vector
        first, copies = (np.cumsum(self.copies) - self.copies)[node], self.copies[node]
        place = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        query, scores, vec_id = np.repeat(query, copies), np.repeat(scores, copies), self.ids[np.repeat(first, copies) + place]
        other = vec_id != ids[query]
        query, scores, vec_id = query[other], scores[other], vec_id[other]
        order = np.lexsort((vec_id, -scores, query))
        query, scores, vec_id = query[order], scores[order], vec_id[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query[best], vec_id[best], scores[best]


def _distinct_vectors(vectors: DataFrame, ids: int) -> DataFrame:
    """Every vector once, with the smallest ``ids`` ids that have it: equal vectors score
    alike, so no larger id is ever among the nearest."""
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = vectors.withColumn("place", place).where(F.col("place") <= ids)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    length = F.greatest(F.least(F.sqrt(squares), F.lit(1e300)), F.lit(1e-300))
    return few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn(
        "length_class", F.floor(F.log2(length) + 0.5).cast("int")
    )


def build_index(vectors: DataFrame, k: int, shard_vectors: int = SHARD_VECTORS) -> tuple[DataFrame, int]:
    """A stored table with a row for each shard, numbered from 0, and the number of shards."""
    spark = vectors.sparkSession
    distinct = stored(_distinct_vectors(vectors, k + 1), "distinct-vectors")
    # powers of two: about two thousand at most
    classes, shards = [], 0
    for r in distinct.groupBy("length_class").count().orderBy("length_class").collect():
        parts = -(-r["count"] // shard_vectors)
        classes.append((r["length_class"], shards, parts))
        shards += parts
    dealt = F.broadcast(spark.createDataFrame(classes, "length_class int, first int, parts int"))
    shard = (F.col("first") + F.pmod(F.xxhash64("vector"), F.col("parts"))).cast("int")
    placed = distinct.join(dealt, "length_class").select(shard.alias("shard"), "vector", "ids")

    def index(rows: pa.Table) -> pa.Table:
        vectors, ids = (rows.column(c).combine_chunks() for c in ("vector", "ids"))
        return pa.table({"shard": rows.column("shard").slice(0, 1)} | Shard.build(_matrix(vectors), ids).to_row())

    return stored(placed.groupBy("shard").applyInArrow(index, f"shard int, {Shard.SCHEMA}"), "vector-graphs"), shards


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int, *, width: int = SEARCH_WIDTH, shard_vectors: int = SHARD_VECTORS
) -> DataFrame:
    """For every row where ``is_query`` holds, about the ``k`` other rows with the highest inner
    product: query_id, ``rank`` (from 1), vec_id and ``score`` (exact, in double precision).

    ``vectors`` has vec_id (long) and ``vector`` (numbers). A larger ``width`` finds more of the
    true nearest rows and takes longer. Ties go to the smaller vec_id; queries with fewer than
    ``k`` other rows get all of them. Rows with a NULL id or vector, zero vectors and those
    with NULL or non-finite components take no part. Vectors of different length count as
    filled up with zeros. A row repeated under one id counts as often as it stands there.
    """
    double = F.transform("vector", lambda x: x.cast("double"))
    asked = vectors.select("vec_id", "vector", is_query.alias("asks")).where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    asked = asked.where(F.exists("vector", lambda x: x != 0)).withColumn("vector", double)
    index, shards = build_index(asked.select("vec_id", "vector"), k, shard_vectors)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                ids, queries, rows = (batch.column(c).slice(at, BATCH) for c in ("vec_id", "vector", "row"))
                whole = pa.array([0, len(ids)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(whole, pa.concat_arrays([x])) for x in (ids, rows, queries)], ["query_ids", "rows", "queries"]
                )

    # a row number tells apart queries that share an id
    queries = asked.where("asks").select("vec_id", "vector", F.monotonically_increasing_id().alias("row"))
    blocks = stored(queries.mapInArrow(gather, "query_ids array<long>, rows array<long>, queries array<array<double>>"), "vector-queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, numbers, queries = (batch.column(c)[row].values for c in ("query_ids", "rows", "queries"))
                ids, numbers = ids.to_numpy(), numbers.to_numpy()
                query, vec_id, scores = Shard.from_row(batch, row).nearest(ids, _matrix(queries), k, max(width, 2 * k))
                yield pa.RecordBatch.from_pydict({"row": numbers[query], "query_id": ids[query], "vec_id": vec_id, "score": scores})

    everywhere = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(max(shards - 1, 0)))))
    found = everywhere.join(index, "shard").mapInArrow(search, "row long, query_id long, vec_id long, score double")
    found = stored(found, "near-vectors", batch_rows=1)
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
