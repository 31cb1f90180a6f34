"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating large-star / small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each round is a
few grouped aggregates and joins over the edge list; the number of rounds
grows with the logarithm of the component size, not with the length of the
longest chain, and no component is ever gathered into one task. Each round's
edges are written to the shared checkpoint folder to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.workspace import materialize


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    return (
        edges.select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
        .where(F.col("lo") != F.col("hi"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("lo").alias("x"), F.col("hi").alias("y")).unionByName(
        edges.select(F.col("hi").alias("x"), F.col("lo").alias("y"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of a node to the node's
    smallest neighbour (or itself)."""
    d = _both_ways(edges)
    mins = d.groupBy("x").agg(F.min("y").alias("my"))
    out = d.join(mins, "x").where(F.col("y") > F.col("x")).select(
        F.col("y").alias("a"), F.least("x", "my").alias("b")
    )
    return _canonical(out, "a", "b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    d = _both_ways(edges).where(F.col("y") < F.col("x"))
    mins = d.groupBy("x").agg(F.min("y").alias("m"))
    spokes = d.join(mins, "x").select(F.col("y").alias("a"), F.col("m").alias("b"))
    hubs = mins.select(F.col("x").alias("a"), F.col("m").alias("b"))
    return _canonical(spokes.unionByName(hubs), "a", "b")


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one smaller node that itself hangs on none."""
    ends = edges.select(F.col("hi").alias("x"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("lo").alias("x"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    ends = ends.groupBy("x").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up > 1 OR (up = 1 AND down = 1)").isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 64) -> DataFrame:
    """Map every node of ``edges`` to the smallest node of its component.

    Returns columns ``node`` and ``component``.
    """
    current = materialize(_canonical(edges, src, dst))
    nodes = edges.select(F.col(src).alias("node")).unionByName(edges.select(F.col(dst).alias("node"))).distinct()
    for _ in range(max_rounds):
        if _all_stars(current):
            break
        current = materialize(_small_star(_large_star(current)))
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    return nodes.join(current, nodes["node"] == current["hi"], "left").select(
        "node", F.coalesce("lo", "node").alias("component")
    )
