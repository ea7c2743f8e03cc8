"""Connected components of a graph given as an edge table, without gathering any node's neighbours.

Each pass links every neighbour of a node to the node's smallest neighbour,
first for the larger neighbours and then for the smaller ones. The edges of a
component shrink to a star around its smallest node in a few passes, however
long its chains are. Both steps are a minimum per node and a join, so a node
with very many edges is pre-aggregated and its join partition can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import materialize


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _smallest(both).select("a", F.least("a", "low").alias("low"))
    moved = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.filter("a <> b").distinct()


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = _smallest(down)
    moved = down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.filter("a <> b").unionByName(low.withColumnRenamed("low", "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node with an edge; ``root`` is the smallest node it can reach.

    ``edges`` has columns ``a`` and ``b`` of one integer type; their direction,
    repeats and loops do not matter.
    """
    edges = materialize(edges.select("a", "b").filter("a <> b").distinct(), "edges")
    before = None
    while True:
        edges = materialize(_smaller_to_smallest(_larger_to_smallest(edges)), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
