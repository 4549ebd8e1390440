"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loom.llm.tables import stored


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has an edge to another node.

    ``component`` is the smallest node reachable. Each pass links every node's neighbours to
    the smallest node among them, first the larger neighbours and then all of them; after about
    log(n) passes only stars around the smallest nodes are left. Minima are
    aggregated before each shuffle, and the joins that follow have one row per node on one side,
    so a node with very many neighbours is split like any skewed join key. Edges with a null
    end and loops are ignored.
    """
    e = stored(edges.where(F.col(left) != F.col(right))
               .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).distinct(),
               "links")
    before = _fingerprint(e)
    while before[0]:
        both = e.union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(smallest, "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        large = stored(large, "links")
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(nearest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(nearest.select("u", F.col("m").alias("v"))).distinct())
        e = stored(small, "links")
        after = _fingerprint(e)
        if after == before:
            break
        before = after
    nodes = e.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(e.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
