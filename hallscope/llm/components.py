"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallscope.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges(a, b)`` to the smallest node that it can reach.

    Returns ``(node, component)`` for the nodes that have an edge to another node.
    Each round points all larger neighbours of a node at its smallest neighbour, then
    does the same for the smaller ones, until every node points straight at its
    component's smallest.  The number of rounds grows with the logarithm of the
    longest path; each round's edges are written to the shared checkpoint folder, and
    only a count and a checksum reach the driver.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links = materialize(links, "components")
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(state) == seen or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = tuple(state)
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (both.where("v > u").join(least, "u").where("v <> m")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("u").alias("u"), F.col("m").alias("v")),
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*").where("u <> v")
        links = materialize(smaller.distinct(), "components")
