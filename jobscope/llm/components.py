"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node that each node reaches: (node, root), from long columns (a, b).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the least node it knows.  The number
    of rounds grows with the logarithm of the longest path, and a node with
    many neighbours is never gathered in one task.  Loops are ignored.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        near = links.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(near.unionByName(least.select("a", F.col("low").alias("b"))).where("a <> b").distinct(), "links")
        now = tuple(links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == state:
            break
        state = now
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
