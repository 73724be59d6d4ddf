"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentikit.llm.frames import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (columns a, b) its component's smallest node.

    Alternates two star steps until nothing changes: each node links its larger
    neighbours, then itself and its smaller neighbours, to the smallest node it
    sees.  The number of rounds grows with the logarithm of the graph's size.
    Every round is written to shared storage.  Returns node and root, a row for
    every node that has an edge to another node.
    """
    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, before = saved(pairs, "components"), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = saved(large, "components")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        linked = large.join(lowest, "a")
        small = lowest.union(linked.where("b != low").select("b", "low"))
        pairs = saved(small.toDF("a", "b").distinct(), "components")
