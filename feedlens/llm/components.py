"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in `links` (a, b); a component is named
    after its smallest node.

    Links are rewritten until each node points straight at its component. One
    turn connects the larger neighbours of every node to its smallest
    neighbour, then does the same for the smaller ones (the alternating
    large-star and small-star method), which takes a number of turns that
    grows with the logarithm of the longest chain. Minima combine before the
    shuffle. Each turn is written to shared storage, which cuts the lineage.
    """
    edges = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")
    ).distinct()
    edges, before = stored(edges, "components"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.least(F.min("component"), F.first("node")).alias("least"))
        large = (
            both.join(least, "node").where(F.col("component") > F.col("node"))
            .select(F.col("component").alias("node"), F.col("least").alias("component")).distinct()
        )
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(least, "node").select(
            F.when(F.col("component") == F.col("least"), F.col("node")).otherwise(F.col("component")).alias("node"),
            F.col("least").alias("component"),
        )
        edges = stored(small.distinct(), "components")
