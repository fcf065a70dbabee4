"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.llm.corpus import stored


def _star(edges: DataFrame, hub_below: bool) -> DataFrame:
    """Hang neighbours on each node's smallest neighbour: the larger ones, or all smaller ones."""
    pairs = edges if hub_below else edges.union(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
    hubs = pairs.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("hub")).withColumnRenamed("high", "node")
    moved = pairs.withColumnRenamed("high", "node").join(hubs, "node")
    if hub_below:
        moved = moved.select("low", "hub").union(hubs.select(F.col("node").alias("low"), "hub"))
    else:
        moved = moved.filter("low > node").select("low", "hub")
    return moved.filter("low <> hub").select(F.col("hub").alias("low"), F.col("low").alias("high")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``low < high``), the component being its smallest node.

    Alternates large-star and small-star steps, which need about log(size) rounds
    even for long chains.  Every round is written to the shared folder, and only
    two numbers a round reach the driver.  An empty table gives an empty result.
    """
    edges = stored(edges.select("low", "high").distinct(), "edges")
    before = None
    while True:
        edges = stored(_star(_star(edges, hub_below=False), hub_below=True), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
