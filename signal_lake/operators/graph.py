"""Reachability over directed edges, by iterated frontier joins.

Each round joins the current frontier with the edge list, keeps targets not
reached before, and records them with their hop count; it stops when a
round reaches nothing new. Rounds number at most the longest shortest path
from the start. The reached set is checkpointed to the shared checkpoint
folder every round, so lineage stays short and a lost executor costs one
round, not the whole search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signal_lake.session import checkpoint_root


def reachable(edges: DataFrame, start: str, src: str = "src", dst: str = "dst", max_rounds: int | None = None) -> DataFrame:
    """Nodes reachable from ``start`` by one or more edges, with the least number of edges (``node``, ``hops``).

    ``start`` itself appears only when a cycle returns to it. Edges are
    deduplicated first; a node is expanded in the round it is first reached.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    links = edges.select(F.col(src).alias("_from"), F.col(dst).alias("_to")).distinct().checkpoint()
    frontier = spark.createDataFrame([(start,)], "node string")
    reached = spark.createDataFrame([], "node string, hops long")
    hops = 0
    while max_rounds is None or hops < max_rounds:
        hops += 1
        step = frontier.join(links, frontier["node"] == links["_from"]).select(F.col("_to").alias("node")).distinct()
        new = step.join(reached, "node", "left_anti").checkpoint()
        if new.isEmpty():
            break
        reached = reached.unionByName(new.withColumn("hops", F.lit(hops).cast("long"))).checkpoint()
        frontier = new
    return reached
