"""Connected components of a large graph, by contracting it to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signal_lake.llm.storage import stored


def _star_round(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest, then its smaller ones to the smallest of them.

    Edges run from a larger node to a smaller one. Both steps keep the
    components as they are and bring every node closer to its smallest.
    """
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
    smallest = large.groupBy("high").agg(F.min("low").alias("least"))
    small = large.join(smallest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return small.union(smallest).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as (node, root).

    ``links`` has two columns with the numbers of two nodes; order, repeats
    and self-links don't matter, links with a null are ignored. Each round is
    written to shared storage, so a lost executor never repeats earlier ones.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    edges = stored(edges.distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).head()
        if state == before:
            break
        edges, before = stored(_star_round(edges), "stars"), state
    nodes = edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return nodes.union(edges.select("low", "low").distinct())
