"""Connected components of a large graph, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import by_shuffle, keep


def connected_components(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (columns a, b) with the smallest node it is
    connected to, as (node, component).

    Each step joins every node's neighbours to its smallest one, in turns for its
    larger and smaller neighbours. Long chains halve with every turn, and no
    node's neighbours are gathered in one place. Links of a node with itself
    and repeated links change nothing; without links the result is empty.
    """
    edges = keep(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).filter("high > low").distinct())
    state, most = None, edges.count()
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        large = (
            both.filter("near > node")
            .join(by_shuffle(least), "node")
            .select(F.col("near").alias("high"), F.least("node", "least").alias("low"))
            .distinct()
        )
        below = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(by_shuffle(below), "high").select(F.explode(F.array(F.struct(F.col("low").alias("high"), "least"), F.struct("high", "least"))).alias("x"))
        edges = keep(small.select("x.high", F.col("x.least").alias("low")).filter("high > low").distinct(), 2 * most)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state, most = now, now[0]
    tops = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(tops)
