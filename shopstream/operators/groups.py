"""Groups of members that are connected through what they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.session import cut_lineage


def linked_groups(shares: DataFrame, member: str, shared: str) -> DataFrame:
    """``member`` and ``group_id``, the smallest member that it is connected to.

    Two members are linked if ``shares`` has both with the same value of
    ``shared``. Every member points to a smaller one. In each step, what it shares
    shows it the smallest member that the others' pointers lead to; it and the
    member it pointed to move there, and all pointers then skip one place. So long
    chains take few steps, and no two members of a value are ever paired.
    """
    edges = cut_lineage(shares.select(F.col(member).alias("node"), F.col(shared).alias("via")).dropna().distinct())
    state = edges.select("node", F.col("node").alias("parent"), F.col("node").alias("top")).distinct()
    before = None
    while True:
        lowest = edges.join(state, "node").groupBy("via").agg(F.min("top").alias("low"))
        near = edges.join(lowest, "via").groupBy("node").agg(F.min("low").alias("low"))
        moves = F.array(F.struct("node", F.least("top", "low").alias("parent")), F.struct(F.col("parent").alias("node"), F.col("low").alias("parent")))
        parents = state.join(near, "node").select(F.explode(moves).alias("move")).groupBy("move.node").agg(F.min("move.parent").alias("parent"))
        tops = parents.select(F.col("node").alias("parent"), F.col("parent").alias("top"))
        state = cut_lineage(parents.join(tops, "parent").select("node", "parent", "top"))
        now = state.agg(*(F.sum(F.col(c).cast("decimal(38,0)")) for c in ("parent", "top"))).first()
        if now == before:
            return state.select(F.col("node").alias(member), F.col("top").alias("group_id"))
        before = now
