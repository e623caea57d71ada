"""Items that the same shoppers want, and what that suggests to each shopper."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.time import floor_div
from shopstream.session import cut_lineage

# Wanted items of one shopper that are paired within one group of rows.
BLOCK_ITEMS = 500


def _first(df: DataFrame, key: str, order: list, most: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("place", place).filter(F.col("place") <= most)


def _shared(wants: DataFrame) -> DataFrame:
    """How many shoppers want both ``item_id`` and a larger ``other_id``.

    The items of a shopper are dealt into blocks and every two blocks meet apart from
    the rest, so that someone who wants very many items fills no task.
    """
    blocks = floor_div(F.count("*").over(Window.partitionBy("user_id")), BLOCK_ITEMS) + 1
    dealt = wants.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("item_id"), F.col("blocks")))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    left = dealt.select("user_id", "item_id", "n", F.col("block").alias("a"), F.explode(every).alias("b"))
    right = dealt.select("user_id", F.col("item_id").alias("other_id"), F.col("n").alias("other_n"), F.explode(every).alias("a"), F.col("block").alias("b"))
    pairs = left.join(right, ["user_id", "a", "b"]).filter("item_id < other_id")
    return pairs.groupBy("item_id", "other_id").agg(F.count("*").alias("both"), F.first("n").alias("n"), F.first("other_n").alias("other_n"))


def related_items(wants: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` items most similar to each: ``item_id, other_id, similarity``.

    ``wants`` has distinct ``user_id, item_id``. The similarity is the number of
    shoppers who want both items over that of those who want either; equal ones go by
    ascending ``other_id``.

    Most items are wanted by one shopper only. Their similarity to another item of that
    shopper is one over the number who want the other, so they are looked up in short
    lists per shopper and never paired: the result is the same.
    """
    counts = wants.groupBy("item_id").agg(F.count("*").alias("n"))
    counted = cut_lineage(wants.join(counts, "item_id"))
    shared = _shared(counted.filter("n > 1")).withColumn("similarity", F.col("both") / (F.col("n") + F.col("other_n") - F.col("both")))
    pairs = shared.select("item_id", "other_id", "similarity").unionByName(
        shared.select(F.col("other_id").alias("item_id"), F.col("item_id").alias("other_id"), "similarity")
    )
    # A sole item may stand in its shopper's list itself, hence one more.
    listed = lambda df, order, name: _first(df, "user_id", order, most + 1).groupBy("user_id").agg(F.collect_list(F.struct(F.col("item_id").alias("other_id"), "n")).alias(name))
    sole = counted.filter("n = 1")
    beside_shared = (
        counted.filter("n > 1")
        .join(listed(sole, ["item_id"], "listed"), "user_id")
        .select("item_id", F.col("n").alias("wanted"), F.explode("listed").alias("other"))
        .select("item_id", "other.other_id", (1 / F.col("wanted")).alias("similarity"))
    )
    beside_sole = (
        sole.select("user_id", "item_id")
        .join(listed(counted, ["n", "item_id"], "listed"), "user_id")
        .select("item_id", F.explode("listed").alias("other"))
        .select("item_id", "other.other_id", (1 / F.col("other.n")).alias("similarity"))
        .filter("item_id != other_id")
    )
    every = pairs.unionByName(beside_shared).unionByName(beside_sole)
    return _first(every, "item_id", [F.desc("similarity"), "other_id"], most).select("item_id", "other_id", "similarity")


def recommend(wants: DataFrame, related: DataFrame, most: int = 10) -> DataFrame:
    """Up to ``most`` items for each shopper among those related to what they want:
    ``user_id, rank, item_id, matches, similarity``. Items that more of their wanted
    items lead to come first, then those with the highest similarity, then by id."""
    candidates = (
        wants.join(related, "item_id")
        .groupBy("user_id", F.col("other_id").alias("item_id"))
        .agg(F.count("*").alias("matches"), F.max("similarity").alias("similarity"))
        .join(wants, ["user_id", "item_id"], "left_anti")
    )
    ranked = _first(candidates, "user_id", [F.desc("matches"), F.desc("similarity"), "item_id"], most)
    return ranked.select("user_id", F.col("place").alias("rank"), "item_id", "matches", "similarity")
