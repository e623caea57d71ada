"""Visits: a shopper's actions with no long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.time import floor_div


def idle_sessions(actions: DataFrame, idle_seconds: int) -> DataFrame:
    """One row per visit of every ``user_id``; a pause of more than
    ``idle_seconds`` between two actions begins a new one.

    Actions are first counted per shopper, item and slot of ``idle_seconds``. No
    visit can end within a slot, so the search for pauses sees one row per
    shopper and slot: a crawler with a large share of all actions adds no more
    rows to it than anyone who is awake all day.

    ``actions`` has ``user_id, item_id, behavior, ts`` (seconds) and ``seq``.
    """
    counted = lambda action: F.count(F.when(F.col("behavior") == action, 1))
    items = actions.groupBy("user_id", "item_id", floor_div(F.col("ts"), idle_seconds).alias("slot")).agg(
        F.min(F.struct("ts", "seq")).alias("first"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("actions"),
        counted("pv").alias("page_views"),
        counted("cart").alias("carts"),
        counted("buy").alias("buys"),
    )
    slots = items.groupBy("user_id", "slot").agg(F.min("first.ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.col("first_ts") - F.lag("last_ts").over(order)
    begun = slots.withColumn("begins", F.when(pause.isNull() | (pause > idle_seconds), F.col("first_ts")))
    visits = begun.select("user_id", "slot", F.max("begins").over(order).alias("start_ts"))
    per_item = (
        items.join(visits, ["user_id", "slot"])
        .groupBy("user_id", "start_ts", "item_id")
        .agg(F.min("first").alias("first"), F.max("last_ts").alias("last_ts"), *(F.sum(c).alias(c) for c in ("actions", "page_views", "carts", "buys")))
    )
    per_visit = per_item.groupBy("user_id", "start_ts").agg(
        F.timestamp_seconds(F.max("last_ts")).alias("session_end"),
        *(F.sum(c).alias(c) for c in ("actions", "page_views", "buys")),
        F.min_by("item_id", "first").alias("first_item_id"),
        F.count(F.when((F.col("carts") > 0) & (F.col("buys") == 0), 1)).alias("abandoned_items"),
    )
    return per_visit.select(
        "user_id",
        F.timestamp_seconds("start_ts").alias("session_start"),
        "session_end",
        "actions",
        "page_views",
        "buys",
        "first_item_id",
        "abandoned_items",
    )
