"""The clean table of shopper actions, kept up to date from the live feed.

Each action is stored with the rows that delivered it. A row that comes again changes
nothing, and a further copy of an action only adds to its copies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.plans.shoppers import common_categories, known_actions, unknown_actions
from shopstream.streaming.store import merge_by_key, start_query, update_partitions

ACTION = ["user_id", "item_id", "behavior", "ts"]


def _merged(actions: DataFrame) -> DataFrame:
    """One row per action with all its deliveries, the first to arrive first."""
    deliveries = F.array_sort(F.array_distinct(F.flatten(F.collect_list("deliveries"))))
    return actions.groupBy(*ACTION, "day").agg(deliveries.alias("deliveries"))


def curate_into(behavior: DataFrame, folder: str) -> None:
    """Adds rows of the feed to the tables ``actions`` and ``quarantine`` in ``folder``.
    Only the days that the rows belong to are written anew; running it again with the
    same rows changes neither table."""
    merge_by_key(unknown_actions(behavior), os.path.join(folder, "quarantine"))
    delivery = F.struct("arrival_ts", "seq", F.col("category_id").cast("int").alias("category_id"))
    new = known_actions(behavior).select(*ACTION, F.array(delivery).alias("deliveries"), F.to_date(F.timestamp_seconds("ts")).alias("day"))
    update_partitions(new, os.path.join(folder, "actions"), "day", _merged)


def curated_actions(spark: SparkSession, folder: str) -> DataFrame:
    """The clean actions, with the columns of ``curated_behavior``. An action without a
    category has its item's most common one at the time of reading."""
    stored = spark.read.parquet(os.path.join(folder, "actions"))
    rows = stored.select("item_id", F.explode("deliveries.category_id").alias("category_id"))
    own = F.filter("deliveries.category_id", lambda c: c.isNotNull())
    return stored.join(common_categories(rows), "item_id", "left").select(
        F.get("deliveries.seq", F.lit(0)).alias("seq"),
        "user_id",
        "item_id",
        F.coalesce(F.get(own, F.lit(0)), "common_category").alias("category_id"),
        "behavior",
        F.timestamp_seconds("ts").alias("event_ts"),
        F.size("deliveries").cast("long").alias("copies"),
    )


def curated_behavior_stream(
    behavior: DataFrame, folder: str, checkpoint: str, available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Keeps both tables up to date, micro-batch by micro-batch."""
    writer = behavior.writeStream.foreachBatch(lambda batch, _: curate_into(batch, folder))
    return start_query(writer, checkpoint, available_now, processing_time).start()
