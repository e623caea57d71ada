"""Shopper visits from the live action feed.

Spark's session windows keep one state row for each open visit. A late action
that closes the pause between two visits merges their rows. A visit is emitted
once the watermark has passed the moment up to which an action could still
belong to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.text import code
from shopstream.sources.tables import with_event_time_seconds
from shopstream.streaming.store import start_query
from shopstream.streaming.windows import FEED_DISORDER


def shopper_sessions_stream(
    behavior: DataFrame,
    results_path: str,
    checkpoint: str,
    idle_seconds: int = 1800,
    watermark: str = FEED_DISORDER,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Appends each closed visit to a Parquet table, once, across restarts; the
    columns are those of ``shopper_sessions``.

    Actions further behind the newest one than ``watermark`` are lost. Besides its
    counts, an open visit holds the distinct items that were put in the cart or
    bought.
    """
    actions = with_event_time_seconds(behavior).withWatermark("event_ts", watermark).withColumn("behavior", code("behavior"))
    done = lambda action: F.when(F.col("behavior") == action, F.col("item_id"))
    # Times are whole seconds, and a pause of exactly ``idle_seconds`` ends no visit.
    visit = F.session_window("event_ts", f"{1000 * idle_seconds + 500} milliseconds").alias("visit")
    visits = actions.groupBy("user_id", visit).agg(
        F.max("event_ts").alias("session_end"),
        F.count("*").alias("actions"),
        F.count(done("pv")).alias("page_views"),
        F.count(done("buy")).alias("buys"),
        F.min_by("item_id", F.struct("ts", "seq")).alias("first_item_id"),
        F.collect_set(done("cart")).alias("wanted"),
        F.collect_set(done("buy")).alias("bought"),
    )
    closed = visits.select(
        "user_id",
        F.col("visit.start").alias("session_start"),
        "session_end",
        "actions",
        "page_views",
        "buys",
        "first_item_id",
        F.size(F.array_except("wanted", "bought")).cast("long").alias("abandoned_items"),
    )
    writer = closed.writeStream.format("parquet").outputMode("append")
    return start_query(writer, checkpoint, available_now, processing_time).start(results_path)
