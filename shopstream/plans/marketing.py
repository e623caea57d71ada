"""Queries over app-promotion events (``marketing_events``).

Events per channel and action in one-hour windows sliding by ten seconds
(360 windows per event, counted by panes), the same over all channels, and
hourly distinct users beside the event counts. Uninstalls are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.text import code
from shopstream.functions.time import utc_day
from shopstream.operators.windows import sliding_count, tumbling_aggregate
from shopstream.sources.tables import read_table, with_event_time_millis

MARKETING_WINDOW = "1h"
MARKETING_SLIDE = "10s"
HOUR = "1h"
# Labels of the all-channel total.
TOTAL_CHANNEL = "app marketing"
TOTAL_BEHAVIOR = "total"
# Stages of the install funnel: action codes, and the columns that count who reached them.
FUNNEL = (("CLICK", "clicked"), ("DOWNLOAD", "downloaded"), ("INSTALL", "installed"), ("UNINSTALL", "uninstalled"))


def all_events(spark: SparkSession, base_dir: str) -> DataFrame:
    events = with_event_time_millis(read_table(spark, base_dir, "marketing_events"))
    return events.withColumn("behavior", code("behavior")).withColumn("channel", code("channel"))


def promotion_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promotion events with trimmed codes and event time; uninstalls
    left out."""
    return all_events(spark, base_dir).filter(F.col("behavior") != F.lit("UNINSTALL"))


def marketing_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per channel and action in every 1h window sliding by 10s."""
    counts = sliding_count(
        promotion_events(spark, base_dir), "event_ts", ["channel", "behavior"], MARKETING_WINDOW, MARKETING_SLIDE, "event_count"
    )
    return counts.select("window_start", "window_end", "channel", "behavior", "event_count")


def marketing_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events over all channels in every 1h window sliding by 10s."""
    counts = sliding_count(promotion_events(spark, base_dir), "event_ts", [], MARKETING_WINDOW, MARKETING_SLIDE, "event_count")
    return counts.select(
        "window_start",
        "window_end",
        F.lit(TOTAL_CHANNEL).alias("channel"),
        F.lit(TOTAL_BEHAVIOR).alias("behavior"),
        "event_count",
    )


def marketing_unique_users_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users and events per hour, channel and action."""
    return tumbling_aggregate(
        promotion_events(spark, base_dir),
        "event_ts",
        ["channel", "behavior"],
        HOUR,
        {"users": F.count_distinct("user_id"), "events": F.count(F.lit(1))},
    )


def install_funnel_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel and UTC day of a user's first click: users who clicked, then
    downloaded, then installed, then uninstalled, each stage at its earliest time
    from the one before on.

    Each stage keeps one row per user and channel. The channel is compared as a
    struct, so that a missing one is a channel of its own.
    """
    events = all_events(spark, base_dir).select("user_id", F.struct("channel").alias("via"), "behavior", "event_ts")
    reached = events.filter(F.col("behavior") == FUNNEL[0][0]).groupBy("user_id", "via").agg(F.min("event_ts").alias(FUNNEL[0][1]))
    for (_, before), (action, stage) in zip(FUNNEL, FUNNEL[1:]):
        later = events.filter(F.col("behavior") == action).select(
            F.col("user_id").alias("_user"), F.col("via").alias("_via"), F.col("event_ts").alias("_ts")
        )
        follows = (F.col("user_id") == F.col("_user")) & (F.col("via") == F.col("_via")) & (F.col("_ts") >= F.col(before))
        reached = reached.join(later, follows, "left").groupBy(reached.columns).agg(F.min("_ts").alias(stage))
    days = reached.groupBy(utc_day(F.col(FUNNEL[0][1])).alias("day"), F.col("via.channel").alias("channel"))
    return days.agg(*(F.count(stage).alias(stage) for _, stage in FUNNEL))


# ---------------------------------------------------------------- reference SQL

INSTALL_FUNNEL_BY_CHANNEL_SQL = """
WITH e AS (SELECT user_id, trim(channel) AS channel, trim(behavior) AS b, ts_ms FROM marketing_events),
c AS (SELECT user_id, channel, min(ts_ms) AS t1 FROM e WHERE b = 'CLICK' GROUP BY ALL),
d AS (SELECT c.*, (SELECT min(ts_ms) FROM e WHERE b = 'DOWNLOAD' AND e.user_id = c.user_id
                   AND e.channel IS NOT DISTINCT FROM c.channel AND ts_ms >= t1) AS t2 FROM c),
i AS (SELECT d.*, (SELECT min(ts_ms) FROM e WHERE b = 'INSTALL' AND e.user_id = d.user_id
                   AND e.channel IS NOT DISTINCT FROM d.channel AND ts_ms >= t2) AS t3 FROM d),
u AS (SELECT i.*, (SELECT min(ts_ms) FROM e WHERE b = 'UNINSTALL' AND e.user_id = i.user_id
                   AND e.channel IS NOT DISTINCT FROM i.channel AND ts_ms >= t3) AS t4 FROM i)
SELECT make_timestamp(t1 * 1000)::DATE AS day, channel, count(t1) AS clicked, count(t2) AS downloaded,
       count(t3) AS installed, count(t4) AS uninstalled
FROM u GROUP BY 1, 2
"""

_EVENTS = """
e AS (SELECT user_id, trim(behavior) AS behavior, trim(channel) AS channel, ts_ms FROM marketing_events
      WHERE trim(behavior) <> 'UNINSTALL')
"""

MARKETING_BY_CHANNEL_SQL = f"""
WITH {_EVENTS},
w AS (SELECT channel, behavior, unnest(generate_series(ts_ms // 10000 - 359, ts_ms // 10000)) AS k FROM e)
SELECT make_timestamp(k * 10000000) AS window_start, make_timestamp(k * 10000000 + 3600000000) AS window_end,
       channel, behavior, count(*) AS event_count
FROM w GROUP BY k, channel, behavior
"""

MARKETING_TOTAL_SQL = f"""
WITH {_EVENTS},
w AS (SELECT unnest(generate_series(ts_ms // 10000 - 359, ts_ms // 10000)) AS k FROM e)
SELECT make_timestamp(k * 10000000) AS window_start, make_timestamp(k * 10000000 + 3600000000) AS window_end,
       'app marketing' AS channel, 'total' AS behavior, count(*) AS event_count
FROM w GROUP BY k
"""

MARKETING_UNIQUE_USERS_BY_CHANNEL_SQL = f"""
WITH {_EVENTS}
SELECT make_timestamp(ts_ms // 3600000 * 3600000000) AS window_start,
       make_timestamp((ts_ms // 3600000 + 1) * 3600000000) AS window_end,
       channel, behavior, count(DISTINCT user_id) AS users, count(*) AS events
FROM e GROUP BY ts_ms // 3600000, channel, behavior
"""
