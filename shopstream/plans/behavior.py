"""Queries over the shopper-action feed (``user_behavior``).

Leaderboards of items and categories over one-hour windows sliding by five
minutes, hourly page views and unique visitors (exact, bitmap, sketch and
running forms), the hourly action mix, and audits of what a live stream with
an ascending watermark loses.

Every query takes ``(spark, base_dir)``, where ``base_dir`` holds one table
per feed, and returns a DataFrame. Each ``*_SQL`` constant states the same
result in plain SQL over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.text import code
from shopstream.functions.time import Panes, floor_div
from shopstream.operators import frequent, reach
from shopstream.operators.distinct import (
    running_unique_visitors as running_uv,
    unique_visitors,
    unique_visitors_bitmap,
    unique_visitors_sketch,
)
from shopstream.operators.lateness import counts_with_lateness, windows_behind_count, with_arrival_max
from shopstream.operators.leaderboard import report_line, windowed_top_n
from shopstream.operators.ranking import leaderboard_report, top_n
from shopstream.operators.windows import sliding_aggregate, sliding_count, tumbling_aggregate
from shopstream.sources.landing import feed_records
from shopstream.sources.tables import behavior_events, page_view_events, page_views, read_table

# Item and category leaderboards: windows of one hour sliding by five minutes.
ITEM_WINDOW = "1h"
ITEM_SLIDE = "5m"
TOP_ITEMS = 3
HOUR = "1h"
POPULAR_SHARE = 0.001
# Actions counted by the hourly action mix.
ACTIONS = ("pv", "cart", "fav", "buy")
# Line per rank in the text leaderboard of items.
ITEM_REPORT_LINE = "NO.{rank}: item_id={key} count={count}"
# Watermark of the live item leaderboard: ascending timestamps, 1 ms behind the maximum.
ASCENDING_WATERMARK_DELAY_US = 1_000


# ---------------------------------------------------------------- leaderboards


def item_view_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per item in every 1h window sliding by 5m."""
    views = page_view_events(spark, base_dir)
    return sliding_count(views, "event_ts", ["item_id"], ITEM_WINDOW, ITEM_SLIDE, "view_count")


def category_view_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per category in every 1h window sliding by 5m; views
    without a category are left out."""
    views = page_view_events(spark, base_dir).filter(F.col("category_id").isNotNull())
    return sliding_count(views, "event_ts", ["category_id"], ITEM_WINDOW, ITEM_SLIDE, "view_count")


def hot_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most-viewed items per 1h window sliding by 5m, ties by
    item id, ranked 1..3."""
    views = page_view_events(spark, base_dir)
    return windowed_top_n(views, "event_ts", "item_id", ITEM_WINDOW, ITEM_SLIDE, TOP_ITEMS, "view_count")


def hot_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most-viewed categories per 1h window sliding by 5m."""
    views = page_view_events(spark, base_dir).filter(F.col("category_id").isNotNull())
    return windowed_top_n(views, "event_ts", "category_id", ITEM_WINDOW, ITEM_SLIDE, TOP_ITEMS, "view_count")


def hot_items_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's three most-viewed items per 1h window sliding by 5m
    (an item under two categories counts in each)."""
    views = page_view_events(spark, base_dir).filter(F.col("category_id").isNotNull())
    ranked = windowed_top_n(
        views, "event_ts", "item_id", ITEM_WINDOW, ITEM_SLIDE, TOP_ITEMS, "view_count", group=["category_id"]
    )
    return ranked.select("window_start", "window_end", "category_id", "rank", "item_id", "view_count")


def hot_items_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One text leaderboard per window, as the live job prints it."""
    ranked = hot_items(spark, base_dir)
    line = report_line(ITEM_REPORT_LINE, "item_id", "view_count")
    return leaderboard_report(ranked, "window_end", "rank", line)


def item_window_mean_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item and 1h/5m window: page views and their true mean event
    time in epoch seconds (sum and count merge across panes)."""
    views = page_view_events(spark, base_dir)
    sums = sliding_aggregate(
        views, "event_ts", ["item_id"], ITEM_WINDOW, ITEM_SLIDE, "view_count", sums={"_ts_sum": F.col("ts")}
    )
    return sums.select(
        "window_start",
        "window_end",
        "item_id",
        "view_count",
        (F.col("_ts_sum").cast("double") / F.col("view_count")).alias("mean_ts_seconds"),
    )


# ---------------------------------------------------------------- hourly traffic


def page_views_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per hour."""
    views = page_view_events(spark, base_dir)
    return tumbling_aggregate(views, "event_ts", [], HOUR, {"pv": F.count(F.lit(1))})


def unique_visitors_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct page-view users per hour."""
    return unique_visitors(page_view_events(spark, base_dir), "event_ts", "user_id", HOUR)


def unique_visitors_bloom(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per hour from a 2^29-bit one-hash bitmap (never
    above the exact count)."""
    return unique_visitors_bitmap(page_view_events(spark, base_dir), "event_ts", "user_id", HOUR)


def popular_items_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items with at least a thousandth of a UTC day's page views, and about how many
    they had, from hourly summaries of fixed size."""
    hour = F.date_trunc("hour", "event_ts").alias("hour")
    hourly = frequent.summarise(page_view_events(spark, base_dir), "item_id", hour)
    daily = frequent.combine(hourly, F.date_trunc("day", "hour").alias("day_start"))
    popular = frequent.frequent_items(daily, POPULAR_SHARE)
    return popular.select("day_start", F.col("item").alias("item_id"), F.col("estimate").alias("about_views"), F.col("rows").alias("all_views"))


def visitor_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """At the end of every hour, about how many shoppers viewed a page within the last
    day and the last week."""
    return reach.visitor_reach(reach.hourly_sketches(page_view_events(spark, base_dir)))


def unique_visitors_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per hour from a HyperLogLog++ sketch."""
    return unique_visitors_sketch(page_view_events(spark, base_dir), "event_ts", "user_id", HOUR)


def running_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every page view, the hour's distinct users so far in (ts, seq)
    order."""
    return running_uv(page_view_events(spark, base_dir), "event_ts", "user_id", "seq", HOUR)


def uv_store_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final content of the hourly visitor store: distinct users and the
    last page-view seq per hour (what the early-firing upserts converge
    to)."""
    views = page_view_events(spark, base_dir)
    return tumbling_aggregate(
        views, "event_ts", [], HOUR, {"uv": F.count_distinct("user_id"), "last_seq": F.max("seq")}
    )


def behavior_hourly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour and action (pv, cart, fav, buy): events and distinct users."""
    events = behavior_events(spark, base_dir).withColumn("behavior", code("behavior"))
    events = events.filter(F.col("behavior").isin(*ACTIONS))
    return tumbling_aggregate(
        events,
        "event_ts",
        ["behavior"],
        HOUR,
        {"events": F.count(F.lit(1)), "users": F.count_distinct("user_id")},
    )


def item_conversion_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour and item: page views, carts, favourites and buys, and buys
    per page view in that hour (NULL without views). Actions are trimmed,
    case-sensitive codes; other codes are left out."""
    events = behavior_events(spark, base_dir).withColumn("behavior", code("behavior"))
    events = events.filter(F.col("behavior").isin(*ACTIONS))

    def n(action: str):
        return F.count(F.when(F.col("behavior") == action, F.lit(1)))

    hourly = tumbling_aggregate(
        events,
        "event_ts",
        ["item_id"],
        HOUR,
        {"views": n("pv"), "carts": n("cart"), "favs": n("fav"), "buys": n("buy")},
    )
    return hourly.withColumn(
        "buy_per_view", F.when(F.col("views") > 0, F.col("buys") / F.col("views"))
    )


# ---------------------------------------------------------------- watermark audits


def _views_with_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    # The watermark advances with every arriving row, page view or not.
    events = with_arrival_max(behavior_events(spark, base_dir), "event_ts")
    return page_views(events).withColumn(
        "_wm_us", F.col("prior_max_us") - F.lit(ASCENDING_WATERMARK_DELAY_US)
    )


def hot_items_with_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The item leaderboard a stream with an ascending watermark shows:
    a page view only counts in windows that had not closed when it came."""
    views = _views_with_watermark(spark, base_dir)
    counted = counts_with_lateness(views, "event_ts", ["item_id"], ITEM_WINDOW, ITEM_SLIDE, F.col("_wm_us"))
    counted = counted.filter(F.col("on_time") > 0).withColumnRenamed("on_time", "view_count")
    ranked = top_n(counted, ["window_start"], [F.col("view_count").desc(), F.col("item_id").asc()], TOP_ITEMS)
    return ranked.select("window_start", "window_end", "rank", "item_id", "view_count")


def late_behavior_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views an ascending-watermark stream drops from at least one of
    their hot-item windows, with how far behind they were."""
    views = _views_with_watermark(spark, base_dir)
    lost = windows_behind_count(Panes(ITEM_WINDOW, ITEM_SLIDE), F.col("event_ts"), F.col("_wm_us"))
    lag_us = F.col("prior_max_us") - F.unix_micros("event_ts")
    return (
        views.select(
            "seq",
            "item_id",
            "event_ts",
            floor_div(lag_us, 1_000_000).alias("lag_seconds"),
            lost.alias("lost_windows"),
        )
        .filter(F.col("lost_windows") > 0)
    )


# ---------------------------------------------------------------- topic replay


def publish_feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shopper actions as keyless CSV topic records (``seq, value``)."""
    return feed_records(read_table(spark, base_dir, "user_behavior"))


# ---------------------------------------------------------------- reference SQL

_PV = "pv AS (SELECT * FROM user_behavior WHERE trim(behavior) = 'pv')"

ITEM_VIEW_COUNTS_SQL = f"""
WITH {_PV},
w AS (SELECT item_id, unnest(generate_series(ts // 300 - 11, ts // 300)) AS k FROM pv)
SELECT make_timestamp(k * 300 * 1000000) AS window_start,
       make_timestamp((k * 300 + 3600) * 1000000) AS window_end,
       item_id, count(*) AS view_count
FROM w GROUP BY k, item_id
"""

CATEGORY_VIEW_COUNTS_SQL = f"""
WITH {_PV},
w AS (SELECT category_id, unnest(generate_series(ts // 300 - 11, ts // 300)) AS k
      FROM pv WHERE category_id IS NOT NULL)
SELECT make_timestamp(k * 300 * 1000000) AS window_start,
       make_timestamp((k * 300 + 3600) * 1000000) AS window_end,
       category_id, count(*) AS view_count
FROM w GROUP BY k, category_id
"""

HOT_ITEMS_SQL = f"""
WITH counts AS ({ITEM_VIEW_COUNTS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY view_count DESC, item_id) AS rank
      FROM counts)
SELECT window_start, window_end, rank::INTEGER AS rank, item_id, view_count FROM r WHERE rank <= 3
"""

HOT_CATEGORIES_SQL = f"""
WITH counts AS ({CATEGORY_VIEW_COUNTS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY view_count DESC, category_id) AS rank
      FROM counts)
SELECT window_start, window_end, rank::INTEGER AS rank, category_id, view_count FROM r WHERE rank <= 3
"""

HOT_ITEMS_BY_CATEGORY_SQL = f"""
WITH {_PV},
w AS (SELECT category_id, item_id, unnest(generate_series(ts // 300 - 11, ts // 300)) AS k
      FROM pv WHERE category_id IS NOT NULL),
counts AS (SELECT k, category_id, item_id, count(*) AS view_count FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY k, category_id ORDER BY view_count DESC, item_id) AS rank
      FROM counts)
SELECT make_timestamp(k * 300 * 1000000) AS window_start,
       make_timestamp((k * 300 + 3600) * 1000000) AS window_end,
       category_id, rank::INTEGER AS rank, item_id, view_count
FROM r WHERE rank <= 3
"""

HOT_ITEMS_REPORT_SQL = f"""
WITH h AS ({HOT_ITEMS_SQL})
SELECT window_end,
       'window_end: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('NO.' || rank || ': item_id=' || item_id || ' count=' || view_count, chr(10) ORDER BY rank)
       AS report
FROM h GROUP BY window_end
"""

ITEM_WINDOW_MEAN_TIME_SQL = f"""
WITH {_PV},
w AS (SELECT item_id, ts, unnest(generate_series(ts // 300 - 11, ts // 300)) AS k FROM pv)
SELECT make_timestamp(k * 300 * 1000000) AS window_start,
       make_timestamp((k * 300 + 3600) * 1000000) AS window_end,
       item_id, count(*) AS view_count, avg(ts)::DOUBLE AS mean_ts_seconds
FROM w GROUP BY k, item_id
"""

PAGE_VIEWS_HOURLY_SQL = f"""
WITH {_PV}
SELECT make_timestamp(ts // 3600 * 3600 * 1000000) AS window_start,
       make_timestamp((ts // 3600 * 3600 + 3600) * 1000000) AS window_end,
       count(*) AS pv
FROM pv GROUP BY ts // 3600
"""

UNIQUE_VISITORS_HOURLY_SQL = f"""
WITH {_PV}
SELECT make_timestamp(ts // 3600 * 3600 * 1000000) AS window_start,
       make_timestamp((ts // 3600 * 3600 + 3600) * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM pv GROUP BY ts // 3600
"""

UV_STORE_UPSERT_SQL = f"""
WITH {_PV}
SELECT make_timestamp(ts // 3600 * 3600 * 1000000) AS window_start,
       make_timestamp((ts // 3600 * 3600 + 3600) * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv, max(seq) AS last_seq
FROM pv GROUP BY ts // 3600
"""

RUNNING_UNIQUE_VISITORS_SQL = f"""
WITH {_PV},
f AS (SELECT *, row_number() OVER (PARTITION BY ts // 3600, user_id ORDER BY ts, seq) = 1 AS first_sight FROM pv)
SELECT make_timestamp(ts // 3600 * 3600 * 1000000) AS window_start,
       make_timestamp((ts // 3600 * 3600 + 3600) * 1000000) AS window_end,
       seq, make_timestamp(ts * 1000000) AS event_ts,
       sum(first_sight::BIGINT) OVER (PARTITION BY ts // 3600 ORDER BY ts, seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS uv
FROM f
"""

BEHAVIOR_HOURLY_COUNTS_SQL = """
WITH b AS (SELECT trim(behavior) AS behavior, user_id, ts FROM user_behavior
           WHERE trim(behavior) IN ('pv', 'cart', 'fav', 'buy'))
SELECT make_timestamp(ts // 3600 * 3600 * 1000000) AS window_start,
       make_timestamp((ts // 3600 * 3600 + 3600) * 1000000) AS window_end,
       behavior, count(*) AS events, count(DISTINCT user_id) AS users
FROM b GROUP BY ts // 3600, behavior
"""

ITEM_CONVERSION_HOURLY_SQL = """
WITH b AS (SELECT trim(behavior) AS behavior, item_id, ts FROM user_behavior
           WHERE trim(behavior) IN ('pv', 'cart', 'fav', 'buy'))
SELECT make_timestamp(ts // 3600 * 3600 * 1000000) AS window_start,
       make_timestamp((ts // 3600 * 3600 + 3600) * 1000000) AS window_end,
       item_id,
       count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'fav') AS favs,
       count(*) FILTER (WHERE behavior = 'buy') AS buys,
       CASE WHEN count(*) FILTER (WHERE behavior = 'pv') > 0
            THEN (count(*) FILTER (WHERE behavior = 'buy'))::DOUBLE / count(*) FILTER (WHERE behavior = 'pv') END
         AS buy_per_view
FROM b GROUP BY ts // 3600, item_id
"""

_ARRIVAL_MAX = """
m AS (SELECT *, max(ts) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM user_behavior)
"""

HOT_ITEMS_WITH_WATERMARK_SQL = f"""
WITH {_ARRIVAL_MAX},
w AS (SELECT item_id, prior_max, unnest(generate_series(ts // 300 - 11, ts // 300)) AS k
      FROM m WHERE trim(behavior) = 'pv'),
counts AS (SELECT k, item_id, count(*) AS view_count FROM w
           WHERE prior_max IS NULL OR prior_max * 1000000 - 1000 < (k * 300 + 3600) * 1000000
           GROUP BY k, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY view_count DESC, item_id) AS rank FROM counts)
SELECT make_timestamp(k * 300 * 1000000) AS window_start,
       make_timestamp((k * 300 + 3600) * 1000000) AS window_end,
       rank::INTEGER AS rank, item_id, view_count
FROM r WHERE rank <= 3
"""

LATE_BEHAVIOR_ROWS_SQL = f"""
WITH {_ARRIVAL_MAX},
w AS (SELECT seq, item_id, ts, prior_max, unnest(generate_series(ts // 300 - 11, ts // 300)) AS k
      FROM m WHERE trim(behavior) = 'pv')
SELECT seq, item_id, make_timestamp(ts * 1000000) AS event_ts, prior_max - ts AS lag_seconds,
       count(*)::INTEGER AS lost_windows
FROM w
WHERE prior_max IS NOT NULL AND (k * 300 + 3600) * 1000000 <= prior_max * 1000000 - 1000
GROUP BY seq, item_id, ts, prior_max
"""

PUBLISH_FEED_LINES_SQL = """
SELECT seq, user_id::VARCHAR || ',' || item_id::VARCHAR || ',' || coalesce(category_id::VARCHAR, '') || ','
       || behavior || ',' || ts::VARCHAR AS value
FROM user_behavior
"""
