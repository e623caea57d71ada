"""Queries over ad clicks (``ad_clicks``): the click-fraud cap, its
warnings and daily summaries, and clicks per province in one-hour windows
sliding by five seconds (720 windows per click, counted by panes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.text import code
from shopstream.functions.time import floor_div
from shopstream.operators.fraud import (
    MAX_CLICKS,
    blacklist_warnings,
    cap_clicks,
    daily_blacklist_summary,
    daily_click_counts,
)
from shopstream.operators.windows import sliding_count
from shopstream.sources.tables import read_table, with_event_time_seconds

PROVINCE_WINDOW = "1h"
PROVINCE_SLIDE = "5s"
DAY_SECONDS = 86_400


def click_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_event_time_seconds(read_table(spark, base_dir, "ad_clicks"))


def cap_ad_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks passed by the cap of 100 per user, ad and UTC day."""
    passed = cap_clicks(click_events(spark, base_dir), MAX_CLICKS)
    return passed.select("seq", "user_id", "ad_id", "province", "city", "ts")


def ad_click_blacklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """One warning per user, ad and UTC day with over 100 clicks."""
    return blacklist_warnings(click_events(spark, base_dir), MAX_CLICKS)


def ad_click_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, ad and UTC day: clicks, clicks passed, blacklisted."""
    return daily_click_counts(click_events(spark, base_dir), MAX_CLICKS)


def ad_blacklist_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: clicks, clicks removed, blacklisted pairs and users."""
    return daily_blacklist_summary(click_events(spark, base_dir), MAX_CLICKS)


def _province_counts(clicks: DataFrame) -> DataFrame:
    clicks = clicks.withColumn("province", code("province"))
    counts = sliding_count(clicks, "event_ts", ["province"], PROVINCE_WINDOW, PROVINCE_SLIDE, "click_count")
    return counts.select("window_start", "window_end", "province", "click_count")


def ad_clicks_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capped clicks per province in every 1h window sliding by 5s."""
    return _province_counts(cap_clicks(click_events(spark, base_dir), MAX_CLICKS))


def ad_clicks_by_province_uncapped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click per province in every 1h window sliding by 5s."""
    return _province_counts(click_events(spark, base_dir))


def ad_clicks_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capped clicks per trimmed province and city in every 1h window
    sliding by 5s; NULL names are their own groups."""
    clicks = cap_clicks(click_events(spark, base_dir), MAX_CLICKS)
    clicks = clicks.withColumn("province", code("province")).withColumn("city", code("city"))
    counts = sliding_count(clicks, "event_ts", ["province", "city"], PROVINCE_WINDOW, PROVINCE_SLIDE, "click_count")
    return counts.select("window_start", "window_end", "province", "city", "click_count")


def ad_click_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ad and UTC day of the click: clicks, buys that the clicking shoppers
    made within 24 hours, and how many shoppers bought.

    A shopper's clicks on an ad within one day are less than 24 hours apart, so
    the times that they cover have no gap: the first and last click tell which
    buys count. That leaves one row per shopper, ad and day for the join,
    however often a bot clicks.
    """
    clicks = read_table(spark, base_dir, "ad_clicks").groupBy(
        "user_id", "ad_id", floor_div(F.col("ts"), DAY_SECONDS).cast("int").alias("day")
    )
    clicks = clicks.agg(F.count("*").alias("clicks"), F.min("ts").alias("first_click"), F.max("ts").alias("last_click"))
    buys = read_table(spark, base_dir, "user_behavior").filter(code("behavior") == F.lit("buy"))
    buys = buys.groupBy(F.col("user_id").alias("buyer"), F.col("ts").alias("buy_ts")).agg(F.count("*").alias("n"))
    followed = F.col("buy_ts").between(F.col("first_click"), F.col("last_click") + DAY_SECONDS)
    per_shopper = (
        clicks.join(buys, (F.col("user_id") == F.col("buyer")) & followed, "left")
        .groupBy("user_id", "ad_id", "day", "clicks")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("buys"))
    )
    per_ad = per_shopper.groupBy("ad_id", F.date_from_unix_date("day").alias("day"))
    return per_ad.agg(
        F.sum("clicks").alias("clicks"), F.sum("buys").alias("buys"), F.count(F.when(F.col("buys") > 0, 1)).alias("buyers")
    )


# ---------------------------------------------------------------- reference SQL

AD_CLICK_ATTRIBUTION_SQL = """
WITH c AS (SELECT *, row_number() OVER () AS n FROM ad_clicks),
b AS (SELECT *, row_number() OVER () AS n FROM user_behavior WHERE trim(behavior) = 'buy')
SELECT c.ad_id, make_timestamp(c.ts * 1000000)::DATE AS day, count(DISTINCT c.n) AS clicks,
       count(DISTINCT b.n) AS buys, count(DISTINCT b.user_id) AS buyers
FROM c LEFT JOIN b ON b.user_id = c.user_id AND b.ts BETWEEN c.ts AND c.ts + 86400
GROUP BY 1, 2
"""

_NUMBERED = """
n AS (SELECT *, make_timestamp(ts * 1000000)::DATE AS day,
             row_number() OVER (PARTITION BY user_id, ad_id, make_timestamp(ts * 1000000)::DATE ORDER BY ts, seq) AS n
      FROM ad_clicks)
"""

CAP_AD_CLICKS_SQL = f"""
WITH {_NUMBERED}
SELECT seq, user_id, ad_id, province, city, ts FROM n WHERE n <= 100
"""

AD_CLICK_BLACKLIST_SQL = f"""
WITH {_NUMBERED}
SELECT user_id, ad_id, day, make_timestamp(ts * 1000000) AS warn_ts, seq AS warn_seq,
       'Click over 100 time today.' AS message
FROM n WHERE n = 101
"""

AD_CLICK_DAILY_COUNTS_SQL = """
SELECT user_id, ad_id, make_timestamp(ts * 1000000)::DATE AS day, count(*) AS clicks,
       least(count(*), 100) AS passed, count(*) > 100 AS blacklisted
FROM ad_clicks GROUP BY ALL
"""

AD_BLACKLIST_DAILY_SUMMARY_SQL = f"""
WITH p AS ({AD_CLICK_DAILY_COUNTS_SQL})
SELECT day, sum(clicks)::BIGINT AS clicks, sum(clicks - passed)::BIGINT AS dropped_clicks,
       count(*) FILTER (WHERE blacklisted) AS blacklisted_pairs,
       count(DISTINCT user_id) FILTER (WHERE blacklisted) AS blacklisted_users
FROM p GROUP BY day
"""

AD_CLICKS_BY_PROVINCE_UNCAPPED_SQL = """
WITH w AS (SELECT trim(province) AS province, unnest(generate_series(ts // 5 - 719, ts // 5)) AS k FROM ad_clicks)
SELECT make_timestamp(k * 5000000) AS window_start, make_timestamp(k * 5000000 + 3600000000) AS window_end,
       province, count(*) AS click_count
FROM w GROUP BY k, province
"""

AD_CLICKS_BY_PROVINCE_SQL = f"""
WITH {_NUMBERED},
w AS (SELECT trim(province) AS province, unnest(generate_series(ts // 5 - 719, ts // 5)) AS k FROM n WHERE n <= 100)
SELECT make_timestamp(k * 5000000) AS window_start, make_timestamp(k * 5000000 + 3600000000) AS window_end,
       province, count(*) AS click_count
FROM w GROUP BY k, province
"""

AD_CLICKS_BY_CITY_SQL = f"""
WITH {_NUMBERED},
w AS (SELECT trim(province) AS province, trim(city) AS city, unnest(generate_series(ts // 5 - 719, ts // 5)) AS k
      FROM n WHERE n <= 100)
SELECT make_timestamp(k * 5000000) AS window_start, make_timestamp(k * 5000000 + 3600000000) AS window_end,
       province, city, count(*) AS click_count
FROM w GROUP BY k, province, city
"""
