"""Queries over all feeds together: how late and how often they deliver, and what
they know about each shopper.

Every query takes ``(spark, base_dir)``, where ``base_dir`` holds one table per feed,
and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.text import code
from shopstream.operators.lateness import with_arrival_max
from shopstream.sources.tables import read_table

#: Feeds with an event time of their own, and its column and unit in milliseconds.
TIMED_FEEDS = {
    "user_behavior": ("ts", 1000),
    "marketing_events": ("ts_ms", 1),
    "ad_clicks": ("ts", 1000),
    "logins": ("ts", 1000),
    "gateway_logins": ("ts", 1000),
    "order_events": ("ts", 1000),
    "receipts": ("ts", 1000),
}
HOUR_MS = 3_600_000


def _disorder(feed: DataFrame, time: str, unit: int) -> DataFrame:
    """Rows, copies and lag per hour of one feed."""
    hour = lambda ms: (ms - F.pmod(ms, F.lit(HOUR_MS))).alias("hour_ms")
    timed = feed.withColumn("event_ms", F.col(time) * unit)
    lagged = with_arrival_max(timed.select("arrival_ts", "seq", "event_ms", F.timestamp_millis("event_ms").alias("at")), "at")
    lag = F.greatest(F.coalesce((F.col("prior_max_us") / 1000).cast("long") - F.col("event_ms"), F.lit(0)), F.lit(0))
    # Counted by value first, so that an hour with very many rows has few to put in order.
    counts = lagged.groupBy(hour(F.col("event_ms")), lag.alias("lag_ms")).agg(F.count("*").alias("n"))
    of_hour = Window.partitionBy("hour_ms")
    reached = F.sum("n").over(of_hour.orderBy("lag_ms")) * 100 >= F.sum("n").over(of_hour) * 99
    lags = counts.withColumn("reached", reached).groupBy("hour_ms").agg(
        F.sum("n").alias("events"), F.min(F.when(F.col("reached"), F.col("lag_ms"))).alias("p99_lag_ms"), F.max("lag_ms").alias("max_lag_ms")
    )
    content = [c for c in timed.columns if c not in ("seq", "arrival_ts")]
    distinct = timed.groupBy(*content).agg(F.count("*").alias("n")).groupBy(hour(F.col("event_ms"))).agg(F.sum(F.col("n") - 1).alias("copies"))
    return lags.join(distinct, "hour_ms")


def feed_disorder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and hour: events, redelivered copies and how far events arrive behind
    the newest one, to choose watermarks by and to notice failing feeds."""
    feeds = [_disorder(read_table(spark, base_dir, name), *time).withColumn("feed", F.lit(name)) for name, time in TIMED_FEEDS.items()]
    return reduce(DataFrame.unionByName, feeds).select(
        "feed",
        F.timestamp_millis("hour_ms").alias("window_start"),
        F.timestamp_millis(F.col("hour_ms") + HOUR_MS).alias("window_end"),
        "events",
        "copies",
        "p99_lag_ms",
        "max_lag_ms",
    )


def shopper_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per shopper that any feed knows: activity, favourite category, home
    province, ad clicks and sign-ins."""
    span = [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]
    behavior = read_table(spark, base_dir, "user_behavior").withColumn("behavior", code("behavior"))
    clicks = read_table(spark, base_dir, "ad_clicks").withColumn("province", code("province"))
    columns = ["user_id", "ts", code("event_type").alias("event_type")]
    logins = read_table(spark, base_dir, "logins").select(*columns).unionByName(read_table(spark, base_dir, "gateway_logins").select(*columns))
    count = lambda column, value: F.count(F.when(F.col(column) == value, 1))
    parts = [
        behavior.groupBy("user_id").agg(
            *span, count("behavior", "pv").alias("page_views"), count("behavior", "buy").alias("buys"), F.max(F.when(F.col("behavior") == "buy", F.col("ts"))).alias("buy_ts")
        ),
        clicks.groupBy("user_id").agg(*span, F.count("*").alias("ad_clicks")),
        logins.groupBy("user_id").agg(*span, count("event_type", "success").alias("sign_ins"), count("event_type", "fail").alias("failed_sign_ins")),
    ]
    known = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    shoppers = known.groupBy("user_id").agg(
        F.timestamp_seconds(F.min("first_ts")).alias("first_seen"),
        F.timestamp_seconds(F.max("last_ts")).alias("last_seen"),
        F.timestamp_seconds(F.max("buy_ts")).alias("last_buy_ts"),
        *(total(name) for name in ("page_views", "buys", "ad_clicks", "sign_ins", "failed_sign_ins")),
    )
    categories = behavior.filter("category_id is not null").groupBy("user_id", "category_id").agg(F.count("*").alias("n"))
    favourite = categories.groupBy("user_id").agg(F.max_by("category_id", F.struct("n", -F.col("category_id"))).alias("top_category_id"))
    provinces = clicks.filter("province != ''").groupBy("user_id", "province").agg(F.count("*").alias("n"), F.max(F.struct("ts", "seq")).alias("latest"))
    home = provinces.groupBy("user_id").agg(F.max_by("province", F.struct("n", "latest")).alias("home_province"))
    return shoppers.join(favourite, "user_id", "left").join(home, "user_id", "left").select(
        "user_id",
        "first_seen",
        "last_seen",
        "page_views",
        "buys",
        "last_buy_ts",
        "top_category_id",
        "ad_clicks",
        "home_province",
        "sign_ins",
        "failed_sign_ins",
    )


def write_profiles(spark: SparkSession, base_dir: str, path: str) -> None:
    """Replaces the table of profiles, so that it has one row per shopper."""
    shopper_profiles(spark, base_dir).write.mode("overwrite").parquet(path)


# ---------------------------------------------------------------- reference SQL

_FEED_SQL = """
SELECT '{feed}' AS feed, ({time} * {unit}) // 3600000 AS h, count(*) AS events, count(*) - count(DISTINCT content) AS copies,
       quantile_disc(lag, 0.99) AS p99_lag_ms, max(lag) AS max_lag_ms
FROM (SELECT {time}, CAST(struct_pack({content}) AS VARCHAR) AS content,
             greatest(0, coalesce(max({time}) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {time}, 0)) * {unit} AS lag
      FROM {feed}) GROUP BY h
"""
_CONTENT = {
    "user_behavior": "user_id, item_id, category_id, behavior, ts",
    "marketing_events": "user_id, behavior, channel, ts_ms",
    "ad_clicks": "user_id, ad_id, province, city, ts",
    "logins": "user_id, ip, event_type, ts",
    "gateway_logins": "user_id, ip, event_type, ts",
    "order_events": "order_id, event_type, tx_id, ts",
    "receipts": "tx_id, pay_channel, ts",
}
FEED_DISORDER_SQL = (
    "SELECT feed, make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,"
    " events, copies, p99_lag_ms, max_lag_ms FROM ("
    + " UNION ALL ".join(
        _FEED_SQL.format(feed=feed, time=time, unit=unit, content=", ".join(f"{c} := {c}" for c in _CONTENT[feed].split(", ")))
        for feed, (time, unit) in TIMED_FEEDS.items()
    )
    + ")"
)

SHOPPER_PROFILES_SQL = """
WITH l AS (SELECT user_id, ts, trim(event_type) AS e FROM logins UNION ALL SELECT user_id, ts, trim(event_type) FROM gateway_logins),
k AS (SELECT user_id, ts FROM user_behavior UNION ALL SELECT user_id, ts FROM ad_clicks UNION ALL SELECT user_id, ts FROM l),
s AS (SELECT user_id, min(ts) AS a, max(ts) AS z FROM k GROUP BY user_id),
b AS (SELECT user_id, count(*) FILTER (WHERE trim(behavior) = 'pv') AS page_views, count(*) FILTER (WHERE trim(behavior) = 'buy') AS buys,
             max(ts) FILTER (WHERE trim(behavior) = 'buy') AS bought FROM user_behavior GROUP BY user_id),
c AS (SELECT user_id, category_id FROM user_behavior WHERE category_id IS NOT NULL GROUP BY user_id, category_id
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) = 1),
n AS (SELECT user_id, count(*) AS ad_clicks FROM ad_clicks GROUP BY user_id),
p AS (SELECT user_id, trim(province) AS home FROM ad_clicks WHERE trim(province) <> '' GROUP BY user_id, trim(province)
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, max((ts, seq)) DESC) = 1),
i AS (SELECT user_id, count(*) FILTER (WHERE e = 'success') AS good, count(*) FILTER (WHERE e = 'fail') AS bad FROM l GROUP BY user_id)
SELECT s.user_id, make_timestamp(a * 1000000) AS first_seen, make_timestamp(z * 1000000) AS last_seen,
       coalesce(page_views, 0) AS page_views, coalesce(buys, 0) AS buys, make_timestamp(bought * 1000000) AS last_buy_ts,
       category_id AS top_category_id, coalesce(ad_clicks, 0) AS ad_clicks, home AS home_province,
       coalesce(good, 0) AS sign_ins, coalesce(bad, 0) AS failed_sign_ins
FROM s LEFT JOIN b USING (user_id) LEFT JOIN c USING (user_id) LEFT JOIN n USING (user_id) LEFT JOIN p USING (user_id) LEFT JOIN i USING (user_id)
"""
