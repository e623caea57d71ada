"""Click-fraud capping: at most ``max_clicks`` clicks per user, ad and UTC
day pass on; the click that first exceeds the cap raises one warning.

The per-group ordering ``row_number() <= max_clicks + 1`` is planned as a
WindowGroupLimit, so each map task forwards at most ``max_clicks + 1``
clicks per (user, ad, day) to the shuffle: a bot with millions of clicks
on one ad in a day costs ``max_clicks + 1`` rows per task, not millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.time import utc_day

MAX_CLICKS = 100
# Text of the blacklist warning.
BLACKLIST_MESSAGE = "Click over 100 time today."


def with_click_day(clicks: DataFrame, ts: str = "event_ts") -> DataFrame:
    """Adds ``day``: the UTC calendar day of the click."""
    return clicks.withColumn("day", utc_day(F.col(ts)))


def _numbered(clicks: DataFrame, max_clicks: int, ts: str, seq: str) -> DataFrame:
    w = Window.partitionBy("user_id", "ad_id", "day").orderBy(F.col(ts), F.col(seq))
    return with_click_day(clicks, ts).withColumn("_n", F.row_number().over(w))


def cap_clicks(clicks: DataFrame, max_clicks: int = MAX_CLICKS, ts: str = "event_ts", seq: str = "seq") -> DataFrame:
    """The first ``max_clicks`` clicks of every (user, ad, day) in
    (ts, seq) order; columns unchanged."""
    return _numbered(clicks, max_clicks, ts, seq).filter(F.col("_n") <= max_clicks).drop("_n", "day")


def blacklist_warnings(
    clicks: DataFrame,
    max_clicks: int = MAX_CLICKS,
    ts: str = "event_ts",
    seq: str = "seq",
    message: str = BLACKLIST_MESSAGE,
) -> DataFrame:
    """One warning per (user, ad, day) over the cap, raised by click number
    ``max_clicks + 1``: ``user_id, ad_id, day, warn_ts, warn_seq, message``."""
    numbered = _numbered(clicks, max_clicks, ts, seq).filter(F.col("_n") <= max_clicks + 1)
    return numbered.filter(F.col("_n") == max_clicks + 1).select(
        "user_id", "ad_id", "day", F.col(ts).alias("warn_ts"), F.col(seq).alias("warn_seq"), F.lit(message).alias("message")
    )


def daily_click_counts(clicks: DataFrame, max_clicks: int = MAX_CLICKS, ts: str = "event_ts") -> DataFrame:
    """Per (user, ad, day): clicks, clicks passed by the cap, blacklisted."""
    counts = with_click_day(clicks, ts).groupBy("user_id", "ad_id", "day").agg(F.count(F.lit(1)).alias("clicks"))
    return counts.select(
        "user_id",
        "ad_id",
        "day",
        "clicks",
        F.least(F.col("clicks"), F.lit(max_clicks)).cast("long").alias("passed"),
        (F.col("clicks") > max_clicks).alias("blacklisted"),
    )


def daily_blacklist_summary(clicks: DataFrame, max_clicks: int = MAX_CLICKS, ts: str = "event_ts") -> DataFrame:
    """Per day: clicks, clicks removed by the cap, blacklisted pairs and
    distinct blacklisted users (aggregated from the per-pair counts)."""
    pairs = daily_click_counts(clicks, max_clicks, ts)
    return pairs.groupBy("day").agg(
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum(F.col("clicks") - F.col("passed")).cast("long").alias("dropped_clicks"),
        F.count(F.when(F.col("blacklisted"), F.lit(1))).alias("blacklisted_pairs"),
        F.count_distinct(F.when(F.col("blacklisted"), F.col("user_id"))).alias("blacklisted_users"),
    )
