"""Distinct visitors of long spans from one small sketch per hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
# 2**14 counters: a standard error under one percent, at most 16 KB an hour.
SKETCH_BITS = 14


def hourly_sketches(views: DataFrame) -> DataFrame:
    """``window_start`` and the HyperLogLog ``sketch`` of its visitors for each hour."""
    return views.groupBy(F.date_trunc("hour", "event_ts").alias("window_start")).agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("sketch"))


def merged_sketches(sketches: DataFrame, *more: Column) -> DataFrame:
    """One sketch per hour from any number."""
    return sketches.groupBy("window_start").agg(F.hll_union_agg("sketch").alias("sketch"), *more)


def visitor_reach(sketches: DataFrame) -> DataFrame:
    """Distinct visitors of the last 24 and 168 hours at the end of each hour, by
    merging the sketches of those hours. ``sketches`` has one row per hour, so that the
    rows to put in order are as many as the feed has hours."""
    hours = Window.orderBy(F.unix_seconds("window_start"))
    reach = lambda n: F.hll_sketch_estimate(F.hll_union_agg("sketch").over(hours.rangeBetween(-(n - 1) * HOUR_SECONDS, 0)))
    window_end = F.timestamp_seconds(F.unix_seconds("window_start") + HOUR_SECONDS)
    return sketches.select("window_start", window_end.alias("window_end"), reach(24).alias("reach_day"), reach(168).alias("reach_week"))
