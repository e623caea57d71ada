"""Loading the shop's feed tables and deriving event time.

Each feed is one Parquet table (or folder) named after the feed. Event times
arrive as epoch seconds (``ts``) or milliseconds (``ts_ms``); the helpers add
``event_ts`` as a UTC timestamp so windows and deadlines use real instants.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.text import code

FEEDS = (
    "user_behavior",
    "landing_lines",
    "access_log",
    "marketing_events",
    "ad_clicks",
    "logins",
    "gateway_logins",
    "order_events",
    "receipts",
)


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir`` (``name.parquet`` when that
    exists, else a folder called ``name``)."""
    candidate = os.path.join(base_dir, f"{name}.parquet")
    if "://" in base_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(base_dir, name)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def with_event_time_seconds(df: DataFrame, ts: str = "ts", out: str = "event_ts") -> DataFrame:
    return df.withColumn(out, F.timestamp_seconds(F.col(ts)))


def with_event_time_millis(df: DataFrame, ts: str = "ts_ms", out: str = "event_ts") -> DataFrame:
    return df.withColumn(out, F.timestamp_millis(F.col(ts)))


def page_views(behavior: DataFrame) -> DataFrame:
    """Shopper actions that are page views: behavior, trimmed, equals 'pv'
    (case-sensitive). Redelivered copies and late rows are kept."""
    return behavior.filter(code("behavior") == F.lit("pv"))


def behavior_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_event_time_seconds(read_table(spark, base_dir, "user_behavior"))


def page_view_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_views(behavior_events(spark, base_dir))
