"""Queries over the raw landing feed (``landing_lines``): typing each of the
five CSV feeds, the per-source routing report, and the raw landed table.

The streaming forms of these jobs (landing a topic exactly once, routing
into typed tables and a quarantine with merge by ``seq``) are in
``shopstream.streaming.landing``; these batch forms give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.sources.landing import LAYOUTS, route_summary, typed_feed
from shopstream.sources.tables import read_table


def _landing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landing_lines")


def ingest_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good shopper-action lines as typed events."""
    return typed_feed(_landing(spark, base_dir), "behavior")


def ingest_ad_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good ad-click lines as typed clicks."""
    return typed_feed(_landing(spark, base_dir), "ad_click")


def ingest_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good login lines as typed attempts."""
    return typed_feed(_landing(spark, base_dir), "login")


def ingest_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good order lines as typed order events (empty tx_id is NULL)."""
    return typed_feed(_landing(spark, base_dir), "order")


def ingest_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good receipt lines as typed receipts."""
    return typed_feed(_landing(spark, base_dir), "receipt")


def route_landing_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source value: lines, good and bad."""
    return route_summary(_landing(spark, base_dir))


def land_topic_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed raw table: every record unchanged (``seq, arrival_ts,
    source, line``)."""
    return _landing(spark, base_dir).select("seq", "arrival_ts", "source", "line")


# ---------------------------------------------------------------- reference SQL


def _typed_sql(source: str) -> str:
    layout = LAYOUTS[source]
    checks = [f"len(f) >= {layout.width}"]
    cols = ["seq"]
    for i, (name, typ) in enumerate(layout.fields, start=1):
        raw = f"trim(f[{i}])"
        if typ == "string":
            cols.append(f"CASE WHEN {raw} = '' THEN NULL ELSE {raw} END AS {name}" if name in layout.empty_as_null else f"{raw} AS {name}")
        else:
            duck = "INTEGER" if typ == "int" else "BIGINT"
            cols.append(f"TRY_CAST({raw} AS {duck}) AS {name}")
            checks.append(f"regexp_full_match({raw}, '[+-]?[0-9]+') AND TRY_CAST({raw} AS {duck}) IS NOT NULL")
    ts = f"trim(f[{layout.width}])"
    checks.append(f"regexp_full_match({ts}, '[+-]?[0-9]+') AND TRY_CAST({ts} AS BIGINT) IS NOT NULL")
    cols.append(f"make_timestamp(TRY_CAST({ts} AS BIGINT) * 1000000) AS event_ts")
    return (
        f"WITH l AS (SELECT seq, string_split(line, ',') AS f FROM landing_lines WHERE source = '{source}')\n"
        f"SELECT {', '.join(cols)} FROM l WHERE {' AND '.join('(' + c + ')' for c in checks)}"
    )


INGEST_BEHAVIOR_SQL = _typed_sql("behavior")
INGEST_AD_CLICKS_SQL = _typed_sql("ad_click")
INGEST_LOGINS_SQL = _typed_sql("login")
INGEST_ORDERS_SQL = _typed_sql("order")
INGEST_RECEIPTS_SQL = _typed_sql("receipt")

ROUTE_LANDING_LINES_SQL = f"""
WITH good AS (
  SELECT seq FROM ({INGEST_BEHAVIOR_SQL}) UNION ALL SELECT seq FROM ({INGEST_AD_CLICKS_SQL})
  UNION ALL SELECT seq FROM ({INGEST_LOGINS_SQL}) UNION ALL SELECT seq FROM ({INGEST_ORDERS_SQL})
  UNION ALL SELECT seq FROM ({INGEST_RECEIPTS_SQL}))
SELECT source, count(*) AS lines, count(good.seq) AS good, count(*) - count(good.seq) AS bad
FROM landing_lines LEFT JOIN good USING (seq) GROUP BY source
"""

LAND_TOPIC_LINES_SQL = "SELECT seq, arrival_ts, source, line FROM landing_lines"
