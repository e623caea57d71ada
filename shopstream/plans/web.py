"""Queries over the web-server log (``access_log``).

Requests are parsed from raw lines, then counted per path (or referer) in
ten-minute windows sliding by five seconds; leaderboards keep the five
busiest per window. The lateness queries replay the log in arrival order to
show what a stream with a one-second disorder bound and sixty seconds of
allowed lateness counts, re-ranks and drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.operators.lateness import counts_with_lateness, with_arrival_max
from shopstream.operators.leaderboard import report_line, windowed_top_n
from shopstream.operators.ranking import leaderboard_report, top_n
from shopstream.operators.windows import sliding_count, tumbling_aggregate
from shopstream.sources.access_log import parse_access_log, requests
from shopstream.sources.tables import read_table

URL_WINDOW = "10m"
URL_SLIDE = "5s"
TOP_URLS = 5
# Disorder bound of the log stream's watermark and the lateness a closed
# window still accepts.
LOG_DISORDER_US = 1_000_000
ALLOWED_LATENESS = "60s"
# Line per rank in the text leaderboard of paths.
URL_REPORT_LINE = "NO.{rank}: url={key} count={count}"


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests(read_table(spark, base_dir, "access_log"))


def ingest_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed requests: ``seq, ip, event_ts, path, bytes, referer``."""
    return _requests(spark, base_dir).select("seq", "ip", "event_ts", "path", "bytes", "referer")


def url_view_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per path in every 10m window sliding by 5s."""
    return sliding_count(_requests(spark, base_dir), "event_ts", ["path"], URL_WINDOW, URL_SLIDE, "request_count")


def hot_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most-requested paths per 10m/5s window, ties by path."""
    return windowed_top_n(
        _requests(spark, base_dir), "event_ts", "path", URL_WINDOW, URL_SLIDE, TOP_URLS, "request_count"
    )


def hot_referers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most frequent referers per 10m/5s window, ties by referer."""
    return windowed_top_n(
        _requests(spark, base_dir), "event_ts", "referer", URL_WINDOW, URL_SLIDE, TOP_URLS, "request_count"
    )


def hot_urls_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One text leaderboard of paths per window."""
    line = report_line(URL_REPORT_LINE, "path", "request_count")
    return leaderboard_report(hot_urls(spark, base_dir), "window_end", "rank", line)


def _requests_with_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = with_arrival_max(_requests(spark, base_dir), "event_ts")
    return parsed.withColumn("_wm_us", F.col("prior_max_us") - F.lit(LOG_DISORDER_US))


def url_counts_with_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per path and 10m/5s window: requests counted on time, late within
    the allowed lateness, or dropped."""
    return counts_with_lateness(
        _requests_with_watermark(spark, base_dir),
        "event_ts",
        ["path"],
        URL_WINDOW,
        URL_SLIDE,
        F.col("_wm_us"),
        ALLOWED_LATENESS,
    )


def hot_urls_with_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final path leaderboard of a stream that re-ranks windows when
    late lines arrive: on-time plus late counts, dropped lines excluded."""
    counted = url_counts_with_lateness(spark, base_dir)
    counted = counted.select(
        "window_start", "window_end", "path", (F.col("on_time") + F.col("late")).alias("request_count")
    ).filter(F.col("request_count") > 0)
    ranked = top_n(counted, ["window_start"], [F.col("request_count").desc(), F.col("path").asc()], TOP_URLS)
    return ranked.select("window_start", "window_end", "rank", "path", "request_count")


def route_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ten minutes and route: requests, server errors, bytes sent and the
    95th-percentile response time.

    A route is a path without its query, in which ``<id>`` stands for numbers.
    The percentile is exact: requests are counted by response time, and the
    counts added up in order.
    """
    tokens = F.split("line", " ", -1)
    status, size, seconds = F.get(tokens, 8), F.get(tokens, 9), F.element_at(tokens, -1)
    segments = F.split(F.substring_index(F.get(tokens, 6), "?", 1), "/", -1)
    route = F.array_join(F.transform(segments, lambda s: F.when(s.rlike(r"\A[0-9]+\z"), F.lit("<id>")).otherwise(s)), "/")
    timed = parse_access_log(read_table(spark, base_dir, "access_log")).filter(
        F.col("is_good") & status.rlike(r"\A[0-9]{3}\z") & seconds.rlike(r"\A[0-9]+(\.[0-9]+)?\z")
    )
    lines = timed.select(
        "event_ts",
        route.alias("route"),
        seconds.cast("double").alias("seconds"),
        status.startswith("5").cast("long").alias("error"),
        F.coalesce(F.when(size.rlike(r"\A[0-9]+\z"), size.try_cast("bigint")), F.lit(0)).alias("size"),
    )
    counts = {"n": F.count("*"), "errors": F.sum("error"), "size": F.sum("size")}
    by_time = tumbling_aggregate(lines, "event_ts", ["route", "seconds"], URL_WINDOW, counts)
    window = Window.partitionBy("window_start", "route")
    reached = by_time.withColumn("up_to", F.sum("n").over(window.orderBy("seconds"))).withColumn("all", F.sum("n").over(window))
    return reached.groupBy("window_start", "window_end", "route").agg(
        F.sum("n").alias("requests"),
        F.sum("errors").alias("errors"),
        F.sum("size").alias("bytes_sent"),
        F.min(F.when(100 * F.col("up_to") >= 95 * F.col("all"), F.col("seconds"))).alias("p95_seconds"),
    )


# ---------------------------------------------------------------- reference SQL

ROUTE_HEALTH_SQL = r"""
WITH t AS (SELECT string_split(line, ' ') AS t FROM access_log),
p AS (SELECT epoch_us(try_strptime(regexp_extract(t[4] || ' ' || t[5], '^\[([^\]]*)\]$', 1), '%d/%b/%Y:%H:%M:%S %z')) // 600000000 AS w,
             array_to_string(list_transform(string_split(split_part(t[7], '?', 1), '/'),
                 lambda s: CASE WHEN regexp_full_match(s, '[0-9]+') THEN '<id>' ELSE s END), '/') AS route,
             t[9] AS status, CASE WHEN regexp_full_match(t[10], '[0-9]+') THEN TRY_CAST(t[10] AS BIGINT) END AS size,
             TRY_CAST(t[-1] AS DOUBLE) AS seconds
      FROM t WHERE len(t) >= 12 AND regexp_full_match(t[9], '[0-9]{3}') AND regexp_full_match(t[-1], '[0-9]+(\.[0-9]+)?'))
SELECT make_timestamp(w * 600000000) AS window_start, make_timestamp(w * 600000000 + 600000000) AS window_end, route,
       count(*) AS requests, count(*) FILTER (WHERE status LIKE '5%') AS errors,
       coalesce(sum(size), 0)::BIGINT AS bytes_sent, quantile_disc(seconds, 0.95) AS p95_seconds
FROM p WHERE w IS NOT NULL GROUP BY w, route
"""

_PARSED = r"""
tok AS (SELECT seq, arrival_ts, line, string_split(line, ' ') AS t FROM access_log),
parsed AS (
  SELECT seq, arrival_ts, t[1] AS ip,
         try_strptime(regexp_extract(t[4] || ' ' || t[5], '^\[([^\]]*)\]$', 1), '%d/%b/%Y:%H:%M:%S %z') AS tz_ts,
         t[7] AS path, t[10] AS bytes_text, regexp_replace(t[12], '^"|"$', '', 'g') AS referer
  FROM tok WHERE len(t) >= 12),
req AS (SELECT seq, arrival_ts, ip, epoch_us(tz_ts) AS us, path,
               CASE WHEN regexp_full_match(bytes_text, '[+-]?[0-9]+') THEN TRY_CAST(bytes_text AS BIGINT) END AS bytes,
               referer
        FROM parsed WHERE tz_ts IS NOT NULL)
"""

INGEST_ACCESS_LOG_SQL = f"""
WITH {_PARSED}
SELECT seq, ip, make_timestamp(us) AS event_ts, path, bytes, referer FROM req
"""

URL_VIEW_COUNTS_SQL = f"""
WITH {_PARSED},
w AS (SELECT path, unnest(generate_series(us // 5000000 - 119, us // 5000000)) AS k FROM req)
SELECT make_timestamp(k * 5000000) AS window_start, make_timestamp(k * 5000000 + 600000000) AS window_end,
       path, count(*) AS request_count
FROM w GROUP BY k, path
"""

HOT_URLS_SQL = f"""
WITH c AS ({URL_VIEW_COUNTS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY request_count DESC, path) AS rank FROM c)
SELECT window_start, window_end, rank::INTEGER AS rank, path, request_count FROM r WHERE rank <= 5
"""

HOT_REFERERS_SQL = f"""
WITH {_PARSED},
w AS (SELECT referer, unnest(generate_series(us // 5000000 - 119, us // 5000000)) AS k FROM req),
c AS (SELECT k, referer, count(*) AS request_count FROM w GROUP BY k, referer),
r AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY request_count DESC, referer) AS rank FROM c)
SELECT make_timestamp(k * 5000000) AS window_start, make_timestamp(k * 5000000 + 600000000) AS window_end,
       rank::INTEGER AS rank, referer, request_count
FROM r WHERE rank <= 5
"""

HOT_URLS_REPORT_SQL = f"""
WITH h AS ({HOT_URLS_SQL})
SELECT window_end,
       'window_end: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('NO.' || rank || ': url=' || path || ' count=' || request_count, chr(10) ORDER BY rank) AS report
FROM h GROUP BY window_end
"""

URL_COUNTS_WITH_LATENESS_SQL = f"""
WITH {_PARSED},
m AS (SELECT *, max(us) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - 1000000 AS wm FROM req),
w AS (SELECT path, wm, unnest(generate_series(us // 5000000 - 119, us // 5000000)) AS k FROM m),
s AS (SELECT k, path,
             CASE WHEN wm IS NULL OR wm < k * 5000000 + 600000000 THEN 'on_time'
                  WHEN wm < k * 5000000 + 600000000 + 60000000 THEN 'late' ELSE 'dropped' END AS status
      FROM w)
SELECT make_timestamp(k * 5000000) AS window_start, make_timestamp(k * 5000000 + 600000000) AS window_end, path,
       count(*) FILTER (WHERE status = 'on_time') AS on_time,
       count(*) FILTER (WHERE status = 'late') AS late,
       count(*) FILTER (WHERE status = 'dropped') AS dropped
FROM s GROUP BY k, path
"""

HOT_URLS_WITH_LATENESS_SQL = f"""
WITH c AS ({URL_COUNTS_WITH_LATENESS_SQL}),
k AS (SELECT window_start, window_end, path, on_time + late AS request_count FROM c WHERE on_time + late > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY request_count DESC, path) AS rank FROM k)
SELECT window_start, window_end, rank::INTEGER AS rank, path, request_count FROM r WHERE rank <= 5
"""
