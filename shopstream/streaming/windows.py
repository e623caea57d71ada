"""Streaming windowed jobs: hot-item leaderboard, hourly page views, the
hourly visitor store, and the path leaderboard that re-ranks on late lines.

Event time comes from the feed; watermarks bound the state Spark keeps:

- windows whose every event counts close once the watermark, by default as far
  behind the newest event as the feeds' latest rows, has passed their end; with
  the watermark ``ASCENDING`` the item leaderboard closes at once and loses late
  page views, as ``hot_items_with_watermark`` shows;
- the path leaderboard allows a 1 s disorder plus 60 s of lateness: until then a
  late line re-ranks the windows that it belongs to.

Windows that slide by a small part of their size are summed from counts per slice,
which a store keeps, so that no event is copied into many windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shopstream.functions.text import code
from shopstream.functions.time import Duration, spark_interval, to_micros
from shopstream.operators.distinct import BLOOM_BITS, visitor_bitmaps
from shopstream.operators.ranking import top_n
from shopstream.operators.windows import sliding_aggregate
from shopstream.plans.marketing import TOTAL_BEHAVIOR, TOTAL_CHANNEL
from shopstream.sources.access_log import requests
from shopstream.sources.tables import page_views, with_event_time_seconds
from shopstream.streaming.store import BATCH_COLUMN, latest, read_batches, read_merged, start_query, write_batch, write_merged

#: No event is taken to come after a newer one.
ASCENDING = "1 millisecond"
#: The feeds deliver some events over two hours late; windows wait for them.
FEED_DISORDER = "3 hours"


VISITOR_STORE = StructType().add("window_start", "timestamp").add("last_seq", "long").add("new_users", "long")
BITMAP_COUNTS = StructType().add("window_start", "timestamp").add("uv", "long")
RANKING = (
    StructType()
    .add("window_start", "timestamp")
    .add("window_end", "timestamp")
    .add("rank", "integer")
    .add("path", "string")
    .add("request_count", "long")
)


def _between_ends(df: DataFrame, column: str) -> Column:
    """Condition that ``column`` lies within its range in ``df``: file
    statistics then rule out the older files of a store."""
    low, high = df.agg(F.unix_micros(F.min(column)), F.unix_micros(F.max(column))).first()
    if low is None:
        return F.lit(False)
    return F.col(column).between(F.timestamp_micros(F.lit(low)), F.timestamp_micros(F.lit(high)))


def _windowed(df: DataFrame, size: Duration, slide: Duration):
    return F.window("event_ts", spark_interval(size), spark_interval(slide))


def hot_items_stream(
    behavior: DataFrame,
    results_path: str,
    checkpoint: str,
    n: int = 3,
    size: Duration = "1h",
    slide: Duration = "5m",
    watermark: str = FEED_DISORDER,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Ranks the ``n`` most-viewed items of every closed window.

    Window counts are emitted in append mode, once per window after the
    watermark passed its end, so each micro-batch holds complete windows
    and ranks them on its own. Rankings go to ``results_path`` by batch id
    (a replayed batch rewrites its own partition).
    """
    # Every action moves the watermark on, not page views alone.
    views = page_views(with_event_time_seconds(behavior).withWatermark("event_ts", watermark))
    counts = views.groupBy(_windowed(views, size, slide).alias("w"), "item_id").agg(F.count(F.lit(1)).alias("view_count"))

    def rank(batch: DataFrame, batch_id: int) -> None:
        flat = batch.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "item_id", "view_count"
        )
        ranked = top_n(flat, ["window_start"], [F.col("view_count").desc(), F.col("item_id").asc()], n)
        write_batch(ranked.select("window_start", "window_end", "rank", "item_id", "view_count"), results_path, batch_id)

    writer = counts.writeStream.outputMode("append").foreachBatch(rank)
    return start_query(writer, checkpoint, available_now, processing_time).start()


def page_views_hourly_stream(
    behavior: DataFrame,
    results_path: str,
    checkpoint: str,
    watermark: str = FEED_DISORDER,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Page views per hour, one row per hour once it closed, appended to a
    Parquet table by the exactly-once file sink."""
    views = page_views(with_event_time_seconds(behavior)).withWatermark("event_ts", watermark)
    hourly = views.groupBy(F.window("event_ts", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("pv"))
    out = hourly.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "pv")
    writer = out.writeStream.format("parquet").outputMode("append")
    return start_query(writer, checkpoint, available_now, processing_time).start(results_path)


def _summed_visitors(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("window_start").agg(
        F.sum("new_users").alias("new_users"), F.max("last_seq").alias("last_seq"), F.max(BATCH_COLUMN).alias(BATCH_COLUMN)
    )


def visitor_store_stream(
    behavior: DataFrame,
    store_path: str,
    seen_path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keeps, per hour, the distinct page-view users so far and the last
    page-view seq, updated after every micro-batch (early firing).

    Users already seen in an hour are kept in ``seen_path`` (partitioned by
    batch id); a micro-batch's new (hour, user) pairs are its pairs minus
    those of earlier batches. Each batch writes its seen pairs and its
    per-hour deltas under its own batch id, so replaying a batch leaves
    both unchanged; ``visitor_store`` sums the deltas. Late rows count,
    whatever their lateness.
    """
    views = page_views(with_event_time_seconds(behavior))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        hours = batch.select(
            F.date_trunc("hour", "event_ts").alias("window_start"), "user_id", "seq"
        ).persist()
        try:
            pairs = hours.groupBy("window_start", "user_id").agg(F.max("seq").alias("seq"))
            known = pairs.select("window_start", "user_id")
            seen = read_merged(batch.sparkSession, seen_path, known.schema, stop=batch_id)
            earlier = seen.filter(_between_ends(hours, "window_start")).select("window_start", "user_id")
            new = pairs.join(earlier, ["window_start", "user_id"], "left_anti")
            write_merged(new.select("window_start", "user_id"), seen_path, batch_id, lambda rows: rows)
            delta = hours.groupBy("window_start").agg(F.max("seq").alias("last_seq")).join(
                new.groupBy("window_start").agg(F.count(F.lit(1)).alias("new_users")), "window_start", "left"
            )
            write_merged(delta.fillna(0, ["new_users"]), store_path, batch_id, _summed_visitors)
        finally:
            hours.unpersist()

    writer = views.writeStream.foreachBatch(upsert)
    return start_query(writer, checkpoint, available_now, processing_time).start()


def visitor_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Current content of the hourly visitor store."""
    hourly = _summed_visitors(read_merged(spark, store_path, VISITOR_STORE))
    window_end = (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end")
    return hourly.select("window_start", window_end, F.col("new_users").alias("uv"), "last_seq")


def bitmap_visitors_stream(
    behavior: DataFrame,
    counts_path: str,
    bitmaps_path: str,
    checkpoint: str,
    bits: int = BLOOM_BITS,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keeps the latest fixed-memory visitor count per hour, from one bitmap of
    ``bits`` bits an hour; ``bitmap_visitors`` reads it.

    Each micro-batch writes the bitmap chunks of its own page views, then merges
    those of the hours it touched and writes their counts. Both go under the
    batch id, so a replayed batch changes nothing. Late rows count, whatever
    their lateness.
    """
    views = page_views(with_event_time_seconds(behavior))
    merge = lambda chunks: chunks.groupBy("window_start", "chunk").agg(F.bitmap_or_agg("bitmap").alias("bitmap"), F.max(BATCH_COLUMN).alias(BATCH_COLUMN))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        chunks = visitor_bitmaps(batch, "event_ts", "user_id", "1h", bits)
        chunks = chunks.select(F.timestamp_micros("window_us").alias("window_start"), "chunk", "bitmap")
        write_merged(chunks, bitmaps_path, batch_id, merge)
        stored = read_merged(batch.sparkSession, bitmaps_path, chunks.schema, stop=batch_id + 1)
        hours = stored.filter(F.col(BATCH_COLUMN) == batch_id).select("window_start").distinct()
        touched = stored.filter(_between_ends(hours, "window_start")).join(hours, "window_start", "left_semi")
        merged = touched.groupBy("window_start", "chunk").agg(F.bitmap_count(F.bitmap_or_agg("bitmap")).alias("n"))
        write_batch(merged.groupBy("window_start").agg(F.sum("n").cast("long").alias("uv")), counts_path, batch_id)

    writer = views.writeStream.foreachBatch(upsert)
    return start_query(writer, checkpoint, available_now, processing_time).start()


def bitmap_visitors(spark: SparkSession, counts_path: str) -> DataFrame:
    """Current content of the hourly bitmap visitor counts."""
    counts = latest(spark, counts_path, ["window_start"], BITMAP_COUNTS)
    return counts.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "uv")


def hot_urls_late_stream(
    access_log: DataFrame,
    counts_path: str,
    ranking_path: str,
    checkpoint: str,
    n: int = 5,
    size: Duration = "10m",
    slide: Duration = "5s",
    disorder: Duration = "1s",
    lateness: Duration = "60s",
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Path leaderboard that re-ranks a window when late lines change it.

    A window accepts lines until the watermark (``disorder`` behind the newest line) is
    ``lateness`` past its end. Each micro-batch adds its counts per path and slice of
    ``slide`` to the store ``counts_path``, sums the open windows that it touched from
    their slices, and writes their new ranking to ``ranking_path``.
    """
    delay_us = to_micros(disorder) + to_micros(lateness)
    counted = lambda events, newest, *more: [F.sum(events).alias("events"), F.max(newest).alias("newest"), *more]
    merge = lambda slices: slices.groupBy("slice", "path").agg(*counted("events", "newest", F.max(BATCH_COLUMN).alias(BATCH_COLUMN)))

    def rerank(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        slice_start = F.window("event_ts", spark_interval(slide))["start"].alias("slice")
        slices = batch.groupBy(slice_start, "path").agg(*counted(F.lit(1), "event_ts"))
        write_merged(slices, counts_path, batch_id, merge)
        stored = read_merged(spark, counts_path, slices.schema, stop=batch_id + 1)
        newest = read_merged(spark, counts_path, slices.schema, stop=batch_id).agg(F.unix_micros(F.max("newest"))).first()[0]
        still_open = F.unix_micros("window_end") > F.lit(newest - delay_us if newest is not None else -(1 << 62))
        own = read_merged(spark, counts_path, slices.schema, start=batch_id, stop=batch_id + 1)
        touched = sliding_aggregate(own.select("slice").distinct(), "slice", [], size, slide, "_slices").filter(still_open).select("window_start")
        low, high = own.agg(F.unix_micros(F.min("slice")), F.unix_micros(F.max("slice"))).first()
        reach_us = to_micros(size)
        near = F.unix_micros("slice").between((low or 0) - reach_us, (high or 0) + reach_us)
        windows = sliding_aggregate(stored.filter(near), "slice", ["path"], size, slide, "_slices", {"request_count": F.col("events")})
        current = windows.join(touched, "window_start")
        ranked = top_n(current, ["window_start"], [F.col("request_count").desc(), F.col("path").asc()], n)
        write_batch(ranked.select("window_start", "window_end", "rank", "path", "request_count"), ranking_path, batch_id)

    writer = requests(access_log).writeStream.foreachBatch(rerank)
    return start_query(writer, checkpoint, available_now, processing_time).start()


def latest_ranking(spark: SparkSession, ranking_path: str) -> DataFrame:
    """The newest ranking of every window (a window's rows all come from
    the last batch that re-ranked it)."""
    rows = read_batches(spark, ranking_path, RANKING)
    newest = rows.groupBy("window_start").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["window_start", "batch_id"]).drop("batch_id")


def windowed_counts_stream(
    events: DataFrame,
    keys: list[str],
    size: Duration,
    slide: Duration,
    count_name: str,
    results_path: str,
    checkpoint: str,
    watermark: str = FEED_DISORDER,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Counts per sliding window and key of a stream with ``event_ts``, one row per
    window and key, written by micro-batch once the window has closed.

    A micro-batch is reduced to one count for each key and slice of ``slide``, in each
    task first, so no event is copied into windows. Slices are kept in a store beside
    the results. A window closes when the newest slice is ``watermark`` past its end,
    and is then summed from its slices: late events count in all windows that are
    still open.
    """
    delay_us = to_micros(watermark)
    kept = f"{results_path}/_slices"
    merge = lambda slices: slices.groupBy("slice", *keys).agg(F.sum("events").alias("events"), F.max(BATCH_COLUMN).alias(BATCH_COLUMN))

    def close(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        slices = batch.groupBy(F.window("event_ts", spark_interval(slide))["start"].alias("slice"), *keys).agg(F.count("*").alias("events"))
        write_merged(slices, kept, batch_id, merge)
        newest = lambda stop: read_merged(spark, kept, slices.schema, stop=stop).agg(F.unix_micros(F.max("slice"))).first()[0]
        before, now = newest(batch_id), newest(batch_id + 1)
        ends = F.unix_micros("window_end")
        closing = (ends <= (now or 0) - delay_us) & (ends > (before - delay_us if before is not None else F.lit(-(1 << 62))))
        needed = read_merged(spark, kept, slices.schema, stop=batch_id + 1)
        if before is not None:
            needed = needed.filter(F.col("slice") >= F.timestamp_micros(F.lit(before - delay_us - to_micros(size))))
        needed = needed.filter(F.col("slice") < F.timestamp_micros(F.lit((now or 0) - delay_us)))
        counts = sliding_aggregate(needed, "slice", keys, size, slide, "_slices", {count_name: F.col("events")})
        write_batch(counts.filter(closing).select("window_start", "window_end", *keys, count_name), results_path, batch_id)

    writer = events.writeStream.foreachBatch(close)
    return start_query(writer, checkpoint, available_now, processing_time).start()


def _promotions(marketing: DataFrame) -> DataFrame:
    """Promotion events with trimmed codes and event time, uninstalls left out."""
    events = marketing.withColumn("event_ts", F.timestamp_millis("ts_ms"))
    events = events.withColumn("behavior", code("behavior")).withColumn("channel", code("channel"))
    return events.filter(F.col("behavior") != F.lit("UNINSTALL"))


def marketing_total_stream(
    marketing: DataFrame, results_path: str, checkpoint: str, watermark: str = FEED_DISORDER, **trigger
) -> StreamingQuery:
    """Promotion events over all channels, 1 h windows sliding by 10 s."""
    events = _promotions(marketing).withColumns({"channel": F.lit(TOTAL_CHANNEL), "behavior": F.lit(TOTAL_BEHAVIOR)})
    return windowed_counts_stream(
        events, ["channel", "behavior"], "1h", "10s", "event_count", results_path, checkpoint, watermark, **trigger
    )


def marketing_by_channel_stream(
    marketing: DataFrame, results_path: str, checkpoint: str, watermark: str = FEED_DISORDER, **trigger
) -> StreamingQuery:
    """Promotion events per channel and action, 1 h windows sliding by 10 s,
    uninstalls left out."""
    events = _promotions(marketing)
    return windowed_counts_stream(
        events, ["channel", "behavior"], "1h", "10s", "event_count", results_path, checkpoint, watermark, **trigger
    )


def province_clicks_stream(
    passed_clicks: DataFrame, results_path: str, checkpoint: str, watermark: str = FEED_DISORDER, **trigger
) -> StreamingQuery:
    """Clicks per trimmed province, 1 h windows sliding by 5 s, over the
    passed-click table that ``click_cap_stream`` writes (a separate query:
    a windowed aggregate cannot follow keyed state in one query)."""
    events = with_event_time_seconds(passed_clicks).withColumn("province", code("province"))
    return windowed_counts_stream(
        events, ["province"], "1h", "5s", "click_count", results_path, checkpoint, watermark, **trigger
    )


def unique_visitors_hourly_stream(
    behavior: DataFrame,
    results_path: str,
    checkpoint: str,
    watermark: str = FEED_DISORDER,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Exact distinct page-view users per hour, one row per hour once it
    closed. (hour, user) pairs are de-duplicated in state kept until the
    watermark passes the hour, then counted."""
    views = page_views(with_event_time_seconds(behavior)).withColumn("hour", F.date_trunc("hour", "event_ts"))
    firsts = views.withWatermark("hour", watermark).dropDuplicates(["hour", "user_id"])
    hourly = firsts.groupBy(F.window("hour", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("uv"))
    out = hourly.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "uv")
    writer = out.writeStream.format("parquet").outputMode("append")
    return start_query(writer, checkpoint, available_now, processing_time).start(results_path)
