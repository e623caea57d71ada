"""Streaming landing jobs: land the raw topic, then route it into typed
tables and a quarantine.

Both resume from their checkpoint after a stop. Landing uses Spark's file
sink, whose commit log makes each micro-batch appear exactly once. Routing
merges by ``seq`` into every output table, so a replayed micro-batch, or a
re-run of the whole job from a fresh checkpoint, adds no duplicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.sources.access_log import parse_access_log
from shopstream.sources.landing import typed_feed, with_validity
from shopstream.streaming.store import merge_by_key, start_query

QUARANTINE = "quarantine"
# Output table per landing source.
TYPED_TABLES = {
    "behavior": "behavior",
    "ad_click": "ad_clicks",
    "login": "logins",
    "order": "order_events",
    "receipt": "receipts",
}


def land_lines(
    lines: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Appends every record (``seq, arrival_ts, source, line``) unchanged
    to a raw Parquet table: nothing parsed, filtered or dropped."""
    raw = lines.select("seq", "arrival_ts", "source", "line")
    writer = raw.writeStream.format("parquet").outputMode("append")
    return start_query(writer, checkpoint, available_now, processing_time).start(table_path)


def route_batch(batch: DataFrame, out_dir: str) -> None:
    """Writes one micro-batch of landing lines: good lines to their typed
    table, bad lines (raw text kept) to the quarantine, each merged by
    ``seq``."""
    batch = batch.persist()
    try:
        for source, table in TYPED_TABLES.items():
            merge_by_key(typed_feed(batch, source), os.path.join(out_dir, table), "seq")
        bad = with_validity(batch).filter(~F.col("is_good")).select("seq", "source", "line")
        merge_by_key(bad, os.path.join(out_dir, QUARANTINE), "seq")
    finally:
        batch.unpersist()


def route_lines(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Routes a stream of landing lines into five typed tables and one
    quarantine under ``out_dir``."""
    writer = lines.writeStream.foreachBatch(lambda df, _batch_id: route_batch(df, out_dir))
    return start_query(writer, checkpoint, available_now, processing_time).start()


def access_log_batch(batch: DataFrame, out_dir: str) -> None:
    """Writes one micro-batch of web-log lines: parsed requests to
    ``requests`` and unparsable lines (seq and raw text) to ``quarantine``,
    each merged by ``seq``."""
    parsed = parse_access_log(batch).persist()
    try:
        good = parsed.filter("is_good").select("seq", "ip", "event_ts", "path", "bytes", "referer")
        merge_by_key(good, os.path.join(out_dir, "requests"), "seq")
        merge_by_key(parsed.filter(~F.col("is_good")).select("seq", "line"), os.path.join(out_dir, QUARANTINE), "seq")
    finally:
        parsed.unpersist()


def ingest_access_log_stream(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Parses a stream of web-log lines into a typed request table and a
    quarantine under ``out_dir``; bad lines never fail the job."""
    writer = lines.writeStream.foreachBatch(lambda df, _batch_id: access_log_batch(df, out_dir))
    return start_query(writer, checkpoint, available_now, processing_time).start()
