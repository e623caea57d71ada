"""Visitor sketches kept from the live feed, and the reach computed from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shopstream.operators.reach import hourly_sketches, merged_sketches, visitor_reach
from shopstream.sources.tables import page_views, with_event_time_seconds
from shopstream.streaming.store import BATCH_COLUMN, read_merged, start_query, write_merged

SKETCHES = StructType().add("window_start", "timestamp").add("sketch", "binary")


def visitor_sketches_stream(
    behavior: DataFrame, sketches_path: str, checkpoint: str, available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Stores one sketch per micro-batch and hour that it has page views of, and merges
    them in time. A late page view adds to the sketches of its hour."""
    merge = lambda sketches: merged_sketches(sketches, F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    store = lambda batch, batch_id: write_merged(hourly_sketches(batch), sketches_path, batch_id, merge)
    writer = page_views(with_event_time_seconds(behavior)).writeStream.foreachBatch(store)
    return start_query(writer, checkpoint, available_now, processing_time).start()


def stored_reach(spark: SparkSession, sketches_path: str) -> DataFrame:
    """Daily and weekly reach from the stored sketches; no event is read again."""
    return visitor_reach(merged_sketches(read_merged(spark, sketches_path, SKETCHES)))
