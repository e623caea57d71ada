"""Streaming reconciliation of payments against provider receipts.

Both feeds are de-duplicated per transaction id within their watermark and
joined with a full outer stream-stream join on the id and a time range. The
join keeps each side until the other side's watermark passes the range, then
emits the unmatched rows; watermarks on both inputs bound that state (time
advances with the slower input). The three outcomes go to three outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.time import Duration, spark_interval, to_micros
from shopstream.operators.reconcile import payments
from shopstream.sources.tables import with_event_time_seconds
from shopstream.streaming.store import start_query, write_batch

STATUSES = ("matched", "unmatched_pay", "unmatched_receipt")


def reconcile_stream(
    order_events: DataFrame,
    receipts: DataFrame,
    out_dir: str,
    checkpoint: str,
    tolerance: Duration = "5s",
    delay: Duration = "5s",
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Writes matched pairs, pays without receipt and receipts without pay
    to ``out_dir/<status>``, by micro-batch.

    Stream de-duplication keeps the first arrival of an id within the
    watermark, which is the earliest by event time when copies arrive in
    order.
    """
    wm = spark_interval(delay)
    tol_s = to_micros(tolerance) // 1_000_000
    pays = (
        payments(with_event_time_seconds(order_events))
        .withWatermark("event_ts", wm)
        .dropDuplicatesWithinWatermark(["tx_id"])
        .select(F.col("tx_id").alias("_ptx"), "order_id", F.col("event_ts").alias("pay_ts"))
    )
    recs = (
        with_event_time_seconds(receipts)
        .withWatermark("event_ts", wm)
        .dropDuplicatesWithinWatermark(["tx_id"])
        .select(F.col("tx_id").alias("_rtx"), "pay_channel", F.col("event_ts").alias("receipt_ts"))
    )
    cond = F.expr(
        f"_ptx = _rtx AND receipt_ts BETWEEN pay_ts - INTERVAL {tol_s} SECONDS AND pay_ts + INTERVAL {tol_s} SECONDS"
    )
    joined = pays.join(recs, cond, "full_outer")
    status = (
        F.when(F.col("_ptx").isNotNull() & F.col("_rtx").isNotNull(), F.lit("matched"))
        .when(F.col("_ptx").isNotNull(), F.lit("unmatched_pay"))
        .otherwise(F.lit("unmatched_receipt"))
    )
    out = joined.select(
        F.coalesce("_ptx", "_rtx").alias("tx_id"), status.alias("status"), "order_id", "pay_ts", "receipt_ts", "pay_channel"
    )

    def split(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for s in STATUSES:
                write_batch(batch.filter(F.col("status") == s), os.path.join(out_dir, s), batch_id)
        finally:
            batch.unpersist()

    writer = out.writeStream.outputMode("append").foreachBatch(split)
    return start_query(writer, checkpoint, available_now, processing_time).start()


def interval_join_stream(
    order_events: DataFrame,
    receipts: DataFrame,
    results_path: str,
    checkpoint: str,
    tolerance: Duration = "5s",
    delay: Duration = "5s",
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Every pay-receipt pair with the same transaction id within
    ``tolerance`` (both bounds inclusive), from two streams; each side's
    rows are kept until the other side's watermark passes the range."""
    wm = spark_interval(delay)
    tol_s = to_micros(tolerance) // 1_000_000
    pays = (
        payments(with_event_time_seconds(order_events))
        .withWatermark("event_ts", wm)
        .select(F.col("seq").alias("pay_seq"), "order_id", "tx_id", F.col("event_ts").alias("pay_ts"))
    )
    recs = (
        with_event_time_seconds(receipts)
        .withWatermark("event_ts", wm)
        .select(F.col("seq").alias("receipt_seq"), F.col("tx_id").alias("_rtx"), "pay_channel", F.col("event_ts").alias("receipt_ts"))
    )
    cond = F.expr(
        f"tx_id = _rtx AND receipt_ts BETWEEN pay_ts - INTERVAL {tol_s} SECONDS AND pay_ts + INTERVAL {tol_s} SECONDS"
    )
    pairs = pays.join(recs, cond, "inner").select(
        "pay_seq", "receipt_seq", "order_id", "tx_id", "pay_ts", "pay_channel", "receipt_ts"
    )
    writer = pairs.writeStream.format("parquet").outputMode("append")
    return start_query(writer, checkpoint, available_now, processing_time).start(results_path)
