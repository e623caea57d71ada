"""Matching payments to provider receipts on the transaction id.

``interval_join`` keeps every pay-receipt pair within a time tolerance;
``reconcile`` matches one to one after keeping the earliest row per id on
each side, and reports what is left unmatched on either side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.text import strip
from shopstream.functions.time import Duration, to_micros

TOLERANCE = "5s"


def payments(order_events: DataFrame) -> DataFrame:
    """Order events that carry a transaction id (trimmed, not empty); the
    event type is not tested. The id itself is kept exactly as sent."""
    return order_events.filter(F.col("tx_id").isNotNull() & (strip("tx_id") != F.lit("")))


def interval_join(pays: DataFrame, receipts: DataFrame, tolerance: Duration = TOLERANCE) -> DataFrame:
    """Every pay and receipt with the same transaction id whose receipt time
    lies within ``tolerance`` of the pay, both bounds inclusive.

    An equi-join on the id with a range filter: both sides shuffle by id
    (sort-merge) and the range is checked inside each id's matches.
    """
    tol = to_micros(tolerance)
    p = pays.select(
        F.col("seq").alias("pay_seq"), "order_id", "tx_id", F.col("event_ts").alias("pay_ts")
    )
    r = receipts.select(
        F.col("seq").alias("receipt_seq"),
        F.col("tx_id").alias("_rtx"),
        "pay_channel",
        F.col("event_ts").alias("receipt_ts"),
    )
    gap = F.unix_micros("receipt_ts") - F.unix_micros("pay_ts")
    joined = p.join(r, (p["tx_id"] == r["_rtx"]) & gap.between(-tol, tol), "inner")
    return joined.select("pay_seq", "receipt_seq", "order_id", "tx_id", "pay_ts", "pay_channel", "receipt_ts")


def earliest_per_id(df: DataFrame, fields: list[str]) -> DataFrame:
    """The earliest row per ``tx_id`` by (event_ts, seq), as one row per id
    (a grouped minimum, so redeliveries shrink map-side)."""
    stamp = F.struct(F.unix_micros("event_ts").alias("t"), F.col("seq").alias("s"), *[F.col(f) for f in fields])
    first = df.groupBy("tx_id").agg(F.min(stamp).alias("_m"))
    return first.select("tx_id", F.timestamp_micros("_m.t").alias("event_ts"), F.col("_m.s").alias("seq"), *[F.col(f"_m.{f}").alias(f) for f in fields])


def reconcile(pays: DataFrame, receipts: DataFrame, tolerance: Duration = TOLERANCE) -> DataFrame:
    """One-to-one reconciliation of earliest pays and receipts per id.

    Returns ``tx_id, status, order_id, pay_ts, receipt_ts, pay_channel``
    with status 'matched' (same id, within ``tolerance`` either way),
    'unmatched_pay' or 'unmatched_receipt'. Both sides are reduced to one
    row per id, hash-partitioned by id, so the full outer join reuses that
    partitioning without another shuffle.
    """
    tol = to_micros(tolerance)
    p = earliest_per_id(pays, ["order_id"]).select(
        F.col("tx_id").alias("_ptx"), "order_id", F.col("event_ts").alias("pay_ts")
    )
    r = earliest_per_id(receipts, ["pay_channel"]).select(
        F.col("tx_id").alias("_rtx"), "pay_channel", F.col("event_ts").alias("receipt_ts")
    )
    gap = F.unix_micros("receipt_ts") - F.unix_micros("pay_ts")
    joined = p.join(r, (p["_ptx"] == r["_rtx"]) & (F.abs(gap) <= F.lit(tol)), "full_outer")
    status = (
        F.when(F.col("_ptx").isNotNull() & F.col("_rtx").isNotNull(), F.lit("matched"))
        .when(F.col("_ptx").isNotNull(), F.lit("unmatched_pay"))
        .otherwise(F.lit("unmatched_receipt"))
    )
    return joined.select(
        F.coalesce(F.col("_ptx"), F.col("_rtx")).alias("tx_id"),
        status.alias("status"),
        "order_id",
        "pay_ts",
        "receipt_ts",
        "pay_channel",
    )
