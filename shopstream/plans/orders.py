"""Queries over the order lifecycle (``order_events``) and payment receipts
(``receipts``): payment deadlines, hourly timeout rates, payment-receipt
matching and daily reconciliation per channel, and a per-order trace from
create to receipt.

Event types are trimmed and compared case-sensitively ('create', 'pay');
transaction ids match as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.text import code, strip
from shopstream.functions.time import floor_div, to_micros, utc_day
from shopstream.operators.orders import deadline_verdicts, followed_by, pay_status
from shopstream.operators.reconcile import earliest_per_id, interval_join, payments, reconcile
from shopstream.operators.windows import tumbling_aggregate
from shopstream.sources.tables import read_table, with_event_time_seconds
from shopstream.streaming.store import merge_by_key

CREATE = "create"
PAY = "pay"
PAY_TIMEOUT = "15m"
RECEIPT_TOLERANCE = "5s"
HOUR = "1h"


def order_events(spark: SparkSession, base_dir: str) -> DataFrame:
    events = with_event_time_seconds(read_table(spark, base_dir, "order_events"))
    return events.withColumn("_code", code("event_type"))


def receipt_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_event_time_seconds(read_table(spark, base_dir, "receipts"))


def _is(kind: str) -> F.Column:
    return F.col("_code") == F.lit(kind)


def order_timeout_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per create row: the first later pay of the order, 'paid' when it is
    strictly under fifteen minutes after the create, else 'timeout'."""
    matched = followed_by(order_events(spark, base_dir), "order_id", _is(CREATE), _is(PAY), PAY_TIMEOUT)
    return matched.select(
        F.col("first_seq").alias("create_seq"),
        "order_id",
        F.col("first_ts").alias("create_ts"),
        F.col("then_ts").alias("pay_ts"),
        "status",
    )


def refunds_due(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments that the shop must return, with the first reason that applies: the
    order was never created, it was cancelled, the pay came over fifteen minutes after
    the create, or the order is paid by an earlier payment already."""
    events = order_events(spark, base_dir)
    pays = events.filter(_is(PAY) & (F.col("tx_id") != "")).groupBy("tx_id").agg(F.min(F.struct("ts", "seq", "order_id")).alias("pay"))
    receipts = receipt_events(spark, base_dir).groupBy("tx_id").agg(F.min(F.struct("ts", "seq", "pay_channel"))["pay_channel"].alias("pay_channel"))
    facts = events.groupBy("order_id").agg(F.min(F.when(_is(CREATE), F.col("ts"))).alias("create_ts"), F.max(_is("cancel")).alias("cancelled"))
    paid = pays.join(receipts, "tx_id").withColumn("order_id", F.col("pay.order_id")).join(facts, "order_id")
    reason = (
        F.when(F.col("create_ts").isNull(), "no_order")
        .when(F.col("cancelled"), "cancelled")
        .when(F.col("pay.ts") - F.col("create_ts") > to_micros(PAY_TIMEOUT) // 1_000_000, "late")
    )
    kept = F.min(F.when(F.col("reason").isNull(), F.col("pay"))).over(Window.partitionBy("order_id"))
    return (
        paid.withColumn("reason", reason)
        .withColumn("reason", F.coalesce("reason", F.when(F.col("pay") != kept, "repeated")))
        .filter("reason is not null")
        .select("tx_id", "order_id", F.timestamp_seconds("pay.ts").alias("pay_ts"), strip("pay_channel").alias("pay_channel"), "reason")
    )


def write_refunds(spark: SparkSession, base_dir: str, path: str) -> None:
    """Adds refunds to the table at ``path``; a payment that it lists is not added again."""
    merge_by_key(refunds_due(spark, base_dir), path, "tx_id")


def order_deadline_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per created order, at create + 15 minutes: 'paid' when a pay lies
    within fifteen minutes of the create (either side), else 'timeout'."""
    events = order_events(spark, base_dir)
    return deadline_verdicts(events.filter(_is(CREATE)), events.filter(_is(PAY)), "order_id", PAY_TIMEOUT)


def order_pay_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest create and pay per order, paired in either arrival order:
    paid, paid_late, timeout or pay_without_create."""
    return pay_status(order_events(spark, base_dir), "order_id", _is(CREATE), _is(PAY), PAY_TIMEOUT, 0)


def order_timeout_rate_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour of order creation: orders, paid, timed out, timeout rate."""
    verdicts = order_deadline_verdict(spark, base_dir)
    hourly = tumbling_aggregate(
        verdicts,
        "create_ts",
        [],
        HOUR,
        {
            "orders": F.count(F.lit(1)),
            "paid": F.count(F.when(F.col("status") == "paid", F.lit(1))),
            "timed_out": F.count(F.when(F.col("status") == "timeout", F.lit(1))),
        },
    )
    return hourly.withColumn("timeout_rate", F.col("timed_out") / F.col("orders"))


def tx_interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pay-receipt pair with the same transaction id, the receipt
    within five seconds of the pay."""
    return interval_join(payments(order_events(spark, base_dir)), receipt_events(spark, base_dir), RECEIPT_TOLERANCE)


def tx_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-to-one reconciliation: matched, unmatched_pay, unmatched_receipt."""
    return reconcile(payments(order_events(spark, base_dir)), receipt_events(spark, base_dir), RECEIPT_TOLERANCE)


def receipt_match_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per receipt day and trimmed channel: kept receipts, matched and
    unmatched."""
    rec = tx_reconcile(spark, base_dir).filter(F.col("status") != "unmatched_pay")
    rec = rec.withColumn("day", utc_day(F.col("receipt_ts"))).withColumn("pay_channel", strip("pay_channel"))
    daily = rec.groupBy("day", "pay_channel").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count(F.when(F.col("status") == "matched", F.lit(1))).alias("matched"),
    )
    return daily.withColumn("unmatched", F.col("receipts") - F.col("matched"))


def order_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order with a create or pay: earliest create, earliest
    pay and its transaction id, the earliest receipt for that id, the stage
    reached and the pay delay in seconds."""
    events = order_events(spark, base_dir)
    stamp = F.struct(F.unix_micros("event_ts").alias("t"), F.col("seq").alias("s"), F.col("tx_id").alias("x"))
    per_order = events.filter(_is(CREATE) | _is(PAY)).groupBy("order_id").agg(
        F.min(F.when(_is(CREATE), F.col("event_ts"))).alias("create_ts"),
        F.min(F.when(_is(PAY), stamp)).alias("_p"),
    )
    per_order = per_order.select(
        "order_id",
        "create_ts",
        F.timestamp_micros("_p.t").alias("pay_ts"),
        F.when(strip(F.col("_p.x")) != F.lit(""), F.col("_p.x")).alias("tx_id"),
    )
    first_receipt = earliest_per_id(receipt_events(spark, base_dir), []).select(
        F.col("tx_id").alias("_rtx"), F.col("event_ts").alias("receipt_ts")
    )
    # Orders without a transaction id match nothing; kept out of the join, they
    # don't all meet in one task.
    joined = (
        per_order.filter(F.col("tx_id").isNotNull())
        .join(first_receipt, F.col("tx_id") == F.col("_rtx"), "left")
        .drop("_rtx")
        .unionByName(per_order.filter(F.col("tx_id").isNull()), allowMissingColumns=True)
    )
    settled = F.abs(F.unix_micros("receipt_ts") - F.unix_micros("pay_ts")) <= F.lit(5_000_000)
    stage = (
        F.when(F.col("create_ts").isNull(), F.lit("orphan_pay"))
        .when(F.col("pay_ts").isNull(), F.lit("created"))
        .when(F.col("receipt_ts").isNotNull() & settled, F.lit("settled"))
        .otherwise(F.lit("paid_unsettled"))
    )
    delay_us = F.unix_micros("pay_ts") - F.unix_micros("create_ts")
    return joined.select(
        "order_id",
        "create_ts",
        "pay_ts",
        "tx_id",
        "receipt_ts",
        stage.alias("stage"),
        floor_div(delay_us, 1_000_000).alias("pay_delay_seconds"),
    )


# ---------------------------------------------------------------- reference SQL

_EVENTS = "e AS (SELECT *, trim(event_type) AS code FROM order_events)"

ORDER_TIMEOUT_PATTERN_SQL = f"""
WITH {_EVENTS},
n AS (SELECT e.seq, e.order_id, e.ts,
             (SELECT min(p.ts) FROM e p WHERE p.order_id = e.order_id AND p.code = 'pay'
                 AND (p.ts > e.ts OR (p.ts = e.ts AND p.seq > e.seq))) AS next_pay
      FROM e WHERE code = 'create')
SELECT seq AS create_seq, order_id, make_timestamp(ts * 1000000) AS create_ts,
       CASE WHEN next_pay - ts < 900 THEN make_timestamp(next_pay * 1000000) END AS pay_ts,
       CASE WHEN next_pay - ts < 900 THEN 'paid' ELSE 'timeout' END AS status
FROM n
"""

ORDER_DEADLINE_VERDICT_SQL = f"""
WITH {_EVENTS},
c AS (SELECT order_id, min(ts) AS cts FROM e WHERE code = 'create' GROUP BY order_id)
SELECT order_id, make_timestamp(cts * 1000000) AS create_ts, make_timestamp((cts + 900) * 1000000) AS verdict_ts,
       CASE WHEN EXISTS (SELECT 1 FROM e p WHERE p.order_id = c.order_id AND p.code = 'pay'
                         AND abs(p.ts - c.cts) <= 900) THEN 'paid' ELSE 'timeout' END AS status
FROM c
"""

ORDER_PAY_STATUS_SQL = f"""
WITH {_EVENTS},
f AS (SELECT order_id, min(ts) FILTER (WHERE code = 'create') AS c, min(ts) FILTER (WHERE code = 'pay') AS p
      FROM e GROUP BY order_id),
k AS (SELECT *, c IS NOT NULL AND p IS NOT NULL AND c <= p AND p <= c + 900 AS pairs FROM f)
SELECT order_id, CASE WHEN p < c + 900 THEN 'paid' ELSE 'paid_late' END AS status,
       make_timestamp(c * 1000000) AS create_ts, make_timestamp(p * 1000000) AS pay_ts FROM k WHERE pairs
UNION ALL
SELECT order_id, 'timeout', make_timestamp(c * 1000000), NULL FROM k WHERE NOT pairs AND c IS NOT NULL
UNION ALL
SELECT order_id, 'pay_without_create', NULL, make_timestamp(p * 1000000) FROM k WHERE NOT pairs AND p IS NOT NULL
"""

ORDER_TIMEOUT_RATE_HOURLY_SQL = f"""
WITH v AS ({ORDER_DEADLINE_VERDICT_SQL})
SELECT date_trunc('hour', create_ts) AS window_start, date_trunc('hour', create_ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS orders, count(*) FILTER (WHERE status = 'paid') AS paid,
       count(*) FILTER (WHERE status = 'timeout') AS timed_out,
       (count(*) FILTER (WHERE status = 'timeout'))::DOUBLE / count(*) AS timeout_rate
FROM v GROUP BY ALL
"""

_PAYS = "pays AS (SELECT * FROM order_events WHERE tx_id IS NOT NULL AND trim(tx_id) <> '')"

TX_INTERVAL_JOIN_SQL = f"""
WITH {_PAYS}
SELECT p.seq AS pay_seq, r.seq AS receipt_seq, p.order_id, p.tx_id, make_timestamp(p.ts * 1000000) AS pay_ts,
       r.pay_channel, make_timestamp(r.ts * 1000000) AS receipt_ts
FROM pays p JOIN receipts r ON p.tx_id = r.tx_id AND r.ts - p.ts BETWEEN -5 AND 5
"""

TX_RECONCILE_SQL = f"""
WITH {_PAYS},
kp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts, seq) AS n FROM pays) WHERE n = 1),
kr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts, seq) AS n FROM receipts) WHERE n = 1)
SELECT coalesce(kp.tx_id, kr.tx_id) AS tx_id,
       CASE WHEN kp.tx_id IS NOT NULL AND kr.tx_id IS NOT NULL THEN 'matched'
            WHEN kp.tx_id IS NOT NULL THEN 'unmatched_pay' ELSE 'unmatched_receipt' END AS status,
       kp.order_id, make_timestamp(kp.ts * 1000000) AS pay_ts, make_timestamp(kr.ts * 1000000) AS receipt_ts,
       kr.pay_channel
FROM kp FULL OUTER JOIN kr ON kp.tx_id = kr.tx_id AND abs(kr.ts - kp.ts) <= 5
"""

RECEIPT_MATCH_BY_CHANNEL_SQL = f"""
WITH t AS ({TX_RECONCILE_SQL})
SELECT receipt_ts::DATE AS day, trim(pay_channel) AS pay_channel, count(*) AS receipts,
       count(*) FILTER (WHERE status = 'matched') AS matched,
       count(*) FILTER (WHERE status <> 'matched') AS unmatched
FROM t WHERE status <> 'unmatched_pay' GROUP BY ALL
"""

ORDER_LIFECYCLE_SQL = f"""
WITH {_EVENTS},
c AS (SELECT order_id, min(ts) AS cts FROM e WHERE code = 'create' GROUP BY order_id),
p AS (SELECT order_id, ts AS pts, CASE WHEN trim(tx_id) <> '' THEN tx_id END AS tx_id FROM
        (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts, seq) AS n FROM e WHERE code = 'pay')
      WHERE n = 1),
r AS (SELECT tx_id, min(ts) AS rts FROM receipts GROUP BY tx_id),
o AS (SELECT coalesce(c.order_id, p.order_id) AS order_id, cts, pts, p.tx_id, r.rts
      FROM c FULL OUTER JOIN p ON c.order_id = p.order_id LEFT JOIN r ON r.tx_id = p.tx_id)
SELECT order_id, make_timestamp(cts * 1000000) AS create_ts, make_timestamp(pts * 1000000) AS pay_ts, tx_id,
       make_timestamp(rts * 1000000) AS receipt_ts,
       CASE WHEN cts IS NULL THEN 'orphan_pay' WHEN pts IS NULL THEN 'created'
            WHEN rts IS NOT NULL AND abs(rts - pts) <= 5 THEN 'settled' ELSE 'paid_unsettled' END AS stage,
       pts - cts AS pay_delay_seconds
FROM o
"""

REFUNDS_DUE_SQL = """
WITH e AS (SELECT * REPLACE (trim(event_type) AS event_type) FROM order_events),
p AS (SELECT tx_id, order_id, ts, seq FROM e WHERE event_type = 'pay' AND tx_id <> ''
      QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY ts, seq) = 1),
r AS (SELECT tx_id, trim(pay_channel) AS pay_channel FROM receipts QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY ts, seq) = 1),
o AS (SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS created, bool_or(event_type = 'cancel') AS cancelled
      FROM e GROUP BY order_id),
a AS (SELECT p.*, pay_channel, CASE WHEN created IS NULL THEN 'no_order' WHEN cancelled THEN 'cancelled' WHEN ts - created > 900 THEN 'late' END AS why
      FROM p JOIN r USING (tx_id) JOIN o USING (order_id)),
b AS (SELECT *, row_number() OVER (PARTITION BY order_id, why IS NULL ORDER BY ts, seq) AS place FROM a)
SELECT tx_id, order_id, make_timestamp(ts * 1000000) AS pay_ts, pay_channel, coalesce(why, 'repeated') AS reason
FROM b WHERE why IS NOT NULL OR place > 1
"""
