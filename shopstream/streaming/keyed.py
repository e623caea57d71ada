"""Streaming jobs with custom keyed state.

- ``click_cap_stream``: the click-fraud cap per (user, ad, UTC day). State is
  the day's click count and whether the warning was sent; the day is part of
  the key, so the cap resets at each UTC day, and an event-time timeout drops
  the state once the watermark passes the end of the day. Passed clicks and
  warnings go to separate outputs.
- ``order_deadline_stream``: one verdict per created order once the
  watermark passes create + timeout: 'paid' when a pay lies within the
  timeout of the create on either side, else 'timeout'. One timer of an order
  brings the verdict, another forgets the order later.
- ``order_timeout_stream``: each create takes the first later pay in
  event-time order; events wait in state until the watermark passes them
  (``shopstream.streaming.buffer``), paid and timed-out creates go to
  separate outputs.
- ``order_pay_status_stream``: the order's earliest create and pay as a pair,
  or each alone; what was told is remembered for a while, so that repeated
  events of the order tell nothing new.

Within a micro-batch a key's rows are taken in (ts, seq) order; across
micro-batches they are taken as they arrive.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopstream.functions.text import code
from shopstream.functions.time import Duration, spark_interval, to_micros, utc_day
from shopstream.operators.fraud import BLACKLIST_MESSAGE, MAX_CLICKS
from shopstream.sources.tables import with_event_time_seconds
from shopstream.streaming import buffer
from shopstream.streaming.store import start_query, write_batch

CLICK_OUT_SCHEMA = (
    "kind string, seq long, user_id long, ad_id long, province string, city string, ts long, "
    "day date, message string"
)
CLICK_STATE_SCHEMA = "clicks long, warned boolean"
DAY_MS = 86_400_000


def _cap_clicks(max_clicks: int, message: str):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(batches)).sort_values(["ts", "seq"])
        clicks, warned = state.get if state.exists else (0, False)
        kinds, keep, messages = [], [], []
        for pos in range(len(rows)):
            clicks += 1
            if clicks <= max_clicks:
                kinds.append("pass")
                keep.append(pos)
                messages.append(None)
            elif not warned:
                warned = True
                kinds.append("warning")
                keep.append(pos)
                messages.append(message)
        state.update((clicks, warned))
        day = key[2]
        day_end_ms = int(pd.Timestamp(day).value // 1_000_000) + DAY_MS
        state.setTimeoutTimestamp(day_end_ms)
        if keep:
            out = rows.iloc[keep][["seq", "user_id", "ad_id", "province", "city", "ts", "day"]].copy()
            out.insert(0, "kind", kinds)
            out["message"] = messages
            yield out

    return step


def click_cap_stream(
    clicks: DataFrame,
    out_dir: str,
    checkpoint: str,
    max_clicks: int = MAX_CLICKS,
    delay: Duration = "1 minute",
    message: str = BLACKLIST_MESSAGE,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Writes clicks passed by the cap to ``out_dir/passed`` and one
    warning per (user, ad, day) over the cap to ``out_dir/warnings``."""
    events = with_event_time_seconds(clicks).withWatermark("event_ts", spark_interval(delay))
    events = events.withColumn("day", utc_day(F.col("event_ts")))
    capped = events.groupBy("user_id", "ad_id", "day").applyInPandasWithState(
        _cap_clicks(max_clicks, message), CLICK_OUT_SCHEMA, CLICK_STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )

    def split(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            passed = batch.filter(F.col("kind") == "pass").select("seq", "user_id", "ad_id", "province", "city", "ts")
            warnings = batch.filter(F.col("kind") == "warning").select(
                "user_id",
                "ad_id",
                "day",
                F.timestamp_seconds("ts").alias("warn_ts"),
                F.col("seq").alias("warn_seq"),
                "message",
            )
            write_batch(passed, os.path.join(out_dir, "passed"), batch_id)
            write_batch(warnings, os.path.join(out_dir, "warnings"), batch_id)
        finally:
            batch.unpersist()

    writer = capped.writeStream.outputMode("append").foreachBatch(split)
    return start_query(writer, checkpoint, available_now, processing_time).start()


VERDICT_SCHEMA = "order_id long, create_ts timestamp, verdict_ts timestamp, status string"


class OrderVerdict(StatefulProcessor):
    """One verdict for each created order, at its deadline.

    An order has up to two timers: its deadline, and the moment from which no event
    of it is expected any more. Until then a decided order stays known, so that a
    repeated create gives no second verdict. Pays without a create are forgotten
    after the same time.
    """

    def __init__(self, timeout_us: int, memory_us: int):
        self.timeout_us = timeout_us
        self.memory_us = memory_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.order = handle.getValueState("order", "create_us long, deadline_ms long, forget_ms long, decided boolean")
        self.pays = handle.getListState("pays", "pay_us long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        create_us, deadline_ms, forget_ms, decided = self.order.get() if self.order.exists() else (None, None, None, False)
        events = pd.concat(list(rows))
        if not decided:
            creates = events.loc[events["is_create"], "event_us"]
            if len(creates):
                create_us = int(creates.min()) if create_us is None else min(create_us, int(creates.min()))
            for pay_us in events.loc[events["is_pay"], "event_us"]:
                self.pays.appendValue((int(pay_us),))
            # A create whose deadline has passed is decided by the next watermark.
            due = None if create_us is None else max((create_us + self.timeout_us) // 1000 + 1, timerValues.getCurrentWatermarkInMs() + 1)
            deadline_ms = self._move(deadline_ms, due)
        forgotten = (int(events["event_us"].max()) + self.memory_us) // 1000
        forget_ms = self._move(forget_ms, max(forgotten, (deadline_ms or 0) + 1, forget_ms or 0))
        self.order.update((create_us, deadline_ms, forget_ms, decided))
        return iter(())

    def _move(self, timer: int | None, due: int | None) -> int | None:
        if due != timer:
            if timer is not None:
                self.handle.deleteTimer(timer)
            if due is not None:
                self.handle.registerTimer(due)
        return due

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        create_us, deadline_ms, forget_ms, decided = self.order.get()
        fired = expiredTimerInfo.getExpiryTimeInMs()
        if fired == deadline_ms and not decided:
            paid = any(abs(pay_us - create_us) <= self.timeout_us for (pay_us,) in self.pays.get())
            self.pays.clear()
            self.order.update((create_us, None, forget_ms, True))
            yield pd.DataFrame(
                {
                    "order_id": [key[0]],
                    "create_ts": [pd.Timestamp(create_us, unit="us")],
                    "verdict_ts": [pd.Timestamp(create_us + self.timeout_us, unit="us")],
                    "status": ["paid" if paid else "timeout"],
                }
            )
        elif fired == forget_ms:
            self.pays.clear()
            self.order.clear()

    def close(self) -> None:
        pass


def order_deadline_stream(
    order_events: DataFrame,
    out_dir: str,
    checkpoint: str,
    timeout: Duration = "15m",
    delay: Duration = "15m",
    memory: Duration = "1d",
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Emits one verdict for each created order once the watermark (``delay``
    behind the newest event) passes its deadline; paid orders go to
    ``out_dir/paid`` and timeouts to ``out_dir/timeout``. Events of an order that
    follow its last one within ``memory`` change nothing about its verdict."""
    events = with_event_time_seconds(order_events).withWatermark("event_ts", spark_interval(delay))
    flagged = events.select(
        "order_id",
        "event_ts",
        F.unix_micros("event_ts").alias("event_us"),
        (code("event_type") == F.lit("create")).alias("is_create"),
        (code("event_type") == F.lit("pay")).alias("is_pay"),
    ).filter(F.col("is_create") | F.col("is_pay"))
    verdicts = flagged.groupBy("order_id").transformWithStateInPandas(
        OrderVerdict(to_micros(timeout), to_micros(memory)), VERDICT_SCHEMA, "append", "EventTime"
    )

    def split(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for status in ("paid", "timeout"):
                write_batch(batch.filter(F.col("status") == status), os.path.join(out_dir, status), batch_id)
        finally:
            batch.unpersist()

    writer = verdicts.writeStream.outputMode("append").foreachBatch(split)
    return start_query(writer, checkpoint, available_now, processing_time).start()


# Pending events (t, seq, code) and creates still waiting for a pay.
FOLLOW_STATE_SCHEMA = (
    "pend_t array<long>, pend_s array<long>, pend_c array<string>, last_t long, last_s long, "
    "wait_t array<long>, wait_s array<long>"
)
FOLLOW_SCHEMA = "create_seq long, order_id long, create_us long, pay_us long, status string"


def _create_then_pay(timeout_us: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            pt, ps, pc, last_t, last_s, wt, ws = state.get
        else:
            pt, ps, pc, last_t, last_s, wt, ws = [], [], [], None, None, [], []
        pending = buffer.events_of((pt, ps, pc))
        waiting_creates = buffer.events_of((wt, ws))
        frontier = (last_t, last_s) if last_t is not None else None
        if not state.hasTimedOut:
            buffer.add_rows(pending, batches, ["code"], frontier)
        watermark_us = state.getCurrentWatermarkMs() * 1000
        ready, waiting = buffer.release(pending, watermark_us)
        found = []
        for t, s, c in ready:
            last_t, last_s = t, s
            if c == "create":
                waiting_creates.append((t, s))
            elif c == "pay":
                for ct, cs in waiting_creates:
                    paid = t - ct < timeout_us
                    found.append((cs, key[0], ct, t if paid else None, "paid" if paid else "timeout"))
                waiting_creates = []
        # a pay not yet released lies at or after the watermark: past the deadline
        still = []
        for ct, cs in waiting_creates:
            if watermark_us >= ct + timeout_us:
                found.append((cs, key[0], ct, None, "timeout"))
            else:
                still.append((ct, cs))
        pt, ps, pc = buffer.columns_of(waiting, 3)
        wt, ws = buffer.columns_of(still, 2)
        timers = ([waiting[0][0]] if waiting else []) + [ct + timeout_us for ct, _ in still]
        buffer.settle(state, (pt, ps, pc, last_t, last_s, wt, ws), timers)
        if found:
            yield pd.DataFrame(found, columns=["create_seq", "order_id", "create_us", "pay_us", "status"])

    return step


def order_timeout_stream(
    order_events: DataFrame,
    out_dir: str,
    checkpoint: str,
    timeout: Duration = "15m",
    delay: Duration = "5 seconds",
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Each create takes the order's first later pay in event-time order:
    'paid' when it comes strictly within ``timeout`` (to ``out_dir/paid``),
    else 'timeout' (to ``out_dir/timeout``), decided as soon as the pay is
    seen or the watermark passes the deadline."""
    events = with_event_time_seconds(order_events).withWatermark("event_ts", spark_interval(delay))
    flagged = events.select(
        "seq", "order_id", "event_ts", code("event_type").alias("code"), F.unix_micros("event_ts").alias("event_us")
    ).filter(F.col("code").isin("create", "pay"))
    matched = flagged.groupBy("order_id").applyInPandasWithState(
        _create_then_pay(to_micros(timeout)), FOLLOW_SCHEMA, FOLLOW_STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
    shaped = matched.select(
        "create_seq",
        "order_id",
        F.timestamp_micros("create_us").alias("create_ts"),
        F.timestamp_micros("pay_us").alias("pay_ts"),
        "status",
    )

    def split(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for status in ("paid", "timeout"):
                write_batch(batch.filter(F.col("status") == status), os.path.join(out_dir, status), batch_id)
        finally:
            batch.unpersist()

    writer = shaped.writeStream.outputMode("append").foreachBatch(split)
    return start_query(writer, checkpoint, available_now, processing_time).start()


STATUS_SCHEMA = "order_id long, status string, create_us long, pay_us long"
STATUS_STATE_SCHEMA = "create_us long, pay_us long, create_told boolean, pay_told boolean"


def _pay_status(timeout_us: int, grace_us: int, remember_us: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        create, pay, create_told, pay_told = state.get if state.exists else (None, None, False, False)
        if not state.hasTimedOut:
            rows = pd.concat(list(batches))
            creates = rows.loc[rows["code"] == "create", "event_us"].tolist()
            pays = rows.loc[rows["code"] == "pay", "event_us"].tolist()
            if not create_told:
                create = min(creates + ([] if create is None else [create]), default=None)
            if not pay_told:
                pay = min(pays + ([] if pay is None else [pay]), default=None)
        watermark_us = state.getCurrentWatermarkMs() * 1000
        new_create, new_pay = create is not None and not create_told, pay is not None and not pay_told
        found, timers = [], []
        if new_create and new_pay and create - grace_us <= pay <= create + timeout_us + grace_us:
            if watermark_us > max(create, pay):
                found.append((key[0], "paid" if pay < create + timeout_us else "paid_late", create, pay))
                create_told = pay_told = True
            else:
                timers.append(max(create, pay))
        else:
            if new_create and watermark_us > create + timeout_us + grace_us:
                found.append((key[0], "timeout", create, None))
                create_told = True
            elif new_create:
                timers.append(create + timeout_us + grace_us)
            if new_pay and watermark_us > pay + grace_us:
                found.append((key[0], "pay_without_create", None, pay))
                pay_told = True
            elif new_pay:
                timers.append(pay + grace_us)
        forget = max(t for t in (create, pay) if t is not None) + timeout_us + grace_us + remember_us
        if forget > watermark_us:
            timers.append(forget)
        buffer.settle(state, (create, pay, create_told, pay_told), timers)
        if found:
            yield pd.DataFrame(found, columns=["order_id", "status", "create_us", "pay_us"])

    return step


def order_pay_status_stream(
    order_events: DataFrame,
    results_path: str,
    checkpoint: str,
    timeout: Duration = "15m",
    grace: Duration = 0,
    remember: Duration = "1d",
    delay: Duration = "5 seconds",
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Earliest create and pay of each order, in either arrival order: 'paid',
    'paid_late', 'timeout' or 'pay_without_create', written once the watermark
    has passed all that could change it. For ``remember`` after that, repeated
    creates and pays of the order are ignored; then its state is removed."""
    events = with_event_time_seconds(order_events).withWatermark("event_ts", spark_interval(delay))
    coded = events.select(
        "order_id", "event_ts", code("event_type").alias("code"), F.unix_micros("event_ts").alias("event_us")
    ).filter(F.col("code").isin("create", "pay"))
    statuses = coded.groupBy("order_id").applyInPandasWithState(
        _pay_status(to_micros(timeout), to_micros(grace), to_micros(remember)),
        STATUS_SCHEMA,
        STATUS_STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    shaped = statuses.select(
        "order_id", "status", F.timestamp_micros("create_us").alias("create_ts"), F.timestamp_micros("pay_us").alias("pay_ts")
    )
    writer = shaped.writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: write_batch(batch, results_path, batch_id)
    )
    return start_query(writer, checkpoint, available_now, processing_time).start()
