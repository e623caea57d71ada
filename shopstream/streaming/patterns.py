"""Streaming failed-login alerts with keyed state.

The arrival-order alert needs, per user, only the previous event: whether it
was a failure and its event time. That one small row per user leaves the
state when the user has been idle for a while.

The event-order patterns (two adjacent failures, fail-fail-success) buffer
each user's events in state until the watermark passes them, then walk them
in (ts, seq) order after the last released events; state per user is the
events of one disorder bound plus one or two released events.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopstream.functions.text import code
from shopstream.functions.time import Duration, spark_interval
from shopstream.sources.tables import with_event_time_seconds
from shopstream.streaming import buffer
from shopstream.streaming.store import start_query, write_batch

ALERT_SCHEMA = "alert_seq long, user_id long, first_fail_ts timestamp, last_fail_ts timestamp"


class LoginPairs(StatefulProcessor):
    """Compares each login attempt of a user with the one that arrived before it. The
    last attempt leaves the state once the watermark has passed it: the next one can't
    be near it any more."""

    def __init__(self, within_us: int):
        self.within_us = within_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "fail boolean, event_us long")

    def _forget_ms(self, event_us: int) -> int:
        return (event_us + self.within_us) // 1000 + 1

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        events = pd.concat(list(rows)).sort_values(["arrival_ts", "seq"])
        last_fail, last_us = False, None
        if self.last.exists():
            last_fail, last_us = self.last.get()
            self.handle.deleteTimer(self._forget_ms(last_us))
        alerts = []
        for seq, fail, us in zip(events["seq"], events["is_fail"], events["event_us"]):
            if fail and last_fail and abs(us - last_us) < self.within_us:
                alerts.append((seq, key[0], last_us, us))
            last_fail, last_us = bool(fail), int(us)
        self.last.update((last_fail, last_us))
        self.handle.registerTimer(self._forget_ms(last_us))
        if alerts:
            out = pd.DataFrame(alerts, columns=["alert_seq", "user_id", "first_fail_ts", "last_fail_ts"])
            yield out.assign(**{c: pd.to_datetime(out[c], unit="us") for c in ("first_fail_ts", "last_fail_ts")})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.last.clear()
        return iter(())

    def close(self) -> None:
        pass


def login_fail_pairs_stream(
    logins: DataFrame,
    results_path: str,
    checkpoint: str,
    within_us: int = 2_000_000,
    disorder: Duration = "1h",
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Alerts at once when a user's failure directly follows a failure (in
    arrival order) less than ``within_us`` apart; alerts are written by
    micro-batch to ``results_path``. Attempts further behind the newest one than
    ``disorder`` are lost; idle users are forgotten after that time."""
    events = with_event_time_seconds(logins).withWatermark("event_ts", spark_interval(disorder)).select(
        "seq",
        "user_id",
        "event_ts",
        "arrival_ts",
        (code("event_type") == F.lit("fail")).alias("is_fail"),
        F.unix_micros("event_ts").alias("event_us"),
    )
    alerts = events.groupBy("user_id").transformWithStateInPandas(
        LoginPairs(within_us), ALERT_SCHEMA, "append", "EventTime"
    )
    writer = alerts.writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: write_batch(batch, results_path, batch_id)
    )
    return start_query(writer, checkpoint, available_now, processing_time).start()


# Per user: events not yet behind the watermark, and the last released
# events (context for patterns that span two releases), as parallel arrays.
ORDERED_STATE_SCHEMA = (
    "pend_t array<long>, pend_s array<long>, pend_c array<string>, pend_ip array<string>, "
    "ctx_t array<long>, ctx_s array<long>, ctx_c array<string>, ctx_ip array<string>"
)
MATCH_SCHEMA = "first_seq long, last_seq long, user_id long, first_us long, last_us long, last_ip string"


def _ordered_matches(context_size: int, within_us: int, match):
    """Buffers a user's events until the watermark passes them, then walks
    them in (ts, seq) order after the kept context; ``match(events, i)``
    returns a match ending at position ``i`` or None. Events arriving behind
    what was already released are dropped, as a stream drops late rows. The
    context is forgotten once no match within ``within_us`` can follow it."""

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pt, ps, pc, pi, ct, cs, cc, ci = (list(x or []) for x in state.get) if state.exists else ([],) * 8
        pt, ps, pc, pi, ct, cs, cc, ci = (list(x) for x in (pt, ps, pc, pi, ct, cs, cc, ci))
        frontier = (ct[-1], cs[-1]) if ct else None
        if not state.hasTimedOut:
            for pdf in batches:
                for t, s, c, ip in zip(pdf["event_us"], pdf["seq"], pdf["code"], pdf["ip"]):
                    if frontier is None or (int(t), int(s)) > frontier:
                        pt.append(int(t))
                        ps.append(int(s))
                        pc.append(c)
                        pi.append(ip)
        watermark_us = state.getCurrentWatermarkMs() * 1000
        order = sorted(range(len(pt)), key=lambda j: (pt[j], ps[j]))
        ready = [j for j in order if pt[j] < watermark_us]
        waiting = [j for j in order if pt[j] >= watermark_us]
        events = [(ct[j], cs[j], cc[j], ci[j]) for j in range(len(ct))]
        start = len(events)
        events += [(pt[j], ps[j], pc[j], pi[j]) for j in ready]
        found = [m for i in range(start, len(events)) if (m := match(events, i)) is not None]
        keep = events[-context_size:] if context_size else []
        timers = [pt[j] for j in waiting[:1]] + [e[0] + within_us for e in keep[-1:] if e[0] + within_us > watermark_us]
        values = (
            [pt[j] for j in waiting], [ps[j] for j in waiting], [pc[j] for j in waiting], [pi[j] for j in waiting],
            [e[0] for e in keep], [e[1] for e in keep], [e[2] for e in keep], [e[3] for e in keep],
        )
        buffer.settle(state, values, timers)
        if found:
            out = pd.DataFrame(found, columns=["first_seq", "last_seq", "first_us", "last_us", "last_ip"])
            out.insert(2, "user_id", key[0])
            yield out[["first_seq", "last_seq", "user_id", "first_us", "last_us", "last_ip"]]

    return step


def _consecutive_failures(within_us: int):
    def match(events, i):
        if i < 1:
            return None
        (t0, s0, c0, _), (t1, s1, c1, ip1) = events[i - 1], events[i]
        if c0 == "fail" and c1 == "fail" and t1 - t0 < within_us:
            return (s0, s1, t0, t1, ip1)
        return None

    return match


def _takeover(within_us: int):
    def match(events, i):
        if i < 2:
            return None
        (t0, s0, c0, _), (_, _, c1, _), (t2, s2, c2, ip2) = events[i - 2], events[i - 1], events[i]
        if c0 == "fail" and c1 == "fail" and c2 == "success" and t2 - t0 < within_us:
            return (s0, s2, t0, t2, ip2)
        return None

    return match


def _ordered_pattern_stream(logins, results_path, checkpoint, context_size, within_us, match, columns, disorder, available_now, processing_time):
    events = (
        with_event_time_seconds(logins)
        .withWatermark("event_ts", spark_interval(disorder))
        .select(
            "seq", "user_id", "ip", "event_ts", code("event_type").alias("code"), F.unix_micros("event_ts").alias("event_us")
        )
    )
    matches = events.groupBy("user_id").applyInPandasWithState(
        _ordered_matches(context_size, within_us, match(within_us)), MATCH_SCHEMA, ORDERED_STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
    shaped = matches.select(
        *[
            F.timestamp_micros(F.col(src)).alias(dst) if src.endswith("_us") else F.col(src).alias(dst)
            for src, dst in columns
        ]
    )
    writer = shaped.writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: write_batch(batch, results_path, batch_id)
    )
    return start_query(writer, checkpoint, available_now, processing_time).start()


def login_fail_consecutive_stream(
    logins: DataFrame,
    results_path: str,
    checkpoint: str,
    within_us: int = 2_000_000,
    disorder: str = "5 seconds",
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Two adjacent failures of a user in event-time order, less than
    ``within_us`` apart, once the watermark (``disorder`` behind the
    latest event) has passed both."""
    columns = [("first_seq", "first_seq"), ("last_seq", "last_seq"), ("user_id", "user_id"),
               ("first_us", "first_fail_ts"), ("last_us", "last_fail_ts")]
    return _ordered_pattern_stream(
        logins, results_path, checkpoint, 1, within_us, _consecutive_failures, columns, disorder, available_now, processing_time
    )


def login_takeover_stream(
    logins: DataFrame,
    results_path: str,
    checkpoint: str,
    within_us: int = 10_000_000,
    disorder: str = "5 seconds",
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """fail, fail, success as adjacent events of a user in event-time order,
    the success less than ``within_us`` after the first failure."""
    columns = [("first_seq", "first_seq"), ("last_seq", "success_seq"), ("user_id", "user_id"),
               ("first_us", "first_fail_ts"), ("last_us", "success_ts"), ("last_ip", "success_ip")]
    return _ordered_pattern_stream(
        logins, results_path, checkpoint, 2, within_us, _takeover, columns, disorder, available_now, processing_time
    )


# Pending events (t, seq, code, user), the last released one, and the open burst.
BURST_STATE_SCHEMA = (
    "pend_t array<long>, pend_s array<long>, pend_c array<string>, pend_u array<long>, last_t long, last_s long, "
    "first long, last long, fails long, users array<long>"
)
BURST_SCHEMA = "first_us long, last_us long, fails long, users long"


def _bursts(key_name: str, within_us: int, min_fails: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pt, ps, pc, pu, last_t, last_s, first, last, fails, users = state.get if state.exists else (*([],) * 4, *(None,) * 6)
        pending, users = buffer.events_of((pt, ps, pc, pu)), set(users or [])
        frontier = (last_t, last_s) if last_t is not None else None
        if not state.hasTimedOut:
            buffer.add_rows(pending, batches, ["code", "user_id"], frontier)
        watermark_us = state.getCurrentWatermarkMs() * 1000
        ready, waiting = buffer.release(pending, watermark_us)
        found = []

        def close() -> None:
            if first is not None and fails >= min_fails:
                found.append((key[0], first, last, fails, len(users)))

        for t, s, c, user in ready:
            last_t, last_s = t, s
            if first is not None and t <= first + within_us:
                if c == "fail":
                    last, fails = t, fails + 1
                    users.add(user)
                else:
                    first = None
                continue
            close()
            first = None
            if c == "fail":
                first, last, fails, users = t, t, 1, {user}
        # no event up to the deadline can still arrive once the watermark passed it
        if first is not None and watermark_us > first + within_us:
            close()
            first = None
        timers = [waiting[0][0]] if waiting else []
        timers += [first + within_us] if first is not None else []
        held = sorted(int(user) for user in users if user == user and user is not None) if first is not None else []
        buffer.settle(state, (*buffer.columns_of(waiting, 4), last_t, last_s, first, last, fails, held), timers)
        if found:
            yield pd.DataFrame(found, columns=[key_name, "first_us", "last_us", "fails", "users"])

    return step


def _bursts_stream(
    events: DataFrame, key: str, columns: list[str], results_path: str, checkpoint: str, within_us: int, min_fails: int, disorder: str, **trigger
) -> StreamingQuery:
    """Writes closed bursts by micro-batch, so that a replayed one changes nothing."""
    timed = events.withWatermark("event_ts", spark_interval(disorder)).select(
        *dict.fromkeys(["seq", "user_id", key, "event_ts"]), code("event_type").alias("code"), F.unix_micros("event_ts").alias("event_us")
    )
    schema = f"{key} {events.schema[key].dataType.simpleString()}, {BURST_SCHEMA}"
    bursts = timed.groupBy(key).applyInPandasWithState(
        _bursts(key, within_us, min_fails), schema, BURST_STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
    shaped = bursts.withColumns({"first_fail_ts": F.timestamp_micros("first_us"), "last_fail_ts": F.timestamp_micros("last_us")}).select(columns)
    writer = shaped.writeStream.outputMode("append").foreachBatch(lambda batch, batch_id: write_batch(batch, results_path, batch_id))
    return start_query(writer, checkpoint, **trigger).start()


def login_fail_bursts_stream(
    logins: DataFrame,
    results_path: str,
    checkpoint: str,
    within_us: int = 2_000_000,
    min_fails: int = 2,
    disorder: str = "5 seconds",
    **trigger,
) -> StreamingQuery:
    """Failure bursts per user: a failure opens a burst with deadline
    ``within_us`` later, failures up to the deadline join, any other event
    discards it; it alerts with ``min_fails`` or more failures when the
    first later event arrives or the watermark passes the deadline."""
    columns = ["user_id", "first_fail_ts", "last_fail_ts", "fails"]
    return _bursts_stream(with_event_time_seconds(logins), "user_id", columns, results_path, checkpoint, within_us, min_fails, disorder, **trigger)


def login_fail_bursts_by_ip_stream(
    gateway_logins: DataFrame,
    results_path: str,
    checkpoint: str,
    within_us: int = 2_000_000,
    min_fails: int = 2,
    disorder: str = "5 seconds",
    **trigger,
) -> StreamingQuery:
    """The same bursts per source address (trimmed, NULL left out), over all accounts
    that it tries; ``users`` is how many those were."""
    events = with_event_time_seconds(gateway_logins).withColumn("ip", code("ip")).filter("ip is not null")
    columns = ["ip", "first_fail_ts", "last_fail_ts", "fails", "users"]
    return _bursts_stream(events, "ip", columns, results_path, checkpoint, within_us, min_fails, disorder, **trigger)


# Pending events (t, seq, code, user) of an address and its last released event.
BY_IP_STATE_SCHEMA = (
    "pend_t array<long>, pend_s array<long>, pend_c array<string>, pend_u array<long>, "
    "prev_t array<long>, prev_s array<long>, prev_c array<string>, prev_u array<long>"
)
BY_IP_SCHEMA = "first_seq long, last_seq long, ip string, first_us long, last_us long, users int"


def _pairs_by_address(within_us: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        cols = state.get if state.exists else ([],) * 8
        pending, previous = buffer.events_of(cols[:4]), buffer.events_of(cols[4:])
        frontier = (previous[-1][0], previous[-1][1]) if previous else None
        if not state.hasTimedOut:
            buffer.add_rows(pending, batches, ["code", "user_id"], frontier)
        watermark_us = state.getCurrentWatermarkMs() * 1000
        ready, waiting = buffer.release(pending, watermark_us)
        found = []
        for event in ready:
            if previous:
                t0, s0, c0, u0 = previous[-1]
                t1, s1, c1, u1 = event
                if c0 == "fail" and c1 == "fail" and t1 - t0 < within_us:
                    found.append((s0, s1, key[0], t0, t1, 1 if u0 == u1 else 2))
            previous = [event]
        timers = [e[0] for e in waiting[:1]] + [e[0] + within_us for e in previous if e[0] + within_us > watermark_us]
        buffer.settle(state, (*buffer.columns_of(waiting, 4), *buffer.columns_of(previous, 4)), timers)
        if found:
            yield pd.DataFrame(found, columns=["first_seq", "last_seq", "ip", "first_us", "last_us", "users"])

    return step


def login_fail_consecutive_by_ip_stream(
    logins: DataFrame,
    results_path: str,
    checkpoint: str,
    within_us: int = 2_000_000,
    disorder: str = "5 seconds",
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Two adjacent failures from one source address (trimmed, NULL left
    out) in event-time order, less than ``within_us`` apart; ``users`` is 1
    when both hit the same account, else 2."""
    events = (
        with_event_time_seconds(logins)
        .withWatermark("event_ts", spark_interval(disorder))
        .withColumn("ip", code("ip"))
        .filter(F.col("ip").isNotNull())
        .select("seq", "user_id", "ip", "event_ts", code("event_type").alias("code"), F.unix_micros("event_ts").alias("event_us"))
    )
    pairs = events.groupBy("ip").applyInPandasWithState(
        _pairs_by_address(within_us), BY_IP_SCHEMA, BY_IP_STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
    shaped = pairs.select(
        "first_seq",
        "last_seq",
        "ip",
        F.timestamp_micros("first_us").alias("first_fail_ts"),
        F.timestamp_micros("last_us").alias("last_fail_ts"),
        "users",
    )
    writer = shaped.writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: write_batch(batch, results_path, batch_id)
    )
    return start_query(writer, checkpoint, available_now, processing_time).start()
