"""Streams fed as the feeds deliver, late rows included, equal their batch queries."""

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopstream.plans import behavior, logins, marketing, orders, shoppers, web
from shopstream.sources import streams
from shopstream.streaming import keyed, patterns, visits, windows
from shopstream.streaming.store import read_batches

DAY = 86_400
BEGIN = 1_772_409_600


def rows(df, columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def deliver(table_path, folder, parts, of, last=None):
    """Writes some of ``of`` files with a table's rows in order of arrival. ``last`` is a
    made-up row, days ahead of all others, that closes whatever is open."""
    table = pq.read_table(table_path)
    frame = table.to_pandas().sort_values(["arrival_ts", "seq"], ignore_index=True)
    if last:
        time = "ts_ms" if "ts_ms" in frame else "ts"
        ahead = frame[time].max() + 9 * DAY * (1000 if time == "ts_ms" else 1)
        frame = pd.concat([frame, pd.DataFrame([{**frame.iloc[-1].to_dict(), "seq": -1, time: ahead, **last}])], ignore_index=True)
    os.makedirs(folder, exist_ok=True)
    size = -(-len(frame) // of)
    for i in parts:
        part = pa.Table.from_pandas(frame.iloc[i * size : (i + 1) * size], schema=table.schema, preserve_index=False)
        pq.write_table(part, f"{folder}/part-{i}.parquet")


def run_twice(spark, table_path, schema, scratch_dir, start, last):
    """Runs a stream over the first half of a feed, and again over the rest."""
    for parts in ((0, 1), (2, 3)):
        deliver(table_path, f"{scratch_dir}/in", parts, 4, last)
        feed = streams.read_folder_stream(spark, f"{scratch_dir}/in", schema, 1)
        start(feed, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", available_now=True).awaitTermination()


SHOPPER = {"user_id": -1, "behavior": "pv"}
PROMOTION = {"user_id": "-", "channel": "none", "behavior": "CLICK"}


@pytest.mark.parametrize(
    "table, schema, start, query, last",
    [
        ("user_behavior", streams.BEHAVIOR_SCHEMA, visits.shopper_sessions_stream, shoppers.shopper_sessions, SHOPPER),
        ("user_behavior", streams.BEHAVIOR_SCHEMA, windows.page_views_hourly_stream, behavior.page_views_hourly, SHOPPER),
        ("user_behavior", streams.BEHAVIOR_SCHEMA, windows.unique_visitors_hourly_stream, behavior.unique_visitors_hourly, SHOPPER),
        ("user_behavior", streams.BEHAVIOR_SCHEMA, windows.hot_items_stream, behavior.hot_items, SHOPPER),
        ("marketing_events", streams.MARKETING_SCHEMA, windows.marketing_by_channel_stream, marketing.marketing_by_channel, PROMOTION),
    ],
)
def test_late_rows_count(spark, data_root, scratch_dir, table, schema, start, query, last):
    base = f"{data_root}/sf0.001"
    run_twice(spark, f"{base}/{table}.parquet", schema, scratch_dir, start, last)
    want = query(spark, base)
    assert rows(spark.read.parquet(f"{scratch_dir}/out"), want.columns) == rows(want, want.columns)


def verdicts(spark, out):
    parts = [read_batches(spark, f"{out}/{status}") for status in ("paid", "timeout")]
    return parts[0].unionByName(parts[1])


def test_order_verdicts_in_order_of_arrival(spark, data_root, scratch_dir):
    base = f"{data_root}/sf0.001"
    run_twice(spark, f"{base}/order_events.parquet", streams.ORDER_EVENTS_SCHEMA, scratch_dir, keyed.order_deadline_stream, {"order_id": -1, "event_type": "create"})
    want = orders.order_deadline_verdict(spark, base)
    assert rows(verdicts(spark, f"{scratch_dir}/out"), want.columns) == rows(want, want.columns)


def test_a_decided_order_gets_no_second_verdict(spark, scratch_dir):
    # Made-up events: order 1 is created again after its verdict, and once more when it is forgotten.
    batches = [[(1, "create", 0), (2, "create", 0), (2, "pay", 60)], [(9, "pay", 3600)], [(1, "create", 3500), (2, "pay", 3500)], [(9, "pay", 4 * DAY)], [(1, "create", 4 * DAY)], [(9, "pay", 9 * DAY)]]
    for i, batch in enumerate(batches):
        frame = pd.DataFrame([{"seq": i, "arrival_ts": pd.Timestamp(0), "order_id": o, "event_type": e, "tx_id": "", "ts": BEGIN + t} for o, e, t in batch])
        os.makedirs(f"{scratch_dir}/in", exist_ok=True)
        pq.write_table(pa.Table.from_pandas(frame, preserve_index=False), f"{scratch_dir}/in/part-{i}.parquet")
        feed = streams.read_folder_stream(spark, f"{scratch_dir}/in", streams.ORDER_EVENTS_SCHEMA, 1)
        keyed.order_deadline_stream(feed, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", available_now=True).awaitTermination()
    found = sorted((r.order_id, int(r.create_ts.timestamp()) - BEGIN, r.status) for r in verdicts(spark, f"{scratch_dir}/out").collect())
    assert found == [(1, 0, "timeout"), (1, 4 * DAY, "timeout"), (2, 0, "paid")]


def test_bursts_by_address_in_order_of_arrival(spark, data_root, scratch_dir):
    base = f"{data_root}/sf0.001"
    start = lambda *args, **options: patterns.login_fail_bursts_by_ip_stream(*args, disorder="2m", **options)
    run_twice(spark, f"{base}/gateway_logins.parquet", streams.LOGINS_SCHEMA, scratch_dir, start, {"ip": "-", "event_type": "success"})
    want = logins.login_fail_bursts_by_ip(spark, base)
    assert rows(read_batches(spark, f"{scratch_dir}/out"), want.columns) == rows(want, want.columns)


def test_paths_ranked_again_for_every_late_line(spark, data_root, scratch_dir):
    base = f"{data_root}/sf0.001"
    for parts in ((0, 1), (2, 3)):
        frame = pq.read_table(f"{base}/access_log.parquet").to_pandas().sort_values(["arrival_ts", "seq"], ignore_index=True)
        os.makedirs(f"{scratch_dir}/in", exist_ok=True)
        for i in parts:
            part = pa.Table.from_pandas(frame.iloc[i * len(frame) // 4 : (i + 1) * len(frame) // 4], preserve_index=False)
            pq.write_table(part, f"{scratch_dir}/in/part-{i}.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
        feed = streams.read_folder_stream(spark, f"{scratch_dir}/in", streams.ACCESS_LOG_SCHEMA, 1)
        paths = [f"{scratch_dir}/{name}" for name in ("counts", "ranking", "checkpoint")]
        windows.hot_urls_late_stream(feed, *paths, lateness="3d", available_now=True).awaitTermination()
    want = web.hot_urls(spark, base)
    assert rows(windows.latest_ranking(spark, paths[1]), want.columns) == rows(want, want.columns)
