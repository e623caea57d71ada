"""Streaming jobs equal their batch queries when fed the same rows, and
survive a stop and restart from their checkpoint without loss or
duplicates.

Tables are staged as several Parquet files in a landing folder (one file
per micro-batch), in the order a feed would deliver them.
"""

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopstream.plans import behavior, landing, logins, orders, web
from shopstream.sources import streams
from shopstream.streaming import landing as landing_jobs
from shopstream.streaming import patterns, payments, windows
from shopstream.streaming.store import read_batches


def stage(spark, table_path, folder, order, parts, start=0, stop=None, extra=None):
    """Writes the table's rows, sorted by ``order``, as ``parts`` files
    into ``folder``; only files ``start..stop`` are written."""
    table = pq.read_table(table_path).to_pandas().sort_values(order, kind="stable").reset_index(drop=True)
    if extra is not None:
        table = pd.concat([table, extra], ignore_index=True)
    os.makedirs(folder, exist_ok=True)
    size = -(-len(table) // parts)
    schema = pq.read_schema(table_path)
    for i in range(parts)[start:stop]:
        chunk = table.iloc[i * size : (i + 1) * size]
        pq.write_table(pa.Table.from_pandas(chunk, schema=schema, preserve_index=False), os.path.join(folder, f"part-{i:03d}.parquet"))
    return table


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture()
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_landing_is_exactly_once_across_restart(spark, small, scratch_dir):
    src = os.path.join(small, "landing_lines.parquet")
    folder, out, cp = (os.path.join(scratch_dir, p) for p in ("in", "raw", "cp"))
    stage(spark, src, folder, ["arrival_ts", "seq"], 4, 0, 2)
    lines = streams.read_folder_stream(spark, folder, streams.LANDING_SCHEMA, 1)
    landing_jobs.land_lines(lines, out, cp, available_now=True).awaitTermination()
    stage(spark, src, folder, ["arrival_ts", "seq"], 4, 2, 4)
    lines = streams.read_folder_stream(spark, folder, streams.LANDING_SCHEMA, 1)
    landing_jobs.land_lines(lines, out, cp, available_now=True).awaitTermination()
    landed = spark.read.parquet(out)
    assert rows(landed) == rows(landing.land_topic_lines(spark, small))


def test_routing_equals_batch_typing_and_reruns_add_nothing(spark, small, scratch_dir):
    src = os.path.join(small, "landing_lines.parquet")
    folder, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "typed")
    stage(spark, src, folder, ["arrival_ts", "seq"], 3)
    for run in ("cp1", "cp2"):  # the second run starts from a fresh checkpoint
        lines = streams.read_folder_stream(spark, folder, streams.LANDING_SCHEMA, 1)
        landing_jobs.route_lines(lines, out, os.path.join(scratch_dir, run), available_now=True).awaitTermination()
    expected = {
        "behavior": landing.ingest_behavior,
        "ad_clicks": landing.ingest_ad_clicks,
        "logins": landing.ingest_logins,
        "order_events": landing.ingest_orders,
        "receipts": landing.ingest_receipts,
    }
    for table, query in expected.items():
        assert rows(spark.read.parquet(os.path.join(out, table))) == rows(query(spark, small)), table
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    bad = sum(r.bad for r in landing.route_landing_lines(spark, small).collect())
    assert quarantined.count() == bad == quarantined.select("seq").distinct().count()


def test_hot_items_stream_equals_batch_for_ordered_feed(spark, small, scratch_dir):
    src = os.path.join(small, "user_behavior.parquet")
    folder = os.path.join(scratch_dir, "in")
    # a far-future page view closes every real window
    last = pq.read_table(src).to_pandas()
    sentinel = pd.DataFrame([{"seq": -1, "arrival_ts": last.arrival_ts.max(), "user_id": 0, "item_id": 0,
                              "category_id": 0, "behavior": "pv", "ts": int(last.ts.max()) + 10 * 86400}])
    stage(spark, src, folder, ["ts", "seq"], 4, extra=sentinel)
    feed = streams.read_folder_stream(spark, folder, streams.BEHAVIOR_SCHEMA, 1)
    out = os.path.join(scratch_dir, "ranked")
    windows.hot_items_stream(feed, out, os.path.join(scratch_dir, "cp"), available_now=True).awaitTermination()
    got = read_batches(spark, out).drop("batch_id").filter(F.col("item_id") != 0)
    assert rows(got) == rows(behavior.hot_items(spark, small))


def test_visitor_store_equals_final_counts_across_restart(spark, small, scratch_dir):
    src = os.path.join(small, "user_behavior.parquet")
    folder, store, seen, cp = (os.path.join(scratch_dir, p) for p in ("in", "store", "seen", "cp"))
    stage(spark, src, folder, ["arrival_ts", "seq"], 5, 0, 3)
    feed = streams.read_folder_stream(spark, folder, streams.BEHAVIOR_SCHEMA, 1)
    windows.visitor_store_stream(feed, store, seen, cp, available_now=True).awaitTermination()
    stage(spark, src, folder, ["arrival_ts", "seq"], 5, 3, 5)
    feed = streams.read_folder_stream(spark, folder, streams.BEHAVIOR_SCHEMA, 1)
    windows.visitor_store_stream(feed, store, seen, cp, available_now=True).awaitTermination()
    assert rows(windows.visitor_store(spark, store)) == rows(behavior.uv_store_upsert(spark, small))


def test_login_pairs_stream_equals_batch_across_restart(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.01")
    src = os.path.join(base, "logins.parquet")
    folder, out, cp = (os.path.join(scratch_dir, p) for p in ("in", "alerts", "cp"))
    stage(spark, src, folder, ["arrival_ts", "seq"], 4, 0, 2)
    feed = streams.read_folder_stream(spark, folder, streams.LOGINS_SCHEMA, 1)
    patterns.login_fail_pairs_stream(feed, out, cp, available_now=True).awaitTermination()
    stage(spark, src, folder, ["arrival_ts", "seq"], 4, 2, 4)
    feed = streams.read_folder_stream(spark, folder, streams.LOGINS_SCHEMA, 1)
    patterns.login_fail_pairs_stream(feed, out, cp, available_now=True).awaitTermination()
    got = read_batches(spark, out).drop("batch_id")
    assert rows(got) == rows(logins.login_fail_pairs(spark, base))


def test_reconcile_stream_equals_batch(spark, small, scratch_dir):
    o_src, r_src = os.path.join(small, "order_events.parquet"), os.path.join(small, "receipts.parquet")
    o_last, r_last = pq.read_table(o_src).to_pandas(), pq.read_table(r_src).to_pandas()
    far = int(max(o_last.ts.max(), r_last.ts.max())) + 86400
    # far-future rows on both sides move both watermarks past every real row
    o_sentinel = pd.DataFrame([{"seq": -1, "arrival_ts": o_last.arrival_ts.max(), "order_id": -1,
                                "event_type": "pay", "tx_id": "~end", "ts": far}])
    r_sentinel = pd.DataFrame([{"seq": -1, "arrival_ts": r_last.arrival_ts.max(), "tx_id": "~end",
                                "pay_channel": "x", "ts": far}])
    o_dir, r_dir = os.path.join(scratch_dir, "orders"), os.path.join(scratch_dir, "receipts")
    stage(spark, o_src, o_dir, ["ts", "seq"], 1, extra=o_sentinel)
    stage(spark, r_src, r_dir, ["ts", "seq"], 1, extra=r_sentinel)
    out = os.path.join(scratch_dir, "out")
    payments.reconcile_stream(
        streams.read_folder_stream(spark, o_dir, streams.ORDER_EVENTS_SCHEMA),
        streams.read_folder_stream(spark, r_dir, streams.RECEIPTS_SCHEMA),
        out,
        os.path.join(scratch_dir, "cp"),
        available_now=True,
    ).awaitTermination()
    got = None
    for status in payments.STATUSES:
        part = read_batches(spark, os.path.join(out, status))
        if part is not None:
            part = part.drop("batch_id")
            got = part if got is None else got.unionByName(part)
    got = got.filter(F.col("tx_id") != "~end")
    assert rows(got) == rows(orders.tx_reconcile(spark, small))


def test_late_path_ranking_equals_batch_for_ordered_log(spark, small, scratch_dir):
    src = os.path.join(small, "access_log.parquet")
    folder = os.path.join(scratch_dir, "in")
    stage(spark, src, folder, ["seq"], 3)
    feed = streams.read_folder_stream(spark, folder, streams.ACCESS_LOG_SCHEMA, 1)
    counts, ranking = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ranking")
    windows.hot_urls_late_stream(feed, counts, ranking, os.path.join(scratch_dir, "cp"), available_now=True).awaitTermination()
    got = windows.latest_ranking(spark, ranking)
    want = web.hot_urls_with_lateness(spark, small)
    # every window the batch model ranks is ranked by the stream with the
    # same paths and counts, except where the batch model dropped lines the
    # stream's coarser (per micro-batch) watermark still accepted
    g = {(r.window_start, r.rank): (r.path, r.request_count) for r in got.collect()}
    w = {(r.window_start, r.rank): (r.path, r.request_count) for r in want.collect()}
    assert set(w) <= set(g)
    agree = sum(1 for k in w if g[k] == w[k])
    assert agree >= 0.95 * len(w)


def test_click_cap_stream_equals_batch_across_restart(spark, data_root, scratch_dir):
    from shopstream.plans import ads
    from shopstream.streaming import keyed

    base = os.path.join(data_root, "sf0.01")
    src = os.path.join(base, "ad_clicks.parquet")
    last = pq.read_table(src).to_pandas()
    sentinel = pd.DataFrame([{"seq": -1, "arrival_ts": last.arrival_ts.max(), "user_id": -1, "ad_id": -1,
                              "province": "x", "city": "x", "ts": int(last.ts.max()) + 3 * 86400}])
    folder, out, cp = (os.path.join(scratch_dir, p) for p in ("in", "out", "cp"))
    stage(spark, src, folder, ["ts", "seq"], 4, 0, 2, extra=sentinel)
    schema = "seq long, arrival_ts timestamp, user_id long, ad_id long, province string, city string, ts long"
    feed = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder)
    keyed.click_cap_stream(feed, out, cp, available_now=True).awaitTermination()
    stage(spark, src, folder, ["ts", "seq"], 4, 2, 4, extra=sentinel)
    feed = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder)
    keyed.click_cap_stream(feed, out, cp, available_now=True).awaitTermination()
    passed = read_batches(spark, os.path.join(out, "passed")).drop("batch_id").filter("seq >= 0")
    assert rows(passed) == rows(ads.cap_ad_clicks(spark, base))
    warnings = read_batches(spark, os.path.join(out, "warnings"))
    want = ads.ad_click_blacklist(spark, base)
    if warnings is None:
        assert want.count() == 0
    else:
        assert rows(warnings.drop("batch_id")) == rows(want)


def test_order_deadline_stream_equals_batch(spark, small, scratch_dir):
    from shopstream.streaming import keyed

    src = os.path.join(small, "order_events.parquet")
    last = pq.read_table(src).to_pandas()
    sentinel = pd.DataFrame([{"seq": -1, "arrival_ts": last.arrival_ts.max(), "order_id": -1,
                              "event_type": "create", "tx_id": "", "ts": int(last.ts.max()) + 86400}])
    folder, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    stage(spark, src, folder, ["ts", "seq"], 3, extra=sentinel)
    feed = streams.read_folder_stream(spark, folder, streams.ORDER_EVENTS_SCHEMA, 1)
    keyed.order_deadline_stream(feed, out, os.path.join(scratch_dir, "cp"), available_now=True).awaitTermination()
    got = None
    for status in ("paid", "timeout"):
        part = read_batches(spark, os.path.join(out, status))
        if part is not None:
            got = part.drop("batch_id") if got is None else got.unionByName(part.drop("batch_id"))
    assert rows(got) == rows(orders.order_deadline_verdict(spark, small))


@pytest.mark.parametrize("job,query", [("consecutive", "login_fail_consecutive"), ("takeover", "login_takeover_pattern")])
def test_event_order_login_patterns_stream_equal_batch(spark, data_root, scratch_dir, job, query):
    base = os.path.join(data_root, "sf0.01")
    src = os.path.join(base, "logins.parquet")
    last = pq.read_table(src).to_pandas()
    # a far-future event moves the watermark past every real event
    sentinel = pd.DataFrame([{"seq": 10**12, "arrival_ts": last.arrival_ts.max(), "user_id": -1, "ip": None,
                              "event_type": "success", "ts": int(last.ts.max()) + 86400}])
    folder, out, cp = (os.path.join(scratch_dir, p) for p in ("in", "out", "cp"))
    stage(spark, src, folder, ["ts", "seq"], 4, 0, 2)
    run = patterns.login_fail_consecutive_stream if job == "consecutive" else patterns.login_takeover_stream
    feed = streams.read_folder_stream(spark, folder, streams.LOGINS_SCHEMA, 1)
    run(feed, out, cp, available_now=True).awaitTermination()
    stage(spark, src, folder, ["ts", "seq"], 4, 2, 4, extra=sentinel)
    feed = streams.read_folder_stream(spark, folder, streams.LOGINS_SCHEMA, 1)
    run(feed, out, cp, available_now=True).awaitTermination()
    got = read_batches(spark, out).drop("batch_id")
    want = getattr(logins, query)(spark, base)
    assert rows(got, want.columns) == rows(want)


def test_failure_bursts_stream_equals_batch_across_restart(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.01")
    src = os.path.join(base, "logins.parquet")
    folder, out, cp = (os.path.join(scratch_dir, p) for p in ("in", "out", "cp"))
    stage(spark, src, folder, ["ts", "seq"], 4, 0, 2)
    feed = streams.read_folder_stream(spark, folder, streams.LOGINS_SCHEMA, 1)
    patterns.login_fail_bursts_stream(feed, out, cp, available_now=True).awaitTermination()
    last = pq.read_table(src).to_pandas()
    # a far-future event moves the watermark past every open burst
    sentinel = pd.DataFrame([{"seq": 10**12, "arrival_ts": last.arrival_ts.max(), "user_id": -1, "ip": None,
                              "event_type": "success", "ts": int(last.ts.max()) + 86400}])
    stage(spark, src, folder, ["ts", "seq"], 4, 2, 4, extra=sentinel)
    feed = streams.read_folder_stream(spark, folder, streams.LOGINS_SCHEMA, 1)
    patterns.login_fail_bursts_stream(feed, out, cp, available_now=True).awaitTermination()
    got = read_batches(spark, out).drop("batch_id")
    assert rows(got) == rows(logins.login_fail_bursts(spark, base))


def test_order_timeout_stream_equals_batch(spark, data_root, scratch_dir):
    from shopstream.streaming import keyed

    base = os.path.join(data_root, "sf0.01")
    src = os.path.join(base, "order_events.parquet")
    last = pq.read_table(src).to_pandas()
    sentinel = pd.DataFrame([{"seq": 10**12, "arrival_ts": last.arrival_ts.max(), "order_id": -1,
                              "event_type": "pay", "tx_id": "", "ts": int(last.ts.max()) + 86400}])
    folder, out, cp = (os.path.join(scratch_dir, p) for p in ("in", "out", "cp"))
    stage(spark, src, folder, ["ts", "seq"], 4, 0, 2)
    feed = streams.read_folder_stream(spark, folder, streams.ORDER_EVENTS_SCHEMA, 1)
    keyed.order_timeout_stream(feed, out, cp, available_now=True).awaitTermination()
    stage(spark, src, folder, ["ts", "seq"], 4, 2, 4, extra=sentinel)
    feed = streams.read_folder_stream(spark, folder, streams.ORDER_EVENTS_SCHEMA, 1)
    keyed.order_timeout_stream(feed, out, cp, available_now=True).awaitTermination()
    got = None
    for status in ("paid", "timeout"):
        part = read_batches(spark, os.path.join(out, status))
        if part is not None:
            got = part.drop("batch_id") if got is None else got.unionByName(part.drop("batch_id"))
    assert rows(got) == rows(orders.order_timeout_pattern(spark, base))


def test_marketing_window_stream_equals_batch(spark, small, scratch_dir):
    from shopstream.plans import marketing

    src = os.path.join(small, "marketing_events.parquet")
    last = pq.read_table(src).to_pandas()
    sentinel = pd.DataFrame([{"seq": -1, "arrival_ts": last.arrival_ts.max(), "user_id": "~end",
                              "behavior": "CLICK", "channel": "~end", "ts_ms": int(last.ts_ms.max()) + 86_400_000}])
    folder, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    stage(spark, src, folder, ["ts_ms", "seq"], 3, extra=sentinel)
    feed = streams.read_folder_stream(spark, folder, streams.MARKETING_SCHEMA, 1)
    windows.marketing_by_channel_stream(feed, out, os.path.join(scratch_dir, "cp"), available_now=True).awaitTermination()
    got = read_batches(spark, out).drop("batch_id").filter(F.col("channel").isNull() | (F.col("channel") != "~end"))
    assert rows(got) == rows(marketing.marketing_by_channel(spark, small))


def test_capped_province_windows_chain_two_streams(spark, small, scratch_dir):
    from shopstream.plans import ads
    from shopstream.streaming import keyed

    src = os.path.join(small, "ad_clicks.parquet")
    last = pq.read_table(src).to_pandas()
    sentinel = pd.DataFrame([{"seq": -1, "arrival_ts": last.arrival_ts.max(), "user_id": -1, "ad_id": -1,
                              "province": "~end", "city": "x", "ts": int(last.ts.max()) + 3 * 86400}])
    folder, capped = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "capped")
    stage(spark, src, folder, ["ts", "seq"], 2, extra=sentinel)
    feed = streams.read_folder_stream(spark, folder, streams.AD_CLICKS_SCHEMA, 1)
    keyed.click_cap_stream(feed, capped, os.path.join(scratch_dir, "cp1"), available_now=True).awaitTermination()
    passed_schema = "seq long, user_id long, ad_id long, province string, city string, ts long, batch_id long"
    passed = spark.readStream.schema(passed_schema).parquet(os.path.join(capped, "passed"))
    out = os.path.join(scratch_dir, "provinces")
    windows.province_clicks_stream(passed, out, os.path.join(scratch_dir, "cp2"), available_now=True).awaitTermination()
    got = read_batches(spark, out).drop("batch_id").filter(F.col("province").isNull() | (F.col("province") != "~end"))
    assert rows(got) == rows(ads.ad_clicks_by_province(spark, small))


def test_hourly_page_view_stream_equals_batch(spark, small, scratch_dir):
    src = os.path.join(small, "user_behavior.parquet")
    last = pq.read_table(src).to_pandas()
    sentinel = pd.DataFrame([{"seq": -1, "arrival_ts": last.arrival_ts.max(), "user_id": 0, "item_id": 0,
                              "category_id": 0, "behavior": "pv", "ts": int(last.ts.max()) + 86400}])
    folder, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    stage(spark, src, folder, ["ts", "seq"], 3, extra=sentinel)
    feed = streams.read_folder_stream(spark, folder, streams.BEHAVIOR_SCHEMA, 1)
    windows.page_views_hourly_stream(feed, out, os.path.join(scratch_dir, "cp"), available_now=True).awaitTermination()
    assert rows(spark.read.parquet(out)) == rows(behavior.page_views_hourly(spark, small))


def test_results_print_under_a_label(spark, capsys):
    from shopstream.streaming.store import print_results

    print_results(spark.createDataFrame([(1, "a")], "n long, k string"), "hot items")
    assert "hot items" in capsys.readouterr().out


def test_interval_join_stream_equals_batch(spark, small, scratch_dir):
    o_src, r_src = os.path.join(small, "order_events.parquet"), os.path.join(small, "receipts.parquet")
    o_dir, r_dir, out = (os.path.join(scratch_dir, p) for p in ("orders", "receipts", "out"))
    stage(spark, o_src, o_dir, ["ts", "seq"], 1)
    stage(spark, r_src, r_dir, ["ts", "seq"], 1)
    payments.interval_join_stream(
        streams.read_folder_stream(spark, o_dir, streams.ORDER_EVENTS_SCHEMA),
        streams.read_folder_stream(spark, r_dir, streams.RECEIPTS_SCHEMA),
        out,
        os.path.join(scratch_dir, "cp"),
        available_now=True,
    ).awaitTermination()
    assert rows(spark.read.parquet(out)) == rows(orders.tx_interval_join(spark, small))


def test_unique_visitors_stream_equals_batch(spark, small, scratch_dir):
    src = os.path.join(small, "user_behavior.parquet")
    last = pq.read_table(src).to_pandas()
    sentinel = pd.DataFrame([{"seq": -1, "arrival_ts": last.arrival_ts.max(), "user_id": 0, "item_id": 0,
                              "category_id": 0, "behavior": "pv", "ts": int(last.ts.max()) + 86400}])
    folder, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    stage(spark, src, folder, ["ts", "seq"], 3, extra=sentinel)
    feed = streams.read_folder_stream(spark, folder, streams.BEHAVIOR_SCHEMA, 1)
    windows.unique_visitors_hourly_stream(feed, out, os.path.join(scratch_dir, "cp"), available_now=True).awaitTermination()
    assert rows(spark.read.parquet(out)) == rows(behavior.unique_visitors_hourly(spark, small))


def test_access_log_ingest_stream_equals_batch(spark, small, scratch_dir):
    src = os.path.join(small, "access_log.parquet")
    folder, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    stage(spark, src, folder, ["arrival_ts", "seq"], 3)
    for run in ("cp1", "cp2"):  # a re-run from a fresh checkpoint adds nothing
        feed = streams.read_folder_stream(spark, folder, streams.ACCESS_LOG_SCHEMA, 1)
        landing_jobs.ingest_access_log_stream(feed, out, os.path.join(scratch_dir, run), available_now=True).awaitTermination()
    assert rows(spark.read.parquet(os.path.join(out, "requests"))) == rows(web.ingest_access_log(spark, small))
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    total = spark.read.parquet(src).count()
    assert quarantined.count() + web.ingest_access_log(spark, small).count() == total


def test_by_address_pattern_stream_equals_batch(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.01")
    src = os.path.join(base, "logins.parquet")
    last = pq.read_table(src).to_pandas()
    # a far-future event moves the watermark past every real event
    sentinel = pd.DataFrame([{"seq": 10**12, "arrival_ts": last.arrival_ts.max(), "user_id": -1, "ip": "~end",
                              "event_type": "success", "ts": int(last.ts.max()) + 86400}])
    folder, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    stage(spark, src, folder, ["ts", "seq"], 3, extra=sentinel)
    feed = streams.read_folder_stream(spark, folder, streams.LOGINS_SCHEMA, 1)
    patterns.login_fail_consecutive_by_ip_stream(feed, out, os.path.join(scratch_dir, "cp"), available_now=True).awaitTermination()
    got = read_batches(spark, out).drop("batch_id")
    assert rows(got) == rows(logins.login_fail_consecutive_by_ip(spark, base))


def test_marketing_total_stream_equals_batch(spark, small, scratch_dir):
    from shopstream.plans import marketing

    src = os.path.join(small, "marketing_events.parquet")
    last = pq.read_table(src).to_pandas()
    end = int(last.ts_ms.max())
    sentinel = pd.DataFrame([{"seq": -1, "arrival_ts": last.arrival_ts.max(), "user_id": "~end",
                              "behavior": "CLICK", "channel": "~end", "ts_ms": end + 86_400_000}])
    folder, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    stage(spark, src, folder, ["ts_ms", "seq"], 3, extra=sentinel)
    feed = streams.read_folder_stream(spark, folder, streams.MARKETING_SCHEMA, 1)
    windows.marketing_total_stream(feed, out, os.path.join(scratch_dir, "cp"), available_now=True).awaitTermination()
    assert rows(read_batches(spark, out).drop("batch_id")) == rows(marketing.marketing_total(spark, small))


def test_bitmap_visitors_equal_batch_across_restart(spark, small, scratch_dir):
    src = os.path.join(small, "user_behavior.parquet")
    folder, counts, bitmaps = (os.path.join(scratch_dir, p) for p in ("in", "counts", "bitmaps"))
    expected = rows(behavior.unique_visitors_bloom(spark, small), ["window_start", "window_end", "uv"])
    # the last run reads all files again from a fresh checkpoint, and so rewrites its batches
    for start, stop, checkpoint in ((0, 3, "cp"), (3, 5, "cp"), (0, 0, "again")):
        stage(spark, src, folder, ["arrival_ts", "seq"], 5, start, stop)
        feed = streams.read_folder_stream(spark, folder, streams.BEHAVIOR_SCHEMA, 1)
        windows.bitmap_visitors_stream(
            feed, counts, bitmaps, os.path.join(scratch_dir, checkpoint), available_now=True
        ).awaitTermination()
        if stop != 3:
            assert rows(windows.bitmap_visitors(spark, counts)) == expected


def test_order_pay_status_stream_equals_batch(spark, small, scratch_dir):
    from shopstream.streaming import keyed

    src = os.path.join(small, "order_events.parquet")
    last = pq.read_table(src).to_pandas()
    sentinel = pd.DataFrame([{"seq": -1, "arrival_ts": last.arrival_ts.max(), "order_id": -1,
                              "event_type": "create", "tx_id": "", "ts": int(last.ts.max()) + 86400}])
    folder, out, cp = (os.path.join(scratch_dir, p) for p in ("in", "out", "cp"))
    for start, stop in ((0, 3), (3, 6)):
        stage(spark, src, folder, ["ts", "seq"], 6, start, stop, extra=sentinel)
        feed = streams.read_folder_stream(spark, folder, streams.ORDER_EVENTS_SCHEMA, 1)
        keyed.order_pay_status_stream(feed, out, cp, remember="30d", available_now=True).awaitTermination()
    got = read_batches(spark, out).drop("batch_id")
    key = lambda found: sorted(map(repr, found.collect()))
    assert key(got) == key(orders.order_pay_status(spark, small))
