"""Input that is legal but rare: extreme numbers, negative and missing values,
empty first batches, late events, sessions in another time zone. All rows are
made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shopstream.operators.windows import sliding_aggregate
from shopstream.plans import ads, behavior, orders
from shopstream.sources import streams
from shopstream.sources.landing import LAYOUTS, parse_lines
from shopstream.streaming import keyed, windows

T0 = 1_772_409_600  # 2026-03-02 00:00:00 UTC


def at(seconds):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=T0 + seconds)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_window_sums_agree_for_negative_and_missing_values(spark):
    values = [("a", at(3), 5.0), ("a", at(31), -3.0), ("a", at(90), None), ("b", at(5), None), ("b", at(200), -1.5), ("a", at(240), 2.0)]
    df = spark.createDataFrame(values, "k string, event_ts timestamp, v double")
    found = {
        how: rows(sliding_aggregate(df, "event_ts", ["k"], "1m", "5s", sums={"total": F.col("v")}, strategy=how)) for how in ("copy", "prefix")
    }
    plain = df.groupBy(F.window("event_ts", "1 minute", "5 seconds").alias("w"), "k").agg(F.count("*").alias("count"), F.sum("v").alias("total"))
    expected = rows(plain.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "k", "count", "total"))
    assert found["copy"] == found["prefix"] == expected


@pytest.mark.parametrize("source", sorted(LAYOUTS))
def test_extreme_event_times_never_fail_the_job(spark, source):
    fields = ",".join("1" for _ in LAYOUTS[source].fields)
    lines = [(i, source, f"{fields},{ts}") for i, ts in enumerate((-(2**63), 2**63 - 1, 2**63, T0))]
    parsed = parse_lines(spark.createDataFrame(lines, "seq long, source string, line string"), LAYOUTS[source])
    assert [r.is_good for r in parsed.orderBy("seq").collect()] == [False, False, False, True]


def test_days_and_reports_do_not_depend_on_the_session_zone(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    jobs = (ads.ad_click_daily_counts, ads.ad_click_blacklist, behavior.hot_items_report, orders.receipt_match_by_channel)
    texts = lambda job: sorted(str(r) for r in job(spark, small).select(F.to_json(F.struct("*"), {"timeZone": "UTC"})).collect())
    expected = [texts(job) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [texts(job) for job in jobs] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def write_steps(spark, folder, schema, steps):
    """One small file for each micro-batch, in order of arrival."""
    for i, step in enumerate(steps):
        spark.createDataFrame(step, schema).coalesce(1).write.mode("append").parquet(folder)
        for name in os.listdir(folder):
            path = os.path.join(folder, name)
            if name.startswith("part-") and not os.path.getmtime(path) < T0 - 10**6:
                os.utime(path, (T0 - 10**7 + i, T0 - 10**7 + i))


def test_late_pay_gives_one_timeout(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    order = lambda seq, number, kind, second: (seq, at(second), number, kind, "", T0 + second)
    steps = [
        [order(1, 1, "create", 0)],
        [order(2, 2, "create", 3000)],
        [order(3, 1, "pay", 2995)],
        [order(4, 3, "create", 9000)],
        [order(5, 4, "create", 20000)],
        [order(6, 5, "create", 40000)],
    ]
    write_steps(spark, folder, streams.ORDER_EVENTS_SCHEMA, steps)
    feed = streams.read_folder_stream(spark, folder, streams.ORDER_EVENTS_SCHEMA, 1)
    out = os.path.join(scratch_dir, "out")
    keyed.order_deadline_stream(feed, out, os.path.join(scratch_dir, "cp"), available_now=True).awaitTermination()
    assert spark.read.parquet(os.path.join(out, "timeout")).filter("order_id = 1").count() == 1


def test_late_events_of_a_decided_order_change_nothing(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    order = lambda seq, number, kind, second: (seq, at(second), number, kind, "", T0 + second)
    steps = [
        [order(1, 1, "create", 0), order(2, 1, "pay", 60)],
        [order(3, 2, "create", 3000)],
        [order(4, 3, "create", 9000)],
        [order(5, 1, "create", 10), order(6, 4, "create", 9500)],  # the first is far behind the watermark
        [order(7, 5, "create", 20000)],
        [order(8, 6, "create", 40000)],
    ]
    write_steps(spark, folder, streams.ORDER_EVENTS_SCHEMA, steps)
    feed = streams.read_folder_stream(spark, folder, streams.ORDER_EVENTS_SCHEMA, 1)
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    keyed.order_timeout_stream(feed, out, checkpoint, available_now=True).awaitTermination()
    assert [r.create_seq for r in spark.read.parquet(os.path.join(out, "paid")).collect()] == [1]
    timeouts = spark.read.parquet(os.path.join(out, "timeout")).collect()
    assert sorted(r.create_seq for r in timeouts if r.create_seq != 8) == [3, 4, 6, 7]
    state = spark.read.format("statestore").load(checkpoint)
    assert [r.order_id for r in state.select("key.order_id").collect()] == [6]


def test_visitor_store_after_a_batch_without_page_views(spark, scratch_dir):
    folder, store, seen, cp = (os.path.join(scratch_dir, p) for p in ("in", "store", "seen", "cp"))
    action = lambda seq, user, kind, second: (seq, at(second), user, 1, 1, kind, T0 + second)
    steps = [[action(1, 1, "buy", 0)], [action(2, 1, "pv", 5)], [action(3, 1, "pv", 6), action(4, 2, "pv", 7)]]
    write_steps(spark, folder, streams.BEHAVIOR_SCHEMA, steps[:1])
    for more in ([], steps[1:]):
        if more:
            write_steps(spark, folder, streams.BEHAVIOR_SCHEMA, more)
        feed = streams.read_folder_stream(spark, folder, streams.BEHAVIOR_SCHEMA, 1)
        windows.visitor_store_stream(feed, store, seen, cp, available_now=True).awaitTermination()
    assert [(r.uv, r.last_seq) for r in windows.visitor_store(spark, store).collect()] == [(2, 4)]


def test_path_ranking_after_a_batch_without_parsable_lines(spark, scratch_dir):
    folder, counts, ranking, cp = (os.path.join(scratch_dir, p) for p in ("in", "counts", "ranking", "cp"))
    line = '1.2.3.4 - - [02/Mar/2026:00:00:01 +0000] "GET /a HTTP/1.1" 200 5 "h" "-" - "x" "-" u 200 0.1 0.1'
    write_steps(spark, folder, streams.ACCESS_LOG_SCHEMA, [[(1, at(0), "junk")], [(2, at(1), line)]])
    feed = streams.read_folder_stream(spark, folder, streams.ACCESS_LOG_SCHEMA, 1)
    windows.hot_urls_late_stream(feed, counts, ranking, cp, available_now=True).awaitTermination()
    assert {(r.path, r.request_count) for r in windows.latest_ranking(spark, ranking).collect()} == {("/a", 1)}
