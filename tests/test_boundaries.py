"""Boundary cases of the operators on small hand-built rows.

Times are seconds from a whole hour (``T0``); ``seq`` follows the order the
rows are listed in unless a case says otherwise. All rows are made up for
the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstream.functions.time import Panes
from shopstream.operators.fraud import blacklist_warnings, cap_clicks
from shopstream.operators.lateness import counts_with_lateness
from shopstream.operators.leaderboard import windowed_top_n
from shopstream.operators.orders import deadline_verdicts, followed_by, pay_status
from shopstream.operators.bursts import failure_bursts
from shopstream.operators.patterns import consecutive_pairs
from shopstream.operators.reconcile import interval_join, reconcile
from shopstream.operators.windows import tumbling_aggregate

T0 = 1_772_409_600  # 2026-03-02 00:00:00 UTC, a whole hour


def at(seconds: float) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=T0 + seconds)


def frame(spark, schema: str, rows):
    df = spark.createDataFrame(rows, schema)
    return df


def secs(ts) -> float:
    return (ts - dt.datetime(1970, 1, 1)).total_seconds() - T0


def test_hourly_windows_split_at_the_hour(spark):
    views = frame(spark, "seq long, event_ts timestamp", [(1, at(3599)), (2, at(3600))])
    out = tumbling_aggregate(views, "event_ts", [], "1h", {"pv": F.count(F.lit(1))}).collect()
    assert sorted(r.pv for r in out) == [1, 1]
    assert len(out) == 2


def test_equal_counts_rank_by_smallest_key(spark):
    views = frame(spark, "item_id long, event_ts timestamp", [(i, at(10)) for i in (40, 10, 30, 20)])
    out = windowed_top_n(views, "event_ts", "item_id", "1h", "5m", 3, "view_count").collect()
    first_window = min(r.window_start for r in out)
    ranked = sorted((r.rank, r.item_id) for r in out if r.window_start == first_window)
    assert ranked == [(1, 10), (2, 20), (3, 30)]
    assert len(out) == 12 * 3


@pytest.mark.parametrize("strategy", ["copy", "prefix"])
def test_sliding_counts_equal_spark_windows(spark, strategy):
    import random

    rnd = random.Random(7)
    rows = [(rnd.choice("abc"), at(rnd.randint(0, 4 * 3600))) for _ in range(300)]
    df = frame(spark, "k string, event_ts timestamp", rows)
    for size, slide in (("1h", "5m"), ("10m", "5s"), ("1h", "7m")):
        from shopstream.operators.windows import sliding_aggregate

        mine = sliding_aggregate(df, "event_ts", ["k"], size, slide, "n", strategy=strategy)
        panes = Panes(size, slide)
        ref = df.groupBy(
            F.window("event_ts", f"{panes.size_us} microseconds", f"{panes.slide_us} microseconds"), "k"
        ).agg(F.count(F.lit(1)).alias("n"))
        ref = ref.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "k", "n")
        assert sorted(mine.collect()) == sorted(ref.collect()), (size, slide)


def test_windows_are_written_out_after_all_sorting(spark):
    from shopstream.operators.windows import sliding_count

    df = frame(spark, "k string, event_ts timestamp", [("a", at(0))])
    for size, slide in (("1h", "5m"), ("10m", "5s")):
        plan = sliding_count(df, "event_ts", ["k"], size, slide)._jdf.queryExecution().optimizedPlan().toString()
        copies = plan.index("explode(sequence(")
        assert copies < plan.index("Window") and copies < plan.index("Aggregate")


def test_leaderboards_rank_few_rows_per_key_and_equal_those_of_all_counts(spark):
    import random

    from shopstream.operators.leaderboard import _stretches
    from shopstream.operators.ranking import top_n
    from shopstream.operators.windows import sliding_count

    runs = spark.range(-300, 300).select("id", F.explode(_stretches(F.col("id"), F.col("id") + 120, 120)).alias("s")).filter("s is not null")
    for first, stretches in runs.groupBy("id").agg(F.collect_list("s")).collect():
        covered = [w for s in stretches for w in range(s.place << s.level, s.place + 1 << s.level)]
        assert sorted(covered) == list(range(first, first + 120)) and len(stretches) <= 12

    rnd = random.Random(3)
    rows = [(rnd.choice("xy"), rnd.choice("aaabbcdefghijk"), at(rnd.randint(-1800, 3600))) for _ in range(500)]
    df = frame(spark, "g string, k string, event_ts timestamp", rows)
    for size, slide in (("1h", "5m"), ("10m", "5s"), ("1h", "7m"), ("5m", "5m"), ("1m", "3m")):
        got = windowed_top_n(df, "event_ts", "k", size, slide, 3, "n", group=["g"])
        every = top_n(sliding_count(df, "event_ts", ["g", "k"], size, slide, "n"), ["window_start", "g"], [F.desc("n"), F.asc("k")], 3)
        assert sorted(got.collect()) == sorted(every.select(got.columns).collect()), (size, slide)


def test_burst_example_and_interruption(spark):
    rows = [(1, 1, "fail", at(0)), (2, 1, "fail", at(2)), (3, 1, "fail", at(3)), (4, 1, "fail", at(4))]
    rows += [(5, 2, "fail", at(0)), (6, 2, "fail", at(1)), (7, 2, "success", at(2))]
    events = frame(spark, "seq long, user_id long, code string, event_ts timestamp", rows)
    out = failure_bursts(events, "user_id", "event_ts", "seq", F.col("code") == "fail", "2s", 2).collect()
    got = sorted((r.user_id, secs(r.first_fail_ts), secs(r.last_fail_ts), r.fails) for r in out)
    assert got == [(1, 0.0, 2.0, 2), (1, 3.0, 4.0, 2)]


def test_burst_closed_by_a_success_after_the_deadline_alerts(spark):
    rows = [(1, 1, "fail", at(0)), (2, 1, "fail", at(1)), (3, 1, "success", at(3))]
    events = frame(spark, "seq long, user_id long, code string, event_ts timestamp", rows)
    out = failure_bursts(events, "user_id", "event_ts", "seq", F.col("code") == "fail", "2s", 2).collect()
    assert [(secs(r.first_fail_ts), secs(r.last_fail_ts), r.fails) for r in out] == [(0.0, 1.0, 2)]


def _logins(spark, rows):
    df = frame(spark, "seq long, user_id long, code string, event_ts timestamp, arrival_ts timestamp", rows)
    return df.withColumn("_t", F.unix_micros("event_ts"))


def test_failures_two_seconds_apart_do_not_pair(spark):
    events = _logins(spark, [(1, 1, "fail", at(0), at(0)), (2, 1, "fail", at(2), at(2))])
    fail = F.col("code") == "fail"
    by_arrival = consecutive_pairs(events, "user_id", ["arrival_ts", "seq"], "arrival_ts", fail, fail, 2_000_000, absolute=True)
    by_event = consecutive_pairs(events, "user_id", ["event_ts", "seq"], "event_ts", fail, fail, 2_000_000)
    assert by_arrival.count() == 0 and by_event.count() == 0


def test_arrival_order_pairs_differ_from_event_order(spark):
    # arrival order: fail at 0, fail at 1.5, success at 1
    rows = [(1, 1, "fail", at(0), at(10)), (2, 1, "fail", at(1.5), at(11)), (3, 1, "success", at(1), at(12))]
    events = _logins(spark, rows)
    fail = F.col("code") == "fail"
    by_arrival = consecutive_pairs(events, "user_id", ["arrival_ts", "seq"], "arrival_ts", fail, fail, 2_000_000, absolute=True)
    by_event = consecutive_pairs(events, "user_id", ["event_ts", "seq"], "event_ts", fail, fail, 2_000_000)
    assert by_arrival.count() == 1
    assert by_event.count() == 0


def _orders(spark, rows):
    df = frame(spark, "seq long, order_id long, code string, event_ts timestamp", rows)
    return df


def test_pay_exactly_at_the_deadline(spark):
    events = _orders(spark, [(1, 7, "create", at(0)), (2, 7, "pay", at(900))])
    create, pay = F.col("code") == "create", F.col("code") == "pay"
    assert [r.status for r in followed_by(events, "order_id", create, pay, "15m").collect()] == ["timeout"]
    verdict = deadline_verdicts(events.filter(create), events.filter(pay), "order_id", "15m").collect()
    assert [r.status for r in verdict] == ["paid"]
    assert [r.status for r in pay_status(events, "order_id", create, pay, "15m", 0).collect()] == ["paid_late"]


def test_pay_without_create(spark):
    events = _orders(spark, [(1, 8, "pay", at(10))])
    create, pay = F.col("code") == "create", F.col("code") == "pay"
    assert followed_by(events, "order_id", create, pay, "15m").count() == 0
    assert deadline_verdicts(events.filter(create), events.filter(pay), "order_id", "15m").count() == 0
    assert [r.status for r in pay_status(events, "order_id", create, pay, "15m", 0).collect()] == ["pay_without_create"]


def test_pay_one_second_late_with_and_without_grace(spark):
    events = _orders(spark, [(1, 9, "create", at(0)), (2, 9, "pay", at(901))])
    create, pay = F.col("code") == "create", F.col("code") == "pay"
    strict = sorted(r.status for r in pay_status(events, "order_id", create, pay, "15m", 0).collect())
    assert strict == ["pay_without_create", "timeout"]
    graced = [r.status for r in pay_status(events, "order_id", create, pay, "15m", "5m").collect()]
    assert graced == ["paid_late"]


def test_followed_by_skips_other_events_and_shares_a_pay(spark):
    rows = [(1, 5, "create", at(0)), (2, 5, "cancel", at(1)), (3, 5, "create", at(2)), (4, 5, "pay", at(3))]
    events = _orders(spark, rows)
    out = followed_by(events, "order_id", F.col("code") == "create", F.col("code") == "pay", "15m").collect()
    assert sorted((r.first_seq, r.status, secs(r.then_ts)) for r in out) == [(1, "paid", 3.0), (3, "paid", 3.0)]


def _pays(spark, rows):
    return frame(spark, "seq long, order_id long, tx_id string, event_ts timestamp", rows)


def _receipts(spark, rows):
    return frame(spark, "seq long, tx_id string, pay_channel string, event_ts timestamp", rows)


@pytest.mark.parametrize("gap,matched", [(5, True), (-5, True), (6, False)])
def test_receipt_tolerance_is_inclusive(spark, gap, matched):
    pays = _pays(spark, [(1, 1, "tx1", at(100))])
    receipts = _receipts(spark, [(1, "tx1", "card", at(100 + gap))])
    assert interval_join(pays, receipts, "5s").count() == (1 if matched else 0)
    statuses = sorted(r.status for r in reconcile(pays, receipts, "5s").collect())
    assert statuses == (["matched"] if matched else ["unmatched_pay", "unmatched_receipt"])


def test_one_pay_two_receipts(spark):
    pays = _pays(spark, [(1, 1, "tx1", at(100))])
    receipts = _receipts(spark, [(1, "tx1", "card", at(101)), (2, "tx1", "card", at(102))])
    assert interval_join(pays, receipts, "5s").count() == 2
    assert [r.status for r in reconcile(pays, receipts, "5s").collect()] == ["matched"]


def test_click_cap_and_single_warning(spark):
    rows = [(i, 1, 1, "p", "c", at(60 * i)) for i in range(1, 5)]
    rows.append((5, 1, 1, "p", "c", at(86_400 + 60)))
    clicks = frame(spark, "seq long, user_id long, ad_id long, province string, city string, event_ts timestamp", rows)
    passed = sorted(r.seq for r in cap_clicks(clicks, 2).collect())
    assert passed == [1, 2, 5]
    warnings = blacklist_warnings(clicks, 2).collect()
    assert [(r.warn_seq, r.message) for r in warnings] == [(3, "Click over 100 time today.")]


@pytest.mark.parametrize("prior_max,expected", [(600, "on_time"), (630, "late"), (700, "dropped")])
def test_lateness_of_a_row_for_a_window_ending_at_600(spark, prior_max, expected):
    # one row at 599 s; its earliest 10m/5s window ends at 600
    rows = frame(spark, "path string, event_ts timestamp, prior_max_us long", [("/a", at(599), (T0 + prior_max) * 1_000_000)])
    wm = F.col("prior_max_us") - F.lit(1_000_000)
    out = counts_with_lateness(rows, "event_ts", ["path"], "10m", "5s", wm, "60s").collect()
    first = min(out, key=lambda r: r.window_end)
    assert secs(first.window_end) == 600
    assert {"on_time": first.on_time, "late": first.late, "dropped": first.dropped}[expected] == 1
    assert first.on_time + first.late + first.dropped == 1


def test_burst_counts_failures_sharing_an_instant(spark):
    rows = [(1, 1, "fail", at(0)), (2, 1, "fail", at(0)), (3, 1, "fail", at(1)), (4, 1, "fail", at(5))]
    rows += [(5, 2, "fail", at(0)), (6, 2, "success", at(1)), (7, 2, "fail", at(1)), (8, 2, "fail", at(1))]
    events = frame(spark, "seq long, user_id long, code string, event_ts timestamp", rows)
    out = failure_bursts(events, "user_id", "event_ts", "seq", F.col("code") == "fail", "2s", 2).collect()
    got = sorted((r.user_id, secs(r.first_fail_ts), secs(r.last_fail_ts), r.fails) for r in out)
    assert got == [(1, 0.0, 1.0, 3), (2, 1.0, 1.0, 2)]
