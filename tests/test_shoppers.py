"""Jobs about shoppers and addresses that have no reference SQL, and long runs of
failures. All rows are made up for the tests."""

import os
import random

from pyspark.sql import functions as F

from shopstream.operators.bursts import failure_bursts
from shopstream.operators.groups import linked_groups
from shopstream.plans import logins, shoppers

DAY = 86_400


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_latest_day_changes_only_what_was_bought(spark, scratch_dir):
    schema = "user_id long, item_id long, behavior string, ts long"
    past = [(u, 1, "buy" if u % 3 == 0 else "pv", d * DAY + u) for u in range(60) for d in (1, 2)]
    results = []
    for name, latest in (("a", [(1, 1, "pv", 3 * DAY)]), ("b", [(u, 1, " buy", 3 * DAY + u) for u in range(90)])):
        write(spark, f"{scratch_dir}/{name}", "user_behavior", past + latest, schema)
        results.append({r.user_id: r for r in shoppers.purchase_propensity(spark, f"{scratch_dir}/{name}").collect()})
    quiet, busy = results
    assert set(quiet) == set(busy) == set(range(60))
    assert all(quiet[u].probability == busy[u].probability for u in quiet)
    assert not any(r.bought for r in quiet.values()) and all(r.bought for r in busy.values())
    assert quiet[3].probability > quiet[1].probability


def test_bursts_of_an_address_over_several_accounts(spark, scratch_dir):
    rows = [
        (1, 7, " a", "fail", 10), (2, 7, "a", "success", 10),  # broken off within the same second
        (3, 8, "a ", "fail", 10), (4, 9, "a", " fail", 12), (5, 9, "a", "fail", 12), (6, 1, "a", "fail", 13),
        (7, 1, None, "fail", 20), (8, 2, None, "fail", 20),
    ]
    write(spark, scratch_dir, "gateway_logins", rows, "seq long, user_id long, ip string, event_type string, ts long")
    got = logins.login_fail_bursts_by_ip(spark, scratch_dir)
    got = got.select("ip", F.unix_seconds("first_fail_ts"), F.unix_seconds("last_fail_ts"), "fails", "users").collect()
    assert [tuple(r) for r in got] == [("a", 10, 12, 3, 2)]


def test_long_run_of_failures(spark):
    events = spark.range(2000).select(F.lit(1).alias("user_id"), F.col("id").alias("seq"), F.timestamp_seconds("id").alias("event_ts"))
    got = failure_bursts(events, "user_id", "event_ts", "seq", F.lit(True)).select(F.unix_seconds("first_fail_ts").alias("t"), "fails")
    assert {r.t: r.fails for r in got.collect()} == {t: min(3, 2000 - t) for t in range(0, 2000, 3)}


def test_groups_of_chains_and_crowds(spark):
    chain = list(range(100, 400))
    random.Random(1).shuffle(chain)
    shares = [(node, f"c{i + k}") for i, node in enumerate(chain) for k in (0, 1)]
    shares += [(i, f"d{i + k}") for i in range(1000, 1200) for k in (0, 1)]
    shares += [(i, "crowd") for i in range(50, 90)] + [(7, "alone"), (7, "alone"), (8, None)]
    got = {r.node: r.group_id for r in linked_groups(spark.createDataFrame(shares, "node long, via string"), "node", "via").collect()}
    assert got == dict.fromkeys(chain, 100) | dict.fromkeys(range(1000, 1200), 1000) | dict.fromkeys(range(50, 90), 50) | {7: 7}


def test_demand_forecast_beats_the_day_before(spark, data_root):
    rows = shoppers.category_demand(spark, os.path.join(data_root, "sf0.1")).collect()
    error = lambda guess: sum((guess(r) - r.bought) ** 2 for r in rows)
    assert min(r.forecast for r in rows) >= 0
    assert error(lambda r: r.forecast) <= 0.9 * error(lambda r: r.previous)


def test_latest_day_does_not_change_the_forecast(spark, scratch_dir):
    schema = "category_id int, behavior string, ts long"
    past = [(u % 5, "buy" if u % 7 < u % 5 else "pv", d * DAY + u) for u in range(90) for d in (1, 2)]
    results = []
    for name, latest in (("a", [(1, "pv", 3 * DAY)]), ("b", [(u % 9, " buy", 3 * DAY + u) for u in range(90)] + [(None, "buy", 3 * DAY)])):
        write(spark, f"{scratch_dir}/{name}", "user_behavior", past + latest, schema)
        results.append({r.category_id: (r.forecast, r.previous) for r in shoppers.category_demand(spark, f"{scratch_dir}/{name}").collect()})
    assert results[0] == results[1] and set(results[0]) == set(range(5))
