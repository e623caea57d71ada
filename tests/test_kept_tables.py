"""Tables that streams keep up to date equal the batch queries, late rows and repeated
runs included."""

import duckdb
from pyspark.sql import functions as F

from shopstream.plans import behavior, feeds, orders, shoppers
from shopstream.sources import streams
from shopstream.streaming import curated, reach
from tests.test_feed_order import deliver, rows, run_twice


def test_curated_actions_across_restart_and_second_run(spark, data_root, scratch_dir):
    table = f"{data_root}/sf0.001/user_behavior.parquet"
    start = lambda feed, _, checkpoint, **options: curated.curated_behavior_stream(feed, f"{scratch_dir}/tables", checkpoint, **options)
    want = shoppers.curated_behavior(spark, f"{data_root}/sf0.001")
    unknown = shoppers.unknown_actions(spark.read.parquet(table))
    run_twice(spark, table, streams.BEHAVIOR_SCHEMA, scratch_dir, start, None)
    for _ in range(2):
        assert rows(curated.curated_actions(spark, f"{scratch_dir}/tables"), want.columns) == rows(want, want.columns)
        assert rows(spark.read.parquet(f"{scratch_dir}/tables/quarantine"), unknown.columns) == rows(unknown, unknown.columns)
        curated.curate_into(spark.read.parquet(table), f"{scratch_dir}/tables")


def test_a_further_copy_only_adds_to_copies(spark, data_root, scratch_dir):
    feed = spark.read.parquet(f"{data_root}/sf0.001/user_behavior.parquet").filter("behavior = 'buy'")
    curated.curate_into(feed, scratch_dir)
    before = curated.curated_actions(spark, scratch_dir).toPandas()
    again = feed.filter("seq % 3 = 0").withColumns({"seq": F.col("seq") + 10**9, "arrival_ts": F.expr("arrival_ts + interval 9 days")})
    curated.curate_into(again, scratch_dir)
    after = curated.curated_actions(spark, scratch_dir).toPandas()
    keys = ["seq", "user_id", "item_id", "behavior", "event_ts"]
    assert before.sort_values("seq")[keys].values.tolist() == after.sort_values("seq")[keys].values.tolist()
    assert after.copies.sum() == before.copies.sum() + again.count()


REACH = """
WITH v AS (SELECT DISTINCT ts // 3600 AS h, user_id FROM '{}' WHERE trim(behavior) = 'pv'), h AS (SELECT DISTINCT h FROM v)
SELECT h.h * 3600 AS start, count(DISTINCT CASE WHEN v.h > h.h - 24 THEN user_id END) AS day, count(DISTINCT user_id) AS week
FROM h JOIN v ON v.h BETWEEN h.h - 167 AND h.h GROUP BY h.h
"""


def test_reach_is_near_the_exact_count_and_equals_the_stored_one(spark, data_root, scratch_dir):
    base = f"{data_root}/sf0.01"
    want = {start: exact for start, *exact in duckdb.sql(REACH.format(f"{base}/user_behavior.parquet")).fetchall()}
    found = behavior.visitor_reach(spark, base)
    got = {r.start: [r.reach_day, r.reach_week] for r in found.withColumn("start", F.unix_seconds("window_start")).collect()}
    assert set(got) == set(want)
    assert all(abs(a - b) <= max(10, 0.05 * b) for start in want for a, b in zip(got[start], want[start]))
    for parts in ((0, 1), (2, 3)):
        deliver(f"{base}/user_behavior.parquet", f"{scratch_dir}/in", parts, 4)
        feed = streams.read_folder_stream(spark, f"{scratch_dir}/in", streams.BEHAVIOR_SCHEMA, 1)
        reach.visitor_sketches_stream(feed, f"{scratch_dir}/sketches", f"{scratch_dir}/checkpoint", available_now=True).awaitTermination()
    assert rows(reach.stored_reach(spark, f"{scratch_dir}/sketches"), found.columns) == rows(found, found.columns)


def test_written_refunds_and_profiles_have_no_duplicates(spark, data_root, scratch_dir):
    base = f"{data_root}/sf0.001"
    for _ in range(2):
        orders.write_refunds(spark, base, f"{scratch_dir}/refunds")
        feeds.write_profiles(spark, base, f"{scratch_dir}/profiles")
    for name, want in (("refunds", orders.refunds_due(spark, base)), ("profiles", feeds.shopper_profiles(spark, base))):
        got = spark.read.parquet(f"{scratch_dir}/{name}")
        assert got.count() == want.count() == got.select(want.columns[0]).distinct().count() > 0
