"""Properties the operators must keep, checked against brute force or the
real tables: bucketed running values equal plain window functions however
the buckets fall, approximate counts stay in their bounds, results do not
depend on partitioning, and published records type back to their rows."""

import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopstream.operators.sequence import previous_rows, running
from shopstream.plans import behavior, landing
from shopstream.sources.landing import typed_feed


def _random_events(spark, n=400, keys=4, seed=3):
    rnd = random.Random(seed)
    rows = [(i, rnd.randrange(keys), rnd.randrange(200), rnd.randrange(1000)) for i in range(n)]
    return spark.createDataFrame(rows, "seq long, k long, t long, v long")


@pytest.mark.parametrize("width", [1, 7, 50, 10_000])
@pytest.mark.parametrize("how", ["sum", "max", "min"])
@pytest.mark.parametrize("descending", [False, True])
def test_running_equals_plain_window(spark, width, how, descending):
    df = _random_events(spark)
    bucket = ((F.col("t") - F.pmod("t", F.lit(width))) / F.lit(width)).cast("long")
    mine = running(df, ["k"], ["t", "seq"], bucket, F.col("v"), how, "r", exclusive=True, descending=descending)
    order = [F.col("t").desc(), F.col("seq").desc()] if descending else [F.col("t"), F.col("seq")]
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    agg = {"sum": F.sum, "max": F.max, "min": F.min}[how]
    ref = df.withColumn("r", agg("v").over(w))
    if how == "sum":
        ref = ref.withColumn("r", F.coalesce("r", F.lit(0)))
    assert sorted(mine.select("seq", "r").collect()) == sorted(ref.select("seq", "r").collect())


@pytest.mark.parametrize("width", [1, 13, 10_000])
@pytest.mark.parametrize("descending", [False, True])
def test_previous_rows_equal_lag(spark, width, descending):
    df = _random_events(spark, keys=3)
    bucket = ((F.col("t") - F.pmod("t", F.lit(width))) / F.lit(width)).cast("long")
    mine = previous_rows(df, ["k"], ["t", "seq"], bucket, ["seq", "v"], n=3, descending=descending)
    order = [F.col("t").desc(), F.col("seq").desc()] if descending else [F.col("t"), F.col("seq")]
    w = Window.partitionBy("k").orderBy(*order)
    ref = df
    for i in range(1, 4):
        ref = ref.withColumn(f"prev{i}", F.lag(F.struct("seq", "v"), i).over(w))
    cols = ["seq", "prev1", "prev2", "prev3"]
    assert sorted(mine.select(*cols).collect()) == sorted(ref.select(*cols).collect())


def test_global_running_max_without_keys(spark):
    df = _random_events(spark)
    bucket = ((F.col("seq") - F.pmod("seq", F.lit(17))) / F.lit(17)).cast("long")
    mine = running(df, [], ["seq"], bucket, F.col("v"), "max", "r", exclusive=True)
    w = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    ref = df.withColumn("r", F.max("v").over(w))
    assert sorted(mine.select("seq", "r").collect()) == sorted(ref.select("seq", "r").collect())


def test_bitmap_count_undercounts_by_collisions_only(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    exact = {r.window_start: r.uv for r in behavior.unique_visitors_hourly(spark, base).collect()}
    bitmap = behavior.unique_visitors_bloom(spark, base).collect()
    assert {r.window_start for r in bitmap} == set(exact)
    for r in bitmap:
        assert r.bits == 1 << 29
        assert r.uv <= exact[r.window_start]
        assert exact[r.window_start] - r.uv <= 0.01 * exact[r.window_start] + 1


def test_sketch_count_within_its_error_bound(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    exact = {r.window_start: r.uv for r in behavior.unique_visitors_hourly(spark, base).collect()}
    approx = behavior.unique_visitors_approx(spark, base).collect()
    assert {r.window_start for r in approx} == set(exact)
    for r in approx:
        e = exact[r.window_start]
        bound = 0.05 * e if e >= 1000 else 50
        assert abs(r.uv - e) <= bound


def test_hot_items_do_not_depend_on_partitioning(spark, data_root, monkeypatch):
    base = os.path.join(data_root, "sf0.01")
    plain = behavior.hot_items(spark, base).collect()
    from shopstream.sources import tables

    plain_read = tables.read_table

    def shuffled(spark_, base_dir, name):
        return plain_read(spark_, base_dir, name).repartition(13, F.rand(5))

    monkeypatch.setattr(behavior, "read_table", shuffled)
    monkeypatch.setattr(tables, "read_table", shuffled)
    again = behavior.hot_items(spark, base).collect()
    assert sorted(plain) == sorted(again)


def test_published_records_type_back_to_their_rows(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    src = spark.read.parquet(os.path.join(base, "user_behavior.parquet"))
    records = behavior.publish_feed_lines(spark, base)
    as_landing = records.select("seq", F.lit("behavior").alias("source"), F.col("value").alias("line"))
    typed = typed_feed(as_landing, "behavior")
    eligible = src.filter(F.col("category_id").isNotNull() & ~F.col("behavior").contains(","))
    want = eligible.select("seq", "user_id", "item_id", "category_id", F.trim("behavior").alias("behavior"), "ts")
    got = typed.join(eligible.select("seq"), "seq").select(
        "seq", "user_id", "item_id", "category_id", "behavior", F.unix_seconds("event_ts").alias("ts")
    )
    assert sorted(got.collect()) == sorted(want.collect())


def test_landing_routes_each_line_once(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    summary = {r.source: r for r in landing.route_landing_lines(spark, base).collect()}
    total = spark.read.parquet(os.path.join(base, "landing_lines.parquet")).count()
    assert sum(r.lines for r in summary.values()) == total
    typed = sum(
        f(spark, base).count()
        for f in (landing.ingest_behavior, landing.ingest_ad_clicks, landing.ingest_logins, landing.ingest_orders, landing.ingest_receipts)
    )
    assert typed == sum(r.good for r in summary.values())
