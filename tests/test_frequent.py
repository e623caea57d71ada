"""Frequent items against exact counts."""

import duckdb
import pytest
from pyspark.sql import functions as F

from shopstream.operators import frequent
from shopstream.plans import behavior

EXACT = """
SELECT day, item_id, n, sum(n) OVER (PARTITION BY day)
FROM (SELECT ts // 86400 AS day, item_id, count(*) AS n FROM '{}' WHERE trim(behavior) = 'pv' GROUP BY ALL)
"""


def test_every_popular_item_is_found(spark, data_root):
    base = f"{data_root}/sf0.1"
    exact = {(day, item): (n, total) for day, item, n, total in duckdb.sql(EXACT.format(f"{base}/user_behavior.parquet")).fetchall()}
    found = behavior.popular_items_daily(spark, base).withColumn("day", F.expr("unix_seconds(day_start) div 86400")).collect()
    got = {(r.day, r.item_id): r.about_views for r in found}
    assert {key for key, (n, total) in exact.items() if n >= behavior.POPULAR_SHARE * total} <= set(got)
    assert all(0 <= about - exact[key][0] <= 3.5 / frequent.TRACKED * exact[key][1] for key, about in got.items())
    assert all(r.all_views == exact[r.day, r.item_id][1] for r in found)


def test_a_share_that_summaries_cannot_tell(spark):
    with pytest.raises(ValueError):
        frequent.frequent_items(spark.range(1), 0.0001)
