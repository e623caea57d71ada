"""Recommendations when a shopper's items meet in several blocks."""

import os

import pytest

from shopstream.operators import affinity
from shopstream.plans import shoppers
from tests.compare import assert_same_rows


@pytest.mark.parametrize("block_items", [3, 500])
def test_recommendations_equal_all_pairs(spark, data_root, monkeypatch, block_items):
    monkeypatch.setattr(affinity, "BLOCK_ITEMS", block_items)
    base = os.path.join(data_root, "sf0.01")
    assert assert_same_rows(shoppers.recommended_items(spark, base), shoppers.RECOMMENDED_ITEMS_SQL, base) > 1000


def test_written_recommendations(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.001")
    for _ in range(2):
        shoppers.write_recommendations(spark, base, f"{scratch_dir}/related", f"{scratch_dir}/recommended")
    columns = ["user_id", "rank", "item_id", "matches", "similarity"]
    rows = lambda df: sorted(tuple(r) for r in df.select(columns).collect())
    assert rows(spark.read.parquet(f"{scratch_dir}/recommended")) == rows(shoppers.recommended_items(spark, base))
