"""The micro-batch stores: replaying a batch leaves them unchanged, the
newest value per key wins, and merging by key adds nothing twice. Rows are
made up for the tests."""

import os

from pyspark.sql import functions as F

from shopstream.streaming import store
from shopstream.streaming.store import latest, merge_by_key, read_batches, write_batch


def _content(df):
    return sorted(tuple(r) for r in df.collect())


def test_replaying_a_batch_leaves_the_store_unchanged(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    first = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "hour long, k string, n long")
    second = spark.createDataFrame([(1, "a", 11)], "hour long, k string, n long")
    write_batch(first, path, 0)
    write_batch(second, path, 1)
    before = _content(read_batches(spark, path))
    write_batch(second, path, 1)  # the same batch again, as after a failure
    assert _content(read_batches(spark, path)) == before
    assert _content(latest(spark, path, ["hour", "k"])) == [(1, "a", 11), (2, "b", 20)]


def test_merge_by_key_skips_rows_already_present(spark, scratch_dir):
    path = os.path.join(scratch_dir, "typed")
    rows = spark.createDataFrame([(1, "x"), (2, "y")], "seq long, v string")
    merge_by_key(rows, path, "seq")
    merge_by_key(rows, path, "seq")
    more = spark.createDataFrame([(2, "y"), (3, "z")], "seq long, v string")
    merge_by_key(more, path, "seq")
    assert _content(spark.read.parquet(path)) == [(1, "x"), (2, "y"), (3, "z")]


def test_a_store_of_many_batches_is_read_from_few_parts(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(store, "MERGED_AT_ONCE", 3)
    path = os.path.join(scratch_dir, "merged")
    merge = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"), F.max("batch_id").alias("batch_id"))
    batches = [spark.createDataFrame([(i % 2, 1)] if i != 5 else [], "k long, n long") for i in range(20)]
    for i, batch in enumerate(batches):
        store.write_merged(batch, path, i, merge)
    store.write_merged(batches[-1], path, 19, merge)  # once more, as after a failure
    single, merged = store.store_parts(spark, path)
    assert [len(single), len(merged)] == [2, 2]  # batches 0-8, 9-17, 18 and 19
    total = lambda **some: _content(store.read_merged(spark, path, batches[0].schema, **some).groupBy("k").agg(F.sum("n")))
    assert total() == [(0, 10), (1, 9)]
    assert total(stop=7) == [(0, 4), (1, 2)]


def test_an_unfinished_merge_is_not_read(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(store, "MERGED_AT_ONCE", 3)
    path = os.path.join(scratch_dir, "merged")
    for i in range(3):
        store.write_merged(spark.createDataFrame([(i,)], "k long"), path, i, lambda rows: rows)
    os.remove(os.path.join(path, "_merged", "level=1", "part=0", "_SUCCESS"))
    assert store.store_parts(spark, path) == ([f"{path}/batch_id={i}" for i in range(3)], [])
    assert store.read_merged(spark, path, spark.createDataFrame([], "k long").schema).count() == 3
