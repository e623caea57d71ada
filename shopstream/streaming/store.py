"""Idempotent result stores written from ``foreachBatch``.

Spark may replay a micro-batch after a failure, with the same batch id and
the same rows. Two write patterns make replays harmless:

- ``write_batch``: the batch's rows go to the partition ``batch_id=N`` of a
  Parquet folder, overwriting only that partition. A replay rewrites the
  same partition with the same rows. Readers take the latest value per key
  (``latest``) or sum deltas, so the folder acts as an upsert store.
- ``merge_by_key``: rows whose key is already in the target are skipped
  before appending, so re-running a job over the same input adds nothing.
  Only target files whose key range overlaps the batch are read.

A store of many batches is read quickly if it is written by ``write_merged``: every
tenth batch merges the last ten into one part, every hundredth the last ten such
parts, and so on. A row is so rewritten once per level, and a read opens at most nine
parts of each. Merged parts lie beside the batches in a folder that plain reads skip.
The batches under a merged part are not read again and may be cleared away.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "batch_id"
MERGED_AT_ONCE = 10


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes a micro-batch's rows to ``path/batch_id=<batch_id>``,
    replacing that partition only."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """All rows of a store, None if nothing was ever written. With the
    ``schema`` of the rows, a store whose batches were all empty reads as an
    empty table; without it, such a store has no columns to read."""
    if not _exists(spark, path):
        return None
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])).parquet(path)


def _part(path: str, level: int, number: int) -> str:
    """Folder of a batch (level 0) or of a merged part."""
    return f"{path}/{BATCH_COLUMN}={number}" if level == 0 else f"{path}/_merged/level={level}/part={number}"


def _written(spark: SparkSession, part: str) -> bool:
    return _exists(spark, f"{part}/_SUCCESS")


def _count_batches(spark: SparkSession, path: str) -> int:
    """How many batches a store has, found by halving."""
    low, high = 0, 1
    while _written(spark, _part(path, 0, high - 1)):
        low, high = high, 2 * high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if _written(spark, _part(path, 0, middle - 1)) else (low, middle)
    return low


def store_parts(spark: SparkSession, path: str, start: int = 0, stop: int | None = None) -> tuple[list[str], list[str]]:
    """The fewest folders that hold the batches of a store from ``start`` to before
    ``stop``: single batches, and merged parts that were completely written."""
    stop = _count_batches(spark, path) if stop is None else stop
    parts: tuple[list[str], list[str]] = [], []
    while start < stop:
        level = 0
        while start % (wider := MERGED_AT_ONCE ** (level + 1)) == 0 and start + wider <= stop:
            level += 1
        while level and not _written(spark, _part(path, level, start // MERGED_AT_ONCE**level)):
            level -= 1
        parts[level > 0].append(_part(path, level, start // MERGED_AT_ONCE**level))
        start += MERGED_AT_ONCE**level
    return parts


def read_merged(spark: SparkSession, path: str, schema: StructType, start: int = 0, stop: int | None = None) -> DataFrame:
    """Rows of a store that ``write_merged`` keeps, with their ``batch_id``; only the
    batches from ``start`` to before ``stop`` if given. ``schema`` is that of the
    written rows."""
    whole = StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])
    single, merged = store_parts(spark, path, start, stop)
    parts = [spark.read.schema(whole).option("basePath", path).parquet(*single)] if single else []
    parts += [spark.read.schema(whole).parquet(*merged)] if merged else []
    rows = parts[0] if parts else spark.createDataFrame([], whole)
    return rows.unionByName(parts[1]) if len(parts) > 1 else rows


def write_merged(df: DataFrame, path: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Writes a micro-batch's rows to a folder of their own, then merges full groups of
    parts. ``merge`` turns rows of several batches into fewer that mean the same, and
    keeps a ``batch_id`` of each. A store belongs to one checkpoint, whose batches
    count from 0."""
    df.write.mode("overwrite").parquet(_part(path, 0, batch_id))
    spark, stop, level, width = df.sparkSession, batch_id + 1, 1, MERGED_AT_ONCE
    while stop % width == 0:
        part = _part(path, level, stop // width - 1)
        if not _written(spark, part):
            merge(read_merged(spark, path, df.schema, stop - width, stop)).write.mode("overwrite").parquet(part)
        level, width = level + 1, width * MERGED_AT_ONCE


def latest(
    spark: SparkSession, path: str, keys: Sequence[str], schema: StructType | None = None, only: Column | None = None
) -> DataFrame | None:
    """The most recent row per key across all batches of a store; ``only``
    restricts the rows that are read."""
    rows = read_batches(spark, path, schema)
    if rows is None:
        return None
    if only is not None:
        rows = rows.filter(only)
    values = [c for c in rows.columns if c not in (*keys, BATCH_COLUMN)]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return last.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def merge_by_key(df: DataFrame, path: str, key: str = "seq") -> None:
    """Appends the rows of ``df`` whose ``key`` is not yet in the table at
    ``path`` (creating it when missing)."""
    spark = df.sparkSession
    if _exists(spark, path):
        bounds = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
        if bounds is None or bounds.lo is None:
            return
        present = spark.read.parquet(path).select(key).filter(F.col(key).between(bounds.lo, bounds.hi))
        df = df.join(present, key, "left_anti")
    df.write.mode("append").parquet(path)


def update_partitions(df: DataFrame, path: str, partition: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merges ``df`` into the table at ``path`` (creating it when missing) and writes only
    the partitions anew that ``df`` has rows of.

    ``merge`` gets the old and new rows of those partitions together. If it gives the
    same for rows that come twice, a batch can be repeated after a failure.
    """
    spark = df.sparkSession
    if _exists(spark, path):
        touched = [row[0] for row in df.select(partition).distinct().collect()]
        df = df.unionByName(spark.read.parquet(path).filter(F.col(partition).isin(touched)))
    merge(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


def start_query(writer, checkpoint: str, available_now: bool = False, processing_time: str | None = None):
    """Starts a stream writer with its checkpoint; ``available_now``
    processes what is there and stops, ``processing_time`` sets a fixed
    trigger interval, otherwise micro-batches run back to back."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer


def print_results(df: DataFrame, label: str, checkpoint: str | None = None, truncate: bool = False):
    """Prints results under a label: ``show`` for a table, the console sink
    for a stream (which returns the running query)."""
    labelled = df.select(F.lit(label).alias("label"), *df.columns)
    if not df.isStreaming:
        labelled.show(truncate=truncate)
        return None
    writer = labelled.writeStream.format("console").option("truncate", str(truncate).lower()).outputMode("append")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
