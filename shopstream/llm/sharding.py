"""Random shards by a two-pass external shuffle.

Pass one scatters the records by a seeded hash into buckets that fit in a
task's memory. Pass two loads each bucket, puts it in random order with Spark's
seeded Fisher-Yates ``shuffle`` and deals the buckets, end to end, into shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.tables import read, small_side

SHARDS = 40
SEED = 20_260_302
BUCKET_BYTES = 16 << 20
ROW_BYTES = 16


def text_bytes(text: Column) -> Column:
    """Size of a record: UTF-8 bytes of the text (none if null) and its fixed part."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(ROW_BYTES)


def shuffle_into_shards(
    records: DataFrame,
    n_shards: int = SHARDS,
    seed: int = SEED,
    bucket_bytes: int = BUCKET_BYTES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """All rows and columns of ``records`` with ``shard`` (0 to ``n_shards`` - 1)
    and ``slot`` (the place in the shard, gapless from 0), in random order.

    Shards differ by one row at most. The seed and the records alone decide where
    each goes, whatever order or partitions they come in: every bucket is a
    partition of its own and is sorted before it is shuffled. Only rows with the
    same key and text may swap places. The scatter hashes the key and the text, so
    copies of one text spread over all buckets. Nulls hash
    like any value, and rows that are equal throughout are each dealt a slot. An
    empty table gives an empty result. Columns called ``shard`` or ``slot`` are
    replaced.
    """
    records = records.drop("shard", "slot")
    total = records.agg(F.sum(text_bytes(F.col(text)))).first()[0] or 0
    n_buckets = max(1, -(-total // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(n_buckets)).cast("int")

    # Where each bucket begins in the order of all rows: one short row per bucket.
    sizes = records.groupBy(bucket.alias("_bucket")).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"),
    )

    shuffled = (
        records.select(bucket.alias("_bucket"), F.struct(*records.columns).alias("_record"))
        .repartitionById(n_buckets, F.col("_bucket"))
        .sortWithinPartitions(F.col("_record")[key], F.col("_record")[text])
        .groupBy("_bucket")
        .agg(F.collect_list("_record").alias("_records"))
        .select("_bucket", F.shuffle("_records", seed).alias("_records"))
        .join(small_side(starts, n_buckets), "_bucket")
        .select("_start", "_total", F.posexplode("_records"))
    )
    place = F.col("_start") + F.col("pos")
    shard = F.floor(place * n_shards / F.col("_total"))
    return shuffled.select(
        "col.*",
        shard.cast("int").alias("shard"),
        (place - F.ceil(shard * F.col("_total") / n_shards)).cast("long").alias("slot"),
    )


def write_shards(records: DataFrame, path: str, **options) -> None:
    """Write the shards as folders ``shard=<n>``. Each bucket is written by the task
    that shuffled it, in slot order, to the one or few shards that it covers."""
    shards = shuffle_into_shards(records, **options)
    shards.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document goes, with the size and checksum of what is written."""
    return shuffle_into_shards(read(spark, base_dir, "documents")).select(
        "doc_id",
        text_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
