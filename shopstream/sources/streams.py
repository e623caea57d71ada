"""Streaming sources and the topic sink, with fixed schemas (never
inferred).

A landing folder of Parquet files stands in for a message topic in tests and
batch replays; ``read_topic`` reads a real topic through Spark's Kafka
source, which must be on the classpath of the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Feed schemas as the landing folders carry them.
LANDING_SCHEMA = _schema(("seq", LongType()), ("arrival_ts", TimestampType()), ("source", StringType()), ("line", StringType()))
ACCESS_LOG_SCHEMA = _schema(("seq", LongType()), ("arrival_ts", TimestampType()), ("line", StringType()))
BEHAVIOR_SCHEMA = _schema(
    ("seq", LongType()),
    ("arrival_ts", TimestampType()),
    ("user_id", LongType()),
    ("item_id", LongType()),
    ("category_id", IntegerType()),
    ("behavior", StringType()),
    ("ts", LongType()),
)
LOGINS_SCHEMA = _schema(
    ("seq", LongType()),
    ("arrival_ts", TimestampType()),
    ("user_id", LongType()),
    ("ip", StringType()),
    ("event_type", StringType()),
    ("ts", LongType()),
)
ORDER_EVENTS_SCHEMA = _schema(
    ("seq", LongType()),
    ("arrival_ts", TimestampType()),
    ("order_id", LongType()),
    ("event_type", StringType()),
    ("tx_id", StringType()),
    ("ts", LongType()),
)
MARKETING_SCHEMA = _schema(
    ("seq", LongType()),
    ("arrival_ts", TimestampType()),
    ("user_id", StringType()),
    ("behavior", StringType()),
    ("channel", StringType()),
    ("ts_ms", LongType()),
)
AD_CLICKS_SCHEMA = _schema(
    ("seq", LongType()),
    ("arrival_ts", TimestampType()),
    ("user_id", LongType()),
    ("ad_id", LongType()),
    ("province", StringType()),
    ("city", StringType()),
    ("ts", LongType()),
)
RECEIPTS_SCHEMA = _schema(
    ("seq", LongType()),
    ("arrival_ts", TimestampType()),
    ("tx_id", StringType()),
    ("pay_channel", StringType()),
    ("ts", LongType()),
)


def read_lines(spark: SparkSession, path: str, streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw text lines of a file or folder (one ``value`` row per line), as
    a table or, with ``streaming``, as a stream of new files."""
    if not streaming:
        return spark.read.text(path)
    reader = spark.readStream.option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path)


def read_folder_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files of a landing folder as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    source: str | None = None,
) -> DataFrame:
    """Records of a topic as landing lines: ``seq`` is the offset,
    ``arrival_ts`` the record time, ``line`` the value as text and
    ``source`` the given sub-feed name (the topic name by default).

    Reading starts at ``earliest`` so a first run lands the whole topic; a
    restarted query resumes from its checkpoint instead.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
        .load()
    )
    return raw.select(
        F.col("offset").alias("seq"),
        F.col("timestamp").alias("arrival_ts"),
        (F.lit(source) if source else F.col("topic")).alias("source"),
        F.col("value").cast("string").alias("line"),
    )


def topic_writer_options(servers: str, topic: str) -> dict[str, str]:
    """Producer options for publishing: every replica acknowledges."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.acks": "all"}


def publish_to_topic(records: DataFrame, servers: str, topic: str) -> None:
    """Writes ``value`` records (no key) to a topic."""
    writer = records.select(F.col("value").cast("string").alias("value")).write.format("kafka")
    for key, value in topic_writer_options(servers, topic).items():
        writer = writer.option(key, value)
    writer.save()
