"""Reading corpus tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side of a join is broadcast only when it is known to have at most so many
# short rows (a few megabytes); larger sides are joined by shuffling.
BROADCAST_ROWS = 200_000
# Kept tables of so many short rows at most are gathered into few files.
GATHERED_ROWS = 10 * BROADCAST_ROWS


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which the driver and all
    executors share. A local session without that setting gets a folder of its
    own; a cluster session without it is an error, since executors could not
    read each other's files."""
    context = spark.sparkContext
    folder = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="shopstream-checkpoints-"))
    return context.getCheckpointDir()


def keep(df: DataFrame, most: int | None = None) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back: later steps start
    from the files, so a lost executor costs no recomputation of what led here.

    ``most``: how many short rows it can have, if that is known. A small table then
    gets a few files, not one for each shuffle partition. Every file costs later steps a
    task and, in a folder on a local disk, the executor a new process that sets its mode.
    """
    if most is not None and most <= GATHERED_ROWS:
        df = df.repartition(most // BROADCAST_ROWS + 1)
    spark = df.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def by_shuffle(df: DataFrame) -> DataFrame:
    """``df`` with a hint to join it by shuffling, for tables that grow with the corpus.
    Spark judges a kept table by its compressed files, and would gather one that is many
    times larger in the driver's memory to broadcast it."""
    return df.hint("merge")


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """``df`` with a hint to broadcast it if its known row count allows that, and else to
    shuffle it."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else by_shuffle(df)
