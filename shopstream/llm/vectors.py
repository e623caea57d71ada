"""Embeddings as integer vectors, in blocks that fit a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.blocks import blocks_for, lists
from shopstream.llm.tables import keep

SCALE = 256
BLOCK_COMPONENTS = 1 << 19


def usable_vectors(df: DataFrame, key: str, vector: str, queries: Column, label: str | None = None) -> DataFrame:
    """Rows that can be scored: ``row`` (a unique number), ``id``, ``vector``, its
    length ``dims``, ``asks`` (whether ``queries`` holds) and ``label`` if named.

    Left out are rows whose key, vector or label is null, and vectors that are
    empty or hold a null, infinite or undefined component.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    columns = [F.col(key).alias("id"), F.col(vector).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")]
    columns += [F.col(label).alias("label")] if label else []
    return keep(
        df.select(*columns)
        .dropna(subset=["id", "vector", *(["label"] if label else [])])
        .filter((F.size("vector") > 0) & F.forall("vector", finite))
        .select("*", F.size("vector").alias("dims"), F.monotonically_increasing_id().alias("row"))
    )


def block_counts(vectors: DataFrame) -> tuple[int, int]:
    """Numbers of blocks for the rows that ask and for all rows."""
    dims = F.col("dims").cast("long")
    asking, total = vectors.agg(F.sum(F.when(F.col("asks"), dims)), F.sum(dims)).first()
    return blocks_for(asking, BLOCK_COMPONENTS), blocks_for(total, BLOCK_COMPONENTS)


def integers(table: pa.Table) -> np.ndarray:
    """The vectors of a block, all of one length, as rows of whole numbers."""
    values, _ = lists(table, "vector")
    return np.floor(SCALE * values.astype(np.float64)).reshape(len(table), -1)


def exact_type(left: np.ndarray, right: np.ndarray) -> type:
    """The smallest floating type in which inner products of whole numbers are exact;
    beyond 2**53 they are rounded."""
    most = left.shape[1] * float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0))
    return np.float32 if most < 1 << 24 else np.float64


def as_long(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -(2.0**62), 2.0**62).astype(np.int64)
