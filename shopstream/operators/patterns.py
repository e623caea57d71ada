"""Sequence patterns over a key's events: adjacent-event matches.

Adjacency needs each event's neighbours in the key's order. They come from
``previous_rows``, which splits every key's events into time buckets (one
minute by default) and carries the last rows of a bucket to the next, so a
key with a large share of all events (an attacked account, a busy address)
is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.time import Duration, to_micros
from shopstream.operators.sequence import neighbours, time_bucket

DEFAULT_BUCKET = "1m"


def with_neighbours(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket_ts: str,
    fields: Sequence[str],
    back: int = 1,
    ahead: int = 0,
    bucket: Duration = DEFAULT_BUCKET,
) -> DataFrame:
    """Adds ``prev1..prev{back}`` and ``next1..next{ahead}`` structs of
    ``fields`` for each row, in the key's ``order``. ``bucket_ts`` is a
    timestamp column that does not decrease along ``order``."""
    bk = time_bucket(F.col(bucket_ts), to_micros(bucket))
    return neighbours(df, [key], order, bk, fields, back, ahead)


def consecutive_pairs(
    events: DataFrame,
    key: str,
    order: Sequence[str],
    bucket_ts: str,
    first: Column,
    then: Column,
    within_us: int,
    ts_us: str = "_t",
    absolute: bool = False,
    fields: Sequence[str] = (),
) -> DataFrame:
    """Rows whose directly preceding event (in the key's ``order``) matched
    ``first`` while the row itself matches ``then``, with a time gap
    strictly under ``within_us`` (absolute gap when ``absolute``).

    ``first`` and ``then`` are boolean columns of ``events``; matches may
    overlap. The previous event's ``fields`` come back in struct ``prev1``.
    """
    flagged = events.withColumn("_first", first).withColumn("_then", then)
    with_prev = with_neighbours(flagged, key, order, bucket_ts, ["_first", ts_us, *fields], back=1)
    gap = F.col(ts_us) - F.col("prev1")[ts_us]
    gap = F.abs(gap) if absolute else gap
    return with_prev.filter(F.col("_then") & F.col("prev1")["_first"] & (gap < F.lit(within_us)))
