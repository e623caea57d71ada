"""Distinct-visitor counts per tumbling window: exact, bitmap, sketch and
running (early-firing) forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.time import Duration, to_micros
from shopstream.operators.sequence import running, time_bucket
from shopstream.operators.windows import tumbling_aggregate, with_tumbling_window

# Bitmap size of the fixed-memory visitor count: 2^29 bits (64 MiB) per window.
BLOOM_BITS = 1 << 29
# Seed of the 64-bit hash that places a user on a bit.
BLOOM_SEED = 42


def unique_visitors(views: DataFrame, ts: str, user: str, size: Duration = "1h") -> DataFrame:
    """Exact distinct users per window (``uv``). Spark plans the distinct
    count as a de-duplication on (window, user) with map-side partial
    aggregation, then a count per window."""
    return tumbling_aggregate(views, ts, [], size, {"uv": F.count_distinct(F.col(user))})


def unique_visitors_sketch(
    views: DataFrame, ts: str, user: str, size: Duration = "1h", rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct users per window from a HyperLogLog++ sketch
    (mergeable, fixed memory per window; relative standard deviation
    ``rsd``)."""
    return tumbling_aggregate(views, ts, [], size, {"uv": F.approx_count_distinct(F.col(user), rsd)})


def bit_position(user_col, bits: int = BLOOM_BITS):
    """Bit of a user in a ``bits``-wide bitmap: a seeded 64-bit xxHash,
    reduced modulo ``bits``."""
    return F.pmod(F.xxhash64(F.lit(BLOOM_SEED), user_col), F.lit(bits))


def visitor_bitmaps(views: DataFrame, ts: str, user: str, size: Duration = "1h", bits: int = BLOOM_BITS) -> DataFrame:
    """The chunks of each window's bitmap that have a bit set: ``window_us``
    (its start), ``chunk`` and ``bitmap``. Bitmaps of parts of the views merge
    by a bitwise or."""
    size_us = to_micros(size)
    us = F.unix_micros(F.col(ts))
    pos = bit_position(F.col(user), bits)
    placed = views.select(
        (us - F.pmod(us, F.lit(size_us))).alias("window_us"),
        F.bitmap_bucket_number(pos).alias("chunk"),
        F.bitmap_bit_position(pos).alias("_bit"),
    )
    return placed.groupBy("window_us", "chunk").agg(F.bitmap_construct_agg("_bit").alias("bitmap"))


def unique_visitors_bitmap(
    views: DataFrame, ts: str, user: str, size: Duration = "1h", bits: int = BLOOM_BITS
) -> DataFrame:
    """Fixed-memory distinct users per window: each user sets one bit of a
    ``bits``-wide bitmap per window; ``uv`` is the number of set bits, so it
    can only undercount (by the hash collisions).

    The bitmap is held as Spark bitmap chunks (``bitmap_construct_agg``
    per window and chunk), so one window's bitmap is spread over tasks by
    chunk; a window never needs more than ``bits / 8`` bytes.
    """
    chunks = visitor_bitmaps(views, ts, user, size, bits)
    per_window = chunks.groupBy("window_us").agg(F.sum(F.bitmap_count("bitmap")).cast("long").alias("uv"))
    return per_window.select(
        F.timestamp_micros("window_us").alias("window_start"),
        F.timestamp_micros(F.col("window_us") + F.lit(to_micros(size))).alias("window_end"),
        F.lit(bits).cast("long").alias("bits"),
        "uv",
    )


def running_unique_visitors(
    views: DataFrame,
    ts: str,
    user: str,
    seq: str = "seq",
    size: Duration = "1h",
    bucket: Duration = "1s",
) -> DataFrame:
    """For every view: the window's distinct users so far, in (ts, seq)
    order, counting this view (``uv``).

    A view raises the count when it is its user's first in the window. The
    first sight per (window, user) is a grouped minimum (partial
    aggregation, so a crawler's many views shrink map-side); the running
    count of first sights is computed per (window, ``bucket`` of event
    time) with a carried prefix, so no window is sorted in one task.
    """
    framed = with_tumbling_window(views, ts, size).withColumn("_o", F.struct(F.unix_micros(F.col(ts)).alias("t"), F.col(seq).alias("s")))
    firsts = framed.groupBy("window_start", user).agg(F.min("_o").alias("_first"))
    flagged = framed.join(firsts, ["window_start", user], "left").withColumn(
        "_is_first", (F.col("_o") == F.col("_first")).cast("int")
    )
    flagged = flagged.withColumn("_t", F.unix_micros(F.col(ts)))
    counted = running(
        flagged,
        keys=["window_start"],
        order=["_t", seq],
        bucket=time_bucket(F.col(ts), to_micros(bucket)),
        value=F.col("_is_first"),
        how="sum",
        out="uv",
    )
    return counted.select("window_start", "window_end", seq, F.col(ts).alias("event_ts"), F.col("uv").cast("long").alias("uv"))
