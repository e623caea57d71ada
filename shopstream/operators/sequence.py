"""Order-dependent values per key, computed without one task per key.

A window function partitioned by key alone sorts all of a key's rows in one
task; with one shopper, address or the whole feed (for arrival-order
watermarks) holding a large share of the rows, that task is the job. These
helpers split each key's ordered rows into buckets (a coarsened event or
arrival time, which must not decrease along the order), run the window
function per (key, bucket), and carry the state across bucket boundaries
through a small per-bucket table:

- ``running``: running sum, min or max (values may be structs, which
  compare field by field, so "latest marked row" is a running max).
- ``neighbours``: the fields of the rows before (``lag``) and after
  (``lead``) each row; ``previous_rows`` is one direction of it.

The carry table has one row per non-empty (key, bucket); its own window runs
per key over buckets only. Keys must not be NULL, so that plain equality joins
the carry table on the partitioning that the rows already have. Adaptive execution broadcasts it at run
time when it is small and sort-merge joins it otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.time import floor_div

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _order(order: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in order]


def _by_key(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def _join_carry(df: DataFrame, carry: DataFrame, keys: Sequence[str]) -> DataFrame:
    on = ["_bk", *keys]
    renamed = carry.select(*[F.col(c).alias(f"_c_{c}") for c in on], *[c for c in carry.columns if c not in on])
    cond = reduce(lambda a, b: a & b, [df[c] == renamed[f"_c_{c}"] for c in on])
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"_c_{c}" for c in on])


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: Column,
    how: str,
    out: str,
    exclusive: bool = False,
    descending: bool = False,
) -> DataFrame:
    """Adds ``out``: the ``how`` ('sum', 'min' or 'max') of ``value`` over
    the key's rows up to this one in ``order`` (before it when
    ``exclusive``; walking the order backwards when ``descending``).

    ``bucket`` must be non-decreasing along ``order`` within a key. NULL
    values are ignored; a sum over no rows is 0, a min or max NULL.
    """
    agg = _AGG[how]
    keys = list(keys)
    base = df.withColumn("_bk", bucket).withColumn("_v", value)
    frame_end = -1 if exclusive else Window.currentRow
    w_in = (
        Window.partitionBy(*keys, "_bk").orderBy(*_order(order, descending)).rowsBetween(Window.unboundedPreceding, frame_end)
    )
    inner = base.withColumn("_within", agg("_v").over(w_in))
    # grouped on the window's own (key, bucket) partitioning: no new shuffle,
    # and the source is not read a second time
    totals = inner.groupBy(*keys, "_bk").agg(agg("_v").alias("_tot"))
    w_b = _by_key(keys).orderBy(F.col("_bk").desc() if descending else F.col("_bk").asc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = totals.select(*keys, "_bk", agg("_tot").over(w_b).alias("_carry"))
    joined = _join_carry(inner, carry, keys)
    if how == "sum":
        combined = F.coalesce(F.col("_within"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    elif how == "max":
        combined = F.greatest(F.col("_within"), F.col("_carry"))
    else:
        combined = F.least(F.col("_within"), F.col("_carry"))
    return joined.withColumn(out, combined).drop("_bk", "_v", "_within", "_carry")


def previous_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    fields: Sequence[str],
    n: int = 1,
    prefix: str = "prev",
    descending: bool = False,
) -> DataFrame:
    """Adds struct columns ``{prefix}1 .. {prefix}n``: the ``fields`` of the
    1st..n-th row before this one in the key's ``order`` (after it when
    ``descending``), NULL where there is none."""
    if descending:
        return neighbours(df, keys, order, bucket, fields, back=0, ahead=n, next_prefix=prefix)
    return neighbours(df, keys, order, bucket, fields, back=n, ahead=0, prev_prefix=prefix)


def neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    fields: Sequence[str],
    back: int = 1,
    ahead: int = 0,
    prev_prefix: str = "prev",
    next_prefix: str = "next",
) -> DataFrame:
    """Adds ``{prev_prefix}1..{back}`` and ``{next_prefix}1..{ahead}``:
    structs of ``fields`` of the rows before and after this one in the
    key's ``order``, NULL where there is none.

    One window pass per (key, bucket) gives ``lag`` and ``lead`` inside the
    bucket. The carry table holds each bucket's last ``back`` and first
    ``ahead`` rows; a window over the key's buckets hands them to the
    neighbouring non-empty buckets.
    """
    keys = list(keys)
    rec = F.struct(*[F.col(f) for f in fields])
    base = df.withColumn("_bk", bucket)
    w = Window.partitionBy(*keys, "_bk").orderBy(*_order(order, False))
    inner = base.withColumn("_pos", F.row_number().over(w)).withColumn(
        "_cnt", F.count(F.lit(1)).over(Window.partitionBy(*keys, "_bk")).cast("int")
    )
    for i in range(1, back + 1):
        inner = inner.withColumn(f"_lag{i}", F.lag(rec, i).over(w))
    for i in range(1, ahead + 1):
        inner = inner.withColumn(f"_lead{i}", F.lead(rec, i).over(w))
    # edge rows of each bucket, in order
    edge = (F.col("_pos") > F.col("_cnt") - back) | (F.col("_pos") <= ahead)
    edges = (
        inner.filter(edge)
        .groupBy(*keys, "_bk")
        .agg(
            F.array_sort(
                F.collect_list(F.when(F.col("_pos") > F.col("_cnt") - back, F.struct(F.col("_pos").alias("p"), rec.alias("r"))))
            ).alias("_tail"),
            F.array_sort(
                F.collect_list(F.when(F.col("_pos") <= ahead, F.struct(F.col("_pos").alias("p"), rec.alias("r"))))
            ).alias("_head"),
        )
    )
    by_bucket = _by_key(keys).orderBy(F.col("_bk").asc())
    carry_cols = []
    if back:
        tails = F.transform("_tail", lambda x: x["r"])
        carry_cols.append(F.flatten(F.collect_list(tails).over(by_bucket.rowsBetween(-back, -1))).alias("_carry_prev"))
    if ahead:
        heads = F.transform("_head", lambda x: x["r"])
        carry_cols.append(F.flatten(F.collect_list(heads).over(by_bucket.rowsBetween(1, ahead))).alias("_carry_next"))
    carry = edges.select(*keys, "_bk", *carry_cols)
    joined = _join_carry(inner, carry, keys)
    for i in range(1, back + 1):
        joined = joined.withColumn(
            f"{prev_prefix}{i}",
            F.when(F.col("_pos") > i, F.col(f"_lag{i}")).otherwise(
                F.try_element_at(F.col("_carry_prev"), F.col("_pos") - F.lit(i + 1))
            ),
        )
    for i in range(1, ahead + 1):
        joined = joined.withColumn(
            f"{next_prefix}{i}",
            F.when(F.col("_pos") + i <= F.col("_cnt"), F.col(f"_lead{i}")).otherwise(
                F.try_element_at(F.col("_carry_next"), F.col("_pos") + F.lit(i) - F.col("_cnt"))
            ),
        )
    helpers = ["_bk", "_pos", "_cnt", "_carry_prev", "_carry_next"]
    helpers += [f"_lag{i}" for i in range(1, back + 1)] + [f"_lead{i}" for i in range(1, ahead + 1)]
    return joined.drop(*[h for h in helpers if h in joined.columns])


def time_bucket(ts: Column, width_us: int) -> Column:
    """Bucket index of a timestamp: epoch microseconds floored to ``width_us``."""
    us = F.unix_micros(ts)
    return floor_div(us, width_us)
