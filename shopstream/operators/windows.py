"""Windowed counts: tumbling and sliding, keyed or not.

Sliding windows are computed by panes (Li et al., "No Pane, No Gain",
SIGMOD Record 2005): rows are first reduced to one row per key and pane with
map-side partial aggregation. A pane enters the windows at one of them and
leaves them at a later one; between such changes a key's measures stay the same
from window to window, and only the finished result has a row for each window.
Every measure must therefore be additive (counts and sums), which is what the
leaderboards need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shopstream.functions.time import Duration, Panes, floor_div, micros, to_micros


def _per_pane(df: DataFrame, ts: str, keys: list[str], panes: Panes, count_name: str, sums: dict[str, Column]) -> DataFrame:
    """``*keys, _pane``, the row count, the sums and, as ``_filled_*``, how many
    values each sum has."""
    return (
        df.select(*keys, panes.pane_of(F.col(ts)).alias("_pane"), *[e.alias(n) for n, e in sums.items()])
        .groupBy(*keys, "_pane")
        .agg(
            F.count(F.lit(1)).alias(count_name),
            *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in sums],
            *[F.count(n).alias(f"_filled_{n}") for n in sums],
        )
    )


def _runs(per_pane: DataFrame, panes: Panes, keys: list[str]) -> DataFrame:
    """Runs of windows in which a key has the same panes: ``*keys``, the first window
    ``_w``, the window after the last ``_end``, and the measures of each of them.

    A pane adds its measures at the first window that holds it and takes them away
    after the last, so a task sorts two rows per pane, however many windows there are.
    A run is never longer than the windows that hold one row.
    """
    measures = [c for c in per_pane.columns if c not in (*keys, "_pane")]
    first, last = panes.first_window(F.col("_pane")), panes.last_window(F.col("_pane"))
    change = lambda at, sign: F.struct(at.alias("_w"), *[(sign * F.col(m)).alias(m) for m in measures])
    changes = (
        per_pane.filter(first <= last)
        .select(*keys, F.explode(F.array(change(first, 1), change(last + 1, -1))).alias("_change"))
        .select(*keys, "_change.*")
    )
    in_order = Window.partitionBy(*keys).orderBy("_w")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = changes.select(*keys, "_w", F.lead("_w").over(in_order).alias("_end"), *[F.sum(m).over(so_far).alias(m) for m in measures])
    # Of several changes at one window, the last has the sums after all of them.
    return summed.filter((F.col("_w") < F.col("_end")) & (F.col(measures[0]) > 0))


def sliding_runs(df: DataFrame, ts: str, keys: Sequence[str], panes: Panes, count_name: str = "count") -> DataFrame:
    """Row count per key and run of windows ``_w`` to ``_end`` (without it), numbered
    as in ``panes``, that hold the same rows of the key."""
    keys = list(keys)
    return _runs(_per_pane(df, ts, keys, panes, count_name, {}), panes, keys)


def sliding_aggregate(
    df: DataFrame,
    ts: str,
    keys: Sequence[str],
    size: Duration,
    slide: Duration,
    count_name: str = "count",
    sums: dict[str, Column] | None = None,
    strategy: str = "auto",
) -> DataFrame:
    """Row count and optional sums per epoch-aligned ``[start, end)``
    sliding window and key.

    Returns ``window_start, window_end, *keys, count_name, *sums``; windows
    a key has no rows in are absent. NULL values add nothing, and a window with
    only NULL values has a NULL sum. Both measures are additive, so rows are
    first reduced to one row per key and pane (map-side partial
    aggregation). Then either

    - ``"copy"``: every pane row is copied into the ``size / slide``
      windows that contain it and summed per window, or
    - ``"prefix"``: running sums over the windows at which panes come and go
      give each run of equal windows, which is written out window by window at
      the end. Copies are neither shuffled nor sorted. A key's panes are
      bounded by the time span over the pane width, whatever the row volume.

    ``"auto"`` copies only for sums of floating-point numbers, from which a value
    can't be taken away again without a rounding error, and uses running sums otherwise.
    """
    panes = Panes(size, slide)
    keys = list(keys)
    sums = dict(sums or {})
    per_pane = _per_pane(df, ts, keys, panes, count_name, sums)
    if strategy == "auto":
        strategy = "copy" if any(per_pane.schema[n].dataType == DoubleType() for n in sums) else "prefix"
    measures = [c for c in per_pane.columns if c not in (*keys, "_pane")]
    if strategy == "prefix":
        summed = _runs(per_pane, panes, keys).select(*keys, F.explode(F.sequence(F.col("_w"), F.col("_end") - 1)).alias("_w"), *measures)
    else:
        windows = per_pane.select(
            *keys,
            F.explode(F.sequence(panes.first_window(F.col("_pane")), panes.last_window(F.col("_pane")))).alias("_w"),
            *measures,
        )
        summed = windows.groupBy("_w", *keys).agg(*[F.sum(n).alias(n) for n in measures])
    return summed.select(
        panes.window_start(F.col("_w")).alias("window_start"),
        panes.window_end(F.col("_w")).alias("window_end"),
        *keys,
        F.col(count_name).cast("long").alias(count_name),
        *[F.when(F.col(f"_filled_{n}") > 0, F.col(n)).alias(n) for n in sums],
    )


def sliding_count(
    df: DataFrame,
    ts: str,
    keys: Sequence[str],
    size: Duration,
    slide: Duration,
    count_name: str = "count",
) -> DataFrame:
    """Row count per sliding window and key."""
    return sliding_aggregate(df, ts, keys, size, slide, count_name)


def tumbling_aggregate(
    df: DataFrame,
    ts: str,
    keys: Sequence[str],
    size: Duration,
    measures: dict[str, Column],
) -> DataFrame:
    """Aggregates per epoch-aligned tumbling window ``[start, end)`` and key.

    Measures may be any aggregate (distinct counts included): each row lies
    in exactly one window, so no row is copied.
    """
    size_us = to_micros(size)
    us = micros(F.col(ts))
    start_us = us - F.pmod(us, F.lit(size_us))
    grouped = df.withColumn("_wstart", start_us).groupBy("_wstart", *keys).agg(
        *[e.alias(n) for n, e in measures.items()]
    )
    return grouped.select(
        F.timestamp_micros(F.col("_wstart")).alias("window_start"),
        F.timestamp_micros(F.col("_wstart") + F.lit(size_us)).alias("window_end"),
        *keys,
        *measures.keys(),
    )


def with_tumbling_window(df: DataFrame, ts: str, size: Duration) -> DataFrame:
    """Adds ``window_start`` and ``window_end`` of the tumbling window."""
    size_us = to_micros(size)
    us = micros(F.col(ts))
    start_us = us - F.pmod(us, F.lit(size_us))
    return df.withColumn("window_start", F.timestamp_micros(start_us)).withColumn(
        "window_end", F.timestamp_micros(start_us + F.lit(size_us))
    )
