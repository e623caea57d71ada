"""What a live stream with an event-time watermark would count.

A stream's watermark after some rows have arrived is the largest event time
seen so far minus a disorder bound. Replaying a table in arrival order
``(arrival_ts, seq)``, the watermark a row meets is ``M - delay`` where ``M``
is the largest event time among rows that arrived strictly before it. A row
is on time for a window while the watermark is before the window's end, late
(still accepted) for ``lateness`` after it, and dropped after that.

``M`` is a running maximum over the whole feed in arrival order. It is
computed per arrival-time bucket with a carried prefix of bucket maxima
(see ``shopstream.operators.sequence``), so the global order is never sorted
in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.time import Duration, Panes, floor_div, to_micros
from shopstream.operators.sequence import running, time_bucket


def with_arrival_max(
    df: DataFrame,
    event_ts: str,
    arrival_ts: str = "arrival_ts",
    seq: str = "seq",
    bucket: Duration = "10s",
    out: str = "prior_max_us",
) -> DataFrame:
    """Adds ``out``: the largest event time (epoch microseconds) among rows
    that arrived strictly before this one; NULL for the first row."""
    return running(
        df,
        keys=[],
        order=[arrival_ts, seq],
        bucket=time_bucket(F.col(arrival_ts), to_micros(bucket)),
        value=F.unix_micros(F.col(event_ts)),
        how="max",
        out=out,
        exclusive=True,
    )


def windows_behind(panes: Panes, pane: Column, limit_us: Column) -> Column:
    """Index of the last window (by start / slide) whose end is at or
    before ``limit_us``, clamped to the windows holding ``pane``: one less
    than the first such window when none is behind (also when the limit is
    NULL)."""
    lo = panes.first_window(pane)
    hi = panes.last_window(pane)
    cut = floor_div(limit_us - F.lit(panes.size_us), panes.slide_us)
    return F.when(limit_us.isNull(), lo - 1).otherwise(F.greatest(F.least(cut, hi), lo - 1))


def windows_behind_count(panes: Panes, ts: Column, limit_us: Column) -> Column:
    """How many of the windows holding ``ts`` end at or before ``limit_us``."""
    pane = panes.pane_of(ts)
    return (windows_behind(panes, pane, limit_us) - panes.first_window(pane) + 1).cast("int")


def _rows_where(cond: Column) -> Column:
    return F.sum(F.when(cond, F.col("_n")).otherwise(F.lit(0))).cast("long")


def counts_with_lateness(
    df: DataFrame,
    ts: str,
    keys: Sequence[str],
    size: Duration,
    slide: Duration,
    watermark_us: Column,
    lateness: Duration = 0,
) -> DataFrame:
    """Per sliding window and key: rows counted on time (watermark before
    the window end), late (watermark within ``lateness`` after the end) and
    dropped (later still).

    Rows are reduced per (key, pane, on-time cut, drop cut) before being
    copied into windows, so the copy is of pane groups, as for plain
    sliding counts.
    """
    panes = Panes(size, slide)
    lateness_us = to_micros(lateness)
    keys = list(keys)
    pane = panes.pane_of(F.col(ts))
    per_group = (
        df.select(
            *keys,
            pane.alias("_pane"),
            windows_behind(panes, pane, watermark_us).alias("_late_cut"),
            windows_behind(panes, pane, watermark_us - F.lit(lateness_us)).alias("_drop_cut"),
        )
        .groupBy(*keys, "_pane", "_late_cut", "_drop_cut")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    exploded = per_group.select(
        *keys,
        "_n",
        "_late_cut",
        "_drop_cut",
        F.explode(F.sequence(panes.first_window(F.col("_pane")), panes.last_window(F.col("_pane")))).alias("_w"),
    )
    summed = exploded.groupBy("_w", *keys).agg(
        _rows_where(F.col("_w") > F.col("_late_cut")).alias("on_time"),
        _rows_where((F.col("_w") <= F.col("_late_cut")) & (F.col("_w") > F.col("_drop_cut"))).alias("late"),
        _rows_where(F.col("_w") <= F.col("_drop_cut")).alias("dropped"),
    )
    return summed.select(
        panes.window_start(F.col("_w")).alias("window_start"),
        panes.window_end(F.col("_w")).alias("window_end"),
        *keys,
        "on_time",
        "late",
        "dropped",
    )
