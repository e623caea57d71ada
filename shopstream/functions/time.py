"""Time helpers: epoch conversions, durations and window arithmetic.

All window arithmetic is done on epoch microseconds (BIGINT) so that it stays
inside whole-stage codegen and is exact for the microsecond timestamps Spark
stores.
"""

from __future__ import annotations

import re
from datetime import timedelta
from math import gcd

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {
    "us": 1,
    "ms": 1_000,
    "s": 1_000_000,
    "sec": 1_000_000,
    "second": 1_000_000,
    "seconds": 1_000_000,
    "m": 60_000_000,
    "min": 60_000_000,
    "minute": 60_000_000,
    "minutes": 60_000_000,
    "h": 3_600_000_000,
    "hour": 3_600_000_000,
    "hours": 3_600_000_000,
    "d": 86_400_000_000,
    "day": 86_400_000_000,
    "days": 86_400_000_000,
}

Duration = str | int | timedelta


def to_micros(d: Duration) -> int:
    """Duration as microseconds. Accepts '1h', '5 minutes', '10s', '1ms',
    a timedelta, or an int already in microseconds."""
    if isinstance(d, timedelta):
        return int(round(d.total_seconds() * 1_000_000))
    if isinstance(d, int):
        return d
    m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+)\s*", d)
    if not m or m.group(2).lower() not in _UNITS:
        raise ValueError(f"cannot read duration {d!r}")
    return int(m.group(1)) * _UNITS[m.group(2).lower()]


def spark_interval(d: Duration) -> str:
    """Duration as a Spark interval string, for windows and watermarks."""
    return f"{to_micros(d) // 1000} milliseconds" if to_micros(d) % 1000 == 0 else f"{to_micros(d)} microseconds"


def floor_div(a: Column, b: int) -> Column:
    """Exact floor of ``a / b`` for a BIGINT ``a`` and a positive constant
    ``b`` (also below zero), in integer arithmetic."""
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b))


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), 86_400_000_000).cast("int"))


def utc_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session's zone."""
    second = F.pmod(floor_div(F.unix_micros(ts), 1_000_000), F.lit(86_400))
    clock = (floor_div(second, 3600), F.pmod(floor_div(second, 60), F.lit(60)), F.pmod(second, F.lit(60)))
    return F.concat_ws(" ", utc_day(ts).cast("string"), F.concat_ws(":", *(F.lpad(x.cast("string"), 2, "0") for x in clock)))


def micros(c: Column | str) -> Column:
    """Timestamp as epoch microseconds."""
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


class Panes:
    """Sliding-window geometry expressed as panes.

    A window of ``size`` sliding by ``slide`` is the union of ``size / pane``
    consecutive panes, where ``pane = gcd(size, slide)``. Counting per pane
    first and summing panes into windows replaces the ``size / slide``-fold
    row copy of ``F.window`` with a copy of pre-aggregated pane rows.
    """

    def __init__(self, size: Duration, slide: Duration):
        self.size_us = to_micros(size)
        self.slide_us = to_micros(slide)
        if self.size_us <= 0 or self.slide_us <= 0:
            raise ValueError("window size and slide must be positive")
        self.pane_us = gcd(self.size_us, self.slide_us)
        self.panes_per_window = self.size_us // self.pane_us
        self.panes_per_slide = self.slide_us // self.pane_us

    @property
    def windows_per_row(self) -> int:
        return -(-self.size_us // self.slide_us)

    def pane_of(self, ts: Column) -> Column:
        """Pane index of an event time."""
        us = micros(ts)
        return floor_div(us, self.pane_us)

    def first_window(self, pane: Column) -> Column:
        """Index (start / slide) of the earliest window that contains the pane."""
        k, s = self.panes_per_window, self.panes_per_slide
        # ceil((pane + 1 - k) / s) with exact integer arithmetic
        num = pane + F.lit(1 - k) + F.lit(s - 1)
        return floor_div(num, s)

    def last_window(self, pane: Column) -> Column:
        """Index of the latest window that contains the pane."""
        s = self.panes_per_slide
        return floor_div(pane, s)

    def window_start(self, index: Column) -> Column:
        return F.timestamp_micros(index * F.lit(self.slide_us))

    def window_end(self, index: Column) -> Column:
        return F.timestamp_micros(index * F.lit(self.slide_us) + F.lit(self.size_us))
