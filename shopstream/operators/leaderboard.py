"""Sliding-window leaderboards: count per key and window, keep the top n."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.time import Duration, Panes
from shopstream.operators.ranking import top_n
from shopstream.operators.windows import sliding_runs


def _stretches(first: Column, end: Column, longest: int) -> Column:
    """The windows from ``first`` up to, but without, ``end``, at most ``longest``, as
    an array of few stretches and of NULLs. A stretch (level, place) has ``2**level``
    windows and starts at window ``place * 2**level``."""
    parts = []
    for level in range(longest.bit_length()):
        low, high = -F.shiftright(-first, level), F.shiftright(end, level)
        for edge, place in ((low, low), (high, high - 1)):
            cut_off = (low < high) & (edge.bitwiseAND(F.lit(1)) == 1)
            parts.append(F.when(cut_off, F.struct(F.lit(level).alias("level"), place.alias("place"))))
    return F.array(*parts)


def windowed_top_n(
    df: DataFrame,
    ts: str,
    key: str,
    size: Duration,
    slide: Duration,
    n: int,
    count_name: str = "count",
    group: Sequence[str] = (),
) -> DataFrame:
    """The ``n`` keys with the highest count per sliding window (and per
    ``group`` value), ties by key ascending, ranked 1..n.

    Returns ``window_start, window_end, *group, rank, key, count_name``.

    A key's count stays the same over runs of windows, which are cut into
    stretches that are the same for all keys. A key that ``n`` others beat in a
    whole stretch is in no leaderboard there, so only ``n`` keys per stretch are
    copied into its windows and ranked in each. The partial WindowGroupLimit of
    each task so sorts a few rows per run, not one per window.
    """
    panes = Panes(size, slide)
    order = [F.col(count_name).desc(), F.col(key).asc()]
    runs = sliding_runs(df, ts, [*group, key], panes, count_name)
    cut = runs.select(*group, key, count_name, F.explode(_stretches(F.col("_w"), F.col("_end"), panes.windows_per_row)).alias("_stretch"))
    cut = cut.filter("_stretch is not null").select(*group, key, count_name, "_stretch.*")
    best = top_n(cut, ["level", "place", *group], order, n)
    length = F.expr("shiftleft(1L, level)")
    windows = F.sequence(F.col("place") * length, (F.col("place") + 1) * length - 1)
    ranked = top_n(best.select(*group, key, count_name, F.explode(windows).alias("_w")), ["_w", *group], order, n)
    return ranked.select(
        panes.window_start(F.col("_w")).alias("window_start"), panes.window_end(F.col("_w")).alias("window_end"), *group, "rank", key, count_name
    )


def report_line(template: str, key: str, count_name: str) -> Column:
    """One report line as a column, from a template with ``{rank}``,
    ``{key}`` and ``{count}`` holes filled from the ranked row."""
    holes = {"{rank}": F.col("rank"), "{key}": F.col(key), "{count}": F.col(count_name)}
    parts = [p for p in re.split(r"(\{rank\}|\{key\}|\{count\})", template) if p]
    return F.concat(*[holes[p].cast("string") if p in holes else F.lit(p) for p in parts])
