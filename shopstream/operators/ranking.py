"""Top-n per group and the text leaderboard report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.time import utc_text


def top_n(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keeps the first ``n`` rows per group in ``order`` and numbers them
    1..n without gaps (ties must be broken inside ``order``).

    ``row_number() <= n`` is planned as a WindowGroupLimit: every map task
    keeps at most ``n`` rows per group before the shuffle by group, so the
    exchange carries ``n`` rows per group and task, not every key.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def leaderboard_report(
    ranked: DataFrame,
    window_end: str,
    rank_col: str,
    line: Column,
    header: str = "window_end: ",
) -> DataFrame:
    """One text report per window: a header line with the window end as
    ``yyyy-MM-dd HH:mm:ss`` (UTC), then ``line`` for each
    rank in rank order, joined by single newlines.

    Input holds at most n rows per window, so gathering a window's lines
    is bounded by n.
    """
    lines = ranked.groupBy(window_end).agg(
        F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"), line.alias("t")))).alias("_lines")
    )
    text = F.concat(
        F.lit(header),
        utc_text(F.col(window_end)),
        F.lit("\n"),
        F.array_join(F.transform(F.col("_lines"), lambda x: x["t"]), "\n"),
    )
    return lines.select(F.col(window_end), text.alias("report"))
