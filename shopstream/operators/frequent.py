"""Items that hold a large share of all rows, from summaries of fixed size.

A summary tracks a bounded number of items, whatever the number of different ones.
Summaries of parts can be combined into that of the whole, so hours are summarised once
and days or weeks need no event again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Counts are too high by 3.5 rows in so many at most, so items above that share are found.
TRACKED = 4096


def summarise(df: DataFrame, item: str, *by: Column) -> DataFrame:
    """A ``summary`` of ``item`` and the number of ``rows`` for each group of ``by``;
    rows without an item are left out."""
    known = df.filter(F.col(item).isNotNull())
    return known.groupBy(*by).agg(F.expr(f"approx_top_k_accumulate({item}, {TRACKED})").alias("summary"), F.count("*").alias("rows"))


def combine(summaries: DataFrame, *by: Column) -> DataFrame:
    """One summary for each group of ``by`` from those of its parts."""
    return summaries.groupBy(*by).agg(F.expr(f"approx_top_k_combine(summary, {TRACKED})").alias("summary"), F.sum("rows").alias("rows"))


def frequent_items(summaries: DataFrame, share: float) -> DataFrame:
    """Every item with at least ``share`` of a summary's rows: ``item`` and its
    ``estimate``, beside the other columns. An item that is just below may be among them."""
    if share < 3.5 / TRACKED:
        raise ValueError(f"summaries of {TRACKED} items find shares from {3.5 / TRACKED:.5f} on")
    found = F.explode(F.expr(f"approx_top_k_estimate(summary, {TRACKED})")).alias("found")
    rest = [c for c in summaries.columns if c != "summary"]
    listed = summaries.select(*rest, found).select(*rest, F.col("found.item").alias("item"), F.col("found.count").alias("estimate"))
    return listed.filter(F.col("estimate") >= share * F.col("rows"))
