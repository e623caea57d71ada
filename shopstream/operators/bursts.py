"""Bursts of failures per key, however long an attack lasts.

A burst ends at a fixed time after its first failure, so where one begins depends on
the burst before it, and so on back to the last pause or success. To keep a long
attack out of a single task, each failure is first summed up as if it opened a burst,
with a pointer to the failure that would open the next one. Pointers are then doubled
(to the second next, the fourth next, ...), which finds the true openers of a chain of
n bursts in log n joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.time import Duration, floor_div, to_micros
from shopstream.session import cut_lineage

# Instants of a key are put in order in stretches of this length.
STRETCH = "10m"


def _instants(events: DataFrame, key: str, ts: str, seq: str, is_failure: Column, value: str | None) -> DataFrame:
    """One row per key and instant ``t``: whether a success ``breaks`` it, and the ``fails``
    that come after its last success (earlier ones can alert nobody) with the distinct
    values of ``value`` among them."""
    rows = events.select(key, F.unix_micros(ts).alias("t"), F.col(seq).alias("seq"), F.coalesce(is_failure, F.lit(False)).alias("fail"), F.col(value or key).alias("value"))
    last_break = F.max(F.when(~F.col("fail"), F.col("seq"))).over(Window.partitionBy(key, "t"))
    after = F.col("fail") & (F.col("last_break").isNull() | (F.col("seq") > F.col("last_break")))
    values = [F.collect_set(F.when(after, F.col("value"))).alias("values")] if value else []
    return (
        rows.withColumn("last_break", last_break)
        .groupBy(key, "t")
        .agg(F.max("last_break").isNotNull().alias("breaks"), F.count(F.when(after, 1)).alias("fails"), *values)
    )


def _as_openers(instants: DataFrame, key: str, within: int, value: str | None) -> DataFrame:
    """Instants with failures, each with the burst it would open: ``last``, ``n``,
    ``broken`` (a success discards it) and ``next``, the opener after it. ``root`` marks
    those that open a burst whatever came before."""
    stretch = max(to_micros(STRETCH), 4 * within)
    own = floor_div(F.col("t"), stretch)
    # A stretch also sees what is near its ends.
    near = F.array_distinct(F.array(floor_div(F.col("t") - 2 * within, stretch), own, floor_div(F.col("t") + within, stretch)))
    here = Window.partitionBy(key, "stretch").orderBy("t")
    ahead = here.rangeBetween(0, within)
    failing = F.col("fails") > 0
    before = F.max(F.struct("t", failing.alias("failing"))).over(here.rangeBetween(-within, -1))
    values = [F.array_distinct(F.flatten(F.collect_list("values").over(ahead))).alias("values")] if value else []
    following = F.min(F.when(failing, F.struct("t", "root"))).over(here.rangeBetween(within + 1, 2 * within))
    return (
        instants.withColumn("own", own)
        .withColumn("stretch", F.explode(near))
        .withColumn("root", F.col("breaks") | ~F.coalesce(before["failing"], F.lit(False)))
        .select(
            key,
            "t",
            "root",
            "fails",
            (F.col("stretch") == F.col("own")).alias("own"),
            F.coalesce(F.max("breaks").over(here.rangeBetween(1, within)), F.lit(False)).alias("broken"),
            F.max(F.when(failing, F.col("t"))).over(ahead).alias("last"),
            F.sum("fails").over(ahead).alias("n"),
            following.alias("following"),
            *values,
        )
        .filter(F.col("own") & failing)
        .withColumn("next", F.when(~F.col("broken") & ~F.col("following.root"), F.col("following.t")))
        .drop("own", "fails", "following")
    )


def _chained_openers(openers: DataFrame, key: str) -> DataFrame:
    """Instants that open a burst because the one before them in a chain has ended."""
    jumps = cut_lineage(openers.filter("next is not null").select(key, F.col("t").alias("start"), F.col("next").alias("end")))
    found = openers.filter("root and next is not null").select(key, "t")
    while not jumps.isEmpty():
        reached = found.join(jumps.withColumnRenamed("start", "t"), [key, "t"]).select(key, F.col("end").alias("t"))
        found = cut_lineage(found.unionByName(reached))
        onward = jumps.select(key, F.col("start").alias("end"), F.col("end").alias("onward"))
        jumps = cut_lineage(jumps.join(onward, [key, "end"]).select(key, "start", F.col("onward").alias("end")))
    return found.distinct()


def failure_bursts(
    events: DataFrame,
    key: str,
    ts: str,
    seq: str,
    is_failure: Column,
    within: Duration = "2s",
    min_fails: int = 2,
    distinct: tuple[str, str] | None = None,
) -> DataFrame:
    """Bursts of failures per key, in (ts, seq) order: ``key, first_fail_ts,
    last_fail_ts, fails``.

    With no burst open, a failure opens one with deadline = its time + ``within``.
    Events up to the deadline (inclusive) belong to it: a failure joins, any other
    event discards the burst. The first event after the deadline, or the end of input,
    closes it; it is returned if it holds ``min_fails`` failures or more. Rows without
    a key are left out.

    With ``distinct`` (a column of ``events`` and a new name) the result also has how
    many values that column has among a burst's failures.
    """
    width = to_micros(within)
    value = distinct[0] if distinct else None
    instants = _instants(events.filter(F.col(key).isNotNull()), key, ts, seq, is_failure, value)
    openers = cut_lineage(_as_openers(instants, key, width, value))
    bursts = openers.filter(~F.col("broken") & (F.col("n") >= min_fails))
    chained = _chained_openers(openers, key).withColumn("chained", F.lit(True))
    return (
        bursts.join(chained, [key, "t"], "left")
        .filter("root or chained")
        .select(
            key,
            F.timestamp_micros("t").alias("first_fail_ts"),
            F.timestamp_micros("last").alias("last_fail_ts"),
            F.col("n").alias("fails"),
            *([F.size("values").cast("long").alias(distinct[1])] if distinct else []),
        )
    )
