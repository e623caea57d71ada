"""Order-payment deadlines: a create should be followed by a pay within a
timeout. Three readings of that rule, as the order jobs apply it:

- ``followed_by``: each create takes the first later pay (pattern match);
- ``deadline_verdicts``: one verdict per order at create + timeout;
- ``pay_status``: earliest create and pay paired in either arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.time import Duration, to_micros
from shopstream.operators.sequence import running, time_bucket

TIMEOUT = "15m"


def followed_by(
    events: DataFrame,
    key: str,
    is_first: Column,
    is_then: Column,
    within: Duration = TIMEOUT,
    ts: str = "event_ts",
    seq: str = "seq",
    bucket: Duration = "1h",
) -> DataFrame:
    """For every ``is_first`` row: the first later ``is_then`` row of the
    key in (ts, seq) order, skipping other rows. ``status`` is 'paid' when
    that row exists and comes strictly within ``within``, else 'timeout'
    (``then_ts`` NULL).

    The next matching row is a running minimum walked backwards over the
    key's time buckets, so no key is sorted in one task.
    """
    within_us = to_micros(within)
    base = events.withColumn("_t", F.unix_micros(F.col(ts)))
    nxt = running(
        base,
        keys=[key],
        order=[ts, seq],
        bucket=time_bucket(F.col(ts), to_micros(bucket)),
        value=F.when(is_then, F.struct(F.col("_t").alias("t"), F.col(seq).alias("s"))),
        how="min",
        out="_next",
        exclusive=True,
        descending=True,
    )
    firsts = nxt.filter(is_first)
    paid = F.col("_next").isNotNull() & (F.col("_next.t") - F.col("_t") < F.lit(within_us))
    return firsts.select(
        F.col(seq).alias("first_seq"),
        F.col(key),
        F.col(ts).alias("first_ts"),
        F.when(paid, F.timestamp_micros(F.col("_next.t"))).alias("then_ts"),
        F.when(paid, F.lit("paid")).otherwise(F.lit("timeout")).alias("status"),
    )


def deadline_verdicts(
    creates: DataFrame, pays: DataFrame, key: str = "order_id", timeout: Duration = TIMEOUT
) -> DataFrame:
    """One verdict per key with a create, due at earliest create +
    ``timeout``: 'paid' when any pay lies within ``timeout`` of the create
    on either side (inclusive), else 'timeout'.

    Creates reduce to one row per key (partial aggregation); pays are
    joined to it on the key and the time range, and the verdict is grouped
    on the join's own partitioning.
    """
    t_us = to_micros(timeout)
    first = creates.groupBy(key).agg(F.min("event_ts").alias("create_ts"))
    p = pays.select(F.col(key).alias("_pk"), F.col("event_ts").alias("_pay_ts"))
    in_range = F.abs(F.unix_micros("_pay_ts") - F.unix_micros("create_ts")) <= F.lit(t_us)
    joined = first.join(p, (first[key] == p["_pk"]) & in_range, "left")
    verdicts = joined.groupBy(key, "create_ts").agg(F.count("_pay_ts").alias("_pays"))
    return verdicts.select(
        key,
        "create_ts",
        F.timestamp_micros(F.unix_micros("create_ts") + F.lit(t_us)).alias("verdict_ts"),
        F.when(F.col("_pays") > 0, F.lit("paid")).otherwise(F.lit("timeout")).alias("status"),
    )


def pay_status(
    events: DataFrame,
    key: str,
    is_create: Column,
    is_pay: Column,
    timeout: Duration = TIMEOUT,
    grace: Duration = 0,
    ts: str = "event_ts",
    seq: str = "seq",
) -> DataFrame:
    """Earliest create and earliest pay per key, by (ts, seq). They pair
    when ``create - grace <= pay <= create + timeout + grace``: 'paid' if
    the pay is strictly before create + timeout, else 'paid_late'.
    Otherwise the create alone is 'timeout' and the pay alone
    'pay_without_create'. Returns ``key, status, create_ts, pay_ts``.
    """
    t_us, g_us = to_micros(timeout), to_micros(grace)
    stamp = F.struct(F.unix_micros(F.col(ts)).alias("t"), F.col(seq).alias("s"))
    firsts = events.groupBy(key).agg(
        F.min(F.when(is_create, stamp)).alias("_c"), F.min(F.when(is_pay, stamp)).alias("_p")
    )
    c, p = F.col("_c.t"), F.col("_p.t")
    pairs = F.col("_c").isNotNull() & F.col("_p").isNotNull() & (c - F.lit(g_us) <= p) & (p <= c + F.lit(t_us + g_us))
    row_type = "struct<status:string,c:bigint,p:bigint>"

    def row(status: str, create: Column, pay: Column) -> Column:
        return F.struct(F.lit(status).alias("status"), create.alias("c"), pay.alias("p"))

    none = F.lit(None).cast("long")
    paired = F.array(row("paid", c, p)).cast(f"array<{row_type}>")
    paired_late = F.array(row("paid_late", c, p)).cast(f"array<{row_type}>")
    alone = F.concat(
        F.when(F.col("_c").isNotNull(), F.array(row("timeout", c, none))).otherwise(F.array().cast(f"array<{row_type}>")),
        F.when(F.col("_p").isNotNull(), F.array(row("pay_without_create", none, p))).otherwise(
            F.array().cast(f"array<{row_type}>")
        ),
    )
    rows = F.when(pairs & (p < c + F.lit(t_us)), paired).when(pairs, paired_late).otherwise(alone)
    out = firsts.select(key, F.explode(rows).alias("r"))
    return out.select(
        key,
        F.col("r.status").alias("status"),
        F.timestamp_micros(F.col("r.c")).alias("create_ts"),
        F.timestamp_micros(F.col("r.p")).alias("pay_ts"),
    )
