"""Typing raw CSV feed lines, with a quarantine for bad lines.

The landing zone carries five feeds as raw comma-separated lines (no header,
no quoting, last field epoch seconds). Each feed has a fixed layout; lines
are split on ',', every field is trimmed, fields beyond the layout are
ignored. A line is bad when it is shorter than its layout or a numeric field
is not an optionally signed decimal integer that fits its type. Bad lines are
kept with their raw text in a quarantine instead of failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.text import csv_fields, field, strict_integer

# Largest epoch-seconds value whose microseconds fit a BIGINT.
MAX_EPOCH_SECONDS = 9_223_372_036_854


@dataclass(frozen=True)
class Layout:
    """A feed's field names and types, in line order. The last field is the
    event time in epoch seconds and becomes ``event_ts``."""

    source: str
    fields: tuple[tuple[str, str], ...]
    empty_as_null: tuple[str, ...] = ()

    @property
    def width(self) -> int:
        return len(self.fields) + 1

    @property
    def columns(self) -> list[str]:
        return ["seq", *[n for n, _ in self.fields], "event_ts"]


# The five landing feeds: source name, then (field, type) before the final
# epoch-seconds field.
LAYOUTS = {
    "behavior": Layout(
        "behavior", (("user_id", "bigint"), ("item_id", "bigint"), ("category_id", "int"), ("behavior", "string"))
    ),
    "ad_click": Layout(
        "ad_click", (("user_id", "bigint"), ("ad_id", "bigint"), ("province", "string"), ("city", "string"))
    ),
    "login": Layout("login", (("user_id", "bigint"), ("ip", "string"), ("event_type", "string"))),
    "order": Layout(
        "order", (("order_id", "bigint"), ("event_type", "string"), ("tx_id", "string")), empty_as_null=("tx_id",)
    ),
    "receipt": Layout("receipt", (("tx_id", "string"), ("pay_channel", "string"))),
}


def _typed_columns(fields: Column, layout: Layout) -> tuple[list[Column], Column]:
    cols: list[Column] = []
    checks: list[Column] = [F.size(F.split(F.col("line"), ",", -1)) >= F.lit(layout.width)]
    for i, (name, typ) in enumerate(layout.fields):
        raw = field(fields, i)
        if typ == "string":
            value = F.when(raw == F.lit(""), F.lit(None).cast("string")).otherwise(raw) if name in layout.empty_as_null else raw
        else:
            value = strict_integer(raw, typ)
            checks.append(value.isNotNull())
        cols.append(value.alias(name))
    ts = strict_integer(field(fields, len(layout.fields)), "bigint")
    in_range = ts.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    checks.append(in_range)
    event_ts = F.when(in_range, F.timestamp_seconds(ts))
    cols.append(event_ts.alias("event_ts"))
    good = reduce(lambda a, b: a & b, checks)
    return cols, F.coalesce(good, F.lit(False))


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """All lines of one layout with typed columns and an ``is_good`` flag."""
    fields = csv_fields("line")
    cols, good = _typed_columns(fields, layout)
    return lines.select("seq", "source", "line", *cols, good.alias("is_good"))


def typed_feed(landing: DataFrame, source: str, on_error: str = "drop") -> DataFrame:
    """Lines of ``source`` as typed rows: ``seq``, the layout's fields,
    ``event_ts``. Redelivered lines stay separate rows.

    ``on_error`` says what happens to bad lines: ``drop`` leaves them out
    (``quarantine`` collects them), ``keep`` keeps them, with the fields that
    did parse, plus ``is_good`` and the raw ``line``; ``fail`` stops the job
    at the first bad line with an error naming its ``seq``.
    """
    layout = LAYOUTS[source]
    parsed = parse_lines(landing.filter(F.col("source") == F.lit(source)), layout)
    if on_error == "keep":
        return parsed.select(*layout.columns, "is_good", "line")
    if on_error == "fail":
        checked = parsed.withColumn(
            "is_good",
            F.when(F.col("is_good"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit(f"bad {source} line, seq "), F.col("seq").cast("string")))
            ),
        )
        return checked.filter("is_good").select(*layout.columns)
    if on_error != "drop":
        raise ValueError(f"on_error must be 'fail', 'drop' or 'keep', not {on_error!r}")
    return parsed.filter("is_good").select(*layout.columns)


def quarantine(landing: DataFrame) -> DataFrame:
    """Every bad line of the landing feed, raw text unchanged: lines of an
    unknown source, short lines and lines with a bad number."""
    return with_validity(landing).filter(~F.col("is_good")).select("seq", "source", "line")


def with_validity(landing: DataFrame) -> DataFrame:
    """The landing feed plus ``is_good``: whether the line passes the
    layout of its source (an unknown source is never good)."""
    fields = csv_fields("line")
    good: Column = F.lit(False)
    for source, layout in LAYOUTS.items():
        _, ok = _typed_columns(fields, layout)
        good = F.when(F.col("source") == F.lit(source), ok).otherwise(good)
    return landing.withColumn("is_good", good)


def route_summary(landing: DataFrame) -> DataFrame:
    """Per source value: lines, good lines and bad lines."""
    return (
        with_validity(landing)
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("is_good"), F.lit(1))).alias("good"),
        )
        .select("source", "lines", "good", (F.col("lines") - F.col("good")).alias("bad"))
    )


def feed_records(behavior: DataFrame) -> DataFrame:
    """Shopper actions rendered as keyless CSV records for a topic:
    ``user_id,item_id,category_id,behavior,ts`` with plain decimal numbers,
    an empty category when NULL and behavior exactly as stored."""
    value = F.concat_ws(
        ",",
        F.col("user_id").cast("string"),
        F.col("item_id").cast("string"),
        F.coalesce(F.col("category_id").cast("string"), F.lit("")),
        F.coalesce(F.col("behavior"), F.lit("")),
        F.col("ts").cast("string"),
    )
    return behavior.select("seq", value.alias("value"))
