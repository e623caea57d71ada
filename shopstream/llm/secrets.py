"""Secrets in texts, judged by who else owns the same value.

Fixed patterns find passwords, access keys and long hexadecimal values. Long
mixed values without such a form are candidates too. Over the whole corpus,
each value is counted by the owners and repositories in which it stands, where
identical texts count once: one that several of both share is a copied example,
any other looks like a live credential. Candidates without a fixed form are reported only if
they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.tables import keep, read

#: Kind, pattern, capturing group of the value, least length of the value.
#: The value always ends where the match ends.
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"(AKIA[A-Z0-9]+)", 1, 20),
    ("hex", r"([0-9a-f]{24,})", 1, 24),
    ("bare", r"(?<![A-Za-z0-9_-])((?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{32,}+)", 1, 32),
)
FIXED_KINDS = 3
MOST_OWNERS = MOST_REPOSITORIES = 1


def matches(text: Column, kind: int) -> Column:
    """Matches of one pattern as structs (start, kind, end, value), in code points.

    The text between the matches gives their places: each match starts where the
    gaps and matches before it end.
    """
    _, pattern, group, least = PATTERNS[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(whole, F.length).alias("size"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + part["size"]
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= least, F.array_append(state["found"], span)).otherwise(state["found"]).alias("found"))

    # The gap after the last match has none to go with it.
    parts = F.filter(parts, lambda part: part["size"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda state: state["found"])).otherwise(none)


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end by start, then by kind, separated by commas."""
    names = F.array(*(F.lit(kind) for kind, *_ in PATTERNS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(df: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source") -> DataFrame:
    """One row for each row of ``df``: the key, ``spans`` (structs of start, kind,
    end, owners, repositories, live) and ``n_live``.

    A row is a repository of its owner; rows with the same text are one, of the
    alphabetically first owner. The whole text is searched; a null text
    has no secrets. Matches of a kind are the leftmost ones that don't overlap;
    different kinds may. Rows without an owner count as one owner together.
    Repeated rows are each reported. An empty table gives an empty result.
    """
    spans = F.concat(*(matches(F.col("text"), kind) for kind in range(len(PATTERNS))))
    found = keep(
        df.select(F.col(key).alias("key"), F.coalesce(owner, F.lit("")).alias("owner"), F.coalesce(text, F.lit("")).alias("text"))
        .select("key", "owner", F.xxhash64("text").alias("content"), spans.alias("spans"))
    )
    # Rows without any match, mostly nearly all, take no part in the counting.
    each = found.select("key", "content", "owner", F.explode("spans").alias("span")).withColumn("value", F.xxhash64("span.value"))
    # Distinct texts and owners first, so a value with many copies is counted in parts.
    texts = each.groupBy("value", "content").agg(F.min("owner").alias("owner"))
    owners = texts.groupBy("value", "owner").agg(F.count("*").alias("n")).groupBy("value").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    copied = (F.col("owners") > MOST_OWNERS) & (F.col("repositories") > MOST_REPOSITORIES)
    judged = F.struct("span.start", "span.kind", "span.end", "owners", "repositories", (~copied).alias("live"))
    rows = (
        each.join(owners, "value")
        .groupBy("key", "content", "owner")
        .agg(F.collect_list(judged).alias("all"), F.count("*").alias("rows"))
        # Equal rows bring equal spans: as many of each as there are rows.
        .withColumn("spans", F.array_distinct("all"))
        .withColumn("repeats", (F.col("rows") / F.size("spans")).cast("int"))
        .select("key", "spans", F.explode(F.sequence(F.lit(1), "repeats")))
    )
    without = found.filter(F.size("spans") == 0).select("key", F.array().cast(rows.schema["spans"].dataType).alias("spans"))
    reported = F.filter("spans", lambda s: (s["kind"] < FIXED_KINDS) | s["live"])
    return rows.select("key", "spans").union(without).select(F.col("key").alias(key), reported.alias("spans")).withColumn("n_live", F.size(F.filter("spans", lambda s: s["live"])))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in each document, counted and located."""
    fixed = F.filter("spans", lambda s: s["kind"] < FIXED_KINDS)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{PATTERNS[kind][0]}") for kind in range(FIXED_KINDS)]
    return find_secrets(read(spark, base_dir, "documents")).select(
        "doc_id", *counts, F.sha2(joined(fixed).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"), "n_live"
    )
