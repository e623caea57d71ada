"""Benchmark passages in training documents, by a positional inverted index.

The index lists, for a term, the documents and places where it stands. A
benchmark phrase is looked up by its rarest terms: their lists, moved back by
the terms' places in the phrase, meet where the phrase can begin. Only there is
the whole phrase compared with the document.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.tables import BROADCAST_ROWS, by_shuffle, keep, read, small_side

WINDOW = 13
ANCHORS = 2
SLACK = 8
MOST_CLEAN = 20  # a document is contaminated from one hit word in so many on
MARK_BITS = 24  # of a key's hash, to mark the documents that have something to look up

# Every ASCII character but lower-case letters and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of the text with A-Z, and no other letters, in lower case; null has none."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lower, SEPARATORS), ""), F.array().cast("array<string>"))


def postings(documents: DataFrame, terms: DataFrame, key: str, text: str) -> DataFrame:
    """Term, key and place of each occurrence of ``terms`` (term and more columns)."""
    placed = documents.select(F.col(key).alias("key"), F.posexplode(words(F.col(text))).alias("place", "term"))
    return placed.join(terms, "term")


def looked_up(documents: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """``documents`` left-joined with the rows of ``found`` that have their key as ``_key``.

    Only documents whose hashed key is marked as found are shuffled, so that a large corpus
    with few hits stays where it is. The marks, 64 in a row, take a few megabytes at most.
    """
    place = lambda k: F.pmod(F.xxhash64(k), F.lit(1 << MARK_BITS))
    mark = F.expr("shiftleft(1L, cast(place % 64 as int))")
    marks = found.select(place("_key").alias("place")).groupBy(F.shiftright("place", 6).alias("_cell")).agg(F.bit_or(mark).alias("_marks"))
    marked = documents.withColumn("_place", place(key)).join(F.broadcast(marks), F.shiftright("_place", 6) == F.col("_cell"), "left")
    is_marked = F.coalesce(F.getbit("_marks", (F.col("_place") % 64).cast("int")), F.lit(0)) == 1
    rest = marked.filter(~is_marked).select(documents.columns)
    joined = marked.filter(is_marked).select(documents.columns).join(by_shuffle(found), F.col(key).eqNullSafe(F.col("_key")), "left")
    return joined.unionByName(rest, allowMissingColumns=True)


def find_phrases(
    documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``documents`` with ``n_words``, ``n_hit``, ``hit_items`` and ``near_items``.

    A phrase is a run of 13 words of an item, or a whole item that has fewer. A
    document word inside any occurrence of a phrase is hit. ``hit_items`` lists
    the items with such phrases, sorted as text; ``near_items`` counts the item
    texts whose rare terms stand close to each other as in the item, in whatever
    exact order, so that edited passages show too. Items are told apart by their
    words: several texts may share an id, which is listed once, and the words of
    an item without an id are hit though nothing is listed for it.

    Null or wordless texts have no words and no hits. Rows of ``documents`` that
    repeat a key are looked up together and judged each by its own text. Without
    items nothing is hit. Columns with the new names are replaced.
    """
    documents = documents.drop("n_words", "n_hit", "hit_items", "near_items")
    phrases = (
        items.select(F.col(item).cast("string").alias("item"), words(F.col(item_text)).alias("terms"))
        .filter(F.size("terms") > 0)
        .groupBy("terms")
        .agg(F.collect_set("item").alias("ids"))
        .select(F.xxhash64("terms").alias("item"), "ids", "terms", F.least(F.size("terms"), F.lit(WINDOW)).alias("span"))
    )
    placed = phrases.select("item", "span", F.size("terms").alias("n"), F.posexplode("terms").alias("offset", "term"))
    terms = placed.select("term").distinct()

    # How often the corpus has each term of the items.
    counts = postings(documents, small_side(terms, terms.count()), key, text).groupBy("term").agg(F.count("*").alias("times"))
    # The rarest terms of every phrase; a phrase with a term that no document has can't occur.
    rarest = (
        placed.join(counts, "term", "left")
        .select("item", "span", "term", "offset", "times", F.explode(F.sequence(F.greatest(F.lit(0), F.col("offset") - F.col("span") + 1), F.least("offset", F.col("n") - F.col("span")))).alias("phrase"))
        .groupBy("item", "phrase")
        .agg(F.sort_array(F.collect_list(F.struct("times", "term", "offset"))).alias("by_rarity"))
        .filter(F.get("by_rarity", F.lit(0))["times"].isNotNull())
        .select("item", F.explode(F.slice("by_rarity", 1, ANCHORS)).alias("x"))
        .select("item", "x.term", "x.offset")
        .distinct()
    )
    anchors = keep(rarest)
    anchor_terms = anchors.select("term").distinct()
    index = keep(postings(documents, small_side(anchor_terms, anchor_terms.count()), key, text))

    # Lists moved back by the offsets meet where an item would begin.
    moved = index.join(small_side(anchors, anchors.count()), "term").withColumn("begin", F.col("place") - F.col("offset"))
    needed = F.least(F.size("terms"), F.lit(ANCHORS))
    meets = moved.groupBy("key", "item", "begin").agg(F.count_distinct("offset").alias("met"))
    exact = meets.join(phrases, "item").filter(F.col("met") >= needed).groupBy("key").agg(F.collect_list(F.struct("ids", "terms", "span", "begin")).alias("found"))
    total = anchors.groupBy("item").agg(F.count_distinct("offset").alias("anchors"))
    # Zones overlap by half, so that every span of SLACK places lies whole in one.
    zone = F.floor(F.col("begin") / SLACK)
    near = (
        moved.select("key", "item", "offset", F.explode(F.array(zone, zone + 1)).alias("zone"))
        .groupBy("key", "item", "zone")
        .agg(F.count_distinct("offset").alias("met"))
        .join(total, "item")
        .filter((F.col("met") >= ANCHORS) & (2 * F.col("met") >= F.col("anchors")))
        .groupBy("key")
        .agg(F.count_distinct("item").cast("long").alias("near_items"))
    )
    both = exact.withColumn("near_items", F.lit(None).cast("long")).unionByName(near.withColumn("found", F.lit(None).cast(exact.schema["found"].dataType)))
    candidates = keep(both.groupBy("key").agg(F.first("found", ignorenulls=True).alias("found"), F.max("near_items").alias("near_items")))

    def begins(found: Column) -> Column:
        """Where phrases of the item do occur, counted from the item's first word."""
        return F.filter(
            F.sequence(F.lit(0), F.size(found["terms"]) - found["span"]),
            lambda at: (found["begin"] + at >= 0)
            & (F.slice("_words", F.greatest(found["begin"] + at, F.lit(0)) + 1, found["span"]) == F.slice(found["terms"], at + 1, found["span"])),
        )

    hits = F.filter(
        F.transform(F.coalesce("found", F.array()), lambda f: F.struct(f["ids"].alias("ids"), f["begin"].alias("begin"), f["span"].alias("span"), begins(f).alias("at"))),
        lambda h: F.size(h["at"]) > 0,
    )
    covered = lambda h: F.flatten(F.transform(h["at"], lambda at: F.sequence(h["begin"] + at, h["begin"] + at + h["span"] - 1)))
    # A row is as long as the items that were found, so their words are counted.
    length = F.coalesce(F.aggregate("found", F.lit(0).cast("long"), lambda n, f: n + F.size(f["terms"])), F.lit(0))
    n_words = candidates.agg(F.sum(length + 1)).first()[0] or 0
    found = candidates.withColumnRenamed("key", "_key")
    if n_words > BROADCAST_ROWS:
        judged = looked_up(documents, found, key)
    else:
        judged = documents.join(F.broadcast(found), F.col(key).eqNullSafe(F.col("_key")), "left")
    columns = [judged[c] for c in documents.columns]
    return (
        judged.select(*columns, "near_items", "found", words(F.col(text)).alias("_words"))
        .withColumn("_hits", F.when(F.col("found").isNotNull(), hits))
        .select(
            *documents.columns,
            F.size("_words").cast("long").alias("n_words"),
            F.coalesce(F.size(F.array_distinct(F.flatten(F.transform("_hits", covered)))), F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(F.array_sort(F.array_distinct(F.flatten(F.transform("_hits", lambda h: h["ids"])))), F.array().cast("array<string>")).alias("hit_items"),
            F.coalesce("near_items", F.lit(0)).cast("long").alias("near_items"),
        )
    )


def contaminated() -> Column:
    """Whether the hits of ``find_phrases`` are a twentieth of the words or more."""
    return (F.col("n_hit") > 0) & (MOST_CLEAN * F.col("n_hit") >= F.col("n_words"))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is made of benchmark passages, and of which."""
    found = find_phrases(read(spark, base_dir, "documents").select("doc_id", "text"), read(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        "near_items",
    )
