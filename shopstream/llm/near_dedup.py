"""Near duplicates by Order MinHash.

A sketch of a text is the few k-mers of words with the smallest hashes, each
labelled with its occurrence, in the order in which the text has them. Two texts
agree on a sketch about as often as they can be aligned, so reordered texts
part where plain MinHash would not. Texts that share sketches are compared word
by word: shingles they have in common, then an alignment within a band.

A sketch that many texts share, such as that of a passage they all quote, can't
have all of them compared. If they don't end up in one class, all pairs of those
texts that can be similar are found by their rare shingles instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.components import connected_components
from shopstream.llm.hashing import LOWER, WORD_BYTES, mix, slices, window_hashes, words_of
from shopstream.llm.tables import by_shuffle, keep, read, small_side

SHINGLE = 5  # words
SIMILARITY = 0.8
SKETCHES = 12
SAMPLED = 2  # k-mers of a sketch
AGREEING = 2  # sketches that candidates have in common; similar texts miss it once in some ten thousand
NEIGHBOURS = 4
PORTION = 2000
SEEDS = np.random.default_rng(5).integers(1, 1 << 63, SKETCHES, dtype=np.uint64)
CELL_BITS = 22  # of a shingle's hash, to count how common it is
PART_BITS = 12  # of a cell's number, for its place in one row of packed counts
MARKS = 8  # 64-bit numbers that sum up which shingles a text has


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words; a shorter text is one run."""
    return window_hashes(words, min(SHINGLE, len(words))) if len(words) else words


def order_sketches(words: np.ndarray) -> np.ndarray:
    """Sketches of one text, one for each seed; none if it has no words."""
    kmers = shingles(words)
    if not len(kmers):
        return np.zeros(0, np.int64)
    order = kmers.argsort(kind="stable")
    first = np.ones(len(kmers), bool)
    first[1:] = kmers[order][1:] != kmers[order][:-1]
    starts = np.flatnonzero(first)
    occurrence = np.empty(len(kmers), np.uint64)
    occurrence[order] = np.arange(len(kmers)) - np.repeat(starts, np.diff(np.append(starts, len(kmers))))
    labelled = kmers + occurrence * np.uint64(0x9E3779B97F4A7C15)
    n = min(SAMPLED, len(kmers))
    values = (labelled[None, :] ^ SEEDS[:, None]) * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    places = np.argpartition(values, n - 1, axis=1)[:, :n] if n < len(kmers) else np.tile(np.arange(n), (SKETCHES, 1))
    places.sort(axis=1)
    sketch = SEEDS.copy()
    for k in range(n):
        sketch = mix(sketch * np.uint64(31) + labelled[places[:, k]])
    return sketch.view(np.int64)


def sketch_texts(df: DataFrame, key: str, text: str) -> DataFrame:
    """Key, content (two hashes of the text) and sketches of each row."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            words = words_of(batch.column("text"), WORD_BYTES, LOWER)
            sketches = [order_sketches(words.hashes[a:b]) for a, b in zip(words.bounds, words.bounds[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sketches, pa.list_(pa.int64()))], ["key", "h1", "h2", "sketches"])

    content = F.coalesce(text, F.lit(""))
    rows = df.select(F.col(key).cast("long").alias("key"), F.xxhash64(content).alias("h1"), F.xxhash64(F.lit(1), content).alias("h2"), content.alias("text"))
    return rows.mapInArrow(sketch, "key long, h1 long, h2 long, sketches array<long>")


def sketch_groups(texts: DataFrame) -> DataFrame:
    """One row for each sketch and key of ``texts`` (key, sketches) that share it with
    others: sketch, ``size`` of the group, key and ``company``, the sizes of all
    groups that the key is in."""
    rows = texts.select("key", F.explode("sketches").alias("sketch"))
    sizes = rows.groupBy("sketch").agg(F.count("*").alias("size")).filter("size > 1")
    shared = rows.join(by_shuffle(sizes), "sketch")
    company = shared.groupBy("key").agg(F.sum("size").alias("company"))
    return keep(shared.join(by_shuffle(company), "key"), SKETCHES * texts.count())


def candidate_pairs(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of keys to compare, from different texts (key, sketches).

    In every group, all are compared with the text that has the most company, as
    the original of many edited copies does, and each with its next few in that
    order. So pairs grow with the texts, not with the square of a group, and
    small groups are compared in full.
    """
    leaders = groups.groupBy("sketch").agg(F.max_by("key", F.struct("company", -F.col("key"))).alias("other"))
    portion = F.pmod(F.xxhash64("key"), F.ceil(F.col("size") / PORTION))
    order = Window.partitionBy("sketch", portion).orderBy(F.desc("company"), "key")
    following = F.array(*(F.lead("key", k).over(order) for k in range(1, NEIGHBOURS + 1)))
    near = groups.select("key", following.alias("others")).select("key", F.explode("others").alias("other"))
    pairs = groups.join(by_shuffle(leaders), "sketch").select("key", "other").union(near)
    pairs = pairs.select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).filter("a < b").distinct()
    side = lambda name: texts.select(F.col("key").alias(name), F.col("sketches").alias(f"{name}_sketches"))
    agreeing = F.size(F.array_intersect("a_sketches", "b_sketches"))
    return keep(by_shuffle(pairs).join(side("a"), "a").join(by_shuffle(side("b")), "b").filter(agreeing >= AGREEING).select("a", "b"), (NEIGHBOURS + 1) * groups.count())


def undecided(groups: DataFrame, classes: DataFrame) -> DataFrame:
    """Keys, with their class, in groups that were too large to compare in full and
    whose texts are of several classes (node, component)."""
    crowded = groups.filter(F.col("size") > NEIGHBOURS + 1).select("sketch", "key")
    placed = crowded.join(by_shuffle(classes), F.col("key") == F.col("node"), "left").select("sketch", "key", F.coalesce("component", "key").alias("class"))
    several = placed.groupBy("sketch").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high").select("sketch")
    return placed.join(by_shuffle(several), "sketch").select("key", "class").distinct()


def distinct_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Parts of the batches, with the shingles of each text."""
    for batch in (part for whole in batches for part in slices(whole, "text")):
        words = words_of(batch.column("text"), WORD_BYTES, LOWER)
        yield batch, [np.unique(shingles(words.hashes[a:b])) for a, b in zip(words.bounds, words.bounds[1:])]


def cells(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def commonness(texts: DataFrame) -> np.ndarray:
    """How common a shingle is among ``texts``, by its cell, in one byte: 0 if one text
    at most has it, else more for every tenth more texts. Shingles that share a cell
    count together, so the number is never too small.

    The tasks pack the bytes, so that a few megabytes reach the driver and every
    worker, however many texts there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in distinct_shingles(batches):
            cell, n = np.unique(cells(np.concatenate(found)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(n)], ["cell", "n"])

    def pack(part: pa.Table) -> pa.Table:
        levels = np.zeros(1 << PART_BITS, np.uint8)
        cell = part.column("cell").to_numpy()
        levels[cell % len(levels)] = np.minimum(np.log(part.column("n").to_numpy()) / np.log(1.1), 255)
        return pa.table({"part": [cell[0] >> PART_BITS], "levels": [levels.tobytes()]})

    counts = texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).filter("n > 1")
    common = np.zeros((1 << CELL_BITS - PART_BITS, 1 << PART_BITS), np.uint8)
    for part, levels in counts.groupBy(F.shiftright("cell", PART_BITS).alias("part")).applyInArrow(pack, "part long, levels binary").collect():
        common[part] = np.frombuffer(levels, np.uint8)
    return common.reshape(-1)


def parity_marks(found: np.ndarray) -> np.ndarray:
    """Bits that tell of each share of the possible shingles whether ``found`` has an odd
    number of it. Where the bits of two texts differ, so does a shingle at least."""
    odd = np.bincount((found % np.uint64(64 * MARKS)).astype(np.int64), minlength=64 * MARKS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def crossing_pairs(texts: DataFrame) -> DataFrame:
    """All pairs (a, b) of keys of ``texts`` (key, class, text) that are of different
    classes and can be similar.

    Sort the shingles of every text from rare to common. Two texts with four fifths
    of them in common then share one that is in the first fifth of the longer text
    and in the first ninth of the shorter. What a whole family of texts has in common
    comes later, unless nearly all of a text is that. Most texts that meet so still
    differ too much; their parity marks show it before the texts are compared.
    """
    shared = texts.sparkSession.sparkContext.broadcast(commonness(texts))

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["shingle", "key", "class", "size", "before", "after", "first", "marks"]
        for batch, found in distinct_shingles(batches):
            rows = []
            for i, own in enumerate(found):
                common = shared.value[cells(own)]
                order = np.lexsort((own, common))
                size, single = len(own), int((common == 0).sum())
                # Rounded down, so that no pair is lost to the last digit.
                least, least_short = (int(np.ceil(share * size - 1e-6)) for share in (SIMILARITY, 2 * SIMILARITY / (1 + SIMILARITY)))
                # Those that no other text has come first and can't be shared.
                place = np.arange(single, size - least + 1 if size else 0)
                rows.append((own[order[place]].view(np.int64), np.full(len(place), i), np.full(len(place), size), place - single, size - place, place <= size - least_short))
            shingle, row, size, before, after, first = (np.concatenate(x) for x in zip(*rows))
            marks = pa.array([parity_marks(own) for own in found], pa.list_(pa.int64())).take(pa.array(row))
            key, of = (batch.column(c).take(pa.array(row)) for c in ("key", "class"))
            yield pa.RecordBatch.from_arrays([pa.array(shingle), key, of, *(pa.array(x) for x in (size, before, after, first)), marks], names)

    found = keep(texts.select("key", "class", "text").mapInArrow(rare, "shingle long, key long, class long, size long, before long, after long, first boolean, marks array<long>"))
    # Texts of a shingle's largest class only meet those of other classes.
    by_class = found.groupBy("shingle", "class").agg(F.count("*").alias("n")).groupBy("shingle")
    largest = by_class.agg(F.max_by("class", F.struct("n", "class")).alias("largest"), F.count("*").alias("classes")).filter("classes > 1")
    placed = keep(found.join(by_shuffle(largest.drop("classes")), "shingle").withColumn("main", F.col("class") == F.col("largest")).drop("largest"))
    meets = F.when(F.col("main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    short = placed.filter("first").withColumn("main", F.explode(meets)).alias("s")
    common = F.least("s.before", "l.before") + F.least("s.after", "l.after")
    similar_at_best = common * (1 + SIMILARITY) + 1e-6 >= SIMILARITY * (F.col("s.size") + F.col("l.size"))
    together = (F.col("s.shingle") == F.col("l.shingle")) & (F.col("s.main") == F.col("l.main")) & (F.col("s.class") != F.col("l.class"))
    # Texts with four fifths of their shingles in common differ in a ninth of all at most.
    differing = sum(F.bit_count(F.get("s.marks", F.lit(i)).bitwiseXOR(F.get("l.marks", F.lit(i)))) for i in range(MARKS))
    near_enough = 9 * differing <= F.col("s.size") + F.col("l.size")
    pairs = short.join(by_shuffle(placed.alias("l")), together & (F.col("s.size") <= F.col("l.size")) & similar_at_best & near_enough)
    return keep(pairs.select(F.least("s.key", "l.key").alias("a"), F.greatest("s.key", "l.key").alias("b")).distinct())


def aligned_words(a: np.ndarray, b: np.ndarray) -> int:
    """Words that an alignment matches in order, moving each by a quarter of the
    longer text at most: the band that similar texts need.

    Bits of one large number stand for the words of ``a``; each word of ``b``
    advances all alignments at once.
    """
    if len(a) > len(b):
        a, b = b, a
    equal = a == b[: len(a)]
    start = len(a) if equal.all() else int(equal.argmin())
    tail = a[start:][::-1] == b[start:][::-1][: len(a) - start]
    end = len(tail) if tail.all() else int(tail.argmin())
    middle, other = a[start : len(a) - end].tolist(), b[start : len(b) - end].tolist()
    if not middle or not other:
        return start + end
    places: dict[int, int] = {}
    for i, word in enumerate(middle):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(middle)) - 1
    reach = len(b) // 4 + 1
    band = (1 << (2 * reach + 1)) - 1
    state = full
    for j, word in enumerate(other):
        if found := places.get(word):
            found &= band << (j - reach) if j >= reach else band >> (reach - j)
            step = state & found
            state = ((state + step) | (state - step)) & full
    return start + end + len(middle) - state.bit_count()


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two texts, as word hashes, share four fifths of their shingles and,
    aligned in order, of their words."""
    if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)) - SHINGLE:
        return False
    x, y = np.unique(shingles(a)), np.unique(shingles(b))
    common = len(np.intersect1d(x, y, assume_unique=True))
    if common < SIMILARITY * (len(x) + len(y) - common):
        return False
    return aligned_words(a, b) >= SIMILARITY * max(len(a), len(b))


def verified(pairs: DataFrame, df: DataFrame, key: str, text: str) -> DataFrame:
    """The pairs, from a kept table, whose texts are similar."""
    side = lambda name: df.select(F.col(key).cast("long").alias(name), F.col(text).alias(f"{name}_text"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "a_text")):
            a, b = (words_of(batch.column(c), WORD_BYTES, LOWER) for c in ("a_text", "b_text"))
            chosen = [similar(a.hashes[a.bounds[i] : a.bounds[i + 1]], b.hashes[b.bounds[i] : b.bounds[i + 1]]) for i in range(batch.num_rows)]
            yield batch.select(["a", "b"]).filter(pa.array(chosen, pa.bool_()))

    return small_side(pairs, pairs.count()).join(side("a"), "a").join(side("b"), "b").mapInArrow(check, "a long, b long")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``df``: the key, ``text_id`` (smallest key with the
    identical text) and ``class_id`` (smallest key of all near duplicates).

    Words are compared without case and punctuation. Similar texts, and texts
    that a chain of similar ones connects, form a class. A null text counts as
    empty; texts without words are alike only if identical. Rows without a key
    have no class. Rows that repeat a key share its class. An empty table gives
    an empty result.
    """
    sketched = keep(sketch_texts(df, key, text))
    rows = sketched.count()
    named = sketched.filter("key is not null")
    texts = keep(named.groupBy("h1", "h2").agg(F.min("key").alias("text_id"), F.min_by("sketches", "key").alias("sketches")), rows)
    sketches = texts.select(F.col("text_id").alias("key"), "sketches").filter(F.size("sketches") > 0)
    groups = sketch_groups(sketches)
    classes = connected_components(verified(candidate_pairs(groups, sketches), df, key, text))

    crowd = keep(undecided(groups, classes), rows)
    crowded = keep(df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).join(small_side(crowd, crowd.count()), "key"))
    links = verified(crossing_pairs(crowded), df, key, text)
    classes = connected_components(links.union(classes.select("node", "component")))

    members = sketched.join(by_shuffle(texts.select("h1", "h2", "text_id")), ["h1", "h2"], "left").withColumn("text_id", F.when(F.col("key").isNotNull(), F.col("text_id")))
    return members.join(by_shuffle(classes), F.col("text_id") == F.col("node"), "left").select(
        F.col("key").alias(key), "text_id", F.coalesce("component", "text_id").alias("class_id")
    )


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates(read(spark, base_dir, "documents").select("doc_id", "text"))
