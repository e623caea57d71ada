"""Toxicity by class-conditional Kneser-Ney models.

Two language models, of toxic and of ordinary texts, are counted over all
labelled documents. Both discount their own counts and leave the freed mass to
one shared backoff: in how many different contexts a word appears at all. An
expression too rare to tell the classes apart so has the same probability in
both, and only the others need to be stored. A text is judged by the
log-likelihood ratio per word of its most toxic passage, as an average over a long
text would hide a few insults.

The model is a table with one row for each word or pair of words. Its most frequent
rows are sent to all tasks; texts get the rest, if there is more, through a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.llm.hashing import LOWER, WORD_BYTES, slices, words_of
from shopstream.llm.language import held_out
from shopstream.llm.tables import keep, read, small_side

DISCOUNT = 8.0
BACKOFF = 0.1
PASSAGE = 8  # words
THRESHOLD = 0.3
SENT_ROWS = 1 << 21  # of the model, to all tasks: 12 bytes each
BINS, BIN_WIDTH = 400, 0.02
CLASSES = ("toxic", "ordinary")
PORTIONS = 1024  # of all pairs; those of a word are in four at most
START = 1  # stands before the first word of a text
PAIR_COLUMNS = ["before", *CLASSES, *(f"{c}_after" for c in CLASSES)]


class Ratios(NamedTuple):
    """Log-likelihood ratios by the hash of a word or pair, in order of the hashes."""

    ngrams: np.ndarray
    ratios: np.ndarray

    def of(self, ngrams: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
        if not len(self.ngrams):
            return otherwise
        at = np.minimum(np.searchsorted(self.ngrams, ngrams), len(self.ngrams) - 1)
        return np.where(self.ngrams[at] == ngrams, self.ratios[at], otherwise)


class ToxicityModel(NamedTuple):
    frequent: Ratios
    rare: DataFrame | None  # ngram and ratio of what is not in ``frequent``
    slope: float = 0.0
    middle: float = 0.0


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of the words before them, and the texts' bounds."""
    found = words_of(column, WORD_BYTES, LOWER)
    word = found.hashes.view(np.int64)
    before = np.full_like(word, START)
    before[1:] = word[:-1]
    starts = found.bounds[:-1]
    before[starts[starts < len(word)]] = START
    return word, before, found.bounds


def pair_hashes(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The word's hash, with the bits of the earlier one turned by one place and mixed in."""
    turned = before.view(np.uint64)
    return (turned << np.uint64(1) | turned >> np.uint64(63)).view(np.int64) ^ word


def pair_hash() -> Column:
    """As ``pair_hashes``."""
    return F.shiftleft("before", 1).bitwiseOR(F.shiftrightunsigned("before", 63)).bitwiseXOR(F.col("word"))


def count_pairs(labelled: DataFrame, text: str, toxic: str) -> DataFrame:
    """How often each pair of words stands in texts of either class, which of 64 groups
    of words it follows there (a small sketch of its different contexts), and how many
    different pairs these are.

    Only pairs with enough contexts to tell the classes apart have rows of their own.
    The many others of a word are counted together, with a null ``before``. Tasks send
    lists of counts for many pairs at once, sorted by word, which take little more than
    half the space of a row for each pair. A common word's pairs are dealt into several portions.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            word, before, bounds = hashed_words(batch.column("text"))
            label = np.repeat(batch.column("toxic").to_numpy(), np.diff(bounds))
            if not len(word):
                continue
            context = np.where(before == START, START, np.roll(before, 1)) & 63
            order = (pair_hashes(before, word) ^ context << 58).argsort()
            before, word, label, context = before[order], word[order], label[order], context[order]
            new = (word[1:] != word[:-1]) | (before[1:] != before[:-1]) | (context[1:] != context[:-1])
            first = np.flatnonzero(np.append(True, new))
            times = [np.add.reduceat(of_class, first).astype(np.int32) for of_class in (label, 1 - label)]
            before, word, context = before[first], word[first], context[first].astype(np.int8)
            portion = (word ^ before & 3) % PORTIONS
            order = np.lexsort((word, portion))
            portion, first = np.unique(portion[order], return_index=True)
            ends = pa.array(np.append(first, len(word)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x[order])) for x in (word, before, context, *times)]
            yield pa.RecordBatch.from_arrays([pa.array(portion), *lists], ["portion", *listed])

    listed = {"word": "long", "before": "long", "context": "tinyint", **dict.fromkeys(CLASSES, "int")}
    rows = labelled.select(F.col(text).alias("text"), (F.col(toxic) == 1).cast("long").alias("toxic"))
    portions = rows.mapInArrow(count, "portion long, " + ", ".join(f"{name} array<{kind}>" for name, kind in listed.items())).repartition("portion")
    pairs = (
        portions.select("portion", F.inline(F.arrays_zip(*listed)))
        .groupBy("portion", "word", "before")
        .agg(*(F.sum(c).alias(c) for c in CLASSES), *(F.expr(f"bit_or(if({c} > 0, shiftleft(1L, context), 0L))").alias(f"{c}_after") for c in CLASSES))
    )
    telling = told_apart(*(F.bit_count(f"{c}_after") for c in CLASSES))
    return (
        pairs.withColumns({"first": F.col("before") == START, "before": F.when(telling, F.col("before"))})
        .groupBy("portion", "word", "before")
        .agg(
            *(F.sum(c).alias(c) for c in CLASSES),
            *(F.bit_or(f"{c}_after").alias(f"{c}_after") for c in CLASSES),
            *(F.count_if(F.col(c) > 0).alias(f"{c}_contexts") for c in CLASSES),
            F.count("*").alias("contexts"),
            *(F.sum(F.when(F.col("first"), F.col(c)).otherwise(0)).alias(f"{c}_texts") for c in CLASSES),
        )
    )


def told_apart(*contexts: Column) -> Column:
    """Whether a word or pair has enough different contexts in either class."""
    return F.greatest(*contexts) > DISCOUNT


def model_table(pairs: DataFrame) -> DataFrame:
    """``ngram``, ``ratio`` and ``times`` of all words and pairs whose probability
    differs between the classes; empty if a class has no words."""
    counts = [*CLASSES, *(f"{c}_contexts" for c in CLASSES), "contexts"]
    texts = [f"{c}_texts" for c in CLASSES]
    words = pairs.groupBy("word").agg(*(F.sum(c).alias(c) for c in (*counts, *texts)))
    totals = words.agg(*(F.sum(c).alias(f"all_{c}") for c in (*CLASSES, "contexts")), *(F.sum(c).alias(c) for c in texts)).filter("all_toxic > 0 and all_ordinary > 0")
    words = words.drop(*texts)

    def spread(contexts: Column) -> Column:
        # Many copies of one passage repeat a word in the same few contexts.
        return F.greatest(1 - DISCOUNT / F.greatest(contexts, F.lit(1)), F.lit(0.0))

    def chance(c: str) -> Column:
        return (1 - BACKOFF) * F.col(c) * spread(F.col(f"{c}_contexts")) / F.col(f"all_{c}") + BACKOFF * F.col("contexts") / F.col("all_contexts")

    def joint(c: str) -> Column:
        seen = F.coalesce(f"{c}_before", f"{c}_texts")
        return (1 - BACKOFF) * F.col(c) * spread(F.bit_count(f"{c}_after")) / F.greatest(seen, F.lit(1)) + BACKOFF * F.col(f"{c}_chance")

    rows = lambda ngram, toxic, ordinary: (ngram.alias("ngram"), F.log(toxic / ordinary).cast("float").alias("ratio"), (F.col("toxic") + F.col("ordinary")).alias("times"))
    words = words.join(F.broadcast(totals))
    chances = words.select("word", *(chance(c).alias(f"{c}_chance") for c in CLASSES), *(f"{c}_texts" for c in CLASSES))
    before = words.select(F.col("word").alias("before"), *(F.col(c).alias(f"{c}_before") for c in CLASSES))
    joined = pairs.filter("before is not null").select("word", *PAIR_COLUMNS).join(chances, "word").join(before, "before", "left")
    single = words.filter(told_apart(*(f"{c}_contexts" for c in CLASSES))).select(*rows(F.col("word"), *map(chance, CLASSES)))
    return single.union(joined.select(*rows(pair_hash(), *map(joint, CLASSES))))


def fit_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Fit on every row of ``labelled`` whose label is 0 or 1.

    If a class has no words, the model finds nothing toxic and nothing ordinary:
    every text then scores the toxic share of the labels.
    """
    labelled = labelled.filter(F.col(toxic).isin(0, 1))
    table = keep(model_table(keep(count_pairs(labelled, text, toxic))))
    rare = None
    if table.count() > SENT_ROWS:
        frequent = keep(table.orderBy(F.desc("times"), "ngram").limit(SENT_ROWS))
        rare, table = keep(table.join(frequent.select("ngram"), "ngram", "left_anti").select("ngram", "ratio")), frequent
    rows = table.select("ngram", "ratio").toPandas().sort_values("ngram")
    model = ToxicityModel(Ratios(rows["ngram"].to_numpy(np.int64), rows["ratio"].to_numpy(np.float32)), rare)
    return calibrated(model, labelled, text, toxic)


def calibrated(model: ToxicityModel, labelled: DataFrame, text: str, toxic: str) -> ToxicityModel:
    """The model with the logistic curve that turns ratios into probabilities,
    fitted to the counts of labelled texts in narrow bins of the ratio."""
    ratio = F.col("toxic_ratio")
    bins = (
        with_ratios(labelled.select(F.col(text).alias("text"), F.col(toxic).alias("label")), model, "text")
        .groupBy(F.greatest(F.lit(-BINS), F.least(F.lit(BINS), F.round(ratio / BIN_WIDTH))).alias("bin"), "label")
        .count()
        .toPandas()
    )
    x, y, n = bins["bin"].to_numpy(float) * BIN_WIDTH, bins["label"].to_numpy(float), bins["count"].to_numpy(float)
    x = np.stack([x, np.ones_like(x)])
    weights = np.zeros(2)
    for _ in range(50):  # Newton steps, slightly regularised
        p = 1 / (1 + np.exp(-np.clip(weights @ x, -30, 30)))
        step = np.linalg.solve((x * n * p * (1 - p)) @ x.T + np.eye(2) * 1e-2, (x * n) @ (y - p) - 1e-2 * weights)
        weights += np.clip(step, -5, 5)
    return model._replace(slope=float(weights[0]), middle=float(weights[1]))


def passage_ratios(column: pa.Array, *known: Ratios) -> np.ndarray:
    """Log-likelihood ratio per word of the most toxic passage of each text."""
    word, before, bounds = hashed_words(column)
    pairs = pair_hashes(before, word)
    ratios = np.zeros(len(word), np.float32)
    for ngrams in (word, pairs):  # what is known of a pair outdoes its word
        for table in known:
            ratios = table.of(ngrams, ratios)
    sums = np.concatenate([[0.0], np.cumsum(ratios, dtype=float)])
    ends = np.arange(1, len(word) + 1)
    begins = np.maximum(ends - PASSAGE, np.repeat(bounds[:-1], np.diff(bounds)))
    best = np.zeros(len(column))
    filled = np.diff(bounds) > 0
    if len(word):
        best[filled] = np.maximum.reduceat((sums[ends] - sums[begins]) / PASSAGE, bounds[:-1][filled])
    return best


def with_rare(df: DataFrame, model: ToxicityModel, text: str) -> DataFrame:
    """``df`` with ``_rare``: the rows of the model that a text needs beyond the
    frequent ones, as structs of ngram and ratio. Equal texts share them."""
    shared = df.sparkSession.sparkContext.broadcast(model.frequent.ngrams)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            word, before, bounds = hashed_words(batch.column("text"))
            owner = np.repeat(batch.column("content").to_numpy(), np.diff(bounds))
            asked = np.unique(np.stack([np.tile(owner, 2), np.concatenate([word, pair_hashes(before, word)])]), axis=1)
            asked = asked[:, ~np.isin(asked[1], shared.value)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in asked], ["_content", "ngram"])

    content = F.xxhash64(text)
    asked = df.select(content.alias("content"), F.col(text).alias("text")).mapInArrow(ask, "_content long, ngram long")
    found = asked.join(model.rare, "ngram").distinct().groupBy("_content").agg(F.collect_list(F.struct("ngram", "ratio")).alias("_rare"))
    return df.withColumn("_content", content).join(found, "_content", "left").drop("_content")


def with_ratios(df: DataFrame, model: ToxicityModel, text: str) -> DataFrame:
    df = df.drop("toxic_ratio")
    schema = T.StructType([*df.schema.fields, T.StructField("toxic_ratio", T.DoubleType())])
    shared = df.sparkSession.sparkContext.broadcast(model.frequent)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, text)):
            known = [shared.value]
            if "_rare" in batch.schema.names:
                rare = batch.column("_rare").flatten()
                ngrams, ratios = (rare.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                order = ngrams.argsort()
                known.append(Ratios(ngrams[order], ratios[order]))
                batch = batch.drop_columns(["_rare"])
            ratios = pa.array(passage_ratios(batch.column(text), *known))
            yield pa.RecordBatch.from_arrays([*batch.columns, ratios], [*batch.schema.names, "toxic_ratio"])

    return (df if model.rare is None else with_rare(df, model, text)).mapInArrow(score, schema)


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``df`` with ``toxicity``, the probability (0 to 1) that a reader calls the
    text toxic. The whole text is read; a null or wordless text has a ratio of 0.
    Columns called ``toxicity`` or ``toxic_ratio`` are replaced."""
    scored = with_ratios(df.drop("toxicity"), model, text)
    return scored.withColumn("toxicity", 1 / (1 + F.exp(-(F.col("toxic_ratio") * model.slope + model.middle)))).drop("toxic_ratio")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document, learned from three quarters of the labelled ones."""
    documents = read(spark, base_dir, "documents").select("doc_id", "text")
    labels = read(spark, base_dir, "labels").select("doc_id", "toxic").filter(~held_out(4, 2))
    model = fit_toxicity(documents.join(small_side(labels, labels.count()), "doc_id"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out(4, 2).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    )
