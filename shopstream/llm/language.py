"""Language identification by nearest centroid.

A text becomes a TF-IDF vector of its character n-grams. Each language has
several centroids, found by spherical k-means over sample texts, as one language
holds several kinds of text. A text gets the language of the centroid with the
highest cosine, and is rejected if even that one is farther away than sample texts
of that language and length are from centroids that were found without them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.hashing import BYTE_VALUES, LOWER, WORD_BYTES, chunks, mix, slices, text_data
from shopstream.llm.tables import read

FEATURES = 1 << 13
NGRAMS = (1, 2, 3)
CENTROIDS = 4
SAMPLE_TEXTS = 500  # per language, whole texts
SCORED_TOGETHER = 256
LENGTHS = 16  # classes of text length, each twice as long as the one before
ENOUGH = 20  # texts to tell how far away those of a length are
SPREAD = 6.0  # standard deviations that a text may be farther away than the mean
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray  # by centroid and length: a text whose best cosine is lower is rejected


def ngram_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Hashed n-gram counts of the texts, some at a time, with the first one's
    number. Runs of digits, marks and white space count as one space."""
    data, bounds = text_data(column)
    spaced = np.where(WORD_BYTES & ~((np.arange(256) >= 48) & (np.arange(256) <= 57)), LOWER, 32).astype(np.uint8)
    for low, high in chunks(bounds):
        for first in range(low, high, SCORED_TOGETHER):
            last = min(high, first + SCORED_TOGETHER)
            text = spaced[data[bounds[first] : bounds[last]]]
            owner = np.repeat(np.arange(last - first), np.diff(bounds[first : last + 1]))
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != 32) | (text[:-1] != 32) | (owner[1:] != owner[:-1])
            text, owner = BYTE_VALUES[text[new]], owner[new]
            counts = np.zeros((last - first) * FEATURES, np.float32)
            run = np.zeros(len(text), np.uint64)
            for n in range(1, max(NGRAMS) + 1):
                run = run[: len(text) - n + 1] * np.uint64(31) + text[n - 1 :]
                if n in NGRAMS and len(run):
                    same = owner[: len(run)] == owner[n - 1 :]
                    cell = owner[: len(run)] * FEATURES + (mix(run) % np.uint64(FEATURES)).astype(np.int64)
                    counts += np.bincount(cell[same], minlength=len(counts)).astype(np.float32)
            yield first, counts.reshape(last - first, FEATURES)


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def length_classes(counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(counts.sum(axis=1), 1)).astype(int).clip(0, LENGTHS - 1)


def find_centroids(vectors: np.ndarray) -> np.ndarray:
    """Centroids of one language, by spherical k-means."""
    random = np.random.default_rng(7)
    means = vectors[random.choice(len(vectors), min(CENTROIDS, len(vectors)), replace=False)]
    for _ in range(12):
        own = (vectors @ means.T).argmax(axis=1)
        means = np.stack([vectors[own == k].mean(axis=0) if (own == k).any() else means[k] for k in range(len(means))])
        means /= np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-9)
    return means


def least_cosines(texts: list[str], vectors: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """For each length, the lowest cosine that texts of a language are expected to have.

    Each half of the texts, whole and cut to all shorter lengths, is held against
    centroids of the other half. Lengths that few texts have take the limit of the next
    shorter one; without texts to compare, nothing is too far away.
    """
    lengths, cosines = [np.zeros(0, int)], [np.zeros(0)]
    for half in (0, 1) if len(texts) > 1 else ():
        means = find_centroids(vectors[1 - half :: 2])
        pieces = [t[:n] for t in texts[half::2] for n in (*(1 << k for k in range(2, LENGTHS) if 1 << k < len(t)), len(t))]
        for _, counts in ngram_counts(pa.array([t for t in pieces if any(map(str.isalpha, t))], pa.string())):
            lengths.append(length_classes(counts))
            cosines.append((unit_vectors(counts, idf) @ means.T).max(axis=1))
    length, cosine = np.concatenate(lengths), np.concatenate(cosines)
    least = np.zeros(LENGTHS)
    for k in range(LENGTHS):
        same = cosine[length == k]
        least[k] = max(0.0, same.mean() - SPREAD * same.std()) if len(same) >= ENOUGH else least[max(0, k - 1)]
    return least


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Fit on at most ``SAMPLE_TEXTS`` texts a language, those with the smallest
    hashes of their key, so the sample is spread over all labelled rows.

    Rows without a label or without a letter teach nothing. Without any labelled
    text the model has no languages and rejects everything.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(key).alias("hash")).filter(F.col("lang").isNotNull() & has_letter(F.col("text")))

    def first(rows: DataFrame, *order: str) -> DataFrame:
        return rows.withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("nth") <= SAMPLE_TEXTS)

    # The largest hash in each sample is found first, without moving any text.
    limits = first(rows.select("lang", "hash"), "hash").groupBy("lang").agg(F.max("hash").alias("last"))
    sample = first(rows.join(limits, "lang").filter("hash <= last"), "hash", "text").select("lang", "text").toPandas()
    return fit_samples({name: texts.tolist() for name, texts in sample.groupby("lang")["text"]})


def fit_samples(samples: dict[str, list[str]]) -> LanguageModel:
    """Fit on texts with letters, by language."""
    names = sorted(samples)
    if not names:
        return LanguageModel([], np.zeros((0, FEATURES), np.float32), np.ones(FEATURES, np.float32), np.zeros((0, LENGTHS)))
    counts = [np.concatenate([c for _, c in ngram_counts(pa.array(samples[name], pa.string()))]) for name in names]
    n = sum(map(len, counts))
    idf = np.log((1 + n) / (1 + sum((c > 0).sum(axis=0) for c in counts))).astype(np.float32) + 1
    centroids, languages, least = [], [], []
    for name, rows in zip(names, counts):
        vectors = unit_vectors(rows, idf)
        means = find_centroids(vectors)
        centroids.append(means)
        languages += [name] * len(means)
        least += [least_cosines(samples[name], vectors, idf)] * len(means)
    return LanguageModel(languages, np.concatenate(centroids).astype(np.float32), idf, np.stack(least))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred``, ``lang_score`` (cosine, 0 to 1) and
    ``lang_accepted``.

    Every whole text is read. A null text, or one without any letter, is
    ``und`` with score 0 and not accepted. Of equal cosines the alphabetically
    first language wins. Columns with the new names are replaced.
    """
    df = df.drop("lang_pred", "lang_score", "lang_accepted")
    shared = df.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, centroids, idf, least = shared.value
        names = np.array([*languages, UNKNOWN], object)
        for batch in (part for whole in batches for part in slices(whole, text)):
            best = np.full(batch.num_rows, len(languages))
            score, limit = np.zeros((2, batch.num_rows))
            if languages:
                for first, counts in ngram_counts(batch.column(text)):
                    cosines = unit_vectors(counts, idf) @ centroids.T
                    best[first : first + len(counts)] = cosines.argmax(axis=1)
                    score[first : first + len(counts)] = cosines.max(axis=1).clip(0, 1)
                    limit[first : first + len(counts)] = least[cosines.argmax(axis=1), length_classes(counts)]
            letters = batch.column("_letters").to_numpy(zero_copy_only=False)
            best[~letters], score[~letters] = len(languages), 0
            kept = batch.drop_columns(["_letters"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(names[best], pa.string()), pa.array(score), pa.array(letters & bool(languages) & (score >= limit))],
                [*kept.schema.names, "lang_pred", "lang_score", "lang_accepted"],
            )

    fields = "lang_pred string, lang_score double, lang_accepted boolean"
    schema = df.limit(0).selectExpr("*", *(f"cast(null as {f.split()[1]}) as {f.split()[0]}" for f in fields.split(", "))).schema
    return df.select("*", has_letter(F.col(text)).alias("_letters")).mapInArrow(predict, schema)


def held_out(parts: int, part: int, key: str = "doc_id") -> Column:
    """Whether a row belongs to the part that models must not learn from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == part


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of each document, learned from four fifths of the labelled ones."""
    documents = read(spark, base_dir, "documents")
    model = fit_languages(documents.filter(~held_out(5, 0)))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted")
    )
