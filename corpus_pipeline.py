"""From raw documents to tokens: language, copies, near copies, benchmarks, BPE.

Each stage reads what the one before it wrote, so a failed run loses one stage
at most. All but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.contamination import contaminated, find_phrases
from shopstream.llm.exact_dedup import find_copies
from shopstream.llm.language import fit_languages, identify_languages
from shopstream.llm.near_dedup import near_duplicates
from shopstream.llm.tables import keep, read, small_side
from shopstream.llm.tokens import decode_tokens, default_rank_file, encode_texts


def set_apart(docs: DataFrame) -> DataFrame:
    """Key, text and one struct of all other columns, whose names so can't clash
    with those that an operator adds."""
    others = [F.col(c) for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others, F.lit(0).alias("_")).alias("_others"))


def put_back(judged: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows that are left, with the columns of ``docs``."""
    return judged.select(*(F.col(c) if c in ("doc_id", "text") else F.col(f"_others.`{c}`").alias(c) for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are near one of the languages their labels teach. Null texts
    and texts without a letter go."""
    judged = identify_languages(set_apart(docs), fit_languages(docs))
    return put_back(judged.filter("lang_accepted"), docs)


def without_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each text, that with the largest key."""
    return put_back(find_copies(set_apart(docs)).filter("kept"), docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each class of near duplicates, that with the smallest key.
    Documents without a key are in no class and stay."""
    dropped = keep(near_duplicates(docs).filter("doc_id != class_id").select("doc_id").distinct(), docs.count())
    return docs.join(small_side(dropped, dropped.count()), "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents of which benchmark passages are less than a twentieth."""
    judged = find_phrases(set_apart(docs), read(spark, base_dir, "benchmark"))
    return put_back(judged.filter(~contaminated()), docs)


def tokenized(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    rank_file = default_rank_file()
    decoded = decode_tokens(encode_texts(docs, rank_file), rank_file)
    return decoded.withColumn("decodes", F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).drop("decoded")


STAGES = [
    ("language", known_language),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmarks),
    ("tokens", tokenized),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the tokens of what is left."""
    docs = read(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, base_dir))
    return docs
