"""Ranked lexical search, one term at a time with a limited number of accumulators.

Documents are indexed by term in blocks. A query adds up its terms' scores from the
rarest to the most common. Once the terms that are left can't lift a new document to
the k-th best partial score, only documents that have a partial score go on; their
scores are completed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.blocks import blocks_for, first_by_score, lists, pair_blocks
from shopstream.llm.hashing import LOWER, WORD_BYTES, slices, words_of
from shopstream.llm.tables import keep, read, small_side

BLOCK_POSTINGS = 1 << 20
BLOCK_ITEM_TERMS = 1 << 18
LENGTH_PERCENT = 50  # how much a document's length lowers its scores

INDEX = "row long, id long, length long, terms array<long>, times array<long>"
FOUND = "item long, id long, score long"


def index_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct terms of each text, as 64-bit hashes, and how often each occurs."""
    names = ["row", "id", "length", "terms", "times"]
    for batch in batches:
        for part in slices(batch, "text"):
            words = words_of(part.column("text"), WORD_BYTES, LOWER)
            lengths = np.diff(words.bounds)
            text = np.repeat(np.arange(len(part)), lengths)
            order = np.lexsort((words.hashes, text))
            text, hashes = text[order], words.hashes[order]
            begins = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])])[: len(text)])
            bounds = pa.array(np.searchsorted(text[begins], np.arange(len(part) + 1)).astype(np.int32))
            terms = pa.ListArray.from_arrays(bounds, pa.array(hashes[begins].view(np.int64)))
            times = pa.ListArray.from_arrays(bounds, pa.array(np.diff(np.append(begins, len(text)))))
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("id"), pa.array(lengths), terms, times], names)


def index(df: DataFrame, key: str, text: str) -> DataFrame:
    """One row for each row of ``df`` with a term: its number ``row``, ``id``, its
    ``length`` in terms, and its distinct ``terms`` with their ``times``."""
    rows = df.select(F.col(key).alias("id"), F.col(text).alias("text")).withColumn("row", F.monotonically_increasing_id())
    return keep(rows.mapInArrow(index_texts, INDEX).filter("length > 0"))


class InvertedBlock:
    """For each wanted term, the documents of a block that have it and what one unit of
    the term's weight is worth in each."""

    def __init__(self, documents: pa.Table, wanted: np.ndarray):
        terms, sizes = lists(documents, "terms")
        times, _ = lists(documents, "times")
        document = np.repeat(np.arange(len(documents)), sizes)
        number = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
        hit = wanted[number] == terms
        number, document, times = number[hit], document[hit], times[hit]
        damping = documents["damping"].to_numpy()[document]
        order = np.argsort(number, kind="stable")
        self.documents = document[order]
        self.values = ((1_000_000_000 * times) // (1000 * times + 20 * damping))[order]
        self.bounds = np.searchsorted(number[order], np.arange(len(wanted) + 1))
        self.size = len(documents)

    def rank(self, numbers: np.ndarray, weights: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores for terms given from the rarest on: the ``most`` best are
        among them, ties included, and have their exact scores."""
        postings = [slice(self.bounds[n], self.bounds[n + 1]) for n in numbers]
        bounds = [int(w) * int(self.values[p].max(initial=0)) for w, p in zip(weights, postings)]
        left = sum(bounds)
        scores, alive = np.zeros(self.size, np.int64), None
        for weight, part, bound in zip(weights, postings, bounds):
            documents, values = self.documents[part], self.values[part]
            if alive is None and self.size > most and left < np.partition(scores, -most)[-most]:
                alive = np.flatnonzero(scores)  # no further accumulators
            if alive is None:
                scores[documents] += weight * values
            elif len(documents):
                at = np.minimum(np.searchsorted(documents, alive), len(documents) - 1)
                has = documents[at] == alive
                scores[alive[has]] += weight * values[at[has]]
            left -= bound
        found = np.flatnonzero(scores)
        return found, scores[found]


def search_block(most: int):
    """Best documents of a block for each item of another."""

    def search(items: pa.Table, documents: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3]
        if len(items) and len(documents):
            terms, sizes = lists(items, "terms")
            weights, _ = lists(items, "weights")
            wanted = np.unique(terms)
            block, ids = InvertedBlock(documents, wanted), documents["id"].to_numpy()
            ends = np.cumsum(sizes)
            for item, begin, end in zip(items["row"].to_numpy(), ends - sizes, ends):
                rarest = begin + np.argsort(-weights[begin:end], kind="stable")
                places, scores = block.rank(np.searchsorted(wanted, terms[rarest]), weights[rarest], most)
                first = first_by_score(scores, ids[places], most)
                found.append((np.full(len(first), item), ids[places[first]], scores[first]))
        return pa.table([np.concatenate(column) for column in zip(*found)], names=["item", "id", "score"])

    return search


def rank_documents(
    documents: DataFrame, items: DataFrame, most: int = 50, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``most`` documents that match each item best: ``item_id``, ``rank``, ``id``
    and ``score``; documents without a term of the item have no score.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower
    case. A term counts more the fewer documents have it, the more often it occurs and
    the shorter the document is; the scores are whole numbers. Equal scores go by
    ascending key.

    Null and empty texts have no terms. Documents without a key count in the statistics
    but are not returned; document keys are whole numbers. Repeated documents are ranked
    one by one, repeated rows of ``items`` once; different texts with one item key are
    ranked each by itself.
    """
    corpus = index(documents, key, text)
    numbered = keep(items.select(F.col(item).alias("item_id"), F.col(item_text).alias("text")).distinct().withColumn("item", F.monotonically_increasing_id()))
    asked = index(numbered, "item", "text").select(F.col("id").alias("row"), F.explode("terms").alias("term"))
    n, length, postings = corpus.agg(F.count("*"), F.sum("length"), F.sum(F.size("terms").cast("long"))).first()

    terms = asked.select("term").distinct()
    common = corpus.select(F.explode("terms").alias("term")).join(small_side(terms, terms.count()), "term").groupBy("term").agg(F.count("*").alias("documents"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n + 2) / (2 * F.col("documents") + 1)))
    weighted = keep(
        asked.join(common, "term")
        .groupBy("row")
        .agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("all"))
        .select("row", F.col("all.term").alias("terms"), F.col("all.weight").alias("weights"))
    )
    asked_terms = weighted.agg(F.sum(F.size("terms").cast("long"))).first()[0]

    damping = F.expr(f"{100 - LENGTH_PERCENT} + ({LENGTH_PERCENT} * length * {n}L) div {length or 1}L")
    ranked = corpus.filter("id is not null").select("row", "id", damping.alias("damping"), "terms", "times")
    parts = pair_blocks(weighted, ranked, blocks_for(asked_terms, BLOCK_ITEM_TERMS), blocks_for(postings, BLOCK_POSTINGS)).applyInArrow(search_block(most), FOUND)
    best = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    first = parts.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)
    return first.join(numbered, "item").select("item_id", "rank", "id", "score")


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    found = rank_documents(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
