"""Exact top-k search by inner product: Fagin's threshold algorithm.

Each block of vectors keeps one sorted list per dimension. A query reads all lists
from the end that suits the sign of its component, scores each vector when a list
first shows it, and stops once no vector deeper in the lists can beat its k-th
result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.blocks import first_by_score, pair_blocks
from shopstream.llm.tables import read
from shopstream.llm.vectors import as_long, block_counts, exact_type, integers, usable_vectors

FOUND = "query_row long, query_id long, id long, score long"


class SortedLists:
    """Vectors with one ascending list of their components for each dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)

    def search(self, query: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of vectors among which are the ``most`` best, ties included."""
        n = len(self.vectors)
        falling, rising = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        seen, places, scores = np.zeros(n, bool), [], []
        done, depth, best = 0, min(n, 2 * most), np.zeros(0, query.dtype)
        while True:
            shown = np.zeros(n, bool)
            shown[self.order[falling, n - depth : n - done]] = True
            shown[self.order[rising, done:depth]] = True
            if depth == n:  # also brings in all vectors for a query of zeros
                shown[:] = True
            new = np.flatnonzero(shown & ~seen)
            seen |= shown
            places.append(new)
            scores.append(self.vectors[new] @ query)
            best = np.concatenate([best, scores[-1]])
            best = best if len(best) <= most else np.partition(best, -most)[-most:]
            # No vector that all lists still hide scores above this.
            bound = query[falling] @ self.values[falling, n - depth] + query[rising] @ self.values[rising, depth - 1]
            if seen.all() or len(best) == most and bound < best.min():
                return np.concatenate(places), np.concatenate(scores)
            done, depth = depth, min(n, 4 * depth)


def search_block(most: int):
    """Best vectors of a block for each query of another."""

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 4]
        if len(queries) and len(vectors):
            asked, held = integers(queries), integers(vectors)
            kind = exact_type(asked, held)
            lists = SortedLists(held.astype(kind))
            ids, rows = vectors["id"].to_numpy(), vectors["row"].to_numpy()
            for query, query_id, query_row in zip(asked.astype(kind), queries["id"].to_numpy(), queries["row"].to_numpy()):
                places, scores = lists.search(query, most + 1)  # the query may find itself
                others = rows[places] != query_row
                places, scores = places[others], scores[others]
                first = first_by_score(scores, ids[places], most)
                found.append((np.full(len(first), query_row), np.full(len(first), query_id), ids[places[first]], as_long(scores[first])))
        return pa.table([np.concatenate(column) for column in zip(*found)], names=["query_row", "query_id", "id", "score"])

    return search


def top_matches(df: DataFrame, queries: Column, most: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``most`` other rows with the highest inner products for each row that
    ``queries`` marks: ``query_id``, ``rank``, ``id``, ``score``.

    Components are rounded down to 256ths and scored as whole numbers. Equal scores
    go by ascending key. Rows without a key or with an unusable vector take no part
    (see ``usable_vectors``); vectors meet only others of their length. A repeated
    row is a row of its own: it can be found, and asks for itself. Keys are whole
    numbers. A table without usable rows gives an empty result.
    """
    vectors = usable_vectors(df, key, vector, queries)
    asking, total = block_counts(vectors)
    parts = pair_blocks(vectors.filter("asks"), vectors, asking, total, ("dims",)).applyInArrow(search_block(most), FOUND)
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "id")
    return parts.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five embeddings closest to every fiftieth one."""
    found = top_matches(read(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.withColumnRenamed("id", "vec_id")
