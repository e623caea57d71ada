"""Hard negatives for contrastive training, by a vertical scan of the vectors.

A block of vectors is stored by dimension. An anchor reads the dimensions in which
it is largest first and adds up partial scores. The least and greatest values of
the dimensions still unread bound what each candidate can reach; candidates that
can't matter any more leave the bitmap, and the rest end with exact scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.blocks import first_by_score, pair_blocks
from shopstream.llm.tables import keep
from shopstream.llm.vectors import as_long, block_counts, exact_type, integers, usable_vectors

DIMS_A_STEP = 16
POSITIVES = "anchor_row long, id long, score long"
NEGATIVES = "anchor_row long, anchor_id long, positive int, positive_id long, positive_score long, id long, score long"

Useful = Callable[[np.ndarray, np.ndarray], np.ndarray]


class VerticalBlock:
    """Vectors by dimension, with the range of each dimension."""

    def __init__(self, vectors: np.ndarray):
        self.columns = np.ascontiguousarray(vectors.T)
        self.low, self.high = vectors.min(axis=0), vectors.max(axis=0)

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, useful: Useful) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of the candidates (a bitmap) that stay useful.

        ``useful`` tells from the least and greatest score that each can reach.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([(anchor * self.low)[order], (anchor * self.high)[order]], axis=0)
        least, most = np.cumsum(ends[:, ::-1], axis=1)[:, ::-1]
        places = np.flatnonzero(candidates)
        partial = np.zeros(len(places), anchor.dtype)
        for first in range(0, len(order), DIMS_A_STEP):
            dims = order[first : first + DIMS_A_STEP]
            # While most candidates are left, whole columns are read faster than parts.
            dense = 2 * len(places) > self.columns.shape[1]
            partial += (anchor[dims] @ self.columns[dims])[places] if dense else anchor[dims] @ self.columns[dims[:, None], places]
            rest = first + len(dims)
            low, high = (least[rest], most[rest]) if rest < len(order) else (0, 0)
            stay = useful(partial + low, partial + high)
            places, partial = places[stay], partial[stay]
            if not len(places):
                break
        return places, partial


def among_best(most: int) -> Useful:
    """Candidates that can still be among the ``most`` best."""

    def useful(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return high >= np.partition(low, -most)[-most] if len(low) > most else np.ones(len(low), bool)

    return useful


def within_windows(windows: list[tuple[int, int]], most: int) -> Useful:
    """Candidates that can still be among the ``most`` best scores of some window."""

    def useful(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        stay = np.zeros(len(low), bool)
        for least, greatest in windows:
            inside = low[(low >= least) & (high <= greatest)]
            floor = np.partition(inside, -most)[-most] if len(inside) >= most else least
            stay |= (high >= floor) & (low <= greatest)
        return stay

    return useful


def anchored(anchors: pa.Table, vectors: pa.Table) -> Iterator[tuple[int, np.ndarray, VerticalBlock]]:
    """Each anchor's place and vector with the block that it searches."""
    if len(anchors) and len(vectors):
        asked, held = integers(anchors), integers(vectors)
        kind = exact_type(asked, held)
        block = VerticalBlock(held.astype(kind))
        for place, anchor in enumerate(asked.astype(kind)):
            yield place, anchor, block


def find_positives(most: int):
    """Best vectors of a block that have the anchor's label."""

    def find(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        rows, ids, labels = (vectors[name].to_numpy() for name in ("row", "id", "label"))
        found = [(np.zeros(0, np.int64),) * 3]
        for place, anchor, block in anchored(anchors, vectors):
            row = anchors["row"][place].as_py()
            places, scores = block.scan(anchor, (labels == anchors["label"][place].as_py()) & (rows != row), among_best(most))
            first = first_by_score(scores, ids[places], most)
            found.append((np.full(len(first), row), ids[places[first]], as_long(scores[first])))
        return pa.table([np.concatenate(column) for column in zip(*found)], names=["anchor_row", "id", "score"])

    return find


def find_negatives(most: int, low: int, high: int):
    """Best vectors of a block with another label, for each positive of an anchor, that
    score ``low`` to ``high`` percent of what the positive scores."""

    def find(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        ids, labels = (vectors[name].to_numpy() for name in ("id", "label"))
        found = {name: [np.zeros(0, np.int64)] for name in ("anchor_row", "anchor_id", "positive", "positive_id", "positive_score", "id", "score")}
        for place, anchor, block in anchored(anchors, vectors):
            row, anchor_id, label, positives = (anchors[name][place].as_py() for name in ("row", "id", "label", "positives"))
            windows = [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in positives]
            places, scores = block.scan(anchor, labels != label, within_windows(windows, most))
            for number, (positive, (least, greatest)) in enumerate(zip(positives, windows)):
                inside = np.flatnonzero((scores >= least) & (scores <= greatest))
                first = inside[first_by_score(scores[inside], ids[places[inside]], most)]
                values = (row, anchor_id, number, positive["id"], positive["score"])
                for column, value in zip(found.values(), values):
                    column.append(np.full(len(first), value))
                found["id"].append(ids[places[first]])
                found["score"].append(as_long(scores[first]))
        table = pa.table({name: np.concatenate(column) for name, column in found.items()})
        return table.set_column(2, "positive", table["positive"].cast(pa.int32()))

    return find


def hard_negatives(
    df: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    low: int = 80,
    high: int = 100,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Rows of another label that are nearly as close to an anchor as its positives:
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``,
    ``negative_score``.

    Scores are inner products of components rounded down to 256ths. The positives of
    an anchor are the ``positives`` best other rows of its label. For each, the
    ``negatives`` best rows of other labels follow whose score is ``low`` to ``high``
    percent of the positive's. Equal scores go by ascending key; a positive with a
    negative score has no such rows. Rows without a key, label or usable vector take
    no part (see ``usable_vectors``), vectors meet only others of their length, and a
    repeated row is a row of its own. Keys and labels are whole numbers.
    """
    vectors = usable_vectors(df, key, vector, anchors, label)
    asking, total = block_counts(vectors)
    best = Window.partitionBy("anchor_row").orderBy(F.desc("score"), "id")
    near = (
        pair_blocks(vectors.filter("asks"), vectors, asking, total, ("dims",))
        .applyInArrow(find_positives(positives), POSITIVES)
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= positives)
        .groupBy(F.col("anchor_row").alias("row"))
        .agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    )
    judged = keep(vectors.filter("asks").join(near, "row"))
    parts = pair_blocks(judged, vectors, asking, total, ("dims",)).applyInArrow(find_negatives(negatives, low, high), NEGATIVES)
    best = Window.partitionBy("anchor_row", "positive").orderBy(F.desc("score"), "id")
    return (
        parts.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
