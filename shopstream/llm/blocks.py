"""Every row of one table against every row of another, a block of each at a time."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_blocks(left: DataFrame, right: DataFrame, left_blocks: int, right_blocks: int, within: tuple[str, ...] = ()):
    """Cogrouped blocks of two tables with a unique column ``row`` each.

    Rows are dealt evenly into the given numbers of blocks, and each block of the
    one table meets each block of the other once, so a task holds two blocks
    whatever the tables' sizes. Rows meet only if they agree in ``within``.
    """
    dealt = lambda df, blocks, name: df.withColumn(name, F.pmod(F.xxhash64("row"), F.lit(blocks)))
    copied = lambda df, blocks, name: df.withColumn(name, F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
    keys = ("_left", "_right", *within)
    lefts = copied(dealt(left, left_blocks, "_left"), right_blocks, "_right").groupBy(*keys)
    return lefts.cogroup(copied(dealt(right, right_blocks, "_right"), left_blocks, "_left").groupBy(*keys))


def blocks_for(total: int | None, most: int) -> int:
    """Blocks of about ``most`` that hold ``total``; one at least."""
    return max(1, math.ceil((total or 0) / most))


def lists(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, one after the other, and each list's length."""
    column = pa.concat_arrays(table.column(name).chunks) if len(table) else pa.array([], table.schema.field(name).type)
    return column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)


def first_by_score(scores: np.ndarray, keys: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores, equal ones by ascending key."""
    if len(scores) > most:
        least = np.partition(scores, -most)[-most]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((keys[near], -scores[near]))][:most]
