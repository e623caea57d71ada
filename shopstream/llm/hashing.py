"""Hashes of words, word runs and character runs, for whole Arrow batches.

All hashes are 64-bit polynomials over a column's UTF-8 bytes. Differences of
running sums give the hash of any run, so the work per byte is a few array
operations, whatever the number or length of the runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
BYTE_VALUES = np.random.default_rng(11).integers(1 << 62, 1 << 63, 256, dtype=np.uint64)

_bytes = np.arange(256)
#: Folds A-Z to lower case.
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)
#: Letters and digits; every byte of a character beyond ASCII counts as a letter.
WORD_BYTES = (_bytes >= 128) | ((_bytes >= 48) & (_bytes <= 57)) | ((LOWER >= 97) & (LOWER <= 122))
#: All but ASCII white space.
SOLID_BYTES = (_bytes != 32) & ((_bytes < 9) | (_bytes > 13))


class Words(NamedTuple):
    """Words of all texts of a column: ``hashes``, and where each begins and ends
    in ``data``; those of text i are ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray


def text_data(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the bounds of its texts; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


_tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, n at least."""
    if len(_tables[0]) < n:
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(max(n, CHUNK_BYTES) + 64, base, np.uint64)
            steps[0] = 1
            _tables[k] = np.multiply.accumulate(steps)
    return _tables[0], _tables[1]


def run_hashes(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``values[begin:end]``."""
    if not len(begins):
        return np.zeros(0, np.uint64)
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * down[begins])


def chunks(bounds: np.ndarray, most: int = CHUNK_BYTES):
    """Ranges of whole texts of about ``most`` bytes; a longer text stands alone."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, side="right")) - 1)
        yield first, last
        first = last


def slices(batch: pa.RecordBatch, column: str, most: int = 4 * CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``most`` bytes of text or binary data each, so that
    the arrays made from them stay small however long the values are."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    for first, last in chunks(np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), most):
        yield batch.slice(first, last - first)


def words_of(column: pa.Array, in_word: np.ndarray, fold: np.ndarray | None = None) -> Words:
    """Words of a string column: the longest runs of bytes that ``in_word`` marks,
    compared after ``fold``. Words never reach from one text into the next."""
    data, bounds = text_data(column)
    parts = []
    counts = [np.zeros(1, np.int64)]
    for first, last in chunks(bounds):
        low = bounds[first]
        piece = data[low : bounds[last]]
        inner = bounds[first : last + 1] - low
        solid = np.zeros(len(piece) + 2, bool)
        solid[1:-1] = in_word[piece]
        edges = solid[1:] != solid[:-1]
        begins, ends = np.flatnonzero(edges[:-1] & solid[1:-1]), np.flatnonzero(edges & ~solid[1:])
        cut = inner[1:-1]
        cut = np.unique(cut[(cut > 0) & (cut < len(piece))])
        cut = cut[solid[cut] & solid[cut + 1]]  # texts that meet without a gap between them
        if len(cut):
            begins, ends = np.sort(np.concatenate([begins, cut])), np.sort(np.concatenate([ends, cut]))
        folded = piece if fold is None else fold[piece]
        parts.append((run_hashes(BYTE_VALUES[folded], begins, ends), begins + low, ends + low))
        counts.append(np.diff(np.searchsorted(begins, inner)))
    hashes, begins, ends = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64))
    return Words(hashes, begins, ends, np.cumsum(np.concatenate(counts)), data)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words of one text."""
    begins = np.arange(max(0, len(hashes) - size + 1))
    return run_hashes(hashes, begins, begins + size)
