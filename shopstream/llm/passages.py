"""Repeated passages, found by fixed-block anchors.

Every document is cut into blocks of 25 words that don't overlap: the index. Any
run of 50 words holds a whole block, so a passage that another document repeats
shows when the rolling windows of 25 words are looked up in the index. Around
these hits, windows of 50 words are compared, and where they repeat an earlier
document they grow together into the longest repeated passages, which are cut.

A window is looked up by its hash. Documents are dealt into parts, and each part
names only the first and last document that has a window, so one that stands in
every document costs two entries a part. Hashes travel packed: a part sends one row
for each range of hashes, and gets back those that are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.hashing import SOLID_BYTES, Words, slices, window_hashes, words_of
from shopstream.llm.tables import read

BLOCK = 25
PASSAGE = 2 * BLOCK
PART_BYTES = 16 << 20  # of text whose hashes fall into one range, or whose rows are read together
PACKED = "part int, range int, hashes binary, docs binary, counts binary, blocks binary"
FOUND = "part int, hashes binary, firsts binary"


def windows_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first word (counted over all texts) of each window that lies
    within one text."""
    starts = np.arange(max(0, len(words.hashes) - size + 1))
    owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))[: len(starts)]
    inside = starts + size <= words.bounds[owner + 1]
    return window_hashes(words.hashes, size)[inside], owner[inside], starts[inside]


def packed(part: int, hashes: np.ndarray, docs: np.ndarray, blocks: np.ndarray, n_ranges: int, kind: type) -> pa.RecordBatch:
    """One row for each range: its hashes by document, and which of them are blocks.
    Of each hash, only the first and the last document are sent."""
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    first, counts = runs(hashes)
    last = first + counts - 1
    blocks = np.maximum.reduceat(blocks[order], first) if len(first) else blocks
    apart = docs[first] != docs[last]
    sent, blocks = np.concatenate([first, last[apart]]), np.concatenate([blocks, blocks[apart]])
    hashes, docs = hashes[sent], docs[sent]

    ranges = (hashes % np.uint64(n_ranges)).astype(np.int64)
    order = np.lexsort((docs, ranges))
    rows = []
    for begin, length in zip(*runs(ranges[order])):
        own = order[begin : begin + length]
        starts, counts = runs(docs[own])
        rows.append((part, int(ranges[own[0]]), shortened(hashes[own], kind).tobytes(), docs[own][starts].tobytes(), counts.astype(np.uint32).tobytes(), np.packbits(blocks[own]).tobytes()))
    return record_batch(rows, PACKED)


def record_batch(rows: list[tuple], fields: str) -> pa.RecordBatch:
    types = {"int": pa.int32(), "binary": pa.binary()}
    names, kinds = zip(*(field.split() for field in fields.split(", ")))
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, types[kind]) for c, kind in zip(columns, kinds)], names)


def shortened(hashes: np.ndarray, kind: type) -> np.ndarray:
    return (hashes >> np.uint64(64 - 8 * np.dtype(kind).itemsize)).astype(kind)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values begins, and its length."""
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, int)
    return first, np.diff(np.append(first, len(values)))


def repeated(sent: DataFrame, kind: type) -> DataFrame:
    """For each part, its hashes that equal a block and stand in several documents,
    and the first document that has each."""

    def find(rows: pa.Table) -> pa.Table:
        column = lambda name, dtype: [np.frombuffer(x, dtype) for x in rows.column(name).to_pylist()]
        hashes = column("hashes", kind)
        parts = np.repeat(rows.column("part").to_numpy(), [len(h) for h in hashes])
        docs = np.concatenate([np.repeat(d, n) for d, n in zip(column("docs", np.int64), column("counts", np.uint32))])
        blocks = np.concatenate([np.unpackbits(b, count=len(h)) for b, h in zip(column("blocks", np.uint8), hashes)])
        hashes = np.concatenate(hashes)
        order = hashes.argsort(kind="stable")
        hashes, docs, parts = hashes[order], docs[order], parts[order]
        groups, counts = runs(hashes)
        firsts = np.minimum.reduceat(docs, groups)
        hit = (firsts != np.maximum.reduceat(docs, groups)) & (np.maximum.reduceat(blocks[order], groups) > 0)
        chosen = np.repeat(hit, counts)
        hashes, firsts, parts = hashes[chosen], np.repeat(firsts, counts)[chosen], parts[chosen]
        order = parts.argsort(kind="stable")
        found = []
        for begin, length in zip(*runs(parts[order])):
            own = order[begin : begin + length]
            own = own[runs(hashes[own])[0]]
            found.append((int(parts[own[0]]), hashes[own].tobytes(), firsts[own].tobytes()))
        return pa.Table.from_batches([record_batch(found, FOUND)])

    return sent.groupBy("range").applyInArrow(find, FOUND)


def first_documents(hashes: np.ndarray, found: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes were found for a part, and the first document of each."""
    known, firsts = (np.concatenate([np.frombuffer(x, dtype) for x in found.column(name).to_pylist()] or [np.zeros(0, dtype)]) for name, dtype in (("hashes", kind), ("firsts", np.int64)))
    if not len(known):
        return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
    order = known.argsort()
    known, firsts = known[order], firsts[order]
    hashes = shortened(hashes, kind)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return known[at] == hashes, firsts[at]


def text_parts(texts: pa.Table) -> Iterator[pa.RecordBatch]:
    for batch in texts.combine_chunks().to_batches():
        yield from slices(batch, "text")


def cut_passages(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``n_words``, ``n_removed`` and ``kept_text`` of each row of ``df``.

    A word goes if any 50 consecutive words around it also stand in a row with a
    smaller key; the input decides, not what is left of it. Words are separated
    by white space and compared unchanged; kept ones are joined by one space. A
    null text has no words. A row without a key is left whole and cuts nothing;
    rows that repeat a key cut each other's text in no case. An empty table
    gives an empty result.
    """
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_parts = size // PART_BYTES | 1
    doc, content = F.col(key).cast("long"), F.col(text)
    part = F.pmod(F.xxhash64(doc, content), F.lit(n_parts)).cast("int")
    documents = df.select(doc.alias("doc"), content.alias("text"), part.alias("part"))

    def send_blocks(texts: pa.Table) -> pa.Table:
        sent = [record_batch([], PACKED)]
        for batch in text_parts(texts.filter(texts.column("doc").is_valid())):
            words = words_of(batch.column("text"), SOLID_BYTES)
            hashes, owner, starts = windows_of(words, BLOCK)
            is_block = (starts - words.bounds[owner]) % BLOCK == 0
            sent.append(packed(batch.column("part")[0].as_py(), hashes, batch.column("doc").to_numpy()[owner], is_block, n_parts, np.uint32))
        return pa.Table.from_batches(sent)

    def send_passages(texts: pa.Table, anchors: pa.Table) -> pa.Table:
        sent = [record_batch([], PACKED)]
        for batch in text_parts(texts.filter(texts.column("doc").is_valid())) if len(anchors) else ():
            words = words_of(batch.column("text"), SOLID_BYTES)
            hashes, _, starts = windows_of(words, BLOCK)
            hits = np.zeros(len(words.hashes) + 1, np.int64)
            hits[starts[first_documents(hashes, anchors, np.uint32)[0]] + 1] = 1
            hits = np.cumsum(hits)
            hashes, owner, starts = windows_of(words, PASSAGE)
            near = hits[starts + PASSAGE - BLOCK + 1] > hits[starts]
            sent.append(packed(batch.column("part")[0].as_py(), hashes[near], batch.column("doc").to_numpy()[owner[near]], np.ones(near.sum(), bool), n_parts, np.uint64))
        return pa.Table.from_batches(sent)

    def cut(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        rows = []
        for batch in text_parts(texts):
            words = words_of(batch.column("text"), SOLID_BYTES)
            hashes, owner, starts = windows_of(words, PASSAGE)
            found, firsts = first_documents(hashes, repeats, np.uint64)
            # Without a key, a document comes before all others.
            docs = batch.column("doc").fill_null(np.iinfo(np.int64).min).to_numpy()
            gone = starts[found & (docs[owner] > firsts)]
            change = np.bincount(gone, minlength=len(words.hashes) + 1) - np.bincount(gone + PASSAGE, minlength=len(words.hashes) + 1)
            keeps = np.cumsum(change)[: len(words.hashes)] == 0
            removed = np.concatenate([[0], np.cumsum(~keeps)])[words.bounds]
            kept = []
            for i, value in enumerate(batch.column("text")):
                own = (value.as_py() or "").encode().split()
                kept.append(b" ".join(compress(own, keeps[words.bounds[i] : words.bounds[i + 1]])).decode())
            counts = (pa.array(np.diff(x), pa.int64()) for x in (words.bounds, removed))
            rows.append(pa.RecordBatch.from_arrays([batch.column("doc"), *counts, pa.array(kept, pa.string())], ["doc", "n_words", "n_removed", "kept_text"]))
        return pa.Table.from_batches(rows)

    # The texts are dealt alike all three times, so they are shuffled once.
    texts = documents.groupBy("part")
    anchors = repeated(texts.applyInArrow(send_blocks, PACKED), np.uint32)
    passages = texts.cogroup(anchors.groupBy("part")).applyInArrow(send_passages, PACKED)
    repeats = repeated(passages, np.uint64)
    result = texts.cogroup(repeats.groupBy("part")).applyInArrow(cut, "doc long, n_words long, n_removed long, kept_text string")
    return result.withColumnRenamed("doc", key)


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and what is left."""
    return cut_passages(read(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
