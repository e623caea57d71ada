"""Exact duplicates by a cuckoo-filter index over text digests.

The index is split into parts by digest. A part is a cuckoo table: each digest
has two possible buckets, found from its fingerprint, and each slot holds the
fingerprint next to the stored content that a hit is verified against. Live
digests can be inserted and deleted; a table that overflows is built anew, twice
as large, from its stored keys.
"""

from __future__ import annotations

from array import array

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.tables import read

SLOTS = 4
MOST_KICKS = 200
PART_ROWS = 20_000
SALTS = 16


class CuckooIndex:
    """Live digests with the values stored for them."""

    def __init__(self, buckets: int = 256):
        """``buckets``: a power of two."""
        self.mask = buckets - 1
        self.marks = array("H", bytes(2 * SLOTS * buckets))  # 0: a free slot
        self.content: list[list | None] = [None] * (SLOTS * buckets)

    def _home(self, digest: bytes) -> tuple[int, int]:
        return int.from_bytes(digest[:2]) or 1, int.from_bytes(digest[2:8]) & self.mask

    def _other(self, mark: int, bucket: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 >> 7 & self.mask)

    def _slot(self, digest: bytes) -> int:
        mark, bucket = self._home(digest)
        for b in (bucket, self._other(mark, bucket)):
            for slot in range(b * SLOTS, b * SLOTS + SLOTS):
                if self.marks[slot] == mark and self.content[slot][0] == digest:
                    return slot
        return -1

    def find(self, digest: bytes) -> list | None:
        """The entry of a live digest: the digest, then its values."""
        slot = self._slot(digest)
        return None if slot < 0 else self.content[slot]

    def insert(self, entry: list) -> None:
        """Add an entry whose digest is not live yet."""
        mark, bucket = self._home(entry[0])
        for kick in range(MOST_KICKS):
            for b in (bucket, self._other(mark, bucket)):
                for slot in range(b * SLOTS, b * SLOTS + SLOTS):
                    if not self.marks[slot]:
                        self.marks[slot], self.content[slot] = mark, entry
                        return
            bucket = self._other(mark, bucket)
            slot = bucket * SLOTS + kick % SLOTS
            mark, self.marks[slot] = self.marks[slot], mark
            entry, self.content[slot] = self.content[slot], entry
        stored = [*self.entries(), entry]
        self.__init__(2 * (self.mask + 1))
        for x in stored:
            self.insert(x)

    def delete(self, digest: bytes) -> None:
        slot = self._slot(digest)
        if slot >= 0:
            self.marks[slot], self.content[slot] = 0, None

    def entries(self) -> list[list]:
        return [x for x in self.content if x is not None]


INDEX_SCHEMA = "digest binary, keep_id long, copies long"


def update_index(changes: DataFrame, index: DataFrame | None = None, parts: int = 1) -> DataFrame:
    """The live digests after ``changes``, each with the largest id and the number
    of its copies.

    ``changes`` has digest, keep_id, copies and ``deleted``: such a row ends the
    life of its digest, before any row of the same batch inserts it again. A
    null id counts as smaller than any other. ``index`` is an earlier result, or
    none for an empty index. A part is held by one task, so choose ``parts`` for
    some ten thousand digests each.
    """
    if index is not None:
        changes = changes.unionByName(index.withColumn("deleted", F.lit(None).cast("boolean")))

    def replay(rows: pa.Table) -> pa.Table:
        table = CuckooIndex()
        # The stored index (null) goes in first, then deletions, then insertions.
        turns = {None: 0, True: 1, False: 2}
        found = zip(*(rows.column(c).to_pylist() for c in ("digest", "keep_id", "copies", "deleted")))
        for digest, keep_id, copies, deleted in sorted(found, key=lambda row: turns[row[3]]):
            if deleted:
                table.delete(digest)
            elif entry := table.find(digest):
                entry[1] = keep_id if entry[1] is None else max(entry[1], keep_id if keep_id is not None else entry[1])
                entry[2] += copies
            else:
                table.insert([digest, keep_id, copies])
        columns = list(zip(*table.entries())) or [(), (), ()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()))], ["digest", "keep_id", "copies"])

    part = F.pmod(F.xxhash64("digest"), F.lit(parts))
    return changes.groupBy(part.alias("part")).applyInArrow(replay, INDEX_SCHEMA)


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8; null counts as an empty text."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def find_copies(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal only if identical. Of equal texts the row with the largest
    key is kept; rows that share that key too are told apart by nothing and share
    the decision. An empty table gives an empty result. Columns with the new
    names are replaced.
    """
    df = df.drop("text_sha256", "keep_id", "group_size", "kept")
    rows = df.withColumn("text_sha256", text_digest(F.col(text)))
    # Copies are counted in salted portions first, so the index sees a few rows
    # of a text, however many copies it has.
    portions = (
        rows.groupBy("text_sha256", F.pmod(F.xxhash64(key), F.lit(SALTS)).alias("salt"))
        .agg(F.max(key).cast("long").alias("keep_id"), F.count("*").alias("copies"))
        .select(F.unhex("text_sha256").alias("digest"), "keep_id", "copies", F.lit(False).alias("deleted"))
    )
    groups = update_index(portions, parts=df.count() // PART_ROWS + 1).filter("copies > 1")
    groups = groups.select(F.lower(F.hex("digest")).alias("text_sha256"), "keep_id", F.col("copies").alias("group_size"))
    joined = rows.join(groups, "text_sha256", "left")
    alone = F.col("group_size").isNull()
    return joined.select(
        *df.columns,
        "text_sha256",
        F.when(alone, F.col(key)).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | F.col(key).eqNullSafe(F.col("keep_id"))).alias("kept"),
    )


#: What ``document_copies`` returns, in plain SQL.
DOCUMENT_COPIES_SQL = """
select doc_id,
       max(doc_id) over (partition by coalesce(text, '')) as keep_id,
       count(*) over (partition by coalesce(text, '')) as group_size,
       doc_id = max(doc_id) over (partition by coalesce(text, '')) as kept,
       sha256(coalesce(text, '')) as text_sha256
from documents
"""


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents have identical texts, and which one of each group stays."""
    documents = read(spark, base_dir, "documents").withColumn("text_sha256", text_digest(F.col("text")))
    return find_copies(documents).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
