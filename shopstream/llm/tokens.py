"""Byte-level BPE encoding and decoding by merge replay.

Text is cut into pieces by the vocabulary's split pattern. The distinct pieces
of a batch are encoded together: an inverted index leads from every mergeable
pair to the places where it stands, and merges are applied in rank order to all
of their places at once, touching only the neighbours. A bounded cache keeps
pieces that were encoded before, so frequent words are merged once per task.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import batched

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.llm.hashing import slices
from shopstream.llm.tables import read

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
CACHED_PIECES = 300_000
CACHED_PAIRS = 400_000
REPLAYED_PIECES = 10_000
CHUNK_CHARS = 2_000_000


class PairRanks(dict):
    """Id of the token that joins two tokens, -1 if there is none, filled as pairs
    are met. A pair is one number: the left id times 2**32, plus the right one."""

    def __init__(self, ranks: dict[bytes, int], tokens: list[bytes]):
        self.ranks, self.tokens = ranks, tokens

    def __missing__(self, pair: int) -> int:
        rank = self[pair] = self.ranks.get(self.tokens[pair >> 32] + self.tokens[pair & 0xFFFFFFFF], -1)
        return rank


class BytePairCoder:
    """Encodes and decodes with the ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.pairs = PairRanks(ranks, self.tokens)
        self.byte_ids = [ranks[bytes([b])] for b in range(256)]
        self.split = regex.compile(pattern).findall
        self.cache: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairCoder:
        """``path``: one base64 token and its rank per line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}, pattern)

    def replay(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, as little-endian unsigned 32-bit integers."""
        ids: list[int] = []
        starts = [0]
        for piece in pieces:
            ids.extend(map(self.byte_ids.__getitem__, piece))
            ids.append(-1)  # no merge reaches over the end of a piece
            starts.append(len(ids))
        following = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        if len(self.pairs) > CACHED_PAIRS:
            self.pairs.clear()
        joined = self.pairs
        places: dict[int, list[int]] = defaultdict(list)
        for i, (left, right) in enumerate(zip(ids, ids[1:])):
            if left >= 0 and right >= 0:
                places[joined[left << 32 | right]].append(i)
        places.pop(-1, None)
        waiting = list(places)
        heapify(waiting)

        while waiting:
            rank = heappop(waiting)
            standing = places.pop(rank)
            standing.sort()
            for k, i in enumerate(standing):
                left, j = ids[i], following[i]
                if left < 0 or (right := ids[j]) < 0 or joined[left << 32 | right] != rank:
                    continue  # a neighbour took part in an earlier merge
                ids[i], ids[j] = rank, -2
                after = following[i] = following[j]
                before[after] = i
                earlier = False
                if (right := ids[after]) >= 0 and (new := joined[rank << 32 | right]) >= 0:
                    if new not in places:
                        heappush(waiting, new)
                    places[new].append(i)
                    earlier = new < rank
                if (h := before[i]) >= 0 and (left := ids[h]) >= 0 and (new := joined[left << 32 | rank]) >= 0:
                    if new not in places:
                        heappush(waiting, new)
                    places[new].append(h)
                    earlier |= new < rank
                if earlier:  # that merge comes first; the rest of this one waits
                    if rank not in places:
                        heappush(waiting, rank)
                    places[rank] += standing[k + 1 :]
                    break

        return [array("I", [t for t in ids[a : b - 1] if t >= 0]).tobytes() for a, b in zip(starts, starts[1:])]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers."""
        chunk: list[list[str]] = []
        size = 0
        for text in texts:
            chunk.append(self.split(text))
            size += len(text)
            if size >= CHUNK_CHARS:
                yield from self._encode_chunk(chunk)
                chunk, size = [], 0
        yield from self._encode_chunk(chunk)

    def _encode_chunk(self, chunk: list[list[str]]) -> Iterator[bytes]:
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        new = set().union(*chunk).difference(self.cache)
        for some in batched(new, REPLAYED_PIECES):
            self.cache.update(zip(some, self.replay([piece.encode() for piece in some])))
        for pieces in chunk:
            yield b"".join(map(self.cache.__getitem__, pieces))

    def forget(self) -> None:
        """Free what was kept of earlier texts."""
        self.cache.clear()
        self.pairs.clear()

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))


_coders: dict[tuple[str, str], BytePairCoder] = {}


def _coder(name: str, pattern: str) -> BytePairCoder:
    """One coder per worker process, for all tasks that it runs."""
    if (name, pattern) not in _coders:
        _coders[name, pattern] = BytePairCoder.from_file(SparkFiles.get(name), pattern)
    return _coders[name, pattern]


def encode_texts(df: DataFrame, rank_file: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``df`` with ``token_ids`` (binary: little-endian unsigned 32-bit integers)
    and ``n_tokens``.

    The whole text is encoded, as ordinary text without special tokens. A null
    text counts as empty and has no tokens. Rows are independent: repeated rows
    give repeated results, an empty table an empty one. Columns called
    ``token_ids`` or ``n_tokens`` are replaced. ``rank_file`` lies on the
    driver and is sent to the executors.
    """
    df = df.drop("token_ids", "n_tokens")
    df.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(name, pattern)
        for batch in (part for whole in batches for part in slices(whole, text)):
            texts = (value.as_py() or "" for value in batch.column(text))
            ids = list(coder.encode(texts))
            counts = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids, pa.binary()), counts], [*batch.schema.names, "token_ids", "n_tokens"]
            )
        coder.forget()  # idle workers would hold it while others need the memory

    schema = T.StructType([*df.schema.fields, T.StructField("token_ids", T.BinaryType()), T.StructField("n_tokens", T.LongType())])
    return df.mapInArrow(encode, schema)


def decode_tokens(df: DataFrame, rank_file: str, token_ids: str = "token_ids") -> DataFrame:
    """``df`` with ``decoded`` (binary): the bytes that ``token_ids`` stand for.
    Null ids decode to no bytes. A column called ``decoded`` is replaced."""
    df = df.drop("decoded")
    df.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(name, SPLIT_PATTERN)
        for batch in (part for whole in batches for part in slices(whole, token_ids)):
            decoded = pa.array([coder.decode(value.as_py() or b"") for value in batch.column(token_ids)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])

    return df.mapInArrow(decode, T.StructType([*df.schema.fields, T.StructField("decoded", T.BinaryType())]))


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def tokenize_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of each document, and digests of its ids and of their decoding."""
    rank_file = default_rank_file()
    encoded = encode_texts(read(spark, base_dir, "documents").select("doc_id", "text"), rank_file).drop("text")
    return decode_tokens(encoded, rank_file).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
