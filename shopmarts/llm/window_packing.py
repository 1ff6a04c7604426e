"""Fill training windows of a fixed length from whole and cut documents, without padding.

Each task keeps a bounded pool of pieces. A window takes the longest piece and then the set of
others that comes closest to its length: a bitset holds every sum that some of the lengths
make, and walking back through its states gives how many pieces of each length to take. Only
where no set fills the window exactly is one more piece cut to fit. What is left at the end of
a task fills windows whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.tiktoken"  # the ranks of byte_bpe_50k.json
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
LENGTH = 2048
END_ID = 1
POOL = 4_000_000  # tokens held by a task before it fills windows
_SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=1)
def byte_encoder(folder: str) -> tiktoken.Encoding:
    """The worker process's encoder, kept from task to task."""
    with open(os.path.join(folder, VOCABULARY), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum is the largest up to ``room``.

    ``counts`` holds the available pieces by length. Longer lengths are tried first, and the
    search ends as soon as a sum of exactly ``room`` exists.
    """
    sums, steps, limit = 1, [], (1 << (room + 1)) - 1
    for size in sorted((s for s in counts if s <= room), reverse=True):
        left, take = min(counts[size], room // size), 1
        while left and not sums >> room & 1:
            take = min(take, left)  # 1, 2, 4, ... pieces at once reach every number of them
            steps.append((size, take, sums))
            sums |= sums << size * take & limit
            left, take = left - take, 2 * take
        if sums >> room & 1:
            break
    chosen, rest = {}, sums.bit_length() - 1
    for size, take, before in reversed(steps):
        if not before >> rest & 1:
            chosen[size] = chosen.get(size, 0) + take
            rest -= size * take
    return chosen


class Pool:
    """Pieces (document, start, ids, tokens of the document) by length, and windows made of them."""

    def __init__(self, first_id: int):
        self.next_id, self.tokens = first_id, 0
        self.pieces: dict[int, list[tuple]] = {}

    def add(self, piece: tuple) -> None:
        size = len(piece[2]) // 4
        self.pieces.setdefault(size, []).append(piece)
        self.tokens += size

    def _take(self, size: int) -> tuple:
        held = self.pieces[size]
        piece = held.pop()
        if not held:
            del self.pieces[size]
        self.tokens -= size
        return piece

    def window(self, length: int) -> Iterator[tuple]:
        """Pieces with sequence and offset that fill ``length`` tokens; the pool holds as many."""
        fitting = [size for size in self.pieces if size <= length]
        taken = [self._take(max(fitting))] if fitting else []
        room = length - sum(len(piece[2]) // 4 for piece in taken)
        for size, count in closest_fill({s: len(held) for s, held in self.pieces.items()}, room).items():
            taken.extend(self._take(size) for _ in range(count))
            room -= size * count
        if room:  # every piece left is longer than the gap
            doc_id, start, ids, total = self._take(min(self.pieces))
            taken.append((doc_id, start, ids[:4 * room], total))
            self.add((doc_id, start + room, ids[4 * room:], total))
        offset = 0
        for piece in taken:
            yield *piece, self.next_id, offset
            offset += len(piece[2]) // 4
        self.next_id += 1


def _fill(folder: str, length: int, end_id: int, most: int):
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                        ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(folder)
        pool = Pool(TaskContext.get().partitionId() << 40)

        def windows(down_to: int) -> Iterator[pa.RecordBatch]:
            rows = []
            while pool.tokens >= max(length, down_to):
                rows.extend(pool.window(length))
                if len(rows) > 4096:
                    yield batch_of(rows)
                    rows = []
            if rows:
                yield batch_of(rows)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.asarray(encoder.encode_to_numpy(text.as_py() or "", allowed_special="all"), "<u4").tobytes() + end
                for start in range(0, len(ids), 4 * length):
                    pool.add((doc_id, start // 4, ids[start:start + 4 * length], len(ids) // 4))
                if pool.tokens >= most:
                    yield from windows(most // 2)
        yield from windows(0)
        rest = [piece for power in reversed(range(length.bit_length())) if pool.tokens >> power & 1
                for piece in pool.window(1 << power)]
        if rest:
            yield batch_of(rest)
    return run


def fill_windows(docs: DataFrame, tokenizer_dir: str | None = None, length: int = LENGTH, end_id: int = END_ID,
                 pool: int = POOL) -> DataFrame:
    """(doc_id, start, ids, doc_tokens, sequence_id, offset) for every piece of every document.

    A document is its text's ids and ``end_id``, ``doc_tokens`` ids together. Each id lies in
    exactly one piece; ``start`` counts the document's ids before it, and ``ids`` holds unsigned
    32-bit little-endian ids. The pieces of a sequence lie from ``offset`` 0 without gaps. All
    sequences have ``length`` tokens, but for up to one of each smaller power of two per task.
    ``pool`` bounds the tokens that a task chooses from. A NULL or empty text gives the end id
    alone. NULL and repeated ids are kept, an empty table gives an empty result, and other
    columns are ignored. The vocabulary file is read from ``tokenizer_dir`` or, by default, from
    the folder that TOKENIZER_DIR names.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_fill(tokenizer_dir or os.environ["TOKENIZER_DIR"], length, end_id, pool), _SCHEMA)


def window_digests(filled: DataFrame) -> DataFrame:
    """Pieces with the length and checksum of their ids in place of the ids."""
    return filled.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def window_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document's pieces lie in windows of 2048 tokens."""
    return window_digests(fill_windows(spark.read.parquet(f"{source_dir}/documents.parquet")))
