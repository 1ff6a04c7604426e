"""Pack token sequences of whole documents by bounded-space best fit.

Each task streams its documents. A piece goes to the open sequence that it fills best: open
sequences hang in stacks by free space, and a bitset with one bit per free space finds the
smallest that is large enough in constant time. At most ``OPEN`` sequences stay open; beyond
that the fullest closes first. Pieces are placed from the longest to the shortest within a
look-ahead of bounded size.

What a task leaves in sequences that are far from full is packed again together with what the
other tasks left, so that their number hardly adds to that of the sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.tokens import tokenizer_path, word_encoder
from shopmarts.session import fresh_dir

LENGTH = 4096
END_ID = 1
OPEN = 1024
LOOK_AHEAD = 8_000_000  # bytes of ids sorted by length before they are placed
FULL = 0.98  # sequences filled to this share are not packed again
LEFTOVERS = 64_000_000  # bytes of ids that one task packs again
_SCHEMA = "doc_id long, piece int, start long, ids binary, sequence_id long, offset long"


class OpenSequences:
    """Best fit over a bounded number of open sequences of ``length`` tokens."""

    def __init__(self, length: int, most: int, first_id: int = 0):
        self.length, self.most, self.next_id, self.count = length, most, first_id, 0
        self.by_space: list[list[int]] = [[] for _ in range(length + 1)]
        self.spaces = 0  # bit s is set while a sequence with s free tokens is open
        self.closed: list[int] = []  # sequences that take no more pieces

    def place(self, size: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of 1 to ``length`` tokens."""
        fitting = self.spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.length, self.next_id
            self.next_id += 1
        if left := space - size:
            if self.count == self.most:
                self.closed.append(self._take((self.spaces & -self.spaces).bit_length() - 1))
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.count += 1
        else:
            self.closed.append(sequence)
        return sequence, self.length - space

    def _take(self, space: int) -> int:
        held = self.by_space[space]
        sequence = held.pop()
        if not held:
            self.spaces ^= 1 << space
        self.count -= 1
        return sequence


class _Packer:
    """Places pieces (doc_id, piece, start, ids) and hands on the pieces of closed sequences."""

    def __init__(self, length: int, most_open: int, first_id: int):
        self.sequences = OpenSequences(length, most_open, first_id)
        self.waiting: list[tuple] = []
        self.bytes = 0
        self.open: dict[int, list[tuple]] = {}

    def add(self, piece: tuple) -> Iterator[pa.RecordBatch]:
        self.waiting.append(piece)
        self.bytes += len(piece[3])
        if self.bytes >= LOOK_AHEAD:
            yield self._place()

    def _place(self) -> pa.RecordBatch:
        self.waiting.sort(key=lambda piece: -len(piece[3]))
        done = []
        for piece in self.waiting:
            sequence, offset = self.sequences.place(len(piece[3]) // 4)
            self.open.setdefault(sequence, []).append((*piece, sequence, offset))
            while self.sequences.closed:
                done += self.open.pop(self.sequences.closed.pop())
        self.waiting, self.bytes = [], 0
        return _batch(done)

    def finish(self, full: float) -> Iterator[pa.RecordBatch]:
        """The rest; pieces of sequences filled to less than ``full`` get no sequence."""
        yield self._place()
        for pieces in self.open.values():
            if sum(len(piece[3]) for piece in pieces) < 4 * full * self.sequences.length:
                pieces[:] = [(*piece[:4], None, None) for piece in pieces]
        yield _batch([piece for pieces in self.open.values() for piece in pieces])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                      names=["doc_id", "piece", "start", "ids", "sequence_id", "offset"])


def _pack(path: str, length: int, end_id: int, most_open: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(path).encode
        packer = _Packer(length, most_open, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                for number, start in enumerate(range(0, len(ids), 4 * length)):
                    yield from packer.add((doc_id, number, start // 4, ids[start:start + 4 * length]))
        yield from packer.finish(FULL)
    return run


def _pack_again(length: int, most_open: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(length, most_open, TaskContext.get().partitionId() << 40 | 1 << 39)
        for batch in batches:
            for piece in zip(*(batch.column(i).to_pylist() for i in range(4))):
                yield from packer.add(piece)
        yield from packer.finish(0)
    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH,
                   end_id: int = END_ID, most_open: int = OPEN) -> DataFrame:
    """(doc_id, piece, start, ids, sequence_id, offset) for every piece of every document.

    A document is its text's ids and ``end_id``; only one longer than ``length`` is cut, into
    pieces of ``length`` and a last one that may be shorter. ``ids`` holds unsigned 32-bit
    little-endian ids, ``start`` counts the document's ids before the piece, and the pieces of
    a sequence lie from ``offset`` 0 without gaps. A NULL or empty text gives the end id alone.
    NULL and repeated ids are kept, an empty table gives an empty result, and other columns
    are ignored.
    """
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "packed")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows.mapInArrow(_pack(tokenizer or tokenizer_path(), length, end_id, most_open), _SCHEMA).write.parquet(path)
    packed = spark.read.parquet(path)
    left = packed.where("sequence_id is null")
    size = left.agg(F.coalesce(F.sum(F.octet_length("ids")), F.lit(0))).first()[0]
    again = left.repartition(size // LEFTOVERS + 1).mapInArrow(_pack_again(length, most_open), _SCHEMA)
    return packed.where("sequence_id is not null").unionByName(again)


def piece_digests(packed: DataFrame) -> DataFrame:
    """Packed pieces with the length and checksum of their ids in place of the ids."""
    return packed.select("doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document's pieces lie in sequences of 4096 tokens."""
    return piece_digests(pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet")))
