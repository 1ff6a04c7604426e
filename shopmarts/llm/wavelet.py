"""Wavelet matrix: a sequence of ids as bit planes that answer queries without decoding.

Plane after plane, from the highest bit to the lowest, the ids are divided into those with a
0 and those with a 1, in order. With the number of ones before every 512th bit, each plane
ranks a position in constant time. An id takes as many bits as the largest id needs.
"""

from __future__ import annotations

import numpy as np

_BLOCK = 512
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


class WaveletMatrix:
    """Immutable sequence of unsigned ids with access, rank, select and decoding."""

    def __init__(self, size: int, zeros: np.ndarray, planes: np.ndarray, ones: np.ndarray):
        self.size, self.zeros, self.planes, self.ones = size, zeros, planes, ones

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        levels = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        row = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        blocks = max(1, -(-len(ids) // _BLOCK))
        planes = np.zeros((levels, blocks * _BLOCK // 8), np.uint8)
        ones = np.zeros((levels, blocks + 1), np.uint32)
        zeros = np.zeros(levels, np.uint64)
        for level in range(levels):
            bit = (row & row.dtype.type(1 << (levels - 1 - level))).astype(bool)
            packed = np.packbits(bit)
            planes[level, :len(packed)] = packed
            np.cumsum(_ONES[planes[level]].reshape(blocks, _BLOCK // 8).sum(axis=1, dtype=np.uint32), out=ones[level, 1:])
            zeros[level] = len(row) - int(ones[level, -1])
            row = np.concatenate([row[~bit], row[bit]])
        return cls(len(ids), zeros, planes, ones)

    def _rank(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones before each position of a plane."""
        block = at // _BLOCK
        bits = np.unpackbits(self.planes[level].reshape(-1, _BLOCK // 8)[np.minimum(block, self.ones.shape[1] - 2)], axis=1)
        inside = np.arange(_BLOCK) < (at - block * _BLOCK)[:, None]
        return self.ones[level][block].astype(np.int64) + (bits & inside).sum(axis=1, dtype=np.int64)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at some positions."""
        at, ids = np.asarray(at, np.int64), np.zeros(len(at), np.uint32)
        if not len(at):
            return ids
        for level, zeros in enumerate(self.zeros.astype(np.int64)):
            bit = (self.planes[level][at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1
            before = self._rank(level, at)
            at = np.where(bit, zeros + before, at - before)
            ids = (ids << np.uint32(1)) | bit
        return ids

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where occurrences of ``token`` before ``end`` lie below the last plane."""
        first = 0
        if not self.size or token >> len(self.zeros):
            return 0, 0
        for level, zeros in enumerate(self.zeros.astype(np.int64)):
            a, b = self._rank(level, np.array([first, end])).tolist()
            if token >> (len(self.zeros) - 1 - level) & 1:
                first, end = int(zeros) + a, int(zeros) + b
            else:
                first, end = first - a, end - b
        return first, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of an id, in all or before position ``end``."""
        first, last = self._range(token, self.size if end is None else end)
        return last - first

    def find(self, token: int) -> np.ndarray:
        """All positions of an id, ascending: up through the planes from the last."""
        first, last = self._range(token, self.size)
        at = np.arange(first, last, dtype=np.int64)
        for level in range(len(self.zeros) - 1, -1, -1):
            one = token >> (len(self.zeros) - 1 - level) & 1
            if not len(at):
                break
            nth = at - int(self.zeros[level]) if one else at
            before = self.ones[level].astype(np.int64)
            if not one:
                before = np.arange(len(before)) * _BLOCK - before
            block = np.searchsorted(before, nth, "right") - 1
            bits = np.unpackbits(self.planes[level].reshape(-1, _BLOCK // 8)[block], axis=1)
            seen = np.cumsum(bits == one, axis=1)
            at = block * _BLOCK + (seen <= (nth - before[block])[:, None]).sum(axis=1)
        return at

    def decode(self) -> np.ndarray:
        """All ids in order, undoing the divisions from the last plane."""
        levels = len(self.zeros)
        kind = np.uint16 if levels <= 16 else np.uint32
        row = np.zeros(self.size, kind)
        for level in range(levels - 1, -1, -1):
            bit = np.unpackbits(self.planes[level], count=self.size).view(bool)
            zeros, above = int(self.zeros[level]), np.empty(self.size, kind)
            above[~bit] = row[:zeros]
            above[bit] = row[zeros:] | kind(1 << (levels - 1 - level))
            row = above
        return row.astype("<u4")

    def to_bytes(self) -> bytes:
        head = np.array([self.size, *self.planes.shape], "<u8")
        return b"".join((head.tobytes(), self.zeros.astype("<u8").tobytes(),
                         self.ones.astype("<u4").tobytes(), self.planes.tobytes()))

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        size, levels, width = np.frombuffer(data, "<u8", 3).tolist()
        at = 24 + 8 * levels
        blocks = width * 8 // _BLOCK + 1
        return cls(size, np.frombuffer(data, "<u8", levels, 24),
                   np.frombuffer(data, np.uint8, levels * width, at + 4 * levels * blocks).reshape(levels, width),
                   np.frombuffer(data, "<u4", levels * blocks, at).reshape(levels, blocks))
