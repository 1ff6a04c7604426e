"""Vectorised word and shingle hashing over Arrow string columns.

Words are maximal runs of bytes other than space and the controls 9 to 13; A-Z count as
a-z. All words of a batch are hashed together with a polynomial over the bytes, so the cost
per byte does not depend on the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 2 | 1
_random = np.random.default_rng(20240607)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_POSITION = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the polynomial's base and of its inverse modulo 2**64."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))
        return self.up[:n], self.down[:n]


_powers = _Powers()


class ByteHashes:
    """Hashes of any stretches of some bytes, from one running polynomial sum."""

    _byte = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)

    def __init__(self, data: np.ndarray):
        up, self.down = _powers.get(len(data) + 1)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._byte[data] * up[:-1], out=self.total[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.down[start])

    def all(self, size: int) -> np.ndarray:
        """One hash for every stretch of ``size`` bytes."""
        return mix((self.total[size:] - self.total[:-size]) * self.down[:len(self.total) - size])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its rows; a null row is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def slices(offsets: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes; a longer row comes alone."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, min(end, rows)
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the rows, and where each row's words start among them."""
    begin, end = int(offsets[0]), int(offsets[-1])
    data, offsets = data[begin:end], offsets - begin
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = inside[cuts]  # a word never crosses rows
    starts = np.flatnonzero(first)
    last = inside[:-1] & (~inside[1:] | first[1:])
    ends = np.flatnonzero(last) + 1
    up, down = _powers.get(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """Per row the sorted distinct hashes of its runs of ``words`` words; a shorter text
    gives one, of all its words, and a text without words none."""
    out = []
    for a, b in slices(offsets):
        hashes, rows = word_hashes(data, offsets[a:b + 1])
        runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            runs += hashes[k:len(hashes) - words + 1 + k] * _POSITION[k]
        runs = mix(runs)
        for s, e in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if e - s >= words:
                own = np.sort(runs[s:e - words + 1])
                out.append(own[np.append(True, own[1:] != own[:-1])])
            elif e > s:
                out.append(mix(np.array([(hashes[s:e] * _POSITION[:e - s]).sum() + np.uint64(e - s)], np.uint64)))
            else:
                out.append(np.zeros(0, np.uint64))
    return out
