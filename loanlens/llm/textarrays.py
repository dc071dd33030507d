"""Whole text columns as NumPy arrays: word and line spans, and hashes of any span.

Arrow already stores a text column as one run of bytes with offsets.  Working on that
run directly keeps per-row Python out of the hot path, and a prefix hash gives the
64-bit hash of every word, line or fixed-length window in a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_set(chars: bytes) -> np.ndarray:
    """A 256-entry table that is true for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


SPACE = byte_set(b" \t\n\v\f\r")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (a bijection on 64-bit values)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def as_binary(column: pa.Array) -> pa.Array:
    """The column as 64-bit-offset bytes, nulls as empty."""
    return pc.fill_null(column.cast(pa.large_binary()), b"")


@dataclass
class TextSlice:
    """Consecutive texts of a column: row `first + i` is `data[offsets[i]:offsets[i + 1]]`."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The slice-relative row that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """Number of flagged bytes of each row."""
        running = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return running[self.offsets[1:]] - running[self.offsets[:-1]]

    def _row_starts(self) -> np.ndarray:
        at_start = np.zeros(len(self.data) + 1, dtype=bool)
        at_start[self.offsets] = True
        return at_start

    def words(self, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every run of bytes that are not `separators`, in order."""
        inside = ~separators[self.data]
        edge = self._row_starts()
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return starts, ends

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, start and end of every newline-separated line; an empty text is one empty line."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.concatenate((self.offsets[:-1], breaks + 1))
        rows = np.concatenate((np.arange(len(self)), self.owner(breaks)))
        order = np.lexsort((starts, rows))
        starts, rows = starts[order], rows[order]
        ends = np.concatenate((starts[1:] - 1, [0]))
        last = np.concatenate((rows[1:] != rows[:-1], [True])) if len(rows) else np.zeros(0, dtype=bool)
        ends = np.where(last, self.offsets[1:][rows], ends[: len(rows)])
        return rows, starts, ends


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a column into runs of rows of about `max_bytes`; a longer text is a run of its own."""
    column = as_binary(column)
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        stop = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        stop = min(max(stop, first + 1), len(column))
        yield TextSlice(first, data[offsets[first] : offsets[stop]], offsets[first : stop + 1] - offsets[first])
        first = stop


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand and kept by the worker."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up[:n], cls.down[:n]


class SpanHasher:
    """64-bit hashes of any byte spans of one slice; equal bytes hash alike wherever they stand."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        up, self._down = _Powers.upto(len(data) + 1)
        codes = mix64(np.arange(256, dtype=np.uint64) + np.uint64(256 * seed + 1))
        terms = codes[data]
        terms *= up[: len(data)]
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(terms, out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of the `length` bytes from every position that has so many."""
        count = len(self._sums) - length
        if count <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix64((self._sums[length:] - self._sums[:count]) * self._down[:count])
