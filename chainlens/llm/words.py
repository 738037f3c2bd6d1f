"""Words of whole Arrow text columns, found and hashed with array operations.

A word is a maximal run of bytes other than ASCII white space (space and 0x09 to 0x0D). Since
UTF-8 never uses those bytes inside a longer character, bytes and characters split alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once, so that the arrays of a step stay small whatever the batch holds.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal values stay equal, others stay apart."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls while the lengths are usual."""
    if len(_powers.get(base, ())) >= n:
        return _powers[base][:n]
    size = max(n, CHUNK_BYTES + 1)
    out = np.full(size, base, np.uint64)
    out[0] = 1
    np.multiply.accumulate(out, out=out)
    if size == CHUNK_BYTES + 1:
        _powers[base] = out
    return out[:n]


class Texts:
    """The bytes of some texts laid end to end, with the spans of their words.

    ``first[i]`` to ``first[i + 1]`` are the words of text i in ``starts`` and ``ends``.
    """

    def __init__(self, column: pa.Array, lower: bool = False):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = column.buffers()[2]
        data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        self.data, self.offsets = data, offsets - offsets[0]
        self.filled = ~_SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate(([True], ~self.filled)) | edge
        self.starts = np.flatnonzero(self.filled & before[:-1])
        after = np.concatenate((~self.filled, [True])) | edge
        self.ends = np.flatnonzero(self.filled & after[1:]) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self)), np.diff(self.first))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans, equal wherever and in whichever text equal bytes stand."""
        n = len(self.data)
        if self._sums is None:
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum(_BYTE_CODES[self.data] * _power(_BASE, n), out=self._sums[1:])
        back = _power(pow(_BASE, -1, 2**64), n + 1)
        return mix((self._sums[ends] - self._sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))

    def words(self) -> np.ndarray:
        """A hash of each word."""
        return self.hashes(self.starts, self.ends)

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        sums = np.concatenate(([0], np.cumsum(marked)))
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words; the last ``size - 1`` positions have none."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mix(out + words[k : k + n] * np.uint64(2 * k + 3))
    return out


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Row ranges of a text column that hold at most ``limit`` bytes each, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield slice(start, stop)
        start = stop
