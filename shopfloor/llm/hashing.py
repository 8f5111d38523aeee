"""Rolling hashes over batches of texts, in numpy.

All texts of a batch lie one after another in one byte buffer, as Arrow keeps
them. A prefix sum of ``byte * base**position`` modulo 2**64 then gives the
Rabin-Karp hash of any byte range by one subtraction and one multiplication,
so words, word windows and byte windows cost a few vector operations each and
no Python loop. Hashes depend on the content alone, never on the place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words are the runs of anything but these bytes: space, tab, LF, VT, FF, CR.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the table grows to the longest text seen."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all others (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


class Rolling:
    """Hashes of ranges [start, end) of one sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(_BASE, len(values)), out=self.sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        inverse = powers(_INVERSE, len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * inverse[start])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every range of ``size`` values, by its start."""
        n = len(self.sums) - size
        if n <= 0:
            return np.empty(0, np.uint64)
        return mix((self.sums[size:] - self.sums[:n]) * powers(_INVERSE, len(self.sums))[:n])


class Texts:
    """Texts of some documents in one buffer; text i is data[offsets[i]:offsets[i + 1]]."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "").cast(pa.large_string())
        if len(column):
            first, size = column.offset, len(column)
            offsets = np.frombuffer(column.buffers()[1], np.int64)[first:first + size + 1]
            data = column.buffers()[2]
            data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
            self.data, self.offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
        else:
            self.data, self.offsets = np.empty(0, np.uint8), np.zeros(1, np.int64)

    def rolling(self) -> Rolling:
        return Rolling(_BYTE_VALUES[self.data])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of each word, and by document the number of its first word."""
        word = ~SPACES[self.data]
        edge = np.zeros(len(word) + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate(([True], ~word[:-1])) if len(word) else word
        after = np.concatenate((~word[1:], [True])) if len(word) else word
        starts = np.flatnonzero(word & (before | edge[:-1]))
        ends = np.flatnonzero(word & (after | edge[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


def slices(batch: pa.RecordBatch, text: int, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``max_bytes`` of text; a longer text is a run of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        base = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, base + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def sliding_argmin(keys: np.ndarray, width: int) -> np.ndarray:
    """Position of the least key in each run of ``width`` keys, the first one on ties.

    Runs are halved: the least of 2n keys is the lesser of two neighbouring
    runs of n, so the cost is log2(width) passes.
    """
    n = len(keys) - width + 1
    if n <= 0:
        return np.empty(0, np.int64)
    bits = np.uint64(max(1, int(len(keys)).bit_length()))
    best = (keys >> bits << bits) | np.arange(len(keys), dtype=np.uint64)
    size = 1
    while size * 2 <= width:
        best = np.minimum(best[:-size], best[size:])
        size *= 2
    if size < width:
        best = np.minimum(best[:n], best[width - size:width - size + n])
    return (best[:n] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
