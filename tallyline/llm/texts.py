"""Text columns as flat byte arrays, so that whole batches are hashed and cut at once.

A batch of documents is one uint8 array and the offsets at which each document starts. Words,
shingles and substrings are then index ranges into that array, and their hashes are differences of
prefix sums. All functions treat a null text as an empty one.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

# Bytes worked on at once; a longer document makes a slice of its own.
SLICE_BYTES = 1_000_000

# Two primes below 2**32, each with the base of its polynomial. Modulo a power of two, some different texts
# would be equal under every base.
_MODULI = ((2**32 - 5, 0x9E3779B9), (2**32 - 17, 0x7F4A7C15))


def lowered() -> np.ndarray:
    """Byte table that maps A-Z to a-z and every other byte to itself."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


LOWER = lowered()

# Bytes that part words: space and the control characters from tab to carriage return.
WHITE = np.zeros(256, bool)
WHITE[[32, *range(9, 14)]] = True

# Bytes that part words when only letters, digits and non-ASCII characters belong to words.
MARKS = np.zeros(256, bool)
MARKS[:128] = True
MARKS[[*range(48, 58), *range(97, 123)]] = False


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finalizer of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)


def _rest(x: np.ndarray, prime: int) -> np.ndarray:
    """x modulo a prime; division by a constant is faster than the remainder."""
    return x - x // np.uint64(prime) * np.uint64(prime)


def powers(base: int, n: int, prime: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo a prime below 2**32."""
    out = np.ones(max(n, 1), np.uint64)
    have = 1
    while have < n:
        take = min(have, n - have)
        out[have : have + take] = _rest(out[:take] * np.uint64(pow(base, have, prime)), prime)
        have += take
    return out[:n]


@cache
def _usual_powers(base: int, prime: int) -> np.ndarray:
    return powers(base, SLICE_BYTES + 1, prime).astype(np.uint32)


def _powers(base: int, n: int, prime: int) -> np.ndarray:
    """:func:`powers`, remembered for slices of the usual size."""
    return _usual_powers(base, prime)[:n] if n <= SLICE_BYTES + 1 else powers(base, n, prime)


@dataclass
class Slice:
    """Consecutive documents: their bytes in a row, and where each of them starts (n + 1 offsets)."""

    data: np.ndarray
    starts: np.ndarray
    first: int  # position of the first document in its batch

    @property
    def n(self) -> int:
        return len(self.starts) - 1

    @cached_property
    def _sums(self) -> list[tuple[np.ndarray, np.ndarray, int]]:
        """For each prime: prefix sums of position-weighted byte codes, inverse weights, and the prime."""
        out, n = [], len(self.data)
        for prime, base in _MODULI:
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum(_rest(_BYTE_CODES[self.data] * _powers(base, n, prime), prime), out=sums[1:])
            out.append((sums, _powers(pow(base, -1, prime), n + 1, prime), prime))
        return out

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of the substrings [start, end), equal for equal bytes anywhere."""
        high, low = (_rest(_rest(sums[end] - sums[start], prime) * back[start], prime) for sums, back, prime in self._sums)
        return mixed((high << np.uint64(32) | low) + (end - start).astype(np.uint64))

    def words(self, parting: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and per document the number of its first word (n + 1)."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~parting[self.data]
        edge = inside[1:] & ~inside[:-1]
        # a word also starts where a document does, and ends where it ends
        cuts = self.starts[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(self.data))]
        both = cuts[inside[cuts] & inside[cuts + 1]]
        edge[both] = True
        start = np.flatnonzero(edge[:-1])
        stop = ~inside[1:] & inside[:-1]
        stop[both] = True
        end = np.flatnonzero(stop)
        return start, end, np.searchsorted(start, self.starts)


def slices(column: pa.Array | pa.ChunkedArray, table: np.ndarray | None = None, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string or binary column into slices of about ``size`` bytes; ``table`` maps each byte."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = int(np.searchsorted(starts, starts[at] + size, "right")) - 1
        to = min(n, max(at + 1, to))
        part = data[starts[at] : starts[to]]
        yield Slice(part if table is None else table[part], starts[at : to + 1] - starts[at], at)
        at = to


def ranges(counts: np.ndarray) -> np.ndarray:
    """0..c-1 for each count c, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Boolean array of length n that is true inside any of the ranges [start, end)."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of true values."""
    steps = np.diff(np.concatenate(([0], inside.astype(np.int8), [0])))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def give_back_memory() -> None:
    """Return memory that was freed, but is kept for later use by Arrow or the C library, to the machine."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)
