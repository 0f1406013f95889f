"""Words of many texts as numpy arrays, with 64-bit hashes of words, lines and word windows.

The functions work on one slice of an Arrow string column inside a task. Texts are read as
UTF-8 bytes; words are runs of bytes other than the six ASCII white-space characters, so no
Python string is made. A hash is a polynomial over the bytes modulo the prime 2**61 - 1, taken
from prefix sums, and mixed afterwards; equal byte strings have equal hashes in every task. Over a
prime, different strings of n bytes share a hash for at most n of all possible bases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone. Working memory is about
#: 40 times this.
SLICE_BYTES = 2 << 20

_PRIME = (1 << 61) - 1
_BASE = 0x1E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, _PRIME)
_BYTE_CODES = np.random.default_rng(7).integers(1, _PRIME, 256, dtype=np.uint64)
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
#: Codes summed at once: few enough to stay in the processor's cache.
_BLOCK = 1 << 14
_powers: dict[int, np.ndarray] = {}


def reduce(x: np.ndarray) -> np.ndarray:
    """64-bit values modulo the prime."""
    x = (x & np.uint64(_PRIME)) + (x >> np.uint64(61))
    return np.minimum(x, x - np.uint64(_PRIME))  # below the prime, the difference wraps around


def multiply(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """Products modulo the prime of values below it, from products of their halves."""
    half, low = np.uint64(32), np.uint64(0xFFFFFFFF)
    a_high, a_low, b_high, b_low = a >> half, a & low, b >> half, b & low
    middle = a_high * b_low + a_low * b_high
    bottom = a_low * b_low
    # 2**61 counts as 1, so 2**64 counts as 8, and the middle is turned by 32 bits.
    return reduce(np.uint64(8) * a_high * b_high + (middle >> np.uint64(29))
                  + ((middle & np.uint64(0x1FFFFFFF)) << half)
                  + (bottom & np.uint64(_PRIME)) + (bottom >> np.uint64(61)))


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 ... base**(n-1)`` modulo the prime; the longest table made so far is kept."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.ones(1, dtype=np.uint64)
        while len(known) < max(n, SLICE_BYTES + 1):
            known = np.concatenate([known, multiply(known, np.uint64(pow(base, len(known), _PRIME)))])
        _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """Hashes of any spans ``[start, end)`` of one array of 64-bit codes."""

    def __init__(self, codes: np.ndarray) -> None:
        factors, half, total = powers(_BASE, len(codes)), np.uint64(32), np.uint64(0)
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        for a in range(0, len(codes), _BLOCK):
            terms = multiply(reduce(codes[a : a + _BLOCK]), factors[a : a + _BLOCK])
            # The halves are summed apart, since 61-bit values would soon pass 64 bits.
            high = multiply(reduce(np.cumsum(terms >> half, dtype=np.uint64)), np.uint64(1 << 32))
            low = np.cumsum(terms & np.uint64(0xFFFFFFFF), dtype=np.uint64)
            sums = self._sums[a + 1 : a + 1 + len(terms)]
            sums[:] = reduce(high + low + total)
            total = sums[-1]

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        between = reduce(self._sums[end] + np.uint64(_PRIME) - self._sums[start])
        return mix(multiply(between, powers(_BASE_INVERSE, len(self._sums))[start]))


@dataclass
class Texts:
    """A slice of texts: ``data`` holds their bytes, text ``i`` is ``data[bounds[i]:bounds[i+1]]``.

    Word ``w`` is ``data[start[w]:end[w]]`` and belongs to text ``text[w]``; the words of text
    ``i`` are numbered ``first[i]`` to ``first[i+1] - 1``.
    """

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray
    is_word: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def sums(self, mask: np.ndarray) -> np.ndarray:
        """Per text, the number of its bytes for which ``mask`` is true."""
        totals = np.zeros(len(mask) + 1, dtype=np.int64)
        np.cumsum(mask, out=totals[1:])
        return totals[self.bounds[1:]] - totals[self.bounds[:-1]]


def read_texts(column: pa.Array) -> Texts:
    """The words of an Arrow string column; a null text has no words."""
    column = column.cast(pa.large_string()).fill_null("")
    n, skip = len(column), column.offset
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[skip : skip + n + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[bounds[0] : bounds[-1]] if raw else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    is_word = _IS_WORD[data]
    begins, ends = is_word.copy(), is_word.copy()
    begins[1:] &= ~is_word[:-1]
    ends[:-1] &= ~is_word[1:]
    # Texts lie next to each other in memory: a text's edge also ends a word.
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = is_word[edges]
    ends[edges - 1] = is_word[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, bounds)
    text = np.repeat(np.arange(n), np.diff(first))
    return Texts(data, bounds, start, end, text, first, is_word)


def byte_hasher(texts: Texts) -> SpanHasher:
    """Hashes of spans of the texts' bytes: words, lines."""
    return SpanHasher(_BYTE_CODES[texts.data])


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``SLICE_BYTES`` of text, or one longer text."""
    sizes = np.asarray(pc.binary_length(batch[text]).fill_null(0))
    parts = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(parts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def repeated(keys: np.ndarray) -> np.ndarray:
    """True for every key that occurs more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    at = np.searchsorted(twice, keys)
    return twice[np.minimum(at, len(twice) - 1)] == keys
