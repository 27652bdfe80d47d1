"""Vectorised word and shingle hashing over Arrow string columns.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Hashes are 64-bit polynomial sums modulo
2^64 followed by a mixing step, so equal word sequences hash alike on every
machine, and a hash of any run of words costs two array reads. Texts are taken
in slices of half a MB, which bounds the memory of a Python worker; a longer
text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: The same word rule as a Java and Python regular expression.
WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _letters(fold: bool) -> np.ndarray:
    """A random 64-bit value per byte; with `fold`, A-Z share those of a-z."""
    codes = np.arange(256)
    if fold:
        codes[65:91] += 32
    return mix(codes.astype(np.uint64) * _BASE + np.uint64(1))


_kept_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least `n` powers of an odd base modulo 2^64, and of its inverse.

    One table per base is kept, for slices of common size; a very long text gets its own.
    """
    kept = _kept_powers.get(base)
    if kept and len(kept[0]) >= n:
        return kept
    both = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(n if n > 2 * SLICE_BYTES else 1 << max(16, n.bit_length()), b, np.uint64)
        p[0] = 1
        both.append(np.multiply.accumulate(p))
    if n <= 2 * SLICE_BYTES:
        _kept_powers[base] = both[0], both[1]
    return both[0], both[1]


def _scan(values: np.ndarray, base: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums of `values[i] * base^i`, and the inverse powers."""
    up, down = _powers(int(base), len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return sums, down


class Words:
    """The words of a slice of texts: `hashes` in order, `first[i]:first[i+1]` those of text i."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold: bool):
        solid = ~_SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        before = np.concatenate(([False], solid[:-1])) if len(data) else solid
        after = np.concatenate((solid[1:], [False])) if len(data) else solid
        starts = np.flatnonzero(solid & (~before | cut[:-1]))
        ends = np.flatnonzero(solid & (~after | cut[1:])) + 1
        sums, down = _scan(_letters(fold)[data], _BASE)
        self.hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
        self.first = np.searchsorted(starts, offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def scanner(self):
        """A function giving the hash of the words `start` to `stop` (arrays) of this slice."""
        sums, down = _scan(self.hashes, _WORD_BASE)
        return lambda start, stop: mix((sums[stop] - sums[start]) * down[start] + (stop - start).astype(np.uint64))


def slices(texts: pa.Array, fold: bool = False) -> Iterator[tuple[int, int, Words]]:
    """Yields (first text, end, their words) for consecutive runs of texts; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield at, end, Words(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at], fold)
        at = end
