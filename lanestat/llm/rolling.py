"""Vectorised fingerprints of substrings and word windows.

Every byte value maps to a fixed 64-bit number and a text to the running sum
of these numbers times powers of an odd base, modulo 2**64.  The fingerprint
of any substring is then a difference of two sums: it depends on the content
alone, not on where the substring stands, and costs the same for any length.
Two different strings share a fingerprint with a chance of about 2**-55 or
less.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15 | 5
BASE_INVERSE = pow(BASE, -1, 1 << 64)

BYTE_VALUES = np.random.RandomState(20240).randint(
    1, 1 << 62, 256, dtype=np.int64).astype(U64)
WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1); the longest array asked for is kept."""
    if base not in _powers or len(_powers[base]) < n:
        factors = np.full(max(n, 1 << 16), base, U64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    x = (x ^ (x >> U64(31))) * U64(0x7FB5D329728EA185)
    x = (x ^ (x >> U64(27))) * U64(0x81DADEF4BC2DD44D)
    return x ^ (x >> U64(33))


class Sums:
    """Running sums of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.n = n
        self.sums = np.zeros(n + 1, U64)
        np.cumsum(values * powers(BASE, n), out=self.sums[1:])

    def windows(self, length: int) -> np.ndarray:
        """Fingerprints of all windows of ``length`` values, by start."""
        if self.n < length:
            return np.zeros(0, U64)
        count = self.n - length + 1
        return mix((self.sums[length:] - self.sums[:count]) * powers(BASE_INVERSE, count))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of the given spans; the end is exclusive."""
        back = powers(BASE_INVERSE, self.n + 1)[starts]
        return mix((self.sums[ends] - self.sums[starts]) * back
                   + (ends - starts).astype(U64) * U64(0xD6E8FEB86659FD93))


def word_spans(data: np.ndarray, separator: np.ndarray = WHITESPACE):
    """Start and end (exclusive) of every run of bytes that are no separators."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~separator[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_values(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """One fingerprint per word."""
    return Sums(values[data]).spans(starts, ends)


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n places lie in a window of ``length`` that begins at a start."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(starts + length, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0
