"""Vectorised hashes of every stretch of a sequence, for bytes and for words.

A sequence is summed once with the growing powers of an odd base modulo 2**64; the hash of any
stretch is then one subtraction and one multiplication with an inverse power.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

_powers = {base: np.ones(1, dtype=np.uint64) for base in (BASE, INVERSE)}


def powers(base: int, count: int) -> np.ndarray:
    """The first `count` powers of `base`; the table is kept and grows as longer texts come."""
    if len(_powers[base]) < count:
        steps = np.full(max(count, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def running_sums(symbols: np.ndarray) -> np.ndarray:
    """Sums that `stretch_hashes` takes; symbols are 64-bit codes."""
    sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum(symbols * powers(BASE, len(symbols)), out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of symbols[start:end] for each pair, the same wherever the stretch stands."""
    return (sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts]


def fixed_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """The hash of the `length` symbols from each position on."""
    count = max(0, len(sums) - length)
    return (sums[length:] - sums[:count]) * powers(INVERSE, count)


def word_bounds(text: np.ndarray, spaces: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of bytes that are no spaces."""
    inside = np.zeros(len(text) + 2, dtype=np.int8)
    inside[1:-1] = ~spaces[text]
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def word_codes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code for each word, equal for equal words."""
    hashes = stretch_hashes(running_sums(BYTE_CODES[text]), starts, ends)
    return mix(hashes + (ends - starts).astype(np.uint64))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` consecutive values."""
    if len(values) < width:
        return values[:0]
    least, size = values, 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    count = len(values) - width + 1
    return np.minimum(least[:count], least[width - size:width - size + count])
