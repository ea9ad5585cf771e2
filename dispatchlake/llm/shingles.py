"""Word shingles of texts as sets of 64-bit hashes, computed for a whole text at once.

A shingle's hash is that of its bytes under a polynomial with random coefficients for
the byte values, so all shingles of a text come from one running sum.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_COEFFICIENTS = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class _Powers:
    """Powers of the base and of its inverse, grown as texts need them."""

    up = _powers(_BASE, 1 << 16)
    down = _powers(_INVERSE, 1 << 16)

    @classmethod
    def reach(cls, count: int) -> None:
        if len(cls.up) < count:
            size = 1 << (count - 1).bit_length()
            cls.up, cls.down = _powers(_BASE, size), _powers(_INVERSE, size)


def range_hash(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes any ranges of random values, given their starts and ends."""
    _Powers.reach(len(values) + 1)
    down, sums = _Powers.down, np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _Powers.up[: len(values)], out=sums[1:])
    return lambda starts, ends: (sums[ends] - sums[starts]) * down[starts]


def running_hash(data: bytes) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes any ranges of the data, given their starts and ends."""
    return range_hash(_COEFFICIENTS[np.frombuffer(data, np.uint8)])


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread hashes over the whole range; different ones stay different."""
    return (hashes ^ (hashes >> np.uint64(32))) * _MIX


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values; empty if there are fewer."""
    if len(values) < width:
        return values[:0]
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - width + done], values[width - done :]) if width > done else values


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, lower-cased in ASCII.

    Words end at ASCII white space. A text with fewer words has one shingle of them
    all; a null text and one without words have none.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    data = b" ".join(found) + b" "
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 0x20) + 1
    starts = np.concatenate(([0], ends[:-1]))
    width = min(words, len(found))
    return np.unique(mixed(running_hash(data)(starts[: len(found) - width + 1], ends[width - 1 :])))
