"""Elias-Fano coding of ascending whole numbers, with direct access to any of them.

Each number's low bits are packed side by side; its high part is written in unary,
as a set bit at place ``high + index``. That takes about ``2 + log2(range / count)``
bits a number. `select` finds the bit of one number through the stored place of
every `SAMPLED`-th set bit, without decoding the ones before it.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLED = 512
_HEADER = struct.Struct("<QqBQQ")


def encode(values: np.ndarray) -> bytes:
    """Pack ascending int64 values."""
    values = np.asarray(values, np.int64)
    count, least = len(values), int(values[0]) if len(values) else 0
    shifted = (values - least).astype(np.uint64)
    span = int(shifted[-1]) + 1 if count else 1
    low_bits = max(0, (span // max(count, 1)).bit_length() - 1)
    places = (shifted >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
    high = np.zeros(int(places[-1]) // 8 + 1 if count else 0, np.uint8)
    np.bitwise_or.at(high, places >> 3, (1 << (places & 7)).astype(np.uint8))
    bits = (shifted[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    low = np.packbits(bits.astype(np.uint8), bitorder="little")
    samples = places[::SAMPLED].astype("<i8")
    return _HEADER.pack(count, least, low_bits, len(low), len(high)) + low.tobytes() + high.tobytes() + samples.tobytes()


class EliasFano:
    """Packed values, read in place."""

    def __init__(self, data: bytes):
        self.count, self.least, self.low_bits, low, high = _HEADER.unpack_from(data)
        at = _HEADER.size
        self.low = np.frombuffer(data, np.uint8, low, at)
        self.high = np.frombuffer(data, np.uint8, high, at + low)
        self.samples = np.frombuffer(data, "<i8", -(-self.count // SAMPLED), at + low + high)
        self.size = at + low + high + self.samples.nbytes

    def select(self, index: int) -> int:
        """The value at an index."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        place = int(self.samples[index // SAMPLED])
        left = index % SAMPLED
        byte = place >> 3
        word = int(self.high[byte]) >> (place & 7) << (place & 7)
        while left >= word.bit_count():
            left -= word.bit_count()
            byte += 1
            word = int(self.high[byte])
        for _ in range(left):
            word &= word - 1
        place = byte * 8 + (word & -word).bit_length() - 1
        first = index * self.low_bits
        packed = int.from_bytes(self.low[first >> 3 : (first + self.low_bits + 7) >> 3].tobytes(), "little")
        return ((place - index) << self.low_bits | packed >> (first & 7) & (1 << self.low_bits) - 1) + self.least

    def decode(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        bits = np.unpackbits(self.low, bitorder="little")[: self.count * self.low_bits].reshape(self.count, self.low_bits)
        low = (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)
        return ((ones - np.arange(self.count)) << self.low_bits) + low + self.least
