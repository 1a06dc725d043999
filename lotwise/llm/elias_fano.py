"""Elias-Fano coding of non-decreasing integers, with select (Vigna, "Quasi-succinct indices", 2013)."""

from __future__ import annotations

import struct
from typing import BinaryIO, NamedTuple

import numpy as np

# Sampling interval for set bit positions. Each sample takes 32 bits, or an eighth of a bit per value.
SAMPLE_STEP = 256
# Header fields: value count, low bits per value, and word count of the unary section.
_HEADER = "<III"


class EliasFano(NamedTuple):
    """An encoded sequence of ``size`` values up to ``u``, using about ``2 + log2(u / size)`` bits each.

    The lowest ``low_bits`` bits of each value are packed in ``lows``. The high bits of value ``i`` are stored in
    unary by setting bit ``high + i`` of ``highs``, so decoding a value requires finding the ``i``-th set bit.
    """

    size: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode up to ``2**30`` non-decreasing unsigned 64-bit values."""
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]) or len(values) > 2**30:
            raise ValueError(
                "Elias-Fano coding needs at most 2**30 values in ascending order"
            )
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        all_bits = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )
        lows = np.packbits(all_bits[:, :low_bits], bitorder="little")

        positions = (values >> low_bits).astype(np.int64) + np.arange(len(values))
        unary = np.zeros((int(positions.max(initial=0)) // 64 + 1) * 64, bool)
        unary[positions] = True
        highs = np.packbits(unary, bitorder="little").view("<u8")
        return cls(
            len(values), low_bits, lows, highs, positions[::SAMPLE_STEP].astype("<u4")
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the values at the given zero-based ranks without decoding the rest."""
        ranks = np.asarray(ranks, np.int64)
        if np.any((ranks < 0) | (ranks >= self.size)):
            raise IndexError(f"there are {self.size} values")
        values = (self._set_bit_places(ranks) - ranks).astype(
            np.uint64
        ) << self.low_bits
        for bit in range(self.low_bits):
            position = ranks * self.low_bits + bit
            values |= ((self.lows[position >> 3] >> (position & 7)) & 1).astype(
                np.uint64
            ) << bit
        return values

    def _set_bit_places(self, ranks: np.ndarray) -> np.ndarray:
        """Find set bit positions: skip words by popcount from the preceding sample, then binary search the last."""
        word_indices, sampled_bit = np.divmod(
            self.samples[ranks // SAMPLE_STEP].astype(np.uint64), 64
        )
        bits = self.highs[word_indices] >> sampled_bit << sampled_bit
        to_skip = ranks % SAMPLE_STEP
        active = np.arange(len(ranks))
        while len(active := active[np.bitwise_count(bits[active]) <= to_skip[active]]):
            to_skip[active] -= np.bitwise_count(bits[active])
            word_indices[active] += 1
            bits[active] = self.highs[word_indices[active]]

        positions = word_indices.astype(np.int64) * 64
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(bits & (2**half_width - 1))
            in_upper_half = lower_popcount <= to_skip
            to_skip -= lower_popcount * in_upper_half
            positions += half_width * in_upper_half
            bits = np.where(in_upper_half, bits >> half_width, bits)
        return positions

    def to_bytes(self) -> bytes:
        """Serialize the header, low bits, unary words and samples, all little-endian."""
        header = struct.pack(_HEADER, self.size, self.low_bits, len(self.highs))
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Deserialize the output of ``to_bytes``, leaving the stream positioned just after it."""
        size, low_bits, word_count = struct.unpack(
            _HEADER, stream.read(struct.calcsize(_HEADER))
        )

        def read_array(count: int, dtype: str) -> np.ndarray:
            return np.frombuffer(
                stream.read(count * np.dtype(dtype).itemsize), dtype, count
            )

        lows = read_array(-(-size * low_bits // 8), "u1")
        highs = read_array(word_count, "<u8")
        return cls(
            size, low_bits, lows, highs, read_array(-(-size // SAMPLE_STEP), "<u4")
        )
