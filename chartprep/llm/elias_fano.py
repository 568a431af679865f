"""Elias-Fano encoding of sorted integers, using about ``2 + log2(mean gap)`` bits per value with random access.

The low bits of each value are stored verbatim. The high bits are unary-coded: value ``i`` sets bit ``high + i``.
That bit is located with a select query, which starts from the sampled position of every 256th set bit. See Vigna,
"Quasi-Succinct Indices" (2013).
"""

import struct
from dataclasses import dataclass

import numpy as np

SAMPLE_EVERY = 256
_HEADER = struct.Struct("<IIB")


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : (stop + 7) // 8], bitorder="little")[
        start % 8 :
    ][: stop - start]


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence of up to 2**30 unsigned 64-bit integers in ascending order. Duplicates are allowed."""

    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values, count = np.asarray(values, np.uint64), len(values)
        if count > 2**30 or (values[1:] < values[:-1]).any():
            raise ValueError(
                "the numbers must be in ascending order, and no more than 2**30"
            )
        max_value = int(values.max(initial=0))
        low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        low_bits = np.unpackbits(
            values.astype("<u8").view(np.uint8), bitorder="little"
        ).reshape(count, 64)
        positions = (values >> low_width).astype(np.int64) + np.arange(count)
        high_bits = np.zeros((max_value >> low_width) + count, bool)
        high_bits[positions] = True
        low, high = (
            np.packbits(bits, bitorder="little")
            for bits in (low_bits[:, :low_width], high_bits)
        )
        return cls(count, low_width, low, high, positions[::SAMPLE_EVERY].astype("<u4"))

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indexes ``[start, stop)``, reading only the bits between the nearest samples."""
        stop = min(stop, self.count)
        if start >= stop:
            return np.zeros(0, np.uint64)
        next_samples = self.samples[(stop - 1) // SAMPLE_EVERY + 1 :]
        bit_start = int(self.samples[start // SAMPLE_EVERY])
        bit_stop = int(next_samples[0]) if len(next_samples) else 8 * len(self.high)
        positions = (
            bit_start
            + np.flatnonzero(_unpack_bits(self.high, bit_start, bit_stop))[
                start % SAMPLE_EVERY :
            ][: stop - start]
        )
        low_bits = _unpack_bits(
            self.low, start * self.low_width, stop * self.low_width
        ).reshape(stop - start, self.low_width)
        low = low_bits @ (np.uint64(1) << np.arange(self.low_width, dtype=np.uint64))
        return (positions - np.arange(start, stop)).astype(
            np.uint64
        ) << self.low_width | low

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, len(self.high), self.low_width)
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, high_size, low_width = _HEADER.unpack_from(data)
        low_size = (count * low_width + 7) // 8
        body = np.frombuffer(data, np.uint8)[_HEADER.size :]
        low, high, samples = np.split(body, [low_size, low_size + high_size])
        return cls(count, low_width, low, high, samples.view("<u4"))
