"""Elias-Fano encoding of a non-decreasing sequence, with random access.

Each value is split into low and high bits. The low bits are bit-packed. The high bits plus the
value's index give the position of a set bit in a bit vector, so they can be recovered from the
position of the i-th set bit. For n values up to u, this takes under 3 + log2(u / n) bits per value,
within two bits of the theoretical minimum. To select the i-th set bit without a full scan, the
position of every 256th set bit is sampled, at a cost of 1/8 bit per value.
"""

import struct
from dataclasses import dataclass

import numpy as np

SELECT_STEP = 256

# Little-endian header: magic bytes, value count, low bits per value, bit vector size in bytes.
# The select samples (32 bits each), bit vector and low bits follow, least significant bit first.
_HEADER_FORMAT = "<4sIBI"
_MAGIC_BYTES = b"EF01"
_MAX_VALUES = 2**30


@dataclass(frozen=True)
class EliasFano:
    """An immutable, Elias-Fano encoded sequence of integers."""

    count: int
    low_bits: int
    samples: np.ndarray
    highs: np.ndarray
    lows: np.ndarray

    @classmethod
    def of(cls, values) -> "EliasFano":
        """Encode non-negative, non-decreasing values."""
        values = np.asarray(values, np.int64)
        count = len(values)
        max_value = int(values.max(initial=0))
        if count > _MAX_VALUES or (np.diff(values, prepend=0) < 0).any():
            raise ValueError(
                f"expected at most {_MAX_VALUES} values that rise from 0 or more"
            )
        low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
        bit_positions = (values >> low_bits) + np.arange(count)
        highs = np.zeros(count + (max_value >> low_bits), np.uint8)
        highs[bit_positions] = 1
        value_bytes = values.astype("<i8").view(np.uint8).reshape(count, 8)
        lows = np.unpackbits(value_bytes, axis=1, bitorder="little")[:, :low_bits]
        packed = (np.packbits(bits, bitorder="little") for bits in (highs, lows))
        return cls(count, low_bits, bit_positions[::SELECT_STEP].astype("<u4"), *packed)

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Create a zero-copy view of the output of ``to_bytes``, without decoding the values."""
        magic, count, low_bits, high_bytes = struct.unpack_from(_HEADER_FORMAT, data)
        section_sizes = [
            4 * -(-count // SELECT_STEP),
            high_bytes,
            -(-count * low_bits // 8),
        ]
        body = np.frombuffer(data, np.uint8)[struct.calcsize(_HEADER_FORMAT) :]
        if magic != _MAGIC_BYTES or len(body) != sum(section_sizes):
            raise ValueError("not a whole Elias-Fano sequence")
        samples, highs, lows = np.split(body, np.cumsum(section_sizes[:2]))
        return cls(count, low_bits, samples.view("<u4"), highs, lows)

    def to_bytes(self) -> bytes:
        """Serialise the sequence to its binary storage format."""
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC_BYTES, self.count, self.low_bits, len(self.highs)
        )
        return (
            header + self.samples.tobytes() + self.highs.tobytes() + self.lows.tobytes()
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, position: int) -> int:
        return int(self.between(position, position + 1)[0])

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``[start, stop)``, reading only nearby bits."""
        if not 0 <= start < stop <= self.count:
            raise IndexError(
                f"no positions {start} to {stop} among {self.count} values"
            )
        high = self._select(start, stop) - np.arange(start, stop)
        low = _bits(self.lows, start * self.low_bits, stop * self.low_bits)
        bit_weights = 1 << np.arange(self.low_bits, dtype=np.int64)
        return (high << self.low_bits) | (
            low.reshape(stop - start, self.low_bits) @ bit_weights
        )

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Locate the set bits ranked ``[start, stop)`` by scanning between the enclosing samples."""
        start_sample = start // SELECT_STEP
        stop_sample = -(-stop // SELECT_STEP)
        start_bit = int(self.samples[start_sample])
        stop_bit = (
            int(self.samples[stop_sample])
            if stop_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        bit_positions = start_bit + np.flatnonzero(
            _bits(self.highs, start_bit, stop_bit)
        )
        return bit_positions[start % SELECT_STEP :][: stop - start]


def _bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    unpacked = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return unpacked[start % 8 :][: stop - start]
