"""Elias-Fano coding: n ascending integers below u in about n * (2 + log2(u / n)) bits, with random access."""

import struct
from dataclasses import dataclass

import numpy as np

from tastemill.operators.arrays import pickle_module_by_value

# Set-bit positions are sampled at this interval, so that select scans only a few words.
SAMPLE_STEP = 256

# Count, first value, low bits per value, words of low bits, words of high bits.
_HEADER_FORMAT = "<QqQQQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_ONE = np.uint64(1)


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of fewer than 2^30 signed 64-bit integers, stored as offsets from the first value.

    The low bits of the offsets are bit-packed. Value ``i`` also sets bit ``i + (offset >> low_bits)``
    of ``high``, so its high bits can be recovered from the position of the ``i``-th set bit.
    """

    count: int
    first: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.int64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("values must not decrease")
        count = len(values)
        first = int(values[0]) if len(values) else 0
        offsets = (values - first).view(np.uint64)
        low_bits = max((int(offsets[-1]) // count).bit_length() - 1, 0) if count else 0
        low = np.unpackbits(
            offsets.astype("<u8").view(np.uint8).reshape(-1, 8), 1, low_bits, "little"
        )
        set_bits = (offsets >> low_bits).view(np.int64) + np.arange(count)
        unary = np.zeros(set_bits.max(initial=0) + 1, np.uint8)
        unary[set_bits] = 1
        return cls(
            count,
            first,
            low_bits,
            _pack_bits(low.ravel()),
            _pack_bits(unary),
            set_bits[::SAMPLE_STEP].astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "EliasFano":
        count, first, low_bits, low_words, high_words = struct.unpack_from(
            _HEADER_FORMAT, content
        )
        words = np.frombuffer(content, "<u8", low_words + high_words, _HEADER_BYTES)
        samples = np.frombuffer(content[_HEADER_BYTES + words.nbytes :], "<u4")
        return cls(
            count, first, low_bits, words[:low_words], words[low_words:], samples
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER_FORMAT,
            self.count,
            self.first,
            self.low_bits,
            len(self.low),
            len(self.high),
        )
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    def take(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at ``indexes`` without decoding the rest of the sequence."""
        indexes = np.asarray(indexes, np.int64)
        if np.any((indexes < 0) | (indexes >= self.count)):
            raise IndexError(f"the sequence has {self.count} values")
        word, shift = np.divmod(indexes * self.low_bits, 64)
        shift = shift.view(np.uint64)
        low = (self.low[word] >> shift | self.low[word + 1] << _ONE << (63 - shift)) & (
            (1 << self.low_bits) - 1
        )
        high = (self._select(indexes) - indexes).view(np.uint64)
        return (high << self.low_bits | low).view(np.int64) + self.first

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position in ``high`` of the set bit with each given rank."""
        sample, remaining = np.divmod(ranks, SAMPLE_STEP)
        word, shift = np.divmod(self.samples[sample].astype(np.uint64), 64)
        bits = self.high[word] >> shift << shift
        pending = np.arange(len(ranks))
        while len(
            pending := pending[np.bitwise_count(bits[pending]) <= remaining[pending]]
        ):
            remaining[pending] -= np.bitwise_count(bits[pending])
            word[pending] += 1
            bits[pending] = self.high[word[pending]]
        position = 64 * word.view(np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(bits & ((1 << width) - 1))
            in_upper_half = lower_popcount <= remaining
            remaining -= lower_popcount * in_upper_half
            position += width * in_upper_half
            bits[in_upper_half] >>= width
        return position


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, with a padding word so that two adjacent words can always be read."""
    packed = np.packbits(bits, bitorder="little").tobytes()
    return np.frombuffer(packed + bytes(16 - len(packed) % 8), "<u8")


pickle_module_by_value(__name__)
