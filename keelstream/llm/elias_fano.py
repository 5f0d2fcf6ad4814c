"""Elias-Fano encoding of sorted integers, with random access by index.

Each of n values up to u is split into its low floor(log2(u / n)) bits, which are bit-packed, and
its high bits, which are unary-encoded by setting position ``high + index`` of a bit vector. In
total this takes at most 2 + log2(u / n) bits per value. To locate the i-th set bit, a rank
directory stores the number of set bits before each 512-bit block as a 32-bit count, which adds
less than 0.2 bits per value.

Serialised layout (little-endian): count (4 bytes), bit vector length in words (4), low-bit width
(8), then the packed low bits and the bit vector as 64-bit words, then the directory.
"""

import struct
from dataclasses import dataclass

import numpy as np

_HEADER = struct.Struct("<IIQ")
_BLOCK_WORDS = 8


def _low_words(count: int, width: int) -> int:
    """Return the word count for the low bits, padded so that reads can always span two words."""
    return count * width // 64 + 2


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded sequence. Duplicate values are allowed."""

    count: int
    width: int
    low: np.ndarray
    high: np.ndarray
    directory: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode unsigned 64-bit values sorted in ascending order."""
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the values must be in ascending order")
        count = len(values)
        max_value = int(values[-1]) if len(values) else 0
        width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        indices = np.arange(count, dtype=np.uint64)

        low = np.zeros(_low_words(count, width), "<u8")
        word_index, shift = np.divmod(indices * width, 64)
        low_bits = values & ((1 << width) - 1)
        np.bitwise_or.at(low, word_index, low_bits << shift)
        np.bitwise_or.at(low, word_index + 1, low_bits >> 1 >> (63 - shift))

        num_blocks = ((max_value >> width) + count) // (64 * _BLOCK_WORDS) + 1
        high = np.zeros(num_blocks * _BLOCK_WORDS, "<u8")
        word_index, shift = np.divmod((values >> width) + indices, 64)
        np.bitwise_or.at(high, word_index, np.uint64(1) << shift)
        popcounts = np.bitwise_count(high).reshape(num_blocks, -1).sum(axis=1)
        return cls(
            count, width, low, high, (np.cumsum(popcounts) - popcounts).astype("<u4")
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices``, decoding only one block per lookup."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self.count)):
            raise IndexError("position outside the sequence")
        block_index = (
            np.searchsorted(self.directory, indices.astype(np.uint32), "right") - 1
        )
        words = self.high.reshape(-1, _BLOCK_WORDS)[block_index]
        popcounts = np.bitwise_count(words).astype(np.int64)
        rank = indices - self.directory[block_index]
        is_before_target = np.cumsum(popcounts, axis=1) <= rank[:, None]
        word_index = is_before_target.sum(axis=1)
        rank -= (popcounts * is_before_target).sum(axis=1)
        target_words = np.take_along_axis(words, word_index[:, None], axis=1)
        bits = np.unpackbits(target_words.view(np.uint8), axis=1, bitorder="little")
        bit_index = (np.cumsum(bits, axis=1, dtype=np.uint8) <= rank[:, None]).sum(
            axis=1
        )
        high = (
            (block_index * _BLOCK_WORDS + word_index) * 64 + bit_index - indices
        ).astype(np.uint64)

        low_index, shift = np.divmod(indices.astype(np.uint64) * self.width, 64)
        low = (self.low[low_index] >> shift) | (
            self.low[low_index + 1] << 1 << (63 - shift)
        )
        return (high << self.width) | (low & ((1 << self.width) - 1))

    def to_bytes(self) -> bytes:
        """Serialise the sequence to bytes."""
        header = _HEADER.pack(self.count, len(self.high), self.width)
        return b"".join(
            (header, self.low.tobytes(), self.high.tobytes(), self.directory.tobytes())
        )

    @classmethod
    def from_bytes(cls, data: bytes, offset: int = 0) -> tuple["EliasFano", int]:
        """Deserialise the sequence at byte ``offset`` and return it with its end offset."""
        count, high_words, width = _HEADER.unpack_from(data, offset)
        offset += _HEADER.size
        sizes = [_low_words(count, width), high_words, high_words // _BLOCK_WORDS]
        arrays = []
        for dtype, size in zip(("<u8", "<u8", "<u4"), sizes):
            arrays.append(np.frombuffer(data, dtype, size, offset))
            offset += arrays[-1].nbytes
        return cls(count, width, *arrays), offset
