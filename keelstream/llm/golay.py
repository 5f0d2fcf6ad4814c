"""Fuzzy hash keys for 64-bit fingerprints, based on the perfect (23, 12, 7) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Words that differ
in one bit mostly decode to the same codeword. Otherwise, both lie on the boundary of their Hamming
spheres, where a word's neighbours decode to five other codewords, and each has the other's codeword
among its five. Indexing a word by its own codeword and by those of the five with a smaller index
therefore guarantees that any two words at distance 1 share an index.

A fingerprint is split into three segments. If two fingerprints differ in at most four bits, then
either one segment is identical, or two segments differ in exactly one bit each. The first case is
covered by one key per segment (its codeword index and syndrome), the second by keys that pair the
nearby indices of two segments. This gives about 30 keys per fingerprint, with no false negatives.
"""

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 4

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b1100_0111_0101
_LENGTH, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
_MAX_NEARBY_INDICES = 6
_NO_INDEX = 1 << _INDEX_BITS

# (bit offset, width) of each segment. Segments are zero-padded to the code length.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each 23-bit word modulo the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (((words >> (shift + _CHECK_BITS)) & 1) * (_GENERATOR << shift))
    return words


@cache
def _build_syndrome_table() -> np.ndarray:
    """Build a lookup table from each syndrome to its unique error pattern of at most three bits."""
    error_positions = (
        bits for weight in range(4) for bits in combinations(range(_LENGTH), weight)
    )
    patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions], np.int32
    )
    return patterns[np.argsort(syndromes(patterns))]


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each word."""
    return (words ^ _build_syndrome_table()[syndromes(words)]) >> _CHECK_BITS


def nearby_indices(words: np.ndarray, width: int) -> np.ndarray:
    """Return up to six codeword indices per word; words at distance 1 share at least one."""
    flips = np.array([0, *(1 << bit for bit in range(width))], np.int32)
    errors = _build_syndrome_table()[syndromes(words)[:, None] ^ syndromes(flips)]
    indices = (words[:, None] ^ flips ^ errors) >> _CHECK_BITS
    indices = np.sort(np.where(indices <= indices[:, :1], indices, _NO_INDEX), axis=1)
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = _NO_INDEX
    return np.sort(indices, axis=1)[:, :_MAX_NEARBY_INDICES]


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all keys and the number of keys per fingerprint."""
    segments = [
        ((fingerprints >> shift) & ((1 << width) - 1)).astype(np.int32)
        for shift, width in _SEGMENTS
    ]
    key_groups = [
        ((decode(words) << _CHECK_BITS) | syndromes(words))[:, None]
        for words in segments
    ]
    nearby = [
        nearby_indices(words, width) for words, (_, width) in zip(segments, _SEGMENTS)
    ]
    for first, second in combinations(nearby, 2):
        first = first[:, :, None]
        second = second[:, None, :]
        pair_keys = np.where(
            (first < _NO_INDEX) & (second < _NO_INDEX),
            (first << _INDEX_BITS) | second,
            -1,
        )
        key_groups.append(pair_keys.reshape(len(fingerprints), _MAX_NEARBY_INDICES**2))
    keys = np.hstack(
        [keys | (tag << 2 * _INDEX_BITS) for tag, keys in enumerate(key_groups)]
    )
    return keys[keys >= 0], (keys >= 0).sum(axis=1)
