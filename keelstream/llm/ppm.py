"""Byte-level prediction by partial matching (PPM) with static counts.

A model is a tree of byte contexts of up to ``order`` bytes. A byte is coded in the longest context
in which it was observed. Each longer context costs an escape (method C: the escape count is the
number of distinct bytes observed there), and its bytes are excluded from lower orders. Below the
empty context, the model falls back to a uniform distribution over the bytes not yet excluded.

Because the counts never change, the exclusions after each escape are precomputed and included in
the escape cost. Code lengths are therefore exact and require only table lookups.

An n-gram of up to seven bytes is packed into one integer: a sentinel 1 bit followed by its bytes.
"""

from dataclasses import dataclass

import numpy as np

from keelstream.llm.batches import run_starts

MAX_ORDER = 6

_EMPTY = 1


def extract_ngrams(
    data: np.ndarray, offsets: np.ndarray, start: int, end: int, order: int
) -> np.ndarray:
    """Return the n-gram ending at each byte of ``data[start:end]``.

    Each includes up to ``order`` preceding bytes and never crosses a text boundary.
    """
    lookback = min(order, start)
    window = np.concatenate(
        (np.zeros(order - lookback, np.uint8), data[start - lookback : end])
    )
    ngrams = np.full(end - start, _EMPTY, np.int64)
    for i in range(order + 1):
        ngrams <<= 8
        ngrams |= window[i : i + len(ngrams)]
    text_starts = offsets[
        np.searchsorted(offsets, start - order) : np.searchsorted(offsets, end)
    ]
    for depth in reversed(range(order)):
        idx = text_starts + depth - start
        idx = idx[(idx >= 0) & (idx < len(ngrams))]
        ngrams[idx] = suffix(ngrams[idx], depth + 1)
    return ngrams


def suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    """Return the last ``length`` bytes of each n-gram, which must be at least that long."""
    sentinel = 1 << (8 * length)
    return (ngrams & (sentinel - 1)) | sentinel


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the queries found in the sorted keys, and their indices in ``keys``."""
    idx = np.searchsorted(keys, queries)
    found = idx < len(keys)
    found[found] = keys[idx[found]] == queries[found]
    return found, idx[found]


@dataclass(frozen=True)
class Level:
    """Symbol and escape code lengths, in bits, for all contexts of one order."""

    grams: np.ndarray
    symbol_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """The PPM model for one language, built from counts of the ``extract_ngrams`` output."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[Level] = []
        # Order -1 fallback: every byte has probability 1/256.
        lower_ngrams = np.array([_EMPTY])
        lower_probs = np.array([1 / 256])
        for depth in range(order + 1):
            long_enough = ngrams >= 1 << (8 * (depth + 1))
            if not long_enough.any():
                break
            suffixes, inverse = np.unique(
                suffix(ngrams[long_enough], depth + 1), return_inverse=True
            )
            suffix_counts = np.bincount(inverse, counts[long_enough])
            starts = run_starts(suffixes >> 8)
            num_distinct = np.diff(starts, append=len(suffixes))
            totals = np.add.reduceat(suffix_counts, starts) + num_distinct
            probs = suffix_counts / np.repeat(totals, num_distinct)

            excluded_probs = lower_probs[
                np.searchsorted(lower_ngrams, suffix(suffixes, depth))
            ]
            remaining_mass = np.maximum(
                1 - np.add.reduceat(excluded_probs, starts), 1e-300
            )
            escape_bits = -np.log2(num_distinct / totals / remaining_mass)
            self.levels.append(
                Level(suffixes, -np.log2(probs), suffixes[starts] >> 8, escape_bits)
            )
            lower_ngrams, lower_probs = suffixes, probs

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        uncoded = np.ones(len(ngrams), bool)
        for depth, level in reversed(list(enumerate(self.levels))):
            rows = np.flatnonzero(uncoded & (ngrams >= 1 << (8 * (depth + 1))))
            suffixes = suffix(ngrams[rows], depth + 1)
            coded, idx = _search_sorted_keys(level.grams, suffixes)
            bits[rows[coded]] += level.symbol_bits[idx]
            uncoded[rows[coded]] = False
            escapes, idx = _search_sorted_keys(level.contexts, suffixes[~coded] >> 8)
            bits[rows[~coded][escapes]] += level.escape_bits[idx]
        return bits + 8 * uncoded
