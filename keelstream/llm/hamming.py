"""Link near-duplicate fingerprints within a bucket without an all-pairs comparison.

If the bits are split into d + 1 blocks, two fingerprints within Hamming distance d match exactly on
at least one block. An oversized bucket is therefore sorted by each block in turn, and only
fingerprints with an equal block are compared. If that prunes too few comparisons, the bucket is
dominated by near-duplicates, and its connected components are found by graph traversal instead.

Both strategies produce the same connected components as an all-pairs comparison.
"""

import numpy as np

from keelstream.llm.batches import run_starts
from keelstream.llm.components import SpanningForest

_BITS = np.int64(1) << np.arange(64)
_CROWDED_ROWS = 256
_MAX_DISTANCES_PER_CHUNK = 1 << 16


def link_near_duplicates(
    fingerprints: np.ndarray,
    offsets: np.ndarray,
    max_distance: int,
    forest: SpanningForest,
) -> None:
    """Link the near-duplicates of each bucket in ``forest``. ``offsets`` delimits the buckets."""
    sizes = np.diff(offsets)
    bucket_ends = np.repeat(np.where(sizes > _CROWDED_ROWS, 0, offsets[1:]), sizes)
    _link_pairwise(fingerprints, bucket_ends, max_distance, forest)
    for bucket_idx in np.flatnonzero(sizes > _CROWDED_ROWS):
        bucket = fingerprints[offsets[bucket_idx] : offsets[bucket_idx + 1]]
        rebucketed, sub_offsets = _split(bucket, _part_masks(bucket, max_distance + 1))
        if 2 * np.square(np.diff(sub_offsets)).sum() < len(bucket) ** 2:
            link_near_duplicates(rebucketed, sub_offsets, max_distance, forest)
        else:
            _expand_components(bucket, max_distance, forest)


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _link_pairwise(
    fingerprints: np.ndarray,
    bucket_ends: np.ndarray,
    max_distance: int,
    forest: SpanningForest,
) -> None:
    """Compare each row with the later rows in its bucket, one per iteration, and link matches."""
    left = fingerprints
    right_idx = np.arange(len(fingerprints)) + 1
    while (active := right_idx < bucket_ends).any():
        left = left[active]
        right_idx = right_idx[active]
        bucket_ends = bucket_ends[active]
        right = fingerprints[right_idx]
        is_match = _distances(left, right) <= max_distance
        forest.add(left[is_match], right[is_match])
        right_idx += 1


def _part_masks(fingerprints: np.ndarray, num_blocks: int) -> np.ndarray:
    """Split the 64 bits into block masks, distributing the highest-variance bits evenly."""
    sample = fingerprints[:: len(fingerprints) // _CROWDED_ROWS]
    bias = np.abs(2 * np.count_nonzero(sample[:, None] & _BITS, axis=0) - len(sample))
    bits = _BITS[np.argsort(bias)]
    return np.array(
        [np.bitwise_or.reduce(bits[i::num_blocks]) for i in range(num_blocks)]
    )


def _split(
    fingerprints: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Bucket the fingerprints by each mask's bits and return the flattened buckets and offsets."""
    ordered = fingerprints[np.argsort(fingerprints & masks[:, None])]
    blocks = ordered & masks[:, None]
    is_start = np.insert(blocks[:, 1:] != blocks[:, :-1], 0, True, axis=1)
    return ordered.ravel(), np.append(np.flatnonzero(is_start), is_start.size)


def _expand_components(
    fingerprints: np.ndarray, max_distance: int, forest: SpanningForest
) -> None:
    """Traverse each connected component in turn, comparing only against unvisited fingerprints."""
    frontier = fingerprints[:1]
    unvisited = fingerprints[1:]
    while len(unvisited):
        chunk_size = max(1, _MAX_DISTANCES_PER_CHUNK // len(unvisited))
        is_match = _distances(frontier[-chunk_size:, None], unvisited) <= max_distance
        reached = is_match.any(axis=0)
        forest.add(
            unvisited[reached],
            frontier[-chunk_size:][is_match[:, reached].argmax(axis=0)],
        )
        frontier = np.append(frontier[:-chunk_size], unvisited[reached])
        unvisited = unvisited[~reached]
        if not len(frontier):
            frontier, unvisited = unvisited[:1], unvisited[1:]
