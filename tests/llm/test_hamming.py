"""Test that oversized buckets yield the brute-force groups with far fewer comparisons."""

import numpy as np
import pytest

from keelstream.llm import hamming
from keelstream.llm.batches import lengths_to_offsets
from keelstream.llm.components import SpanningForest


def generate_noisy_fingerprints(draw, base_fingerprints, flip_probabilities):
    flips = draw.random((len(base_fingerprints), 64)) < flip_probabilities
    return draw.permutation(
        np.unique(base_fingerprints ^ np.packbits(flips, axis=1).view(np.int64).ravel())
    )


def strangers(draw, count):
    """Generate unrelated fingerprints that collide on one segment, each with a near duplicate."""
    base_fingerprints = draw.integers(-(2**63), 2**63, count // 2) & ~(2**24 - 1)
    return generate_noisy_fingerprints(
        draw, np.tile(base_fingerprints, 2), np.where(np.arange(64) < 24, 0, 0.05)
    )


def flood(draw, count, unrest=0.25):
    """Generate near duplicates of one fingerprint; bits with smaller vote margins flip more often."""
    flip_probabilities = 0.5 * np.exp(-np.abs(draw.normal(size=64)) / unrest)
    return generate_noisy_fingerprints(
        draw, np.full(count, draw.integers(-(2**63), 2**63)), flip_probabilities
    )


def compute_component_links(buckets, max_distance):
    forest = SpanningForest()
    offsets = lengths_to_offsets(np.array([len(bucket) for bucket in buckets]))
    hamming.link_near_duplicates(np.concatenate(buckets), offsets, max_distance, forest)
    return forest.links()


@pytest.mark.parametrize("crowded_rows", [4, 256])
@pytest.mark.parametrize("max_distance", [0, 2, 4])
def test_groups_match_brute_force(monkeypatch, crowded_rows, max_distance):
    monkeypatch.setattr(hamming, "_CROWDED_ROWS", crowded_rows)
    rng = np.random.default_rng(max_distance)
    buckets = [strangers(rng, 1500), flood(rng, 1), strangers(rng, 30), flood(rng, 0)]
    buckets += [flood(rng, 1000, noise_scale) for noise_scale in (0.1, 0.25, 0.5)]
    expected = SpanningForest()
    for bucket in buckets:
        distances = np.bitwise_count((bucket[:, None] ^ bucket).view(np.uint64))
        expected.add(*bucket[np.array(np.nonzero(distances <= max_distance))])
    assert np.array_equal(
        compute_component_links(buckets, max_distance), expected.links()
    )


@pytest.mark.parametrize("crowd", [strangers, flood])
def test_oversized_bucket_prunes_most_comparisons(monkeypatch, crowd):
    comparison_counts = []
    original_distances = hamming._distances

    def spy_distances(left, right):
        comparison_counts.append(np.broadcast(left, right).size)
        return original_distances(left, right)

    monkeypatch.setattr(hamming, "_distances", spy_distances)
    bucket = crowd(np.random.default_rng(0), 30_000)
    assert compute_component_links([bucket], 4).size
    assert sum(comparison_counts) < len(bucket) ** 2 / 2 / 5
