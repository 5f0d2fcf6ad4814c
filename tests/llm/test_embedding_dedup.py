"""Test embedding similarity groups against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from keelstream.llm.embedding_dedup import CellConfig, similar_vector_groups
from keelstream.llm.tiles import repartition_by_tile
from keelstream.llm.workspace import Workspace
from tests.llm.brute_force import reference_connected_components
from tests.llm.support import make_documents_df, nothing_fits_a_broadcast
from tests.support import to_multiset, collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def compute_vector_groups(spark, rows, **kwargs):
    vectors_df = make_documents_df(spark, rows, VECTOR_SCHEMA)
    return collect_tuples(
        similar_vector_groups(vectors_df, scope_column="label", **kwargs)
    )


def to_vector_rows(vectors, labels):
    return list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))


def brute_force_groups(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    group_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), group_ids[n], group_ids[n] == n)
        for n in range(len(vectors))
    ]


def test_links_are_counted_once_with_overlapping_cells_and_tiled_hot_cell(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, 32))
    cluster_ids = np.concatenate((np.zeros(200, int), rng.integers(0, 60, 400)))
    vectors = centroids[cluster_ids] + 0.1 * rng.normal(size=(600, 32))
    vectors[100:150] = vectors[99]
    labels = rng.integers(0, 2, 600)
    with nothing_fits_a_broadcast(spark):
        actual = compute_vector_groups(
            spark, to_vector_rows(vectors, labels), cells=CellConfig(block_rows=16)
        )
    assert sorted(actual) == brute_force_groups(vectors, labels)


@pytest.mark.parametrize("spread", [0.05, 0.2])
def test_large_near_duplicate_cluster_keeps_all_links(spark, spread):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 48))
    vectors[:500] = vectors[0] + spread * rng.normal(size=(500, 48))
    labels = np.zeros(1500, int)
    actual = compute_vector_groups(
        spark, to_vector_rows(vectors, labels), cells=CellConfig(block_rows=64)
    )
    assert sorted(actual) == brute_force_groups(vectors, labels)


def test_tiling_skips_pairs_within_a_clique(spark):
    members_df = spark.sql(
        "SELECT 0 bucket, id node, if(id < 10, NULL, 7) clique FROM range(1010)"
    )
    sizes_df = spark.sql(
        "SELECT 0 AS bucket, 1010 AS size, 7 AS main_clique, 1000 AS clique_size"
    )
    assert (
        repartition_by_tile(members_df, sizes_df, 10, Workspace(spark, "test")).count()
        == 1000 + 10 * 101
    )


def test_high_recall_just_above_threshold_and_no_matches_below(spark):
    rng = np.random.default_rng(1)
    base, orthogonal = rng.normal(size=(2, 2500, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= (orthogonal * base).sum(axis=1, keepdims=True) * base
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    cosine = np.where(np.arange(2500) < 2000, 0.930001, 0.929999)[:, None]
    vectors = np.vstack((base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal))
    link_counts = [
        row[1]
        for row in sorted(
            compute_vector_groups(spark, to_vector_rows(vectors, np.zeros(5000, int)))
        )
    ]
    assert sum(link_counts[:2000]) >= 0.98 * 2000
    assert not any(link_counts[2000:2500])


def test_invalid_vectors_are_unlinked_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    unlinked_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    unlinked_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
    ]
    unlinked_rows += [(23, [1.0, 0.0, 0.0], 1)]
    linked_rows = [
        (31, [1e300, 0.0], 1),
        (30, [1e-300, 0.0], 1),
        (30, [1e-300, 0.0], 1),
    ]
    linked_rows += [(None, [5.0, 0.1], 1)]
    assert to_multiset(
        compute_vector_groups(spark, unlinked_rows + linked_rows)
    ) == to_multiset(
        [(n, 0, n, True) for n, _, _ in unlinked_rows]
        + [(n, 3, 30, n == 30) for n, _, _ in linked_rows]
    )


def test_empty_input_has_no_groups(spark):
    assert compute_vector_groups(spark, []) == []
