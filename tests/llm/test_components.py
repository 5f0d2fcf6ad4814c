"""Tests for connected components on adversarial graphs."""

import random

import numpy as np

from keelstream.llm import components
from keelstream.llm.workspace import Workspace
from tests.llm.brute_force import reference_connected_components
from tests.support import make_df, collect_tuples


def generate_adversarial_edges():
    rng = random.Random(0)
    shuffled = rng.sample(range(1000, 1060), 60)
    return [
        *((n, n + 1) for n in range(40)),
        *zip(shuffled, shuffled[1:]),
        *((2999, leaf) for leaf in range(2000, 2300)),
        *((rng.randrange(-300, -1), rng.randrange(-300, -1)) for _ in range(150)),
        (5000, 5000),
    ]


def expected_roots(edges):
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    return sorted((node, root) for node, root in roots.items() if node != root)


def test_connected_components_match_reference_on_chains_stars_and_random_edges(spark):
    edges_df = make_df(spark, "node long, other long", generate_adversarial_edges() * 2)
    result_df = components.connected_components(edges_df, Workspace(spark, "test"))
    assert sorted(collect_tuples(result_df)) == expected_roots(
        generate_adversarial_edges()
    )


def test_spanning_forest_preserves_components_across_compactions(monkeypatch):
    monkeypatch.setattr(components, "_PENDING_LINKS", 10)
    forest = components.SpanningForest()
    for chunk in np.array_split(np.array(generate_adversarial_edges()), 50):
        forest.add(*chunk.T)
    assert sorted(map(tuple, forest.links().T.tolist())) == expected_roots(
        generate_adversarial_edges()
    )
