"""Tests for connected components and community detection, using brute-force reachability as a reference."""

from __future__ import annotations

import random
from itertools import combinations

from ledgertrail.operators.components import (
    detect_communities,
    connected_components,
    strongly_connected_components,
)
from tests.support import brute_force
from tests.support.ledgers import frame
from tests.support.results import sort_nulls_first, rows


def create_edges_df(spark, edges):
    return frame(spark, "source BIGINT, target BIGINT", edges)


def groups(assignments):
    labels = {component for _, component in assignments}
    return {
        frozenset(vertex for vertex, component in assignments if component == label)
        for label in labels
    }


def generate_sparse_edges():
    rng = random.Random(7)
    return [(rng.randrange(-20, 60), rng.randrange(-20, 60)) for _ in range(110)]


def test_connected_components_with_long_path_and_star(spark):
    edges = (
        generate_sparse_edges()
        + [(n, n + 1) for n in range(1000, 1200)]
        + [(n, 2000) for n in range(2001, 2200)]
    )
    expected = brute_force.compute_reachability(edges + [edge[::-1] for edge in edges])
    assert groups(rows(connected_components(create_edges_df(spark, edges)))) == set(
        map(frozenset, expected.values())
    )


def test_strongly_connected_components_with_chain_of_cycles(spark):
    rings = [
        (100 * ring + n, 100 * ring + (n + 1) % (ring + 1))
        for ring in range(1, 7)
        for n in range(ring + 1)
    ]
    edges = (
        generate_sparse_edges()
        + rings
        + [(300, 100), (100, 500), (500, 200), (200, 900), (900, 400), (900, 900)]
    )
    reachable = brute_force.compute_reachability(edges)
    components = {
        vertex: [other for other in reachable[vertex] if vertex in reachable[other]]
        for vertex in reachable
    }
    expected = [
        (vertex, min(members), len(members))
        for vertex, members in components.items()
        if len(members) > 1
    ]
    assert rows(
        strongly_connected_components(create_edges_df(spark, edges)).select(
            "vertex", "component", "size"
        )
    ) == sort_nulls_first(expected)


def test_community_detection_separates_ring_of_cliques(spark):
    cliques = [range(start, start + 6) for start in range(0, 60, 10)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)] * 2
    edges += [(start, (start + 11) % 60) for start in range(0, 60, 10)]
    assert groups(rows(detect_communities(create_edges_df(spark, edges)))) == set(
        map(frozenset, cliques)
    )


def test_large_component_is_not_rematerialized_per_hop_of_longest_cycle(
    spark, stored_sizes
):
    star_edges = [
        edge for spoke in range(100, 600) for edge in ((5, spoke), (spoke, 5))
    ]
    ring_edges = [(n, (n + 1) % 12) for n in range(12)]
    components_df = strongly_connected_components(
        create_edges_df(spark, [*star_edges, *ring_edges, (3, -1), (-1, -2), (-2, -1)])
    )
    assert rows(components_df.groupBy("component", "size").count()) == [
        (-2, 2, 2),
        (0, 512, 512),
    ]
    assert sum(stored_sizes()) < 11_000
