from __future__ import annotations

import random
from collections import Counter

import pytest

from homeward.operators import estimates
from homeward.operators.quality import edge_length_quantiles
from homeward.runtime.lineage import literal_table
from tests import brute_force
from tests.comparison import rows_of
from tests.networks import edge_table, parse, street_grid


def exact_betweenness(edges):
    nodes = brute_force.get_nodes(edges)
    betweenness = Counter(dict.fromkeys(nodes, 0.0))
    for target in nodes:
        for routes in brute_force.enumerate_simple_paths(edges, target).values():
            shortest_paths = brute_force.tied_best_routes(routes)
            for node in (node for path in shortest_paths for node in path[1:-1]):
                betweenness[node] += (
                    1 / len(shortest_paths) / (len(nodes) * (len(nodes) - 1))
                )
    return dict(betweenness)


def test_approximate_distances_are_within_tolerance(spark):
    # Each node in the chain has a direct edge to the target that is slightly longer than following the chain.
    chain = [
        edge
        for n in range(100, 112)
        for edge in ((n + 1, n, 1.0), (n + 1, 0, (n - 98) * 1.05 ** (n - 99)))
    ]
    edges = street_grid(6) + chain + parse("100 0 1; 200 0 0; 201 200 0; 201 0 0.125")
    approx_dists = dict(
        rows_of(estimates.approx_shortest_distances(edge_table(spark, edges), 0))
    )
    exact_dists = brute_force.distances(edges, 0)
    assert approx_dists.keys() == exact_dists.keys()
    assert all(
        dist <= approx_dists[node] <= 1.1 * dist for node, dist in exact_dists.items()
    )


def test_reach_counts_are_within_tolerance_for_small_and_large_sets(spark, salted):
    edges = (
        street_grid(6) * 2
        + [(node, 14, 1.0) for node in range(100, 3100)]
        + parse("50 50 1")
    )
    approx_counts = dict(
        rows_of(estimates.approx_reach_counts(edge_table(spark, edges), max_hops=4))
    )
    assert approx_counts.keys() == brute_force.get_nodes(edges)
    for node in [*range(36), 50, 100]:
        exact_count = sum(
            hops <= 4 for hops in brute_force.hop_distances(edges, node).values()
        )
        assert approx_counts[node] == pytest.approx(exact_count, rel=0.1)


def test_quantiles_are_input_weights_within_rank_tolerance(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([1, 1, 2]), rng.lognormvariate(3, 1)) for _ in range(30_000)
    ] + [(-3, -1.0)]
    actual = rows_of(
        edge_length_quantiles(
            literal_table(spark, rows, "batch_id long, weight double")
        )
    )
    assert [scope for scope, *_ in actual] == ["-3", "1", "2", "all"]
    for scope, count, *quantiles in actual:
        weights = sorted(
            weight for batch_id, weight in rows if scope in ("all", str(batch_id))
        )
        assert count == len(weights)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                weights.index(value) / count - 0.005
                <= probability
                <= (weights.index(value) + 1) / count + 0.005
            )


@pytest.mark.parametrize("target", [5, 99])
def test_diameter_is_within_bounds(spark, target):
    edges = street_grid(4) + parse("3 20 1; 20 12 70; 21 0 500; 0 22 500")
    [(size, origin, destination, lower, upper)] = rows_of(
        estimates.approx_diameter(edge_table(spark, edges), target)
    )
    component = brute_force.strong_components(edges).get(target, {target})
    diameter = max(
        dist
        for node in component
        for start, dist in brute_force.distances(edges, node).items()
        if start in component
    )
    assert size == len(component) and {origin, destination} <= component
    assert (
        brute_force.distances(edges, destination)[origin]
        == lower
        <= diameter
        <= upper
        <= 2 * lower
    )
