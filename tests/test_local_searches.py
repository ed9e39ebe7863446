"""Point-to-point searches and route tree queries must be correct and do only local work."""

from __future__ import annotations

import random
from itertools import product

import pytest

from homeward.operators import propagation
from homeward.operators.ancestry import NumberedTree
from homeward.operators.gateways import unavoidable_nodes
from homeward.runtime.lineage import literal_table, working_tables
from tests import brute_force
from tests.comparison import rows_of
from tests.networks import edge_table


def pair_table(spark, pairs):
    return literal_table(spark, pairs, "origin long, target long")


def reference_routes(edges, pairs):
    trees = {
        target: brute_force.routes_by_round(edges, target)[-1]
        for target in {target for _, target in pairs}
    }
    return sorted(
        (origin, target, *trees[target][origin])
        for origin, target in pairs
        if origin in trees[target]
    )


def offset_node_ids(edges, offset):
    return [(src + offset, dst + offset, weight) for src, dst, weight in edges]


def random_tree(size):
    """Return each node's route to node 0 in a random tree with a hub and long branches."""
    rng, routes = random.Random(0), {0: [0]}
    for node in rng.sample(range(1, size), size - 1):
        routes[node] = [node, *routes[rng.choice([0, *list(routes)[-2:] * 5])]]
    return routes


def test_subtree_intervals_and_ancestor_lookups_match_explicit_routes(spark, salted):
    routes = random_tree(150)
    hops_df = literal_table(
        spark, [route[:2] for route in routes.values()], "node long, next_hop long"
    )
    queries = [
        (node, depth)
        for node, route in routes.items()
        for depth in range(len(route) - 1)
    ]
    with working_tables():
        tree = NumberedTree.build(hops_df)
        intervals = rows_of(tree.nodes.select("node", "depth", "number", "last"))
        result_df = tree.nearest_ancestors(
            literal_table(spark, queries, "node long, wanted long"),
            "above.depth <= wanted",
        )
        ancestors = rows_of(result_df.select("node", "wanted", "above.node"))
    assert ancestors == sorted(
        (node, depth, routes[node][-1 - depth]) for node, depth in queries
    )
    assert sorted(row[2] for row in intervals) == list(range(150))
    for (node, depth, number, _), (other, _, first, last) in product(
        intervals, repeat=2
    ):
        assert depth == len(routes[node]) - 1 and (first <= number <= last) == (
            other in routes[node]
        )


def test_finds_dominators_beyond_64_levels_with_inactive_labels(spark, monkeypatch):
    monkeypatch.setattr(propagation, "MIN_RESTING_LABELS", 1)
    monkeypatch.setattr(propagation, "MAX_ACTIVE_SHARE", 1)
    edges = [(node + 1, node, 1.0) for node in range(72)] + [
        (node, node + 1, 1.0) for node in range(58, 72)
    ]
    for start, end in [(70, 60), (20, 10)]:
        bypass = [start, *range(100 * start, 100 * start + start - end), end]
        edges += [(src, dst, 1.0) for src, dst in zip(bypass, bypass[1:])]
    assert rows_of(
        unavoidable_nodes(edge_table(spark, edges), 0)
    ) == brute_force.dominators_by_intersection(edges, 0)
