"""Tests for lowest common ancestor (LCA) lookups that use depth ranges in a numbered tree instead of parent traversal."""

from __future__ import annotations

from itertools import combinations

from homeward.operators import ancestry
from homeward.operators.gateways import unavoidable_nodes
from homeward.runtime.lineage import literal_table, working_tables
from tests import brute_force
from tests.comparison import rows_of
from tests.networks import edge_table, random_network
from tests.test_local_searches import random_tree


def test_lca_depths_within_and_across_blocks_match_explicit_paths(spark, monkeypatch):
    monkeypatch.setattr(ancestry, "DEPTHS_PER_BLOCK", 7)
    monkeypatch.setattr(ancestry, "SPANS_PER_TASK", 100)
    routes = random_tree(40)
    next_hops = literal_table(
        spark, [route[:2] for route in routes.values()], "node long, next_hop long"
    )
    ranges = [(index, *pair) for index, pair in enumerate(combinations(range(40), 2))]
    with working_tables():
        tree = ancestry.NumberedTree.build(next_hops)
        ancestors = {
            number: set(routes[node])
            for number, node in rows_of(tree.nodes.select("number", "node"))
        }
        lca_depths = rows_of(
            tree.fork_depths(
                literal_table(spark, ranges, "node long, low long, high long")
            )
        )
    assert lca_depths == [
        (index, len(ancestors[low] & ancestors[high]) - 1)
        for index, low, high in ranges
    ]


def test_dominators_are_exact_when_tree_spans_blocks(spark, in_blocks, monkeypatch):
    monkeypatch.setattr(ancestry, "DEPTHS_PER_BLOCK", 4)
    edges = [(node, node // 2, 1.0) for node in range(30)] + random_network(
        1, nodes=30, edges=10
    )
    assert rows_of(
        unavoidable_nodes(edge_table(spark, edges), 0)
    ) == brute_force.dominators_by_removal(edges, 0)
