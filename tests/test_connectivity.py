from __future__ import annotations

import pytest
from homeward.operators.gateways import unavoidable_nodes
from tests import brute_force
from tests.comparison import rows_of
from tests.networks import edge_table, parse, random_network


def make_disjoint_networks(count: int, **network_kwargs):
    """Combine random networks with disjoint node IDs, so that a single run covers many cases."""
    networks = {
        100 * seed: random_network(seed, **network_kwargs) for seed in range(count)
    }
    return [
        (offset + src, offset + dst, weight)
        for offset, edges in networks.items()
        for src, dst, weight in edges
    ]


def test_unavoidable_nodes_match_brute_force_dominators(spark, salted):
    edges = make_disjoint_networks(10, edges=26) + [
        (100 * n + node, 0, 1.0) for n in range(10) for node in range(1 + n % 2)
    ]
    expected = brute_force.dominators_by_removal(edges, 0)
    assert max(count for _, _, count in expected) > 3
    assert rows_of(unavoidable_nodes(edge_table(spark, edges), 0)) == expected
