"""Tests for block search as used to build a large network's stored distances and rebuild them after many changes."""

from __future__ import annotations

from homeward.plans.upkeep import StoredDistances
from tests import brute_force
from tests.comparison import rows_of
from tests.networks import edge_table
from tests.test_blocks import HUB_NETWORK, MIXED_NETWORK
from tests.test_large_searches import measure_shuffled_rows


def test_build_shuffles_fewer_than_two_rows_per_edge(spark, in_blocks, tmp_path):
    edges = MIXED_NETWORK + HUB_NETWORK
    store = StoredDistances(spark, str(tmp_path))
    _, shuffled_rows = measure_shuffled_rows(
        spark, lambda: store.build(edge_table(spark, edges), 0)
    )
    routes = brute_force.routes_by_round(edges, 0)[-1]
    assert rows_of(store.read()) == sorted(
        (node, dist, [*path, None][1]) for node, (dist, path) in routes.items()
    )
    assert sum(shuffled_rows) < 2 * len(edges)
