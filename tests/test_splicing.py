"""Routes reconstructed from next hops must match those from a search that propagates full paths."""

from __future__ import annotations

import pytest

from homeward.operators import search, splicing
from tests import brute_force
from tests.comparison import rows_of
from tests.networks import edge_table
from tests.test_blocks import ROUNDING_EDGE_CASE, MIXED_NETWORK


def reference_routes(edges):
    return sorted(
        (node, *label)
        for node, label in brute_force.routes_by_round(edges, 0)[-1].items()
    )


@pytest.mark.parametrize(
    "edges", [MIXED_NETWORK + [(node + 1, node, 0.1) for node in range(54, 61)], []]
)
def test_routes_are_reconstructed_without_full_path_search(
    spark, in_blocks, monkeypatch, edges
):
    monkeypatch.delattr(search, "checked_passes")
    assert rows_of(
        search.shortest_paths(edge_table(spark, edges), 0)
    ) == reference_routes(edges)


def test_falls_back_to_full_path_search_when_rounding_could_exceed_tolerance(
    spark, in_blocks, monkeypatch
):
    monkeypatch.setattr(splicing, "CLOSE_CALL", 0.0)
    assert rows_of(
        search.shortest_paths(edge_table(spark, ROUNDING_EDGE_CASE), 0)
    ) == reference_routes(ROUNDING_EDGE_CASE)
