"""Tests that detours are exact for both the block-local and the join-based search."""

from __future__ import annotations

import pytest

from homeward.operators import closures
from tests import brute_force
from tests.comparison import rows_of
from tests.networks import edge_table, random_network, street_grid


@pytest.mark.parametrize("numbers", [6, 1_000])
def test_only_origins_spanning_blocks_use_join_search(
    spark, in_blocks, monkeypatch, numbers
):
    join_row_counts = []
    original_advance = closures.advance
    monkeypatch.setattr(closures, "NUMBERS_PER_BLOCK", numbers)
    monkeypatch.setattr(
        closures,
        "advance",
        lambda *args: join_row_counts.append(args[1].count())
        or original_advance(*args),
    )
    edges = street_grid(4) + random_network(3, nodes=24, edges=30)
    expected = []
    for node, (dist, path) in brute_force.routes_by_round(edges, 0)[-1].items():
        if node != 0:
            detour = brute_force.distances(
                [edge for edge in edges if edge[:2] != (node, path[1])], 0
            ).get(node)
            expected.append(
                (node, path[1], dist, detour, None if detour is None else detour - dist)
            )
    assert rows_of(
        closures.link_closure_detours(edge_table(spark, edges), 0)
    ) == sorted(expected)
    assert bool(join_row_counts) == (numbers < len(expected))
    assert sum(join_row_counts[:1]) < len(expected)
