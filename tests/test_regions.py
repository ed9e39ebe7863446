from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from homeward.operators import regions
from homeward.operators.backbone import spanning_backbone
from homeward.operators.closures import link_closure_detours
from homeward.operators.regions import partition_network
from homeward.plans.regional_edges import RegionalEdges
from tests import brute_force
from tests.comparison import get_executed_plan, rows_of
from tests.networks import edge_table, parse, street_grid


@pytest.mark.parametrize("shuffled", [True, False])
def test_region_sizes_are_bounded_and_edge_cut_is_locally_minimal(
    spark, tmp_path, shuffled
):
    ids = random.Random(0).sample(range(144), 144) if shuffled else range(144)
    base_edges = (
        street_grid(12) if shuffled else [(node, node + 1, 1.0) for node in range(20)]
    )
    edges = [(ids[src], ids[dst], weight) for src, dst, weight in base_edges] + parse(
        "900 900 1; 901 902 1; 901 902 1"
    )
    store = RegionalEdges(spark, str(tmp_path))
    store.build(edge_table(spark, edges).selectExpr("0L AS edge_id", "*"))
    assignments = rows_of(store.nodes())
    nodes = sorted(brute_force.get_nodes(edges))
    region_by_node = {node: region for node, region, _ in assignments}
    max_size = math.ceil(11 * len(nodes) / 160)
    sizes = Counter(region_by_node.values())
    pairs = {frozenset(edge[:2]) for edge in edges if edge[0] != edge[1]}
    assert (
        list(region_by_node) == nodes
        and sizes.keys() <= set(range(16))
        and max(sizes.values()) <= max_size
    )
    for node, node_region, cut_degree in assignments:
        neighbour_counts = Counter(
            region_by_node[other]
            for pair in pairs
            if node in pair
            for other in pair - {node}
        )
        assert cut_degree == neighbour_counts.total() - neighbour_counts[node_region]
        assert all(
            count <= neighbour_counts[node_region] or sizes[region] == max_size
            for region, count in neighbour_counts.items()
        )
    id_range_cut = sum(
        len({16 * nodes.index(node) // len(nodes) for node in pair}) - 1
        for pair in pairs
    )
    assert sum(row[2] for row in assignments) / 2 <= id_range_cut * (
        0.5 if shuffled else 1
    )

    region_df = store.edges(region_by_node[902]).select("src", "dst", "weight")
    assert rows_of(region_df) == sorted(
        edge for edge in edges if region_by_node[edge[1]] == region_by_node[902]
    )
    assert "PartitionFilters: [isnotnull(dst_region" in get_executed_plan(region_df)


def test_refinement_evaluates_only_nodes_near_a_move(spark, monkeypatch):
    evaluated_counts = []
    original_moves = regions._moves

    def spy_moves(state_df, *args):
        evaluated_counts.append(state_df.count())
        return original_moves(state_df, *args)

    monkeypatch.setattr(regions, "_moves", spy_moves)
    star_edges = [(node, 0, 1.0) for node in range(1, 99)] + [
        (node, 100, 1.0) for node in (99, *range(101, 200))
    ]
    assignments = rows_of(partition_network(edge_table(spark, star_edges), regions=2))
    assert assignments == [(node, int(node >= 99), 0) for node in range(200)]
    assert evaluated_counts == [1, 2]
