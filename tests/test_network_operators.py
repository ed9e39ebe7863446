from __future__ import annotations

import random

from homeward import (
    avg_out_edge_length,
    explode_adjacency,
    in_adjacency,
    merge_edge_averages,
    reverse_edges,
)
from homeward.operators.edges import finite_edges
from homeward.sources.tables import ParquetTables
from tests.comparison import sort_rows, get_executed_plan, rows_of
from tests.networks import FIVE_NODES, edge_table, parse, random_network


def test_reversing_twice_restores_all_rows(spark):
    edges = [*FIVE_NODES, (None, 1, None), (2, 2, -1.0), (2, 2, -1.0)]
    reversed_df = reverse_edges(edge_table(spark, edges))
    assert rows_of(reversed_df) == sort_rows(
        (dst, src, weight) for src, dst, weight in edges
    )
    assert rows_of(reverse_edges(reversed_df)) == sort_rows(edges)


def test_adjacency_lists_are_sorted_chunked_and_lossless(spark, salted):
    edges = (
        random_network(1, nodes=8, edges=30)
        + [(3, 5, 1.0)] * 17
        + [(n, 9, 1.0) for n in range(4)]
    )
    adjacency_df = in_adjacency(edge_table(spark, edges), block_size=4)
    expected = []
    for node in sorted({dst for _, dst, _ in edges}):
        entries = [
            {"src": src, "weight": weight}
            for src, dst, weight in sorted(edges)
            if dst == node
        ]
        expected += [
            (node, start // 4 + 1, entries[start : start + 4])
            for start in range(0, len(entries), 4)
        ]
    assert rows_of(adjacency_df) == expected
    assert rows_of(explode_adjacency(adjacency_df)) == sorted(edges)


def test_merged_averages_are_independent_of_batching(spark):
    expected = [(0, 10.0), (1, 2.0), (2, 4.75), (3, 4.0), (4, 4.0)]
    assert rows_of(avg_out_edge_length(edge_table(spark, FIVE_NODES))) == expected
    for seed in range(3):
        edges = random.Random(seed).sample(FIVE_NODES, 10)
        batches = [
            edge_table(spark, batch)
            for batch in (edges[:seed], edges[seed:7], edges[7:])
        ]
        assert (
            rows_of(merge_edge_averages(batches).select("node", "avg_length"))
            == expected
        )


def test_average_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, data_dir
):
    plan = get_executed_plan(
        avg_out_edge_length(finite_edges(ParquetTables(spark, data_dir).edges))
    )
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_avg"
    )
    assert "ReadSchema: struct<src:bigint,dst:bigint,weight:double>" in plan
    assert "PushedFilters: [IsNotNull" in plan
