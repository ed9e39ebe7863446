"""Floating-point rounding must not mask or falsely report a negative cycle, or make results depend on a threshold."""

from __future__ import annotations
from itertools import pairwise

import pytest

from homeward import (
    NegativeCycleError,
    shortest_distances,
    shortest_paths,
    update_counts,
)
from homeward.operators import propagation, side_by_side
from homeward.operators.quality import long_edge_outliers
from tests import brute_force
from tests.comparison import run_in_parallel, rows_of
from tests.networks import edge_table, node_table, parse, random_network, street_grid

SEARCHES = [shortest_paths, shortest_distances, update_counts]
DECIMAL_WEIGHTS = (0.0, 0.1, 0.2, 0.3, 0.7)


def assert_searches_match_reference(spark, edges):
    rounds = brute_force.routes_by_round(edges, 0)
    routes = sorted((node, *label) for node, label in rounds[-1].items())
    updates = [
        sum(before.get(node) != label for node, label in after.items())
        for before, after in pairwise(rounds)
    ]
    results = run_in_parallel(
        spark,
        lambda session, search_fn: rows_of(search_fn(edge_table(session, edges), 0)),
        SEARCHES,
    )
    assert results == [
        routes,
        [route[:2] for route in routes],
        list(enumerate(updates, 1)),
    ]


@pytest.mark.parametrize(
    "edges",
    ["1 0 1e14; 2 1 1; 1 2 -1.5", "1 0 1000; 1 1 -1e-12", "1 0 1e300; 1 1 -5e-324"],
)
def test_searches_detect_negative_cycle_that_is_tiny_relative_to_distance(spark, edges):
    def assert_raises_negative_cycle(session, search_fn):
        with pytest.raises(NegativeCycleError):
            search_fn(edge_table(session, edges), 0)

    run_in_parallel(spark, assert_raises_negative_cycle, SEARCHES)


def test_searches_agree_on_cycles_negative_only_due_to_rounding(spark):
    edges = parse("1 0 0.1; 2 1 0.7; 1 2 -0.7; 5 0 1e17; 6 5 7; 7 6 7; 5 7 -9")
    assert_searches_match_reference(spark, edges)


def test_long_chain_of_negative_weights_converges(spark):
    assert_searches_match_reference(
        spark, [(node + 1, node, [-1.1, 0.3, 0.9][node % 3]) for node in range(60)]
    )


def test_updates_are_counted_when_most_labels_are_inactive(spark, monkeypatch):
    monkeypatch.setattr(propagation, "MIN_RESTING_LABELS", 1)
    monkeypatch.setattr(propagation, "MAX_ACTIVE_SHARE", 1.0)
    assert_searches_match_reference(
        spark,
        street_grid(7, weights=DECIMAL_WEIGHTS)
        + [(n, 0, 9.0) for n in range(20, 49, 3)],
    )


@pytest.mark.parametrize("max_columns", [1, 24])
def test_next_hops_match_in_wide_and_long_formats(spark, monkeypatch, max_columns):
    monkeypatch.setattr(side_by_side, "MAX_COLUMNS", max_columns)
    monkeypatch.setattr(propagation, "MIN_RESTING_LABELS", 1)
    monkeypatch.setattr(propagation, "MAX_ACTIVE_SHARE", 1.0)
    edges = random_network(
        8, nodes=20, edges=20, weights=DECIMAL_WEIGHTS
    ) + street_grid(7, weights=DECIMAL_WEIGHTS)
    expected = [(0, 0, 0.0, None), (5, 5, 0.0, None)]
    for target in (0, 5):
        routes = brute_force.routes_by_round(edges, target)[-1]
        best = {node: (dist, len(path)) for node, (dist, path) in routes.items()}
        for node in best.keys() - {target}:
            candidates = [
                (dst, weight)
                for src, dst, weight in edges
                if src == node and best[dst] < best[node]
            ]
            _, next_hop = min(
                (best[dst][1], dst)
                for dst, weight in candidates
                if best[dst][0] + weight == best[node][0]
            )
            expected.append((node, target, best[node][0], next_hop))
    assert rows_of(
        side_by_side.build_route_trees(
            edge_table(spark, edges), node_table(spark, [0, 5])
        )
    ) == sorted(expected)


@pytest.mark.parametrize(("outlier", "usual"), [(1e18, 15.0), (1e15, 0.3)])
def test_leave_one_out_mean_keeps_precision_with_large_outlier(spark, outlier, usual):
    edges_df = edge_table(spark, [(1, 2, outlier), (1, 3, usual), (4, 2, usual)])
    assert rows_of(long_edge_outliers(edges_df)) == [(1, 2, outlier, usual, usual)]
