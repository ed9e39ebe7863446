from __future__ import annotations

import numpy as np
import pytest

from homeward import NotConvergedError
from homeward.operators.pagerank import node_pagerank
from tests.brute_force import get_nodes
from tests.comparison import rows_of
from tests.networks import edge_table, parse, random_network


def test_scores_match_exact_solution_within_tolerance(spark):
    spokes = [(node, 3, 1.0) for node in range(100, 300)]
    extra_edges = parse("50 51 1; 51 50 1; 60 60 1; 3 70 1")
    edges = random_network(2, nodes=30, edges=70) + spokes + extra_edges
    index = {node: i for i, node in enumerate(sorted(get_nodes(edges)))}
    adjacency = np.zeros((len(index), len(index)))
    for src, dst, _ in edges:
        adjacency[index[dst], index[src]] = src != dst
    adjacency[:, ~adjacency.any(axis=0)] = 1
    exact = np.linalg.solve(
        np.eye(len(index)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(index), 0.15),
    )
    assert dict(rows_of(node_pagerank(edge_table(spark, edges)))) == pytest.approx(
        dict(zip(index, exact)), rel=0.001
    )


def test_raises_when_scores_do_not_converge(spark):
    with pytest.raises(NotConvergedError):
        node_pagerank(edge_table(spark, "1 2 1; 2 1 1"), max_rounds=3)


def test_network_without_edges_has_no_scores(spark):
    assert rows_of(node_pagerank(edge_table(spark, []))) == []


def test_bidirectional_edges_converge_in_few_rounds(spark):
    edges = [edge for node in range(1, 9) for edge in ((0, node, 1.0), (node, 0, 1.0))]
    hub_score = (1 + 0.85 * 8) / 1.85
    exact = {0: hub_score} | dict.fromkeys(range(1, 9), (9 - hub_score) / 8)
    assert dict(
        rows_of(node_pagerank(edge_table(spark, edges), max_rounds=48))
    ) == pytest.approx(exact, rel=0.001)
