"""Shortest paths and edge statistics for very large directed, weighted graphs on Spark."""

from homeward.errors import NegativeCycleError, NotConvergedError, WrongTargetError
from homeward.operators.adjacency import explode_adjacency, in_adjacency
from homeward.operators.averages import avg_out_edge_length, merge_edge_averages
from homeward.operators.edges import finite_edges, reverse_edges, road_edges
from homeward.operators.search import shortest_distances, shortest_paths
from homeward.operators.steps import (
    best_candidates,
    expand_frontier,
    frontier,
    init_distances,
    merge_distances,
    reachable,
    relax,
    update_counts,
)
from homeward.session import build_session
from homeward.sources.edge_files import read_edges

__all__ = [
    "NegativeCycleError",
    "NotConvergedError",
    "WrongTargetError",
    "avg_out_edge_length",
    "best_candidates",
    "build_session",
    "expand_frontier",
    "explode_adjacency",
    "finite_edges",
    "frontier",
    "in_adjacency",
    "init_distances",
    "merge_distances",
    "merge_edge_averages",
    "reachable",
    "read_edges",
    "relax",
    "reverse_edges",
    "road_edges",
    "shortest_distances",
    "shortest_paths",
    "update_counts",
]
