"""Compute the minimum spanning forest of a graph, ignoring edge direction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, struct

from homeward.operators.components import nearby_marks, weak_components
from homeward.operators.edges import (
    select_edge_columns,
    with_reversed_edges,
    join_endpoint_attributes,
)
from homeward.runtime.lineage import frees_tables, store
from homeward.runtime.skew import skew_join


@frees_tables
def spanning_backbone(edges: DataFrame) -> DataFrame:
    """Return the minimum spanning forest as ``(node_a, node_b, weight, component)``, breaking ties by smaller ids.

    Uses Boruvka's algorithm (1926): the minimum edge leaving any set of nodes belongs to the forest. In each round,
    every supernode selects its minimum edge, supernodes connected by selected edges are merged, and the next round
    runs on the much smaller contracted graph.
    """
    undirected = store(_to_undirected(select_edge_columns(edges), "weight"))
    remaining_edges = undirected.selectExpr(
        "src", "dst", "(weight, src AS node_a, dst AS node_b) AS link"
    )
    forest = remaining_edges.select("link").limit(0)
    while not remaining_edges.isEmpty():
        min_edges = (
            with_reversed_edges(remaining_edges)
            .groupBy("src")
            .agg(F.min(struct("link", "dst")).alias("first"))
        )
        selected_edges = store(min_edges.select("src", "first.*"))
        forest = forest.union(selected_edges.select("link"))
        contracted = join_endpoint_attributes(
            remaining_edges, nearby_marks(selected_edges)
        ).selectExpr("src_mark AS src", "dst_mark AS dst", "link")
        remaining_edges = store(_to_undirected(contracted, "link"))
    components = weak_components(undirected).selectExpr("node AS node_a", "component")
    return skew_join(
        store(forest.select("link.node_a", "link.node_b", "link.weight").distinct()),
        components,
        ["node_a"],
    )


def _to_undirected(edges: DataFrame, cost_col: str) -> DataFrame:
    endpoints = [least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")]
    return (
        edges.filter("src <> dst")
        .groupBy(*endpoints)
        .agg(F.min(cost_col).alias(cost_col))
    )
