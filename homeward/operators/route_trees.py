"""Analysis of the shortest-path tree to a target, for networks with non-negative weights."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode, size, struct

from homeward.functions.routes import second_node
from homeward.operators.edges import select_edge_columns, links
from homeward.operators.propagation import Network, propagate
from homeward.operators.search import WITH_HOPS, single_node_df, build_seed_labels
from homeward.runtime.lineage import pin
from homeward.runtime.skew import skew_join

TIE_COUNT_RULE = replace(
    WITH_HOPS, summed={"route_count": "route_count", "next_hops": "1L"}
)


def next_hop_table(edges: DataFrame, paths: DataFrame) -> DataFrame:
    """Return ``(node, dist, next_hop, backup_hop, backup_dist)`` for every node in ``paths`` except the target.

    The backup is the best loop-free alternate: a neighbour other than the next hop whose own route avoids the node.
    The ``path`` column is dropped right after that check, so it is never shuffled once per edge.
    """
    primary_hops = paths.filter(size("path") > 1).select(
        "node", "dist", second_node("path").alias("next_hop")
    )
    backup_hops = (
        skew_join(
            select_edge_columns(edges),
            paths.selectExpr("node AS dst", "dist", "path"),
            ["dst"],
        )
        .filter("NOT array_contains(path, src)")
        .groupBy(col("src").alias("node"), col("dst").alias("backup_hop"))
        .agg(expr("min(dist + weight) AS backup_dist"))
        .join(
            primary_hops.selectExpr("node", "next_hop AS backup_hop"),
            ["node", "backup_hop"],
            "left_anti",
        )
        .groupBy("node")
        .agg(F.min(struct("backup_dist", "backup_hop")).alias("best"))
    )
    routing_table = primary_hops.join(backup_hops, "node", "left")
    return routing_table.select(
        "node", "dist", "next_hop", "best.backup_hop", "best.backup_dist"
    )


def route_tree_load(paths: DataFrame) -> DataFrame:
    """Return ``(node, next_hop, upstream_nodes)``, counting the other nodes whose routes pass through each node."""
    return (
        paths.select(
            second_node("path").alias("next_hop"),
            posexplode("path").alias("step", "node"),
        )
        .groupBy("node")
        .agg(
            expr("min(IF(step = 0, next_hop, NULL)) AS next_hop"),
            expr("count_if(step > 0) AS upstream_nodes"),
        )
    )


def tied_route_counts(edges: DataFrame, target: int) -> DataFrame:
    """Return ``(node, dist, hops, route_count, next_hops)``, counting routes tied for the lowest weight, then hops.

    Tied routes all reach a node in the same round, so their counts can be summed during the search.
    """
    seed = build_seed_labels(single_node_df(edges.sparkSession, target)).selectExpr(
        "*", "1D AS route_count", "0L AS next_hops"
    )
    with Network(pin(links(select_edge_columns(edges)))) as network:
        return propagate(network, seed, TIE_COUNT_RULE)
