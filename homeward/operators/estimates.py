"""Approximation algorithms for graphs with non-negative weights, for when exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    struct,
)

from homeward.operators.edges import select_edge_columns, reverse_edges
from homeward.operators.propagation import Network, propagate
from homeward.operators.rules import PropagationRule
from homeward.operators.search import DISTANCE, single_node_df, build_seed_labels
from homeward.operators.side_by_side import round_trip_distances
from homeward.runtime.lineage import LoopCheckpoints, release_shuffles
from homeward.runtime.settings import bind_to_session

TOLERANCE = 0.1
# Sketches have 2^11 registers, which gives a standard error of about 2%. Small sets are nearly exact.
SKETCH_BITS = 11
# Approximate size of one sketch, measured in plain label rows.
SKETCH_ROW = 16


def approx_shortest_distances(
    edges: DataFrame, target: int, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return ``(node, approx_dist)``: the length of an actual route, at most ``1 + tolerance`` times the shortest.

    A candidate distance is accepted only if it is still an improvement with its last edge inflated by the
    tolerance, so small improvements do not trigger further propagation. At convergence no inflated edge
    improves any distance, and the bound follows by induction along the shortest route.
    """
    rule = PropagationRule(
        cost={"stretched": f"dist + weight * {1 + tolerance * (1 - 1e-6)}D"},
        detail=DISTANCE.cost,
        defend={"stretched": "dist"},
    )
    seed = build_seed_labels(single_node_df(edges.sparkSession, target)).withColumn(
        "stretched", col("dist")
    )
    with Network(select_edge_columns(edges)) as network:
        return propagate(network, seed, rule).selectExpr("node", "dist AS approx_dist")


def approx_reach_counts(edges: DataFrame, max_hops: int = 4) -> DataFrame:
    """Return ``(node, approx_reach)``: the estimated number of nodes, itself included, that reach it within ``max_hops``.

    Each node holds a fixed-size HyperLogLog sketch and merges those of its predecessors once per hop
    (Boldi, Rosa and Vigna, "HyperANF", 2011). Edges and sketches keep their partitioning, with tasks small enough to
    merge in memory. Only the propagated sketches are shuffled.
    """
    if max_hops < 1:
        raise ValueError("max_hops must be at least 1")
    checkpoints = LoopCheckpoints()
    reversed_edges = reverse_edges(select_edge_columns(edges).drop("weight").dropna())
    with Network(
        reversed_edges, searches=SKETCH_ROW
    ) as network, network.fixed_layout():
        members = network.edges.selectExpr(
            "stack(3, dst, src, src, src, dst, dst) AS (member, node)"
        )
        merged = members.groupBy("node").agg(
            hll_sketch_agg("member", SKETCH_BITS).alias("sketch")
        )
        for _ in range(max_hops - 1):
            sketches = checkpoints.pin(merged)
            release_shuffles(merged)
            messages = network.entering(sketches).selectExpr("src AS node", "sketch")
            joined = sketches.join(
                messages.groupBy("node").agg(hll_union_agg("sketch").alias("more")),
                "node",
                "left",
            )
            merged = joined.select(
                "node", coalesce(hll_union("sketch", "more"), "sketch").alias("sketch")
            )
        counts = checkpoints.pin(
            merged.select("node", hll_sketch_estimate("sketch").alias("approx_reach"))
        )
    return bind_to_session(edges.sparkSession, counts)


def approx_diameter(edges: DataFrame, target: int) -> DataFrame:
    """Return one row with bounds on the diameter of the target's strongly connected component.

    ``lower_bound`` is the longest distance to or from the target, between ``from_node`` and ``to_node``.
    ``upper_bound`` follows from the triangle inequality: no distance exceeds that of the route via the target.
    """
    component = round_trip_distances(edges, target).filter("round_trip IS NOT NULL")
    extremes = component.agg(
        count("*").alias("core_nodes"),
        F.max(struct(col("inbound").alias("dist"), "node")).alias("inward"),
        F.max(struct(col("outbound").alias("dist"), "node")).alias("outward"),
    )
    return extremes.selectExpr(
        "core_nodes",
        f"IF(inward.dist >= outward.dist, inward.node, {target}L) AS from_node",
        f"IF(inward.dist >= outward.dist, {target}L, outward.node) AS to_node",
        "greatest(inward.dist, outward.dist) AS lower_bound",
        "inward.dist + outward.dist AS upper_bound",
    )
