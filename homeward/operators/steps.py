"""The individual steps of a search, exposed so that it can be persisted, inspected or resumed.

The *state* of a search is ``(node, dist, path, active)``. An unreached node has a null distance and
path; ``active`` marks the nodes that improved in the last round. One round is::

    merge_distances(state, best_candidates(expand_frontier(frontier(state), edges)))

:func:`relax` gives the same result with fewer shuffles.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, struct, when

from homeward.operators.edges import select_edge_columns
from homeward.operators.propagation import Network, advance
from homeward.operators.search import (
    DISTANCE,
    WITH_WALK,
    checked_passes,
    single_node_df,
    build_seed_labels,
)
from homeward.runtime.lineage import literal_table
from homeward.runtime.skew import skew_join


def init_distances(edges: DataFrame, target: int) -> DataFrame:
    """Return the initial state: the target at distance 0, and every other node with an incoming edge unreached."""
    dst_nodes = select_edge_columns(edges).select(col("dst").alias("node"))
    is_target = col("node") == target
    return (
        dst_nodes.union(single_node_df(edges.sparkSession, target))
        .distinct()
        .select(
            "node",
            when(is_target, 0.0).alias("dist"),
            when(is_target, array("node")).alias("path"),
            is_target.alias("active"),
        )
    )


def reachable(state: DataFrame) -> DataFrame:
    """Return the nodes for which a path has been found so far."""
    return state.filter(col("dist").isNotNull())


def frontier(state: DataFrame) -> DataFrame:
    """Return the nodes that improved in the last round. Only these can produce new candidates."""
    return reachable(state).filter("active")


def expand_frontier(frontier_df: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one ``(node, dist, next_hop, path)`` candidate for every edge into the frontier."""
    dst_labels = frontier_df.select(col("node").alias("dst"), "dist", "path")
    return skew_join(select_edge_columns(edges), dst_labels, ["dst"]).selectExpr(
        "src AS node",
        "dist + weight AS dist",
        "dst AS next_hop",
        "concat(array(src), path) AS path",
    )


def best_candidates(candidates: DataFrame) -> DataFrame:
    """Return each node's shortest candidate, with the candidate count in ``offers``. Ties go to the smallest next hop."""
    return (
        candidates.groupBy("node")
        .agg(
            F.min(struct("dist", "next_hop", "path")).alias("best"),
            count("*").alias("offers"),
        )
        .select("node", "best.*", "offers")
    )


def merge_distances(state: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the next state. A node takes its best candidate if it was unreached or the candidate is strictly shorter."""
    return _flag_improvements(state, candidates, "full").selectExpr(
        "node",
        "IF(improved, dist, old_dist) AS dist",
        "IF(improved, path, old_path) AS path",
        "improved AS active",
    )


def compute_round_candidates(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the details of the next round as ``(node, offers, best_offer, next_hop, old_dist, improved)``."""
    candidates = best_candidates(expand_frontier(frontier(state), edges))
    return _flag_improvements(state, candidates, "left").selectExpr(
        "node", "offers", "dist AS best_offer", "next_hop", "old_dist", "improved"
    )


def relax(state: DataFrame, edges: DataFrame, rounds: int = 1) -> DataFrame:
    """Return the state after ``rounds`` more rounds of edge relaxation."""
    with Network(select_edge_columns(edges), signed=True) as network:
        return advance(network, state, WITH_WALK, rounds)


def update_counts(edges: DataFrame, target: int) -> DataFrame:
    """Return ``(round, updates)``: the number of nodes improved in each round, up to the last round with an update."""
    spark = edges.sparkSession
    with Network(select_edge_columns(edges), signed=True) as network:
        *_, last_pass = checked_passes(
            network,
            build_seed_labels(single_node_df(spark, target)),
            replace(DISTANCE, tallied=True),
        )
    counts = [
        (round_number, updates)
        for round_number, updates in enumerate(last_pass.updates, 1)
        if updates
    ]
    return literal_table(spark, counts, "round int, updates long")


def _flag_improvements(state: DataFrame, candidates: DataFrame, how: str) -> DataFrame:
    previous_state = state.selectExpr("node", "dist AS old_dist", "path AS old_path")
    is_improved = coalesce(col("dist") < col("old_dist"), col("dist").isNotNull())
    return candidates.join(previous_state, "node", how).withColumn(
        "improved", is_improved
    )
