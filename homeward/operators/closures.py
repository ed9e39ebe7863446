"""Detour costs of closing any single link on the shortest routes to a target, for graphs with non-negative weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from homeward.operators.ancestry import NumberedTree
from homeward.operators.block_tasks import cheapest_escapes
from homeward.operators.edges import (
    select_edge_columns,
    links,
    reverse_edges,
    join_endpoint_attributes,
)
from homeward.operators.propagation import Network, advance
from homeward.operators.rules import PropagationRule
from homeward.operators.search import WITH_NEXT_HOP, search
from homeward.runtime.lineage import counting, frees_tables, store
from homeward.runtime.skew import skew_join

MAX_ROUNDS_PER_BOUND = 12
NUMBERS_PER_BLOCK = 2**15

# Follows links forwards from an origin until they leave its subtree, the nodes whose own routes pass through it. Nodes
# are identified by their number in the shortest-path tree, so the subtree is the range from ``origin`` to ``last``.
_ESCAPE = PropagationRule(
    cost={"extra": "extra + weight"},
    keys=("origin", "last", "bound"),
    allow="dst BETWEEN origin AND last AND extra + weight < bound AND NOT (dst = origin AND on_route)",
)


@frees_tables
def link_closure_detours(edges: DataFrame, target: int) -> DataFrame:
    """Return ``(node, next_hop, dist, detour_dist, extra)`` for closing only the first link of each node's route.

    The last two columns are null if no route remains. A detour stays within its origin's shortest-path subtree until it
    reaches a node whose own route is unaffected. All origins are searched together using reduced costs (each link's
    cost in excess of the shortest route), and labels that cannot beat the best detour found so far are pruned.

    The nodes of a subtree are numbered consecutively. Nearly all subtrees fit in one block of numbers, so a single
    shuffle co-locates all the data their searches need. The remaining origins are searched with iterative joins.
    """
    tree = NumberedTree.build(search(edges, target, WITH_NEXT_HOP)).nodes
    reduced_edges = join_endpoint_attributes(
        store(links(select_edge_columns(edges))), tree
    ).selectExpr(
        "src_number AS src",
        "dst_number AS dst",
        "dst_dist + weight - src_dist AS weight",
        "src_next_hop <=> dst AS on_route",
    )
    reduced_edges = store(reduced_edges)
    origins = tree.filter("depth > 0").withColumnRenamed("number", "origin")
    is_local = expr(f"origin DIV {NUMBERS_PER_BLOCK} = last DIV {NUMBERS_PER_BLOCK}")
    detour_costs = _detours_within_blocks(reduced_edges, origins.filter(is_local))
    if not origins.filter(~is_local).isEmpty():
        detour_costs = detour_costs.union(
            _detours_by_joins(reduced_edges, origins.filter(~is_local))
        )
    return origins.join(detour_costs, "origin", "left").selectExpr(
        "node", "next_hop", "dist", "dist + extra AS detour_dist", "extra"
    )


def _detours_within_blocks(reduced_edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute detour costs for origins whose subtree fits in one block.

    Any edge that leaves the block ends a search, so only a node's cheapest such edges are needed, even for a hub.
    """
    block_size = NUMBERS_PER_BLOCK
    collapsed_edges = reduced_edges.withColumn(
        "dst", expr(f"IF(src DIV {block_size} = dst DIV {block_size}, dst, -1)")
    )
    cheapest_edges = collapsed_edges.groupBy("src", "dst", "on_route").agg(
        F.min("weight").alias("weight")
    )
    origins_by_block = origins.selectExpr(
        "origin", "last", f"origin DIV {block_size} AS block"
    ).groupBy("block")
    cogrouped = origins_by_block.cogroup(
        cheapest_edges.selectExpr("*", f"src DIV {block_size} AS block").groupBy(
            "block"
        )
    )
    return cogrouped.applyInArrow(cheapest_escapes, "origin long, extra double")


def _detours_by_joins(reduced_edges: DataFrame, origins: DataFrame) -> DataFrame:
    labels = origins.selectExpr(
        "origin AS node", "origin", "last", "double('inf') AS bound", "0D AS extra"
    )
    detours = labels.select("origin", "extra").limit(0)
    rounds = 1
    active_count = True
    with Network(reverse_edges(reduced_edges)) as network:
        while active_count:
            labels = advance(network, labels, _ESCAPE, rounds)
            outside_subtree = labels.filter("node NOT BETWEEN origin AND last")
            new_detours = store(
                outside_subtree.groupBy("origin").agg(F.min("extra").alias("best"))
            )
            bounded = skew_join(labels, new_detours, ["origin"], "left").withColumn(
                "bound", least("bound", "best")
            )
            labels, counts = counting(
                bounded.filter("extra < bound").drop("best"), active="active"
            )
            labels, detours = store(labels), detours.union(new_detours)
            rounds, active_count = (
                min(2 * rounds, MAX_ROUNDS_PER_BOUND),
                counts.get["active"],
            )
    return detours.groupBy("origin").agg(F.min("extra").alias("extra"))
