"""Shortest distances and paths to a target.

Paths follow edge direction, visit no node twice and end at the target. Weights are summed from the target
outward with no explicit rounding. Ties between equally short paths are broken by hop count, then by
the smallest next node at each step. The target always has a row, even if it has no
edges. Shortest-path searches allow negative weights, and raise
:class:`~homeward.errors.NegativeCycleError` if the target is reachable from a negative cycle.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, reverse

from homeward.errors import NegativeCycleError
from homeward.operators.blocks import BlockSearch
from homeward.operators.cycles import CycleSearch
from homeward.operators.edges import select_edge_columns, reverse_edges
from homeward.operators.propagation import (
    ROUNDS_PER_PASS,
    Network,
    PropagationProgress,
    advance,
    iterate_passes,
    propagate,
)
from homeward.operators.rules import PropagationRule
from homeward.operators.splicing import spliced_routes
from homeward.runtime.lineage import literal_table

DISTANCE = PropagationRule(cost={"dist": "dist + weight"})
WITH_HOPS = replace(DISTANCE, detail={"hops": "hops + 1"})
WITH_NEXT_HOP = replace(DISTANCE, detail={"next_hop": "dst"})
# A walk may traverse a negative cycle, so this rule is only meaningful with a hop limit.
WITH_WALK = replace(DISTANCE, detail={"path": "concat(array(src), path)"})
WITH_ROUTE = replace(WITH_WALK, allow="NOT array_contains(path, src)")
FEWEST_EDGES = PropagationRule(cost=WITH_HOPS.detail, detail=WITH_ROUTE.detail)

# Cycle detection runs at this interval and when a search ends. The interval only affects how early a search fails.
ROUNDS_BETWEEN_CYCLE_CHECKS = 36


def single_node_df(spark: SparkSession, node: int) -> DataFrame:
    return literal_table(spark, [(node,)], "node long")


def build_seed_labels(targets: DataFrame) -> DataFrame:
    """Return the initial label for each target ``node``, with the columns needed by all the rules above."""
    return targets.withColumn("node", col("node").cast("long")).selectExpr(
        "*",
        "node AS target",
        "0D AS dist",
        "0 AS hops",
        "bigint(NULL) AS next_hop",
        "array(node) AS path",
    )


def checked_passes(
    network: Network,
    seeds: DataFrame,
    rule: PropagationRule,
    max_rounds: int | None = None,
    rounds_per_pass: int = ROUNDS_PER_PASS,
) -> Iterator[PropagationProgress]:
    """Yield the progress of each pass of a shortest-distance search. Raise if a negative cycle leads to a reached node.

    A rule that does not track paths cannot reject a candidate that has traversed a cycle. This is safe unless a cycle's
    weight is so small that rounding error lets it win. In that case the search restarts from its seeds, tracking paths.
    """
    cycle_search = CycleSearch.prepare(network)
    last_check_round = 0
    with closing(
        iterate_passes(network, seeds, rule, max_rounds, rounds_per_pass)
    ) as passes:
        for progress in passes:
            if cycle_search and (
                not progress.active
                or progress.rounds >= last_check_round + ROUNDS_BETWEEN_CYCLE_CHECKS
            ):
                reached_labels, last_check_round = (
                    progress.labels.dropna(subset=list(rule.cost)),
                    progress.rounds,
                )
                if "path" not in rule.detail:
                    if cycle_search.finds_deceptive_cycle(
                        reached_labels, progress.rounds
                    ):
                        break
                elif cycle_search.finds_negative_cycle(reached_labels):
                    raise NegativeCycleError(
                        "a cycle of negative weight reaches the target"
                    )
            yield progress
        else:
            return
    acyclic_condition = " AND ".join(
        f"({condition})" for condition in (rule.allow, WITH_ROUTE.allow) if condition
    )
    path_rule = replace(
        rule, detail={**rule.detail, **WITH_ROUTE.detail}, allow=acyclic_condition
    )
    for progress in checked_passes(
        network, seeds, path_rule, max_rounds, rounds_per_pass
    ):
        yield replace(progress, labels=progress.labels.drop("path"))


def search(
    edges: DataFrame, target: int, rule: PropagationRule, max_rounds: int | None = None
) -> DataFrame:
    """Return the final label under ``rule`` for every node that can reach ``target``."""
    if (
        rule in (WITH_NEXT_HOP, WITH_ROUTE)
        and max_rounds is None
        and (block_search := BlockSearch.prepare(edges))
    ):
        if rule == WITH_NEXT_HOP:
            nodes = block_search.with_next_hops([target])
            return nodes.selectExpr(
                "node", "labels[0].dist AS dist", "labels[0].next_hop AS next_hop"
            )
        if (paths := spliced_routes(block_search, target)) is not None:
            return paths
    with Network(select_edge_columns(edges), signed=True) as network:
        *_, last_pass = checked_passes(
            network,
            build_seed_labels(single_node_df(edges.sparkSession, target)),
            rule,
            max_rounds,
        )
    return last_pass.final_labels()


def search_per_target(
    edges: DataFrame, targets: DataFrame, rule: PropagationRule = DISTANCE
) -> DataFrame:
    """Run one search per ``node`` in ``targets``, all in the same rounds, keyed by ``target``."""
    with Network(
        select_edge_columns(edges), searches=targets.count(), signed=True
    ) as network:
        *_, last_pass = checked_passes(
            network,
            build_seed_labels(targets),
            replace(rule, keys=("target", *rule.keys)),
        )
    return last_pass.final_labels()


def shortest_distances(
    edges: DataFrame, target: int, max_rounds: int | None = None
) -> DataFrame:
    """Return ``(node, dist)`` for every node that can reach the target. Raise if not converged within ``max_rounds``."""
    return search(edges, target, DISTANCE, max_rounds)


def shortest_paths(
    edges: DataFrame, target: int, max_rounds: int | None = None
) -> DataFrame:
    """Return ``(node, dist, path)``, where ``path`` lists the nodes in order and ends at the target."""
    return search(edges, target, WITH_ROUTE, max_rounds)


def paths_from_source(edges: DataFrame, source: int) -> DataFrame:
    """Return ``(node, dist, path)`` for every node reachable from ``source``; ``path`` starts at the source."""
    return shortest_paths(reverse_edges(edges), source).withColumn(
        "path", reverse("path")
    )


def hop_limited_paths(edges: DataFrame, target: int, max_hops: int) -> DataFrame:
    """Return ``(node, dist, path, active)`` using at most ``max_hops`` edges; ``active`` marks paths at the limit."""
    with Network(select_edge_columns(edges), signed=True) as network:
        return advance(
            network,
            build_seed_labels(single_node_df(edges.sparkSession, target)),
            WITH_WALK,
            max_hops,
        )


def fewest_hops(edges: DataFrame, target: int) -> DataFrame:
    """Return ``(node, hops, route_length, excess)`` for the best minimum-hop path; ``excess`` is its extra length."""
    seed = build_seed_labels(single_node_df(edges.sparkSession, target))
    with Network(select_edge_columns(edges)) as network:
        min_hop_labels = propagate(
            network, seed, PropagationRule(cost={"hops": "hops + 1", **DISTANCE.cost})
        )
        min_dist_labels = propagate(network, seed, DISTANCE)
    joined = min_hop_labels.withColumnRenamed("dist", "route_length").join(
        min_dist_labels, "node"
    )
    return joined.selectExpr(
        "node", "hops", "route_length", "route_length - dist AS excess"
    )


def bottleneck_distances(edges: DataFrame, target: int) -> DataFrame:
    """Return ``(node, min_range)``: the minimax edge weight over all paths to the target."""
    seed = single_node_df(edges.sparkSession, target).withColumn("min_range", lit(0.0))
    with Network(select_edge_columns(edges)) as network:
        return propagate(
            network,
            seed,
            PropagationRule(cost={"min_range": "greatest(min_range, weight)"}),
        )
