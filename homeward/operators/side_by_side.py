"""Batched shortest-distance searches. Weights must be non-negative unless stated otherwise.

A small number of searches that each cover most of the graph use a wide format: each node has one distance column
per search, so an edge is traversed once for all of them (Then et al., "The More the Merrier: Efficient
Multi-Source Graph Traversal", 2014). Above ``MAX_COLUMNS`` searches, a long format gives each search its own rows.
Plain searches for a few targets in a large graph are delegated to :mod:`~homeward.operators.blocks`.
Every strategy runs each search to completion, so the results are identical.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping
from contextlib import closing
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, when

from homeward.operators.blocks import BlockSearch, explode_targets
from homeward.operators.cycles import CycleSearch
from homeward.operators.edges import select_edge_columns, with_reversed_edges
from homeward.operators.propagation import (
    ROUNDS_PER_PASS,
    Network,
    iterate_passes,
    propagate,
)
from homeward.operators.rules import PropagationRule
from homeward.operators.search import (
    ROUNDS_BETWEEN_CYCLE_CHECKS,
    WITH_ROUTE,
    search_per_target,
    single_node_df,
    build_seed_labels,
)
from homeward.runtime.lineage import discard, frees_tables, pin, store

MAX_COLUMNS = 24
# Approximate cost of a wide row (one column per target), measured in single-search labels.
WIDE_ROW = 3

# Takes SQL expressions for a search's current distance at a node and for its key value, and returns the SQL for the
# message sent across an edge. The message is null if the search has no distance there or may not use the edge.
MessageExpr = Callable[[str, str], str]


def plus_weight(held: str, search: str) -> str:
    return f"{held} + weight"


def compute_distance_columns(
    columns: Mapping[str, int],
    key: str,
    network: Network,
    seeds: DataFrame,
    extra_keys: tuple[str, ...] = (),
    offer: MessageExpr = plus_weight,
    stamped: bool = False,
) -> DataFrame:
    """Return one row per node. Each of ``columns`` holds the distance for the seeds with that column's ``key`` value."""
    return propagate(
        network, *_build_wide_search(columns, key, seeds, extra_keys, offer, stamped)
    ).drop("stale")


def compute_distances_by_key(
    key: str,
    network: Network,
    seeds: DataFrame,
    extra_keys: tuple[str, ...] = (),
    offer: MessageExpr = plus_weight,
    stamped: bool = False,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Return ``(node, key, dist)``, running one search per value of the integer column ``key``, at any cardinality.

    If ``stamped``, append ``hops``: the minimum hop count among paths of that length. If ``wanted`` is given,
    filter the result to its nodes.
    """
    columns = _get_pivot_columns(key, seeds)
    if not columns:
        message_expr = offer("dist", key)
        long_format_rule = PropagationRule(
            cost={"dist": message_expr},
            keys=(*extra_keys, key),
            allow=f"({message_expr}) IS NOT NULL",
        )
        labels = _filter_to_nodes(
            propagate(network, seeds, replace(long_format_rule, stamped=stamped)),
            wanted,
        )
        return labels.drop("round").withColumnRenamed("dist_round", "hops")
    labels = _filter_to_nodes(
        compute_distance_columns(
            columns, key, network, seeds, extra_keys, offer, stamped
        ),
        wanted,
    )
    value_template, aliases = (
        ("{0}, {0}_round", "dist, hops") if stamped else ("{0}", "dist")
    )
    key_type = dict(seeds.dtypes)[key]
    stack_args = ", ".join(
        f"CAST({value} AS {key_type}), {value_template.format(name)}"
        for name, value in columns.items()
    )
    return labels.selectExpr(
        "node",
        *extra_keys,
        f"stack({len(columns)}, {stack_args}) AS ({key}, {aliases})",
    ).dropna()


def build_bidirectional_network(edges: DataFrame, searches: int = 1) -> Network:
    """Build a network for rules keyed by ``flipped``: true follows paths out of a seed, false follows paths into it."""
    return Network(with_reversed_edges(edges), searches, matching=["flipped"])


def explode_directions(seeds: DataFrame) -> DataFrame:
    return seeds.selectExpr("*", "explode(array(false, true)) AS flipped")


def collect_targets_if_few(targets: DataFrame) -> list[int]:
    """Collect the distinct ``node`` values of ``targets``, or return an empty list if they exceed ``MAX_COLUMNS``."""
    return list(
        _get_pivot_columns("target", build_seed_labels(targets.select("node"))).values()
    )


def distances_to_targets(
    edges: DataFrame, targets: DataFrame, wanted: DataFrame | None = None
) -> DataFrame:
    """Return ``(node, target, dist)`` for each target and every node that can reach it, filtered to ``wanted`` if given."""
    if (target_ids := collect_targets_if_few(targets)) and (
        block_search := BlockSearch.prepare(edges)
    ):
        return explode_targets(
            _filter_to_nodes(block_search.distances(target_ids), wanted)
        )
    with Network(select_edge_columns(edges), searches=WIDE_ROW) as network:
        return compute_distances_by_key(
            "target", network, build_seed_labels(targets), wanted=wanted
        )


def distances_and_hops(network: Network, targets: DataFrame) -> DataFrame:
    """Return ``(node, target, dist, hops)``: :func:`distances_to_targets` plus the fewest hops of any shortest path."""
    labels = compute_distances_by_key(
        "target", network, build_seed_labels(targets.select("node")), stamped=True
    )
    return labels.withColumn("hops", col("hops").cast("int"))


def build_route_trees(
    edges: DataFrame,
    targets: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = pin,
    in_order: bool = False,
) -> DataFrame:
    """Return the shortest-path tree of each target as ``(node, target, dist, next_hop)``.

    The search propagates only numeric values. Each node then picks, among the neighbours that yield its distance, the
    one with the fewest hops and then the smallest id. Every path therefore continues along its next hop's path, even
    where rounding error would let a slightly longer one tie. ``materialize`` writes the result and reads it back. If
    ``in_order``, its input is sorted by node.
    """
    if (target_ids := collect_targets_if_few(targets)) and (
        block_search := BlockSearch.prepare(edges)
    ):
        nodes = block_search.with_next_hops(target_ids, settled=True)
        trees = materialize(
            explode_targets(nodes.orderBy("node") if in_order else nodes, "next_hop")
        )
        discard(nodes)
        return trees
    if in_order:
        return materialize(
            _build_route_trees_by_join(edges, targets, pin).orderBy("node")
        )
    return _build_route_trees_by_join(edges, targets, materialize)


def _build_route_trees_by_join(
    edges: DataFrame, targets: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    with Network(select_edge_columns(edges), searches=WIDE_ROW) as network:
        seeds = build_seed_labels(targets)
        roots = seeds.select("node", "target", "dist", "next_hop")
        if columns := _get_pivot_columns("target", seeds):
            labels = compute_distance_columns(
                columns, "target", network, seeds, stamped=True
            )
            trees = materialize(
                _select_next_hops(columns, network, labels).union(roots)
            )
            discard(labels)
            return trees
        labels = distances_and_hops(network, targets)
        candidates = network.entering(labels).selectExpr(
            "src AS node",
            "target",
            "dist + weight AS offer",
            "dist AS rest",
            "(hops, dst) AS way",
        )
        is_valid_next_hop = "(rest, way.hops) < (dist AS rest, hops) AND offer = dist"
        grouped_candidates = (
            candidates.join(labels, ["node", "target"])
            .filter(is_valid_next_hop)
            .groupBy("node", "target", "dist")
        )
        return materialize(
            grouped_candidates.agg(F.min("way")["dst"].alias("next_hop")).union(roots)
        )


@frees_tables
def routes_to_each(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``(node, target, dist, path)`` for each ``node`` in ``targets``. Weights may be negative.

    Paths are propagated only over :func:`find_shortest_path_edges`, so nearly every materialized path is final.
    """
    shortest_path_edges = find_shortest_path_edges(edges, targets)
    if shortest_path_edges is None:
        return search_per_target(edges, targets, WITH_ROUTE)
    with Network(shortest_path_edges, matching=["target"], signed=True) as network:
        return propagate(
            network, build_seed_labels(targets), replace(WITH_ROUTE, keys=("target",))
        )


def find_shortest_path_edges(edges: DataFrame, targets: DataFrame) -> DataFrame | None:
    """Return the materialized ``(src, dst, weight, target)`` edges that lie on a shortest path, within rounding error.

    Return None if there are no targets, or if a real or apparent negative cycle makes distances alone insufficient.
    """
    seeds = build_seed_labels(targets)
    edge_batches = []
    target_ids = sorted(
        row.target for row in seeds.select("target").distinct().collect()
    )
    with Network(select_edge_columns(edges), searches=WIDE_ROW, signed=True) as network:
        cycle_search = CycleSearch.prepare(network)
        max_abs_weight = network.edges.agg(F.max(F.abs("weight"))).first()[0] or 0.0
        for offset in range(0, len(target_ids), MAX_COLUMNS):
            columns = {
                f"dist_{index}": node
                for index, node in enumerate(target_ids[offset : offset + MAX_COLUMNS])
            }
            wide_seeds, rule = _build_wide_search(
                columns, "target", seeds.filter(col("target").isin(*columns.values()))
            )
            with closing(iterate_passes(network, wide_seeds, rule)) as passes:
                for progress in passes:
                    is_check_due = (
                        not progress.active
                        or progress.rounds % ROUNDS_BETWEEN_CYCLE_CHECKS
                        < ROUNDS_PER_PASS
                    )
                    if (
                        cycle_search
                        and is_check_due
                        and cycle_search.finds_deceptive_cycle(
                            progress.labels, progress.rounds
                        )
                    ):
                        return None
            # Upper bound on how much accumulated rounding error can narrow the gap between two partial path lengths.
            slack = max_abs_weight * progress.rounds**2 * 4 * sys.float_info.epsilon
            edge_batches.append(
                store(
                    _find_tight_edges(columns, network, progress.final_labels(), slack)
                )
            )
            discard(progress.labels)
    return reduce(DataFrame.union, edge_batches) if edge_batches else None


def bidirectional_distances(
    edges: DataFrame, targets: DataFrame, wanted: DataFrame | None = None
) -> DataFrame:
    """Return ``(node, target, outbound, inbound)``: the distances from and to each target, null if there is no path.

    ``wanted`` filters the result by ``node``; the whole graph is searched regardless.
    """
    with build_bidirectional_network(
        select_edge_columns(edges), searches=WIDE_ROW
    ) as network:
        labels = compute_distances_by_key(
            "target",
            network,
            explode_directions(build_seed_labels(targets)),
            ("flipped",),
            wanted=wanted,
        )
    return labels.groupBy("node", "target").agg(
        expr("min(IF(flipped, dist, NULL)) AS outbound"),
        expr("min(IF(flipped, NULL, dist)) AS inbound"),
    )


def round_trip_distances(edges: DataFrame, target: int) -> DataFrame:
    """Return ``(node, outbound, inbound, round_trip)`` for every node with a path from or to the target."""
    distances = bidirectional_distances(
        edges, single_node_df(edges.sparkSession, target)
    )
    return distances.selectExpr(
        "node", "outbound", "inbound", "outbound + inbound AS round_trip"
    )


def _filter_to_nodes(labels: DataFrame, wanted: DataFrame | None) -> DataFrame:
    return (
        labels
        if wanted is None
        else labels.join(wanted.select("node").distinct(), "node", "left_semi")
    )


def _get_pivot_columns(key: str, seeds: DataFrame) -> dict[str, int]:
    """Map a column name to each distinct value of ``key``, or return an empty dict if they exceed ``MAX_COLUMNS``."""
    values = sorted(
        row[0] for row in seeds.select(key).distinct().take(MAX_COLUMNS + 1)
    )
    return (
        {f"dist_{index}": value for index, value in enumerate(values)}
        if len(values) <= MAX_COLUMNS
        else {}
    )


def _build_wide_search(
    columns: Mapping[str, int],
    key: str,
    seeds: DataFrame,
    extra_keys: tuple[str, ...] = (),
    offer: MessageExpr = plus_weight,
    stamped: bool = False,
) -> tuple[DataFrame, PropagationRule]:
    """Build the pivoted seeds and the propagation rule for :func:`compute_distance_columns`."""
    pivot_exprs = [
        expr(f"min(IF({key} = {value}, dist, NULL)) AS {name}")
        for name, value in columns.items()
    ]
    # Round numbers or bit flags identify the searches in a row that just improved, so the others need not resend.
    active_dist_template = (
        "IF({0}_round = round, {0}, NULL)"
        if stamped
        else "IF(getbit(stale, {1}) = 0, {0}, NULL)"
    )
    message_exprs = {
        name: offer(active_dist_template.format(name, index % 64), str(columns[name]))
        for index, name in enumerate(columns)
    }
    rule = PropagationRule(
        cost=message_exprs,
        keys=extra_keys,
        separately=True,
        stamped=stamped,
        flagged=not stamped,
    )
    return seeds.groupBy(*rule.identity).agg(*pivot_exprs), rule


def _select_next_hops(
    columns: Mapping[str, int], network: Network, labels: DataFrame
) -> DataFrame:
    """Return the non-root rows of :func:`build_route_trees`. Each edge is shuffled once for all targets."""
    dst_label_exprs = [
        f"{name}{suffix} AS rest_{name}{suffix}"
        for name in columns
        for suffix in ("", "_round")
    ]
    candidates = network.entering(labels).selectExpr(
        "src AS node", "dst", "weight", *dst_label_exprs
    )
    is_valid_next_hop = "(rest_{0} < {0} OR rest_{0} = {0} AND rest_{0}_round < {0}_round) AND rest_{0} + weight = {0}"
    row_template = "{1}L, {0}, IF(" + is_valid_next_hop + ", rest_{0}_round, NULL)"
    stack_args = ", ".join(
        row_template.format(name, target) for name, target in columns.items()
    )
    return (
        candidates.join(labels, "node")
        .selectExpr(
            "node",
            "dst",
            f"stack({len(columns)}, {stack_args}) AS (target, dist, hops)",
        )
        .filter("hops IS NOT NULL")
        .groupBy("node", "target", "dist")
        .agg(expr("min((hops, dst)).dst AS next_hop"))
    )


def _find_tight_edges(
    columns: Mapping[str, int], network: Network, labels: DataFrame, slack: float
) -> DataFrame:
    candidate_exprs = [f"{name} + weight AS offer_{name}" for name in columns]
    candidates = network.entering(labels).selectExpr(
        "src AS node", "dst", "weight", *candidate_exprs
    )
    matching_targets = [
        when(col(f"offer_{name}") <= col(name) + slack, target)
        for name, target in columns.items()
    ]
    target = explode(array(*matching_targets).cast("array<long>")).alias("target")
    return (
        candidates.join(labels, "node")
        .select(col("node").alias("src"), "dst", "weight", target)
        .dropna()
    )
