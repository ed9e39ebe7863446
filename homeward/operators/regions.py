"""Balanced graph partitioning: split a network into size-limited regions with a small edge cut, ignoring direction."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from homeward.operators.components import weak_components
from homeward.operators.edges import select_edge_columns, with_reversed_edges, links
from homeward.operators.propagation import Network, propagate
from homeward.operators.search import WITH_WALK, build_seed_labels
from homeward.runtime.lineage import frees_tables, store
from homeward.runtime.numbering import add_row_numbers
from homeward.runtime.skew import KeyDistribution

REGIONS = 16
# Allowed imbalance: a region may exceed the average node count by this percentage.
SLACK_PERCENT = 10

_OUTSIDE = "coalesce(aggregate(around, -around[region], (sum, part) -> sum + part), 0L)"


@frees_tables
def partition_network(
    edges: DataFrame, regions: int = REGIONS, slack_percent: int = SLACK_PERCENT
) -> DataFrame:
    """Return ``(node, region, outside_neighbours)`` for every node, with regions numbered from 0.

    The initial assignment sorts nodes in depth-first order of a shortest-path tree, so every subtree is contiguous, and
    splits them into equal ranges. Sorting by id is used instead if it gives a smaller edge cut. Local search then moves
    nodes to regions with more of their neighbours, until no single move within the size limit would reduce the cut.

    Neighbour counts are computed once and updated incrementally: only moved nodes and their neighbours are rewritten.
    """
    components = store(weak_components(edges))
    neighbours = store(links(with_reversed_edges(select_edge_columns(edges))))
    node_count = components.count()
    max_region_size = -(-(100 + slack_percent) * node_count // (100 * regions))
    dst_distribution = KeyDistribution.measure(neighbours, ["dst"])

    def add_neighbour_counts(assignment: DataFrame) -> DataFrame:
        """Add ``around``, an array of the node's neighbour count in each region."""
        neighbour_regions = dst_distribution.join(
            neighbours, assignment.toDF("dst", "region")
        ).selectExpr("src AS node", "region", "1L AS amount")
        return store(
            assignment.join(_sum_by_region(neighbour_regions, regions), "node", "left")
        )

    with Network(neighbours) as network:
        tree_paths = propagate(
            network, build_seed_labels(components.filter("node = component")), WITH_WALK
        )
    orderings = [
        tree_paths.selectExpr("node", "reverse(path) AS place"),
        components.selectExpr("node", "node AS place"),
    ]
    candidate_states = [
        add_neighbour_counts(store(_split_into_equal_regions(ordering, regions)))
        for ordering in orderings
    ]
    initial_state = min(
        candidate_states,
        key=lambda start: start.agg(F.sum(expr(_OUTSIDE))).first()[0] or 0,
    )
    move_candidates = store(initial_state.filter("array_max(around) > around[region]"))
    updated_nodes = initial_state.limit(0)
    region_sizes = Counter(dict(initial_state.groupBy("region").count().collect()))
    while True:
        free_capacity = [
            max_region_size - region_sizes[region] for region in range(regions)
        ]
        moves = _moves(
            _upsert_state(move_candidates, updated_nodes),
            neighbours,
            dst_distribution,
            free_capacity,
        )
        if moves is None:
            return _upsert_state(initial_state, updated_nodes).selectExpr(
                "node", "region", f"{_OUTSIDE} AS outside_neighbours"
            )
        region_deltas = moves.selectExpr(
            "node AS dst", "stack(2, region, -1L, to, 1L) AS (region, amount)"
        )
        region_sizes.update(
            dict(region_deltas.groupBy("region").sum("amount").collect())
        )
        neighbour_deltas = dst_distribution.join(neighbours, region_deltas).selectExpr(
            "src AS node", "region", "amount"
        )
        updates = (
            _sum_by_region(neighbour_deltas, regions)
            .toDF("node", "gained")
            .join(moves.select("node", "to"), "node", "full")
        )
        updated_nodes = store(
            _apply_node_updates(initial_state, updated_nodes, store(updates))
        )


def _sum_by_region(amounts: DataFrame, regions: int) -> DataFrame:
    """Return ``(node, around)``: each node's total ``amount`` per ``region``, as an array built after the shuffle."""
    sums = (
        amounts.groupBy("node", "region")
        .agg(F.sum("amount").alias("amount"))
        .repartition("node")
    )
    region_totals = array(
        *[expr(f"sum(IF(region = {region}, amount, 0L))") for region in range(regions)]
    )
    return sums.groupBy("node").agg(region_totals.alias("around"))


def _upsert_state(state: DataFrame, updated_nodes: DataFrame) -> DataFrame:
    return state.join(updated_nodes, "node", "left_anti").unionByName(updated_nodes)


def _apply_node_updates(
    start: DataFrame, updated_nodes: DataFrame, news: DataFrame
) -> DataFrame:
    """Apply region moves (``to``) and neighbour count deltas (``gained``), and return all nodes updated so far."""
    affected_nodes = _upsert_state(
        start.join(news, "node", "left_semi"), updated_nodes
    ).join(news, "node", "left")
    neighbour_counts_expr = "coalesce(zip_with(around, gained, (before, more) -> before + more), around) AS around"
    return affected_nodes.selectExpr(
        "node", "coalesce(to, region) AS region", neighbour_counts_expr
    )


def _split_into_equal_regions(ordering: DataFrame, regions: int) -> DataFrame:
    numbered = add_row_numbers(ordering.withColumn("line", lit(0)), ["line"], ["place"])
    return numbered.selectExpr(
        "node", f"int({regions} * (position - 1) DIV group_size) AS region"
    )


def _moves(
    state: DataFrame, neighbours: DataFrame, heads: KeyDistribution, room: list[int]
) -> DataFrame | None:
    """Return ``(node, region, to)`` for moves within each region's free capacity (``room``), or None if none has a gain.

    Adjacent nodes never move together, so each move's gain remains valid and the edge cut strictly decreases.
    """
    gain_exprs = [
        f"(around[{target}] - around[region] AS gain, {target} AS to)"
        for target, capacity in enumerate(room)
        if capacity > 0
    ]
    best_moves = state.selectExpr(
        "*",
        f"array_max(array({', '.join([*gain_exprs, '(0L AS gain, 0 AS to)'])})) AS best",
    )
    rank_expr = "(-best.gain, xxhash64(node)) AS rank"
    proposals = store(
        best_moves.filter("best.gain > 0").selectExpr(
            "node", "region", "best.to", rank_expr
        )
    )
    if proposals.isEmpty():
        return None
    neighbour_proposals = heads.join(
        neighbours, proposals.selectExpr("node AS dst", "rank")
    )
    min_neighbour_ranks = neighbour_proposals.groupBy(col("src").alias("node")).agg(
        F.min("rank").alias("rival")
    )
    accepted = store(
        proposals.join(min_neighbour_ranks, "node", "left").filter(
            "rival IS NULL OR rank < rival"
        )
    )
    if any(
        count > room[target]
        for target, count in accepted.groupBy("to").count().collect()
    ):
        ranked = add_row_numbers(accepted, ["to"], ["rank"])
        accepted = store(ranked.filter(col("position") <= lit(room)[col("to")]))
    return accepted.select("node", "region", "to")
