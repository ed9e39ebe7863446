"""Shortest distances across multiple versions of a graph with non-negative weights.

Versions are numbered. Each edge is stored once, with the version range in which it is valid, and
all versions are searched in the same rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, desc, lead, lit, when

from homeward.functions.clock import week_start_epoch_day
from homeward.operators.changes import latest_revisions, changes_to_revisions
from homeward.operators.edges import select_edge_columns, road_edges
from homeward.operators.propagation import Network
from homeward.operators.search import build_seed_labels
from homeward.operators.side_by_side import compute_distances_by_key
from homeward.runtime.lineage import frees_tables, literal_table, pin, store
from homeward.runtime.sizing import bounds_tasks
from homeward.runtime.skew import skew_join

BEFORE, AFTER = 0, 1


def versioned_distances(
    edges: DataFrame, versions: DataFrame, target: int
) -> DataFrame:
    """Return ``(node, version, dist)`` for each ``version`` in ``versions``.

    An edge is valid from version ``since`` (inclusive) to ``until`` (exclusive). A null bound is open-ended.
    """

    def build_message_expr(dist_expr: str, version_expr: str) -> str:
        return f"IF({version_expr} < since OR {version_expr} >= until, NULL, {dist_expr} + weight)"

    seeds = build_seed_labels(versions.withColumn("node", lit(target)))
    with Network(edges.select("src", "dst", "weight", "since", "until")) as network:
        return compute_distances_by_key(
            "version", network, seeds, offer=build_message_expr
        )


@bounds_tasks
@frees_tables
def weekly_distance_history(
    edges: DataFrame, changes: DataFrame, target: int
) -> DataFrame:
    """Return ``(week_start, node, dist)`` as of the end of each UTC week (Monday to Sunday) that has a change.

    Invalid edge rows, whether original or produced by a change, are excluded from the graph.
    """
    revisions = changes_to_revisions(changes).withColumn(
        "since", week_start_epoch_day("changed_at")
    )
    weekly_revisions = store(latest_revisions(revisions, "since"))
    revised_edges = weekly_revisions.withColumn(
        "until", lead("since").over(Window.partitionBy("edge_id").orderBy("since"))
    )
    first_changes = weekly_revisions.groupBy("edge_id").agg(
        F.min("since").alias("until")
    )
    original_edges = skew_join(
        road_edges(edges).select("edge_id", "src", "dst", "weight"),
        first_changes,
        ["edge_id"],
        "left",
    )
    history = (
        road_edges(revised_edges)
        .select(*original_edges.columns, "since")
        .unionByName(original_edges, allowMissingColumns=True)
    )
    weeks = pin(weekly_revisions.select(col("since").alias("version")).distinct())
    distances = versioned_distances(store(history.drop("edge_id")), weeks, target)
    return distances.select(
        date_from_unix_date("version").alias("week_start"), "node", "dist"
    )


def find_busiest_junction(edges: DataFrame, target: int) -> int | None:
    """Return the non-target node with the highest in-degree, counting duplicate edges. Ties go to the smallest id."""
    busiest = (
        edges.filter(col("dst") != target)
        .groupBy("dst")
        .count()
        .orderBy(desc("count"), "dst")
        .first()
    )
    return None if busiest is None else busiest.dst


def closure_impact(edges: DataFrame, target: int, closed_node: int | None) -> DataFrame:
    """Return ``(node, closed_node, old_dist, new_dist)`` for nodes that a closure disconnects or makes more distant."""
    closed_node_col = lit(closed_node).cast("long")
    until = when(
        (col("src") == closed_node_col) | (col("dst") == closed_node_col), AFTER
    )
    return (
        _compare_version_distances(
            select_edge_columns(edges).withColumns(
                {"since": lit(BEFORE), "until": until}
            ),
            target,
        )
        .select("node", closed_node_col.alias("closed_node"), "old_dist", "new_dist")
        .filter("node <> closed_node AND (new_dist IS NULL OR new_dist > old_dist)")
    )


def added_links_gain(
    edges: DataFrame, added_edges: DataFrame, target: int
) -> DataFrame:
    """Return ``(node, old_dist, new_dist)`` for nodes that ``added_edges`` connect or bring closer to the target."""
    versioned_edges = (
        select_edge_columns(edges)
        .withColumn("since", lit(BEFORE))
        .union(select_edge_columns(added_edges).withColumn("since", lit(AFTER)))
    )
    comparison = _compare_version_distances(
        versioned_edges.withColumn("until", lit(None).cast("int")), target
    )
    return comparison.filter("old_dist IS NULL OR new_dist < old_dist")


def _compare_version_distances(edges: DataFrame, target: int) -> DataFrame:
    versions = literal_table(edges.sparkSession, [(BEFORE,), (AFTER,)], "version int")
    return (
        versioned_distances(edges, versions, target)
        .groupBy("node")
        .agg(
            F.min(when(col("version") == BEFORE, col("dist"))).alias("old_dist"),
            F.min(when(col("version") == AFTER, col("dist"))).alias("new_dist"),
        )
    )
