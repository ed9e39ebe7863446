"""Apply a change feed of edge upserts and deletes, and incrementally update derived tables.

For each ``edge_id`` the change with the latest ``changed_at`` wins, with ties broken by the greatest
``change_id``. It replaces every row with that id. Duplicates and arrival order do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from homeward.operators.averages import summarise_lengths
from homeward.operators.edges import select_edge_columns, finite_edges, min_weight_edges
from homeward.operators.ripples import improved_labels
from homeward.operators.rules import PropagationRule
from homeward.operators.search import WITH_NEXT_HOP
from homeward.runtime.lineage import frees_tables, store
from homeward.runtime.skew import (
    KeyDistribution,
    apply_bloom_filter,
    skew_join,
    split_by_keys,
    split_by_bloom_filter,
    with_keys,
)

EDGE_VALUE_COLUMNS = ("src", "dst", "weight")
# A revision is the state of one edge after a change. A deleted edge keeps a tombstone row with null
# values, so that an older, late-arriving upsert cannot restore it.
REVISION_SCHEMA = "edge_id long, changed_at timestamp, change_id long, deleted boolean, src long, dst long, weight double"


def has_known_op() -> Column:
    return coalesce(col("op").isin("upsert", "delete"), lit(False))


def changes_to_revisions(changes: DataFrame) -> DataFrame:
    """Convert the upserts and deletes of a change feed to revisions. Other rows are ignored."""
    is_delete = col("op") == "delete"
    value_columns = [
        when(~is_delete, col(name)).alias(name) for name in EDGE_VALUE_COLUMNS
    ]
    return changes.filter(has_known_op()).select(
        "edge_id", "changed_at", "change_id", is_delete.alias("deleted"), *value_columns
    )


def edges_to_revisions(edges: DataFrame) -> DataFrame:
    """Convert an edge table to baseline revisions that sort before any change."""
    return edges.selectExpr(
        "edge_id",
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS change_id",
        "false AS deleted",
        *EDGE_VALUE_COLUMNS,
    )


def latest_revisions(revised: DataFrame, *by: str) -> DataFrame:
    """Return the latest revision for each combination of ``edge_id`` and the ``by`` columns."""
    latest = F.max(struct("changed_at", "change_id", "deleted", *EDGE_VALUE_COLUMNS))
    return (
        revised.groupBy("edge_id", *by)
        .agg(latest.alias("latest"))
        .select("edge_id", *by, "latest.*")
    )


@frees_tables
def merge_revisions(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a change feed into a revision table. Rows of unchanged edges are preserved, including duplicates."""
    revisions = stored.filter("change_id IS NOT NULL").unionByName(
        changes_to_revisions(changes)
    )
    latest = store(latest_revisions(revisions))
    baseline = stored.filter("change_id IS NULL")
    changed_ids = latest.select("edge_id")
    maybe_changed, unchanged = split_by_bloom_filter(baseline, changed_ids)
    false_positives = KeyDistribution.measure(baseline, ["edge_id"]).join(
        maybe_changed, changed_ids, "left_anti"
    )
    return false_positives.unionByName(unchanged).unionByName(latest)


def live_edges(stored: DataFrame) -> DataFrame:
    """Return ``(edge_id, src, dst, weight, change_id)`` for the revisions that are not tombstones."""
    return stored.filter("NOT deleted").select(
        "edge_id", *EDGE_VALUE_COLUMNS, "change_id"
    )


def apply_changes(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change feed to an edge table. ``change_id`` is null for unchanged rows."""
    return live_edges(merge_revisions(edges_to_revisions(edges), changes))


def changed_links(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the distinct ``(src, dst)`` of the rows that a change feed removes from ``edges`` or may add."""
    revisions = changes_to_revisions(changes)
    changed_ids = revisions.select("edge_id")
    replaced_edges = with_keys(
        apply_bloom_filter(edges, changed_ids), "edge_id", changed_ids
    )
    return (
        replaced_edges.select("src", "dst")
        .union(revisions.select("src", "dst"))
        .dropna()
        .distinct()
    )


@frees_tables
def refresh_summary(
    summary: DataFrame, edges: DataFrame, changes: DataFrame
) -> DataFrame:
    """Incrementally update the ``(node, total_length, edge_count)`` summary of ``edges`` from a change feed.

    Only nodes that lose or gain an edge are re-aggregated. Recomputing their totals, rather than applying
    deltas, prevents rounding errors from accumulating and makes the update idempotent.
    """
    affected_nodes = store(changed_links(edges, changes).select("src").distinct())
    updated_edges = apply_changes(
        store(with_keys(edges, "src", affected_nodes)), changes
    )
    _, unchanged = split_by_keys(summary, "node", affected_nodes)
    return unchanged.unionByName(summarise_lengths(finite_edges(updated_edges)))


@frees_tables
def repair_distances(
    distances: DataFrame, edges: DataFrame, changed: DataFrame
) -> DataFrame:
    """Update the stored ``(node, dist, next_hop)`` for non-negative ``edges`` that differ in the ``changed`` links.

    A distance is invalidated if the link to its next hop was removed or increased in weight, or if the next hop's
    distance is invalidated. All other distances belong to routes that still exist. The search resumes only from the
    changed links and the outgoing edges of invalidated nodes.
    """
    edges = store(select_edge_columns(edges))
    changed = store(changed)
    tree = distances.filter("next_hop IS NOT NULL").selectExpr(
        "node AS src", "next_hop AS dst", "dist"
    )
    updated_links = store(
        min_weight_edges(with_keys(edges, "src", changed.select("src"))).join(
            changed, ["src", "dst"]
        )
    )
    dst_distances = with_keys(distances, "node", changed.select("dst")).selectExpr(
        "node AS dst", "dist AS onward"
    )
    invalid_roots = store(
        skew_join(
            store(
                changed.join(
                    with_keys(tree, "src", changed.select("src")), ["src", "dst"]
                )
            ),
            dst_distances,
            ["dst"],
        )
        .join(updated_links, ["src", "dst"], "left")
        .filter("weight IS NULL OR onward + weight > dist")
        .selectExpr("src AS node", "true AS in_doubt")
    )
    child_edges = with_keys(tree, "dst", invalid_roots.select("node"))
    descendants = improved_labels(
        tree.drop("dist"),
        invalid_roots,
        child_edges,
        PropagationRule(cost={"in_doubt": "in_doubt"}),
    )
    invalid_nodes = store(invalid_roots.union(descendants).select("node"))

    _, valid_distances = split_by_keys(distances, "node", invalid_nodes)
    valid_distances = store(valid_distances)
    seed_edges = store(
        updated_links.unionByName(with_keys(edges, "src", invalid_nodes))
    )
    improved = store(improved_labels(edges, valid_distances, seed_edges, WITH_NEXT_HOP))
    _, unchanged = split_by_keys(valid_distances, "node", improved.select("node"))
    return unchanged.unionByName(improved)
