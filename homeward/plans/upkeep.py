"""Tables maintained incrementally from a feed of edge changes.

Every update writes a new version, so an interrupted update leaves the previous version readable.
Updates are idempotent: reapplying the same changes produces the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homeward.operators.averages import summarise_lengths, with_average
from homeward.operators.changes import (
    REVISION_SCHEMA,
    apply_changes,
    changed_links,
    live_edges,
    merge_revisions,
    refresh_summary,
    repair_distances,
    edges_to_revisions,
)
from homeward.operators.edges import select_edge_columns, finite_edges, road_edges
from homeward.operators.search import WITH_NEXT_HOP, search
from homeward.runtime.lineage import frees_tables, store
from homeward.runtime.sizing import bounds_tasks
from homeward.sources.versioned import VersionedTable

# Above this fraction of changed edges most paths may be stale, so a full recompute is cheaper than a repair.
FEW_CHANGES, MAX_REPAIRED_SHARE = 10_000, 0.05


class StoredEdges:
    """The edge table. It tracks each edge's latest change, so change feeds can be merged in any order."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, REVISION_SCHEMA)

    def build(self, edges: DataFrame) -> None:
        self._table.write(edges_to_revisions(edges))

    @frees_tables
    def merge(self, changes: DataFrame) -> None:
        self._table.write(merge_revisions(self._table.read(), changes))

    def read(self) -> DataFrame:
        """Return a snapshot of ``(edge_id, src, dst, weight, change_id)`` that later merges do not affect."""
        return live_edges(self._table.read())


class StoredAverages:
    """Total length and count of each node's outgoing edges."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, "node long, total_length double, edge_count long"
        )

    def build(self, edges: DataFrame) -> None:
        self._table.write(summarise_lengths(finite_edges(edges)))

    @frees_tables
    def refresh(self, edges: DataFrame, changes: DataFrame) -> None:
        """Update the summary for ``changes``. ``edges`` must be the table that the summary currently describes."""
        self._table.write(refresh_summary(self._table.read(), edges, changes))

    def read(self) -> DataFrame:
        """Return a snapshot of ``(node, total_length, edge_count, avg_length)`` that later updates do not affect."""
        return with_average(self._table.read())


class StoredDistances:
    """Each node's distance and next hop to a single target, using only edges with non-negative weights."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, "node long, dist double, next_hop long"
        )

    def build(self, edges: DataFrame, target: int) -> None:
        self._table.write(search(road_edges(edges), target, WITH_NEXT_HOP))

    @bounds_tasks
    @frees_tables
    def repair(self, edges: DataFrame, changes: DataFrame) -> None:
        """Update the stored distances to reflect ``edges`` with ``changes`` applied."""
        old_distances = self._table.read()
        updated_edges = road_edges(apply_changes(edges, changes))
        changed_edges = store(changed_links(edges, changes))
        if changed_edges.count() <= max(
            FEW_CHANGES, MAX_REPAIRED_SHARE * edges.count()
        ):
            self._table.write(
                repair_distances(old_distances, updated_edges, changed_edges)
            )
        else:
            self.build(
                store(select_edge_columns(updated_edges)),
                old_distances.filter("next_hop IS NULL").first().node,
            )

    def read(self) -> DataFrame:
        """Return a snapshot of ``(node, dist, next_hop)`` that later repairs do not affect."""
        return self._table.read()
