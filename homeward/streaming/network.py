"""Streaming jobs for edges and edge changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from homeward.operators.averages import summarise_lengths, with_average
from homeward.operators.changes import (
    REVISION_SCHEMA,
    has_known_op,
    latest_revisions,
    changes_to_revisions,
)
from homeward.operators.edges import select_edge_columns, finite_edges, road_edges
from homeward.operators.ripples import improved_labels
from homeward.operators.search import DISTANCE, single_node_df, build_seed_labels
from homeward.plans.intake import QUARANTINE, EdgeFileStore
from homeward.sources.tables import EDGE_CHANGES, EDGE_LINES, EDGES
from homeward.sources.versioned import CompactingTable
from homeward.streaming.job import StreamJob

DISTANCES_SCHEMA = "node long, dist double"


class EdgeFileIngest(StreamJob):
    """Parses incoming lines, appends valid edges to a table and quarantines malformed lines."""

    schema = EDGE_LINES

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._store = EdgeFileStore(spark, f"{path}/lines")

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._store.edges()

    def quarantine(self) -> DataFrame:
        return self._store.quarantine()


class RunningAverages(StreamJob):
    """Maintains ``(node, edge_count, avg_length)``. Each batch writes only the nodes that it updates."""

    schema = EDGES
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        output_schema = "node long, edge_count long, avg_length double"
        self._averages = CompactingTable(
            spark, f"{path}/averages", output_schema, _get_latest_averages
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_average(summarise_lengths(finite_edges(stream_df)))

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._averages.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._averages.read()


class LatestEdgeVersions(StreamJob):
    """Maintains the latest revision of each edge, regardless of arrival order. Unknown ops are quarantined."""

    schema = EDGE_CHANGES

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._latest = CompactingTable(
            spark, f"{path}/latest", REVISION_SCHEMA, latest_revisions
        )
        self._refused = CompactingTable(spark, f"{path}/{QUARANTINE}", EDGE_CHANGES)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._refused.upsert(batch_df.filter(~has_known_op()), batch_id)
        self._latest.upsert(latest_revisions(changes_to_revisions(batch_df)), batch_id)

    def read(self) -> DataFrame:
        return self._latest.read().drop("changed_at")

    def quarantine(self) -> DataFrame:
        return self._refused.read()


class IncrementalDistances(StreamJob):
    """Maintains shortest distances ``(node, dist)`` to a target as edges with non-negative weights are added.

    Each batch resumes the search from its new edges and writes only the distances that decreased. Of the existing
    edges, only those into an improved node are read, unless the batch improves a large part of the network.
    """

    schema = EDGES

    def __init__(self, spark: SparkSession, path: str, target: int):
        super().__init__(spark, path)
        self._edges = CompactingTable(
            spark, f"{path}/edges", "src long, dst long, weight double", sort_by=["dst"]
        )
        self._distances = CompactingTable(
            spark,
            f"{path}/distances-to-{target}",
            DISTANCES_SCHEMA,
            _min_distance_per_node,
            sort_by=["node"],
        )
        self._only_target = build_seed_labels(single_node_df(spark, target)).select(
            "node", "dist"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return select_edge_columns(road_edges(stream_df))

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= self._distances.batches():
            new_edges_df = self._edges.upsert(batch_df, batch_id)
            self._distances.upsert(
                improved_labels(
                    self._edges.read(), self.read(), new_edges_df, DISTANCE
                ),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self._distances.read().union(self._only_target)


def _min_distance_per_node(distances: DataFrame) -> DataFrame:
    return distances.groupBy("node").agg(F.min("dist").alias("dist"))


def _get_latest_averages(averages: DataFrame) -> DataFrame:
    """Return the latest row per node. ``edge_count`` only increases, so the highest count is the most recent."""
    return averages.groupBy("node").agg(
        F.max("edge_count").alias("edge_count"),
        max_by("avg_length", "edge_count").alias("avg_length"),
    )
