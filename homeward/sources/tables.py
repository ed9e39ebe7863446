"""Schemas and readers for the Parquet tables that describe a road network and its usage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_LINES = "file_name string, line_no long, line string"
EDGES = "edge_id long, src long, dst long, weight double, batch_id long"
TARGETS = "node long, radius double"
EDGE_CHANGES = (
    "change_id long, edge_id long, op string, src long, dst long, weight double, "
    "changed_at timestamp, arrived_at timestamp"
)
PLANNED_LINKS = "node long, in_edges array<struct<src: long, weight: double>>"
ROUTE_REQUESTS = "request_id long, origin long, target long, requested_at timestamp, arrived_at timestamp"
TRIPS = "trip_id long, route array<long>, started_at timestamp, duration_s double"


@dataclass(frozen=True)
class ParquetTables:
    """Reads tables from a directory that stores each as ``<name>.parquet``, either a file or a directory of files."""

    spark: SparkSession
    folder: str

    @property
    def edge_lines(self) -> DataFrame:
        """Raw edge files, one row per line."""
        return self._read("edge_lines", EDGE_LINES)

    @property
    def edges(self) -> DataFrame:
        """The typed edge table as delivered, including invalid rows."""
        return self._read("edges", EDGES)

    @property
    def targets(self) -> DataFrame:
        """Search targets, one row per node, with their service radius."""
        return self._read("targets", TARGETS)

    @property
    def edge_changes(self) -> DataFrame:
        """A change feed of upserts and deletes for ``edges``."""
        return self._read("edge_changes", EDGE_CHANGES)

    @property
    def planned_links(self) -> DataFrame:
        """Proposed edges, as an array of incoming edges per node."""
        return self._read("planned_links", PLANNED_LINKS)

    @property
    def route_requests(self) -> DataFrame:
        """A log of route lookups."""
        return self._read("route_requests", ROUTE_REQUESTS)

    @property
    def trips(self) -> DataFrame:
        """Driven routes, with their durations."""
        return self._read("trips", TRIPS)

    def main_target(self) -> int:
        """Return the target for single-target jobs: the smallest node id in ``targets``."""
        target = self.targets.agg(F.min("node")).first()[0]
        if target is None:
            raise ValueError(f"the targets table in {self.folder} is empty")
        return target

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
