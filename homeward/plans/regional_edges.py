"""Graph storage partitioned by region, so that a regional search reads only its own edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from homeward.operators.edges import join_endpoint_attributes
from homeward.operators.regions import REGIONS, partition_network
from homeward.runtime.lineage import frees_tables
from homeward.sources.versioned import VersionedTable

REGIONAL_EDGES_SCHEMA = (
    "edge_id long, src long, dst long, weight double, src_region int, dst_region int"
)


class RegionalEdges:
    """Node-to-region assignments, and edges partitioned by destination region since searches traverse them in reverse."""

    def __init__(self, spark: SparkSession, path: str):
        self._nodes = VersionedTable(
            spark, f"{path}/nodes", "node long, region int, outside_neighbours long"
        )
        self._edges = VersionedTable(
            spark, f"{path}/edges", REGIONAL_EDGES_SCHEMA, partition_by=["dst_region"]
        )

    @frees_tables
    def build(self, edges: DataFrame, num_regions: int = REGIONS) -> None:
        """Partition a graph with non-negative weights. Readers see the new partitioning once its edges are written."""
        node_regions = self._nodes.write(partition_network(edges, num_regions))
        self._edges.write(
            join_endpoint_attributes(edges, node_regions.select("node", "region")),
            self._nodes.latest(),
        )

    def nodes(self) -> DataFrame:
        return self._nodes.read(self._edges.latest())

    def edges(self, region: int) -> DataFrame:
        return self._edges.read().filter(col("dst_region") == region)
