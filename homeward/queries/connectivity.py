"""Queries for graph connectivity, reachability and single points of failure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homeward.operators import backbone, closures, components, gateways, pagerank
from homeward.operators.edges import finite_edges, road_edges
from homeward.plans.regional_edges import RegionalEdges
from homeward.queries.sql_parts import WITH_NETWORK
from homeward.runtime.folders import new_scratch_path
from homeward.sources.tables import ParquetTables

_WITH_UNDIRECTED = f"""{WITH_NETWORK},
undirected AS (SELECT src, dst FROM roads UNION SELECT src, dst FROM back_roads)"""


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weakly connected components, which ignore edge direction."""
    return components.weak_components(road_edges(ParquetTables(spark, data_dir).edges))


WEAK_COMPONENTS_SQL = f"""{_WITH_UNDIRECTED},
lowest(node, component) USING KEY (node) AS (
  SELECT node, node FROM road_nodes
  UNION ALL
  SELECT e.src, min(f.component)
  FROM lowest f JOIN undirected e ON e.dst = f.node JOIN recurring.lowest known ON known.node = e.src
  WHERE f.component < known.component GROUP BY e.src)
SELECT node, component, count(*) OVER (PARTITION BY component) AS node_count FROM lowest"""


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strongly connected components (sets of mutually reachable nodes)."""
    return components.strong_components(
        road_edges(ParquetTables(spark, data_dir).edges)
    )


def negative_cycle_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of each strongly connected component where a negative cycle prevents convergence."""
    return components.negative_cycle_nodes(
        finite_edges(ParquetTables(spark, data_dir).edges)
    )


def unreachable_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nodes with no route to the main target, and whether one-way edges are the cause."""
    tables = ParquetTables(spark, data_dir)
    return components.unreachable_nodes(road_edges(tables.edges), tables.main_target())


UNREACHABLE_NODES_SQL = f"""{_WITH_UNDIRECTED},
reaching(node) AS (FROM main_target UNION SELECT src FROM reaching JOIN roads ON dst = node),
connected(node) AS (FROM main_target UNION SELECT src FROM connected JOIN undirected ON dst = node)
SELECT node, CASE WHEN node IN (FROM connected) THEN 'one_way' ELSE 'island' END AS reason,
  node NOT IN (SELECT src FROM links) AS dead_end
FROM road_nodes ANTI JOIN reaching USING (node)"""


def unavoidable_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's immediate dominator: the first junction shared by all its routes to the main target."""
    tables = ParquetTables(spark, data_dir)
    return gateways.unavoidable_nodes(road_edges(tables.edges), tables.main_target())


def spanning_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum spanning forest, which identifies the highest-priority roads to keep open."""
    return backbone.spanning_backbone(road_edges(ParquetTables(spark, data_dir).edges))


def link_closure_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's extra distance to the main target if the first link of its route closes."""
    tables = ParquetTables(spark, data_dir)
    return closures.link_closure_detours(road_edges(tables.edges), tables.main_target())


def partition_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the graph as 16 size-limited regions with few cut edges and return the node assignments."""
    store = RegionalEdges(spark, new_scratch_path(spark, "regions"))
    store.build(road_edges(ParquetTables(spark, data_dir).edges))
    return store.nodes()


def node_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's PageRank, normalized to a mean of 1. The ranking does not depend on a target."""
    return pagerank.node_pagerank(road_edges(ParquetTables(spark, data_dir).edges))
