"""Queries that reshape, profile and reduce the edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homeward.operators import adjacency, edges, quality, reduction
from homeward.operators.edges import finite_edges, road_edges
from homeward.plans.edge_averages import BatchSummaries
from homeward.plans.intake import publish_simplified_edges
from homeward.queries.sql_parts import WITH_NETWORK, format_decimal_sql
from homeward.runtime.folders import new_scratch_path
from homeward.sources.tables import ParquetTables


def reverse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row of the edge table with ``src`` and ``dst`` swapped."""
    return edges.reverse_edges(ParquetTables(spark, data_dir).edges).drop("batch_id")


REVERSE_EDGES_SQL = "SELECT edge_id, e.dst AS src, e.src AS dst, weight FROM edges e"


def in_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's incoming adjacency list as text, in sorted blocks of up to 1,000 edges."""
    return adjacency.format_adjacency(
        adjacency.in_adjacency(finite_edges(ParquetTables(spark, data_dir).edges))
    )


IN_ADJACENCY_SQL = f"""{WITH_NETWORK},
placed AS (SELECT *, row_number() OVER (PARTITION BY dst ORDER BY src, weight) - 1 AS place FROM finite)
SELECT dst AS node, place // {adjacency.BLOCK_SIZE} + 1 AS block_no, count(*) AS edge_count,
  string_agg(src || ':' || {format_decimal_sql("weight")}, ' ' ORDER BY place) AS in_edges
FROM placed GROUP BY 1, 2"""


def explode_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the planned links into a flat edge table."""
    return adjacency.explode_adjacency(ParquetTables(spark, data_dir).planned_links)


EXPLODE_ADJACENCY_SQL = """
SELECT entry.src AS src, node AS dst, entry.weight AS weight
FROM (SELECT node, unnest(in_edges) AS entry FROM planned_links) WHERE entry IS NOT NULL"""


def merge_edge_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's mean outgoing edge length, merged from stored per-batch aggregates."""
    summaries = BatchSummaries(spark, new_scratch_path(spark, "batch-summaries"))
    summaries.add(finite_edges(ParquetTables(spark, data_dir).edges))
    return summaries.averages()


MERGE_EDGE_AVERAGES_SQL = f"""{WITH_NETWORK}
SELECT src AS node, sum(weight) AS total_length, count(*) AS edge_count, count(DISTINCT batch_id) AS batches,
  avg(weight) AS avg_length
FROM finite GROUP BY src"""


def simplify_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the minimum-weight edge per ``(src, dst)`` pair and return the stored result."""
    return publish_simplified_edges(
        ParquetTables(spark, data_dir).edges, new_scratch_path(spark, "simplified")
    )


SIMPLIFY_EDGES_SQL = f"""{WITH_NETWORK}
SELECT src, dst, min(r.weight) AS weight, first(r.edge_id ORDER BY r.weight, r.edge_id) AS edge_id,
  count(*) AS row_count
FROM roads r WHERE src <> dst GROUP BY src, dst"""


def node_edge_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return degree and edge length statistics per node, for finding hubs, sources and sinks."""
    return quality.node_edge_profile(finite_edges(ParquetTables(spark, data_dir).edges))


NODE_EDGE_PROFILE_SQL = f"""{WITH_NETWORK},
sides AS (
  SELECT src AS node, dst AS other, weight AS leaving, NULL::DOUBLE AS entering FROM finite
  UNION ALL SELECT dst, src, NULL, weight FROM finite)
SELECT node, count(leaving) AS out_degree, count(entering) AS in_degree,
  count(DISTINCT other) FILTER (other <> node) AS neighbours, avg(leaving) AS avg_out_length,
  avg(entering) AS avg_in_length, min(leaving) AS min_out_length, max(leaving) AS max_out_length
FROM sides GROUP BY node"""


def long_edge_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges far longer than the other edges at both endpoints, which usually indicates a data entry error."""
    return quality.long_edge_outliers(
        road_edges(ParquetTables(spark, data_dir).edges).drop("batch_id")
    )


_EXCLUDE_CURRENT_ROW_FRAME = (
    "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW"
)
LONG_EDGE_OUTLIERS_SQL = f"""{WITH_NETWORK}
SELECT edge_id, src, dst, weight, avg(weight) OVER (PARTITION BY src {_EXCLUDE_CURRENT_ROW_FRAME}) AS src_avg,
  avg(weight) OVER (PARTITION BY dst {_EXCLUDE_CURRENT_ROW_FRAME}) AS dst_avg
FROM roads
QUALIFY weight > {quality.OUTLIER_FACTOR} * src_avg AND weight > {quality.OUTLIER_FACTOR} * dst_avg"""


def asymmetric_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-way links and links whose two directions differ in length."""
    return quality.asymmetric_links(road_edges(ParquetTables(spark, data_dir).edges))


ASYMMETRIC_LINKS_SQL = f"""{WITH_NETWORK}
SELECT l.src, l.dst, l.weight, b.weight AS back_weight
FROM links l LEFT JOIN links b ON b.src = l.dst AND b.dst = l.src WHERE b.weight IS DISTINCT FROM l.weight"""


def dominated_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links that can be pruned because a two-hop path is shorter."""
    return reduction.dominated_links(road_edges(ParquetTables(spark, data_dir).edges))


DOMINATED_LINKS_SQL = f"""{WITH_NETWORK},
detours AS MATERIALIZED (
  SELECT a.src, b.dst, a.dst AS via, a.weight + b.weight AS via_weight FROM links a JOIN links b ON b.src = a.dst)
SELECT src, dst, weight, via, via_weight FROM links JOIN detours USING (src, dst) WHERE via_weight < weight
QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY via_weight, via) = 1"""


def contract_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract each chain of degree-2 nodes into a single edge, preserving target nodes."""
    tables = ParquetTables(spark, data_dir)
    return reduction.contract_chains(road_edges(tables.edges), tables.targets)


CONTRACT_CHAINS_SQL = f"""{WITH_NETWORK},
pass_nodes AS (
  SELECT node FROM (SELECT src AS node, dst FROM links UNION SELECT dst, src FROM links)
  ANTI JOIN targets USING (node) GROUP BY node HAVING count(*) = 2),
runs(src, first_hop, previous, dst, hops, weight) AS (
  SELECT src, dst, src, dst, 1, weight FROM links WHERE src NOT IN (FROM pass_nodes)
  UNION ALL
  SELECT r.src, r.first_hop, l.src, l.dst, r.hops + 1, r.weight + l.weight
  FROM runs r JOIN pass_nodes p ON p.node = r.dst JOIN links l ON l.src = r.dst AND l.dst <> r.previous)
SELECT src, first_hop, dst, hops, weight FROM runs WHERE dst NOT IN (FROM pass_nodes)"""
