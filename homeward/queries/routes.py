"""Queries for shortest distances and routes to the main target, which is the smallest node ID in ``targets``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homeward.functions.routes import hop_count
from homeward.functions.text import format_route
from homeward.operators import route_trees, search, side_by_side
from homeward.operators.edges import finite_edges, road_edges
from homeward.queries.sql_parts import ROUTE_TEXT_SQL, WITH_NETWORK, build_routes_cte
from homeward.sources.tables import ParquetTables

HOP_LIMIT = 5


def shortest_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's distance to the target, without routes. Negative-weight edges are included."""
    tables = ParquetTables(spark, data_dir)
    return search.shortest_distances(finite_edges(tables.edges), tables.main_target())


SHORTEST_DISTANCES_SQL = f"""{WITH_NETWORK}, {build_routes_cte("best", "finite")}
SELECT node, dist FROM best"""


def shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's distance and full route to the target. Negative-weight edges are included."""
    tables = ParquetTables(spark, data_dir)
    paths = search.shortest_paths(finite_edges(tables.edges), tables.main_target())
    return paths.select(
        "node",
        "dist",
        hop_count("path").alias("hops"),
        format_route("path").alias("path"),
    )


SHORTEST_PATHS_SQL = f"""{WITH_NETWORK}, {build_routes_cte("best", "finite")}
SELECT node, dist, hops, {ROUTE_TEXT_SQL} AS path FROM best"""


def hop_limited_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's shortest route of at most ``HOP_LIMIT`` edges."""
    tables = ParquetTables(spark, data_dir)
    paths = search.hop_limited_paths(
        finite_edges(tables.edges), tables.main_target(), HOP_LIMIT
    )
    return paths.withColumn("path", format_route("path"))


HOP_LIMITED_PATHS_SQL = f"""{WITH_NETWORK}, {build_routes_cte("best", "finite", max_hops=HOP_LIMIT)}
SELECT node, dist, {ROUTE_TEXT_SQL} AS path, hops = {HOP_LIMIT} AS active FROM best"""


def paths_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance and route from the main target to every node reachable from it."""
    tables = ParquetTables(spark, data_dir)
    paths = search.paths_from_source(finite_edges(tables.edges), tables.main_target())
    return paths.withColumn("path", format_route("path"))


PATHS_FROM_SOURCE_SQL = f"""{WITH_NETWORK},
turned AS (SELECT e.dst AS src, e.src AS dst, weight FROM finite e), {build_routes_cte("best", "turned")}
SELECT node, dist, array_to_string(list_reverse(path), '->') AS path FROM best"""


def round_trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest outbound, inbound and round-trip distances between the target and each node."""
    tables = ParquetTables(spark, data_dir)
    return side_by_side.round_trip_distances(
        road_edges(tables.edges), tables.main_target()
    )


ROUND_TRIP_DISTANCES_SQL = f"""{WITH_NETWORK}, {build_routes_cte("inward", "roads")}, {build_routes_cte("outward", "back_roads")}
SELECT node, o.dist AS outbound, i.dist AS inbound, o.dist + i.dist AS round_trip
FROM outward o FULL JOIN inward i USING (node)"""


def fewest_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's minimum hop count to the target and that route's excess over the shortest distance."""
    tables = ParquetTables(spark, data_dir)
    return search.fewest_hops(road_edges(tables.edges), tables.main_target())


FEWEST_HOPS_SQL = f"""{WITH_NETWORK}, {build_routes_cte("best", "roads")}
SELECT node, history[1].round AS hops, history[1].dist AS route_length, history[1].dist - dist AS excess FROM best"""


def bottleneck_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's minimax distance to the target: the range a vehicle needs if it can refuel at every node."""
    tables = ParquetTables(spark, data_dir)
    return search.bottleneck_distances(road_edges(tables.edges), tables.main_target())


BOTTLENECK_DISTANCES_SQL = f"""{WITH_NETWORK},
ranges(node, min_range) USING KEY (node) AS (
  SELECT node, 0::DOUBLE FROM main_target
  UNION ALL
  SELECT e.src, min(greatest(f.min_range, e.weight))
  FROM ranges f JOIN roads e ON e.dst = f.node LEFT JOIN recurring.ranges known ON known.node = e.src
  WHERE known.node IS NULL OR greatest(f.min_range, e.weight) < known.min_range GROUP BY e.src)
SELECT node, min_range FROM ranges"""


def next_hop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a routing table with each node's next hop and a loop-free alternate in case that link fails."""
    tables = ParquetTables(spark, data_dir)
    roads = road_edges(tables.edges)
    return route_trees.next_hop_table(
        roads, search.shortest_paths(roads, tables.main_target())
    )


NEXT_HOP_TABLE_SQL = f"""{WITH_NETWORK}, {build_routes_cte("best", "roads")},
backups AS (
  SELECT own.node, other.node AS backup_hop, other.dist + l.weight AS backup_dist
  FROM best own JOIN links l ON l.src = own.node JOIN best other ON other.node = l.dst
  WHERE other.node <> own.path[2] AND NOT list_contains(other.path, own.node)
  QUALIFY row_number() OVER (PARTITION BY own.node ORDER BY backup_dist, backup_hop) = 1)
SELECT node, dist, path[2] AS next_hop, backup_hop, backup_dist
FROM best LEFT JOIN backups USING (node) WHERE hops > 0"""


def tied_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each node's shortest routes that tie on distance and hop count. Reports show only one of them."""
    tables = ParquetTables(spark, data_dir)
    return route_trees.tied_route_counts(road_edges(tables.edges), tables.main_target())


TIED_ROUTE_COUNTS_SQL = f"""{WITH_NETWORK}, {build_routes_cte("best", "roads")},
tight AS MATERIALIZED (
  SELECT l.src, l.dst FROM links l JOIN best a ON a.node = l.src JOIN best b ON b.node = l.dst
  WHERE a.dist = b.dist + l.weight AND a.hops = b.hops + 1),
counts(node, route_count, next_hops) AS (
  SELECT node, 1::DOUBLE, 0::BIGINT FROM main_target
  UNION ALL
  SELECT t.src, sum(c.route_count), count(*) FROM counts c JOIN tight t ON t.dst = c.node GROUP BY t.src)
SELECT node, dist, hops, route_count, next_hops FROM best JOIN counts USING (node)"""


def route_tree_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the upstream nodes whose shortest routes pass through each node."""
    tables = ParquetTables(spark, data_dir)
    return route_trees.route_tree_load(
        search.shortest_paths(road_edges(tables.edges), tables.main_target())
    )


ROUTE_TREE_LOAD_SQL = f"""{WITH_NETWORK}, {build_routes_cte("best", "roads")},
visits AS (SELECT node, count(*) - 1 AS upstream_nodes FROM (SELECT unnest(path) AS node FROM best) GROUP BY node)
SELECT node, path[2] AS next_hop, upstream_nodes FROM best JOIN visits USING (node)"""
