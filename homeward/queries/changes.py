"""Queries for edge change feed processing and what-if scenarios."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx, unix_micros

from homeward.operators import scenarios
from homeward.operators.adjacency import explode_adjacency
from homeward.operators.edges import road_edges
from homeward.plans.edge_history import EdgeHistory
from homeward.plans.upkeep import StoredAverages, StoredDistances, StoredEdges
from homeward.queries.network import EXPLODE_ADJACENCY_SQL
from homeward.queries.sql_parts import (
    IS_FINITE,
    IS_VALID_EDGE,
    MERGED_EDGES_CTE,
    WITH_NETWORK,
    build_routes_cte,
)
from homeward.runtime.folders import new_scratch_path
from homeward.sources.tables import ParquetTables

HISTORY_LOADS = 3

_DISTANCE_COMPARISON_CTES = f"""{build_routes_cte("earlier", "roads")}, {build_routes_cte("later", "changed")},
compared AS (SELECT node, e.dist AS old_dist, l.dist AS new_dist FROM earlier e FULL JOIN later l USING (node))"""


def merge_edge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored edge table and return the result."""
    tables = ParquetTables(spark, data_dir)
    store = StoredEdges(spark, new_scratch_path(spark, "edges"))
    store.build(tables.edges)
    store.merge(tables.edge_changes)
    return store.read()


MERGE_EDGE_CHANGES_SQL = f"WITH {MERGED_EDGES_CTE} SELECT * FROM merged"


def edge_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 edge history, loading the feed in similarly sized batches by arrival time."""
    tables = ParquetTables(spark, data_dir)
    history = EdgeHistory(spark, new_scratch_path(spark, "history"))
    changes = tables.edge_changes
    history.build(tables.edges)
    arrival_micros = unix_micros("arrived_at")
    quantiles = [i / HISTORY_LOADS for i in range(1, HISTORY_LOADS)]
    boundaries = (
        changes.agg(percentile_approx(arrival_micros, quantiles)).first()[0] or []
    )
    for lower, upper in pairwise([-(2**63), *boundaries, 2**63 - 1]):
        history.apply(
            changes.filter((arrival_micros > lower) & (arrival_micros <= upper))
        )
    return history.read()


EDGE_VERSION_HISTORY_SQL = """
WITH effective AS (
  SELECT * FROM edge_changes WHERE op IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY edge_id, changed_at ORDER BY change_id DESC) = 1),
earliest AS (SELECT edge_id, min(changed_at) AS changed_at, arg_min(op, changed_at) AS op FROM effective GROUP BY ALL)
SELECT edge_id, change_id, src, dst, weight, changed_at AS valid_from,
  lead(changed_at) OVER onward AS valid_to, lead(op) OVER onward AS ended_by
FROM effective WINDOW onward AS (PARTITION BY edge_id ORDER BY changed_at) QUALIFY op = 'upsert'
UNION ALL
SELECT edge_id, NULL, src, dst, weight, NULL, changed_at, op FROM edges LEFT JOIN earliest USING (edge_id)"""


def refresh_averages_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's stored edge count and mean edge length before and after applying the change feed."""
    tables = ParquetTables(spark, data_dir)
    store = StoredAverages(spark, new_scratch_path(spark, "averages"))
    store.build(tables.edges)
    before = store.read().selectExpr(
        "node", "edge_count AS old_count", "avg_length AS old_avg"
    )
    store.refresh(tables.edges, tables.edge_changes)
    after = store.read().selectExpr(
        "node", "edge_count AS new_count", "avg_length AS new_avg"
    )
    comparison = before.join(after, "node", "full").fillna(
        0, ["old_count", "new_count"]
    )
    return comparison.select("node", "old_count", "new_count", "old_avg", "new_avg")


REFRESH_AVERAGES_AFTER_CHANGES_SQL = f"""WITH {MERGED_EDGES_CTE},
lengths AS (
  SELECT src AS node, weight AS earlier, NULL::DOUBLE AS later FROM edges WHERE {IS_FINITE}
  UNION ALL SELECT src, NULL, weight FROM merged WHERE {IS_FINITE})
SELECT node, count(earlier) AS old_count, count(later) AS new_count, avg(earlier) AS old_avg, avg(later) AS new_avg
FROM lengths GROUP BY node"""


def repair_distances_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's stored distance to the main target before and after applying the change feed."""
    tables = ParquetTables(spark, data_dir)
    store = StoredDistances(spark, new_scratch_path(spark, "distances"))
    store.build(tables.edges, tables.main_target())
    before = store.read().selectExpr("node", "dist AS old_dist")
    store.repair(tables.edges, tables.edge_changes)
    return before.join(
        store.read().selectExpr("node", "dist AS new_dist"), "node", "full"
    )


REPAIR_DISTANCES_AFTER_CHANGES_SQL = f"""{WITH_NETWORK}, {MERGED_EDGES_CTE},
changed AS (SELECT * FROM merged WHERE {IS_VALID_EDGE}), {_DISTANCE_COMPARISON_CTES}
SELECT * FROM compared"""


def weekly_distance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's distance to the main target as of the end of each week."""
    tables = ParquetTables(spark, data_dir)
    return scenarios.weekly_distance_history(
        tables.edges, tables.edge_changes, tables.main_target()
    )


WEEKLY_DISTANCE_HISTORY_SQL = f"""{WITH_NETWORK},
dated AS (
  SELECT *, date_trunc('week', make_timestamp(epoch_us(changed_at)))::DATE AS changed_in
  FROM edge_changes WHERE op IN ('upsert', 'delete')),
mondays AS (SELECT list(DISTINCT changed_in) AS dates FROM dated),
winners AS (
  SELECT * FROM (SELECT *, unnest((FROM mondays)) AS week_start FROM dated) WHERE changed_in <= week_start
  QUALIFY row_number() OVER (PARTITION BY week_start, edge_id ORDER BY changed_at DESC, change_id DESC) = 1),
weekly AS MATERIALIZED (
  SELECT week_start, src, dst, weight FROM (SELECT *, unnest((FROM mondays)) AS week_start FROM roads)
  ANTI JOIN winners USING (week_start, edge_id)
  UNION ALL SELECT week_start, src, dst, weight FROM winners WHERE op = 'upsert' AND {IS_VALID_EDGE}),
history(week_start, node, dist) USING KEY (week_start, node) AS (
  SELECT unnest((FROM mondays)), node, 0::DOUBLE FROM main_target
  UNION ALL
  SELECT f.week_start, e.src, min(f.dist + e.weight)
  FROM history f JOIN weekly e ON e.week_start = f.week_start AND e.dst = f.node
  LEFT JOIN recurring.history known ON known.week_start = f.week_start AND known.node = e.src
  WHERE known.dist IS NULL OR f.dist + e.weight < known.dist GROUP BY f.week_start, e.src)
SELECT * FROM history"""


def hub_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nodes that end up farther or disconnected from the main target if the busiest junction closes."""
    tables = ParquetTables(spark, data_dir)
    roads = road_edges(tables.edges)
    target = tables.main_target()
    return scenarios.closure_impact(
        roads, target, scenarios.find_busiest_junction(roads, target)
    )


HUB_CLOSURE_IMPACT_SQL = f"""{WITH_NETWORK},
closed AS (SELECT dst FROM roads WHERE dst <> (FROM main_target) GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 1),
changed AS (SELECT * FROM roads WHERE src <> (FROM closed) AND dst <> (FROM closed)), {_DISTANCE_COMPARISON_CTES}
SELECT node, (FROM closed) AS closed_node, old_dist, new_dist FROM compared
WHERE node <> (FROM closed) AND (new_dist IS NULL OR new_dist > old_dist)"""


def planned_links_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nodes that the planned links bring closer to the main target or newly connect to it."""
    tables = ParquetTables(spark, data_dir)
    planned_edges = road_edges(explode_adjacency(tables.planned_links))
    return scenarios.added_links_gain(
        road_edges(tables.edges), planned_edges, tables.main_target()
    )


PLANNED_LINKS_GAIN_SQL = f"""{WITH_NETWORK},
changed AS (SELECT src, dst, weight FROM roads UNION ALL SELECT * FROM ({EXPLODE_ADJACENCY_SQL}) WHERE {IS_VALID_EDGE}),
{_DISTANCE_COMPARISON_CTES}
SELECT * FROM compared WHERE old_dist IS NULL OR new_dist < old_dist"""
