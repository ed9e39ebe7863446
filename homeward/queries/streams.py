"""Streaming jobs, backfilled from the stored tables in several batches with a restart after each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from homeward.operators.edges import road_edges
from homeward.queries.sql_parts import (
    LATEST_CHANGES_CTE,
    WITH_NETWORK,
    WITH_PARSED_LINES,
    build_routes_cte,
)
from homeward.runtime.folders import new_scratch_path
from homeward.sources.tables import ParquetTables
from homeward.streaming.network import (
    IncrementalDistances,
    EdgeFileIngest,
    LatestEdgeVersions,
    RunningAverages,
)
from homeward.streaming.replay import replay
from homeward.streaming.requests import LATE_AFTER_SECONDS, RouteLookupJob, TargetDemand


def stream_edge_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge table after ingesting all edge files."""
    job = EdgeFileIngest(spark, new_scratch_path(spark, "edge-ingest"))
    return replay(job, ParquetTables(spark, data_dir).edge_lines, F.hash("file_name"))


STREAM_EDGE_FILE_INGEST_SQL = f"{WITH_PARSED_LINES} SELECT * FROM line_edges"


def stream_avg_out_edge_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's running mean outgoing edge length after processing all edge batches."""
    job = RunningAverages(spark, new_scratch_path(spark, "running-averages"))
    return replay(job, ParquetTables(spark, data_dir).edges, col("batch_id"))


STREAM_AVG_OUT_EDGE_LENGTH_SQL = f"""{WITH_NETWORK}
SELECT src AS node, count(*) AS edge_count, avg(weight) AS avg_length FROM finite GROUP BY src"""


def stream_edge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each changed edge after processing the full change feed."""
    job = LatestEdgeVersions(spark, new_scratch_path(spark, "edge-versions"))
    return replay(
        job, ParquetTables(spark, data_dir).edge_changes, unix_seconds("arrived_at")
    )


STREAM_EDGE_CHANGES_SQL = f"""WITH {LATEST_CHANGES_CTE}
SELECT edge_id, change_id, false AS deleted, src, dst, weight FROM winners WHERE op = 'upsert'
UNION ALL SELECT edge_id, change_id, true, NULL, NULL, NULL FROM winners WHERE op = 'delete'"""


def stream_distance_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's distance to the main target, updated incrementally as edge batches arrive."""
    tables = ParquetTables(spark, data_dir)
    job = IncrementalDistances(
        spark, new_scratch_path(spark, "distance-upkeep"), tables.main_target()
    )
    return replay(job, tables.edges, col("batch_id"))


STREAM_DISTANCE_UPKEEP_SQL = (
    f"{WITH_NETWORK}, {build_routes_cte('best', 'roads')} SELECT node, dist FROM best"
)


def stream_route_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance and next hop for each request that matches a precomputed route to a target."""
    tables = ParquetTables(spark, data_dir)
    job = RouteLookupJob(spark, new_scratch_path(spark, "route-answers"))
    job.store_routes(road_edges(tables.edges), tables.targets)
    return replay(job, tables.route_requests, unix_seconds("arrived_at"))


STREAM_ROUTE_ANSWERS_SQL = f"""{WITH_NETWORK}, {build_routes_cte("best", "roads", "targets")}
SELECT DISTINCT request_id, origin, r.target, dist, path[2] AS next_hop
FROM route_requests r JOIN best b ON b.node = r.origin AND b.target = r.target"""


def stream_target_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late-arriving requests per hour and target."""
    job = TargetDemand(spark, new_scratch_path(spark, "target-demand"))
    return replay(
        job, ParquetTables(spark, data_dir).route_requests, unix_seconds("arrived_at")
    )


STREAM_TARGET_DEMAND_SQL = f"""
SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, target, count(*) AS requests,
  count(*) FILTER (arrived_at > requested_at + INTERVAL {LATE_AFTER_SECONDS} SECOND) AS late_requests
FROM (SELECT DISTINCT * FROM route_requests WHERE target IS NOT NULL AND requested_at IS NOT NULL) GROUP BY 1, 2"""
