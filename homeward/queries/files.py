"""Jobs that take raw edge lines as input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from homeward.functions.text import format_route
from homeward.plans.edge_averages import run_edge_averages
from homeward.plans.intake import EdgeFileStore, accept_edge_files, publish_clean_files
from homeward.plans.route_reports import run_route_report
from homeward.plans.stored_search import StoredSearch
from homeward.queries.sql_parts import (
    ROUTE_TEXT_SQL,
    WITH_PARSED_LINES,
    build_routes_cte,
)
from homeward.runtime.folders import new_scratch_path
from homeward.runtime.lineage import working_tables
from homeward.sources import edge_files
from homeward.sources.reports import parse_report, read_numbered_report
from homeward.sources.tables import ParquetTables

DEFAULT_TARGET = 0


def shortest_path_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the route report job on text files for node 0 and read the report back with line numbers."""
    output_dir = new_scratch_path(spark, "route-report")
    run_route_report(
        spark, _export_text_files(spark, data_dir), output_dir, DEFAULT_TARGET
    )
    return parse_report(read_numbered_report(spark, output_dir, DEFAULT_TARGET)).select(
        "node", "dist", "path", "report_line"
    )


SHORTEST_PATH_REPORT_SQL = f"""{WITH_PARSED_LINES},
{build_routes_cte("best", "line_edges", f"(SELECT {DEFAULT_TARGET}::BIGINT AS node)")}
SELECT node, dist, {ROUTE_TEXT_SQL} AS path, row_number() OVER (ORDER BY node) AS report_line FROM best"""


def prepare_search_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the prepare stage for node 0 and return the stored initial state with each node's in-degree."""
    output_dir = new_scratch_path(spark, "search")
    search = StoredSearch(spark, output_dir, DEFAULT_TARGET)
    with working_tables():
        search.prepare(
            accept_edge_files(spark, _export_text_files(spark, data_dir), output_dir)
        )
    in_degrees = (
        search.edges()
        .groupBy(col("dst").alias("node"))
        .agg(count("*").alias("in_degree"))
    )
    state = search.state().withColumn("path", format_route("path"))
    return state.join(in_degrees, "node", "left").fillna({"in_degree": 0})


PREPARE_SEARCH_STATE_SQL = f"""{WITH_PARSED_LINES},
heads AS (SELECT dst AS node, src FROM line_edges UNION ALL SELECT {DEFAULT_TARGET}, NULL)
SELECT node, CASE WHEN node = {DEFAULT_TARGET} THEN 0::DOUBLE END AS dist,
  CASE WHEN node = {DEFAULT_TARGET} THEN node::VARCHAR END AS path,
  node = {DEFAULT_TARGET} AS active, count(src) AS in_degree
FROM heads GROUP BY node"""


def avg_out_edge_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the edge averages job on text files and return each node's stored mean outgoing edge length."""
    return run_edge_averages(
        spark, _export_text_files(spark, data_dir), new_scratch_path(spark, "averages")
    )


AVG_OUT_EDGE_LENGTH_SQL = f"""{WITH_PARSED_LINES}
SELECT src AS node, avg(weight) AS avg_length FROM line_edges GROUP BY src"""


def load_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the edge files and return each non-blank line as a parsed edge or a quarantined row with its reason."""
    store = EdgeFileStore(spark, new_scratch_path(spark, "edge-store"))
    store.load(ParquetTables(spark, data_dir).edge_lines)
    accepted = store.edges().withColumn("status", lit(edge_files.STATUS_OK))
    combined = accepted.unionByName(store.quarantine(), allowMissingColumns=True)
    return combined.select("file_name", "line_no", "status", "src", "dst", "weight")


LOAD_EDGE_FILES_SQL = f"""{WITH_PARSED_LINES}
SELECT file_name, line_no, status, e.src, e.dst, e.weight
FROM parsed LEFT JOIN line_edges e USING (file_name, line_no) WHERE status <> 'blank'"""


def audit_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit report of a strict load, which publishes only files with no malformed lines."""
    return publish_clean_files(
        ParquetTables(spark, data_dir).edge_lines, new_scratch_path(spark, "audit")
    )


AUDIT_EDGE_FILES_SQL = f"""{WITH_PARSED_LINES}
SELECT file_name, count(*) FILTER (status = 'ok') AS edge_count, count(*) FILTER (status = 'blank') AS blank_count,
  count(*) FILTER (status NOT IN ('ok', 'blank')) AS bad_count,
  min(line_no) FILTER (status NOT IN ('ok', 'blank')) AS first_bad_line, bad_count = 0 AS accepted
FROM parsed GROUP BY file_name"""


def _export_text_files(spark: SparkSession, data_dir: str) -> str:
    export_dir = new_scratch_path(spark, "edge-files")
    edge_files.write_lines(ParquetTables(spark, data_dir).edge_lines, export_dir)
    return export_dir
