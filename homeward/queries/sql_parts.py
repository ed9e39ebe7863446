"""DuckDB SQL fragments shared across queries."""

from __future__ import annotations

IS_FINITE = "src IS NOT NULL AND dst IS NOT NULL AND isfinite(weight)"
IS_VALID_EDGE = f"{IS_FINITE} AND weight >= 0"

# Opening WITH clause that defines the edge table CTEs used by searches.
WITH_NETWORK = f"""
WITH RECURSIVE
finite AS (SELECT * FROM edges WHERE {IS_FINITE}),
roads AS (SELECT * FROM edges WHERE {IS_VALID_EDGE}),
back_roads AS (SELECT r.dst AS src, r.src AS dst, weight FROM roads r),
links AS (SELECT src, dst, min(weight) AS weight FROM roads WHERE src <> dst GROUP BY src, dst),
road_nodes AS (SELECT src AS node FROM roads UNION SELECT dst FROM roads),
main_target AS (SELECT min(node) AS node FROM targets)"""

# Opening WITH clause that assigns each edge line a parse status and selects the valid lines as edges.
WITH_PARSED_LINES = r"""
WITH RECURSIVE
split_lines AS (SELECT *, regexp_extract_all(coalesce(line, ''), '[^ \t\n\x0b\f\r]+') AS f FROM edge_lines),
typed_lines AS (
  SELECT file_name, line_no, len(f) AS fields,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS src,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN try_cast(f[3] AS BIGINT) END AS dst,
    CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN try_cast(f[4] AS DOUBLE) END AS weight
  FROM split_lines),
parsed AS (
  SELECT *, CASE WHEN fields = 0 THEN 'blank' WHEN fields < 4 THEN 'short'
    WHEN src IS NULL OR dst IS NULL THEN 'bad_node'
    WHEN weight IS NULL OR NOT isfinite(weight) THEN 'bad_weight' ELSE 'ok' END AS status
  FROM typed_lines),
line_edges AS (SELECT file_name, line_no, src, dst, weight FROM parsed WHERE status = 'ok')"""

LATEST_CHANGES_CTE = """
winners AS (
  SELECT * FROM edge_changes WHERE op IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY edge_id ORDER BY changed_at DESC, change_id DESC) = 1)"""

MERGED_EDGES_CTE = f"""{LATEST_CHANGES_CTE},
merged AS (
  SELECT edge_id, src, dst, weight, NULL::BIGINT AS change_id FROM edges ANTI JOIN winners USING (edge_id)
  UNION ALL SELECT edge_id, src, dst, weight, change_id FROM winners WHERE op = 'upsert')"""

ROUTE_TEXT_SQL = "array_to_string(path, '->')"


def build_routes_cte(
    name: str, edges: str, targets: str = "main_target", max_hops: int | None = None
) -> str:
    """Build a recursive CTE of each node's shortest route to each target, with a ``history`` of its updates."""
    hop_limit_predicate = "true" if max_hops is None else f"f.hops < {max_hops}"
    return f"""
{name}(target, node, dist, hops, path, history) USING KEY (target, node) AS (
  SELECT node, node, 0::DOUBLE, 0, [node], [{{'round': 0, 'dist': 0::DOUBLE, 'next_hop': NULL::BIGINT}}]
  FROM {targets}
  UNION ALL
  SELECT f.target, e.src, f.dist + e.weight, f.hops + 1, list_prepend(e.src, f.path),
    list_append(known.history, {{'round': f.hops + 1, 'dist': f.dist + e.weight, 'next_hop': f.node}})
  FROM {name} f JOIN {edges} e ON e.dst = f.node
  LEFT JOIN recurring.{name} known ON known.target = f.target AND known.node = e.src
  WHERE {hop_limit_predicate} AND (known.node IS NULL OR f.dist + e.weight < known.dist)
  QUALIFY row_number() OVER (PARTITION BY f.target, e.src ORDER BY f.dist + e.weight, f.node) = 1)"""


def format_decimal_sql(value: str) -> str:
    """Build a SQL expression that formats a double to match report output."""
    candidates = f"[printf('%.' || n || 'E', {value}) FOR n IN range(1, 17)]"
    shortest = f"[text FOR text IN {candidates} IF text::DOUBLE = {value}][1]"
    return rf"""CASE WHEN {value} = 0 OR (abs({value}) >= 0.001 AND abs({value}) < 1e7) THEN {value}::VARCHAR
      ELSE regexp_replace({shortest}, 'E\+?(-?)0*', 'E\1') END"""
