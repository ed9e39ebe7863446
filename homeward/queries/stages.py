"""Queries for individual rounds and steps of a search for the main target. Negative-weight edges are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homeward.functions.text import format_route
from homeward.operators import steps
from homeward.operators.edges import finite_edges
from homeward.operators.propagation import ROUNDS_PER_PASS
from homeward.operators.search import hop_limited_paths
from homeward.plans.stored_search import StoredSearch
from homeward.queries.sql_parts import ROUTE_TEXT_SQL, WITH_NETWORK, build_routes_cte
from homeward.runtime.folders import new_scratch_path
from homeward.sources.tables import ParquetTables

# The round after which a search is stopped or inspected.
PAUSE_ROUND = 3
RELAX_ROUNDS = 5

_WITH_PAUSED_SEARCH = f"""{WITH_NETWORK}, {build_routes_cte("paused", "finite", max_hops=PAUSE_ROUND)},
candidates AS (
  SELECT e.src AS node, f.dist + e.weight AS dist, f.node AS next_hop, list_prepend(e.src, f.path) AS path
  FROM paused f JOIN finite e ON e.dst = f.node WHERE f.hops = {PAUSE_ROUND}),
chosen AS (
  SELECT *, count(*) OVER (PARTITION BY node) AS offers FROM candidates
  QUALIFY row_number() OVER (PARTITION BY node ORDER BY dist, next_hop) = 1)"""


def _build_state_sql(num_rounds: int) -> str:
    return f"""{WITH_NETWORK}, {build_routes_cte("best", "finite", max_hops=num_rounds)}
SELECT node, dist, {ROUTE_TEXT_SQL} AS path, coalesce(hops = {num_rounds}, false) AS active
FROM best FULL JOIN (SELECT DISTINCT dst AS node FROM finite) USING (node)"""


def search_round_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a search that snapshots its full state every round and return each round's distance updates."""
    tables = ParquetTables(spark, data_dir)
    search = StoredSearch(
        spark, new_scratch_path(spark, "search"), tables.main_target()
    )
    search.prepare(finite_edges(tables.edges))
    search.run()
    return search.improvements()


SEARCH_ROUND_SNAPSHOTS_SQL = f"""{WITH_NETWORK}, {build_routes_cte("best", "finite")}
SELECT step.round AS round, node, step.dist AS dist, step.next_hop AS next_hop
FROM (SELECT node, unnest(history) AS step FROM best)"""


def resume_stopped_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a search after round 3, resume it from its saved state and return the final routes."""
    tables = ParquetTables(spark, data_dir)
    search_dir = new_scratch_path(spark, "search")
    target = tables.main_target()
    stopped_search = StoredSearch(spark, search_dir, target)
    stopped_search.prepare(finite_edges(tables.edges))
    stopped_search.run(stop_after=PAUSE_ROUND)

    resumed_search = StoredSearch(spark, search_dir, target)
    distances_at_stop = resumed_search.state().selectExpr(
        "node", "dist AS dist_at_stop"
    )
    resumed_search.run(save_every=ROUNDS_PER_PASS)
    return _format_path_column(
        steps.reachable(resumed_search.state()).drop("active")
    ).join(distances_at_stop, "node", "left")


RESUME_STOPPED_SEARCH_SQL = f"""{_WITH_PAUSED_SEARCH}, {build_routes_cte("best", "finite")}
SELECT node, b.dist, array_to_string(b.path, '->') AS path, p.dist AS dist_at_stop
FROM best b LEFT JOIN paused p USING (node)"""


def update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes whose distance improves in each round."""
    tables = ParquetTables(spark, data_dir)
    return steps.update_counts(finite_edges(tables.edges), tables.main_target())


UPDATE_COUNTS_SQL = f"""
SELECT round, count(*) AS updates FROM ({SEARCH_ROUND_SNAPSHOTS_SQL}) WHERE round > 0 GROUP BY round"""


def search_round_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's candidate count and best candidate in round 4, and whether it improves the distance."""
    tables = ParquetTables(spark, data_dir)
    edges = finite_edges(tables.edges)
    return steps.compute_round_candidates(
        hop_limited_paths(edges, tables.main_target(), PAUSE_ROUND), edges
    )


SEARCH_ROUND_OFFERS_SQL = f"""{_WITH_PAUSED_SEARCH}
SELECT node, offers, c.dist AS best_offer, next_hop, p.dist AS old_dist, coalesce(c.dist < p.dist, true) AS improved
FROM chosen c LEFT JOIN paused p USING (node)"""


def init_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial search state, before the first round."""
    tables = ParquetTables(spark, data_dir)
    return _format_path_column(
        steps.init_distances(finite_edges(tables.edges), tables.main_target())
    )


INIT_DISTANCES_SQL = _build_state_sql(0)


def relax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full search state after round 5, including unreached nodes."""
    state, _ = _run_search_rounds(spark, data_dir, RELAX_ROUNDS)
    return _format_path_column(state)


RELAX_SQL = _build_state_sql(RELAX_ROUNDS)


def reachable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes that have a route after round 3."""
    state, _ = _run_search_rounds(spark, data_dir, PAUSE_ROUND)
    return _format_path_column(steps.reachable(state))


REACHABLE_SQL = (
    f"SELECT * FROM ({_build_state_sql(PAUSE_ROUND)}) WHERE dist IS NOT NULL"
)


def frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes whose distance improved in round 3."""
    state, _ = _run_search_rounds(spark, data_dir, PAUSE_ROUND)
    return _format_path_column(steps.frontier(state))


FRONTIER_SQL = f"SELECT * FROM ({_build_state_sql(PAUSE_ROUND)}) WHERE active"


def expand_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate routes generated in round 4."""
    state, edges = _run_search_rounds(spark, data_dir, PAUSE_ROUND)
    return _format_path_column(steps.expand_frontier(steps.frontier(state), edges))


EXPAND_FRONTIER_SQL = f"{_WITH_PAUSED_SEARCH} SELECT node, dist, next_hop, {ROUTE_TEXT_SQL} AS path FROM candidates"


def best_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's best candidate in round 4, with its route."""
    state, edges = _run_search_rounds(spark, data_dir, PAUSE_ROUND)
    return _format_path_column(
        steps.best_candidates(steps.expand_frontier(steps.frontier(state), edges))
    )


BEST_CANDIDATES_SQL = f"{_WITH_PAUSED_SEARCH} SELECT node, dist, next_hop, {ROUTE_TEXT_SQL} AS path, offers FROM chosen"


def merge_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full search state after merging in the best candidates from round 4."""
    state, edges = _run_search_rounds(spark, data_dir, PAUSE_ROUND)
    candidates = steps.best_candidates(
        steps.expand_frontier(steps.frontier(state), edges)
    )
    return _format_path_column(steps.merge_distances(state, candidates))


MERGE_DISTANCES_SQL = _build_state_sql(PAUSE_ROUND + 1)


def _run_search_rounds(
    spark: SparkSession, data_dir: str, num_rounds: int
) -> tuple[DataFrame, DataFrame]:
    """Run ``num_rounds`` relaxation rounds and return the resulting state and the edges searched."""
    tables = ParquetTables(spark, data_dir)
    edges = finite_edges(tables.edges)
    return (
        steps.relax(
            steps.init_distances(edges, tables.main_target()), edges, num_rounds
        ),
        edges,
    )


def _format_path_column(df: DataFrame) -> DataFrame:
    return df.withColumn("path", format_route("path"))
