"""A resumable search whose three stages run as separate jobs: prepare, search, report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from homeward.errors import NotConvergedError, WrongTargetError
from homeward.functions.routes import second_node
from homeward.operators.edges import select_edge_columns
from homeward.operators.propagation import Network
from homeward.operators.search import WITH_ROUTE, checked_passes
from homeward.operators.steps import frontier, init_distances, reachable
from homeward.sources.reports import write_paths
from homeward.sources.versioned import VersionedTable

INCOMING_EDGES_SCHEMA = "dst long, src long, weight double"
SAVED_STATE_SCHEMA = (
    "node long, dist double, path array<long>, active boolean, round int, target long"
)


class StoredSearch:
    """The edges and checkpointed rounds of a single-target search, stored under ``path``.

    Any process can open the directory and resume from the last fully written round.
    Opening a directory that was prepared for another target raises :class:`WrongTargetError`.
    """

    def __init__(self, spark: SparkSession, path: str, target: int):
        self._path = path
        self._target = target
        self._edges = VersionedTable(
            spark, f"{path}/incoming_edges", INCOMING_EDGES_SCHEMA
        )
        self._rounds = VersionedTable(spark, f"{path}/rounds", SAVED_STATE_SCHEMA)
        saved_row = self._rounds.read().select("target").first()
        if saved_row is not None and saved_row.target != target:
            raise WrongTargetError(
                f"{path} holds a search for node {saved_row.target}, not {target}"
            )

    def prepare(self, edges: DataFrame) -> None:
        """Store the incoming edges and save the initial state as round 0."""
        if self._rounds.versions():
            raise FileExistsError(f"{self._path} holds a search already")
        stored_edges = self._edges.write(
            select_edge_columns(edges).sortWithinPartitions("dst", "src")
        )
        self._save(init_distances(stored_edges, self._target), 0)

    def run(self, stop_after: int | None = None, save_every: int = 1) -> bool:
        """Resume the search, up to round ``stop_after`` at most, and return whether it has converged.

        The full state is checkpointed every ``save_every`` rounds and at the end.
        """
        completed_rounds = self.last_round()
        converged = self.has_converged()
        if converged or (stop_after is not None and stop_after <= completed_rounds):
            return converged
        remaining_rounds = None if stop_after is None else stop_after - completed_rounds
        with Network(self.edges(), signed=True) as network:
            for progress in checked_passes(
                network, self.state(), WITH_ROUTE, remaining_rounds, save_every
            ):
                self._save(progress.labels, completed_rounds + progress.rounds)
        return not progress.active

    def write_report(self, output_dir: str) -> str:
        """Write the report using only the saved state, and return its directory."""
        if not self.has_converged():
            raise NotConvergedError(
                f"the search in {self._path} stopped at round {self.last_round()}"
            )
        return write_paths(reachable(self.state()), output_dir, self._target)

    def edges(self) -> DataFrame:
        return self._edges.read()

    def last_round(self) -> int:
        latest = self._rounds.latest()
        if latest is None:
            raise FileNotFoundError(f"no search has been prepared in {self._path}")
        return latest

    def has_converged(self) -> bool:
        return frontier(self.state()).isEmpty()

    def state(self, after_round: int | None = None) -> DataFrame:
        """Return ``(node, dist, path, active)`` after a saved round, by default the latest."""
        return self._rounds.read(
            self.last_round() if after_round is None else after_round
        ).drop("round", "target")

    def improvements(self) -> DataFrame:
        """Return ``(round, node, dist, next_hop)`` for every node that improved in a saved round."""
        improved_nodes = frontier(self._rounds.read_all())
        return improved_nodes.select(
            "round", "node", "dist", second_node("path").alias("next_hop")
        )

    def _save(self, state: DataFrame, round_number: int) -> None:
        metadata_columns = {
            "round": lit(round_number),
            "target": lit(self._target).cast("long"),
        }
        self._rounds.write(state.withColumns(metadata_columns), round_number)
