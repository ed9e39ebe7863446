"""Jobs that compute average edge length, either directly or by merging per-batch partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homeward.operators.averages import (
    avg_out_edge_length,
    merge_summaries,
    summarise_lengths,
)
from homeward.plans.intake import accept_edge_files
from homeward.runtime.lineage import frees_tables, save_table, store
from homeward.runtime.skew import skew_join
from homeward.sources.versioned import VersionedTable

BATCH_SUMMARY_SCHEMA = "batch_id long, node long, total_length double, edge_count long"


@frees_tables
def run_edge_averages(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Read the edge files under ``source``; write ``(node, avg_length)`` to ``out/averages`` and return it."""
    return save_table(
        avg_out_edge_length(accept_edge_files(spark, source, out)), f"{out}/averages"
    )


class BatchSummaries:
    """Total length and edge count per batch and node, so averages can be computed without rereading the edges."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, BATCH_SUMMARY_SCHEMA)

    @frees_tables
    def add(self, edges: DataFrame) -> None:
        """Aggregate and store complete batches of valid edges, skipping any ``batch_id`` that is already stored."""
        if self._table.versions():
            existing_batch_ids = store(
                self._table.read_all().select("batch_id").distinct()
            )
            edges = skew_join(edges, existing_batch_ids, ["batch_id"], "left_anti")
        self._table.write(summarise_lengths(edges, "batch_id"))

    def averages(self) -> DataFrame:
        """Return ``(node, total_length, edge_count, batches, avg_length)`` across all batches."""
        return merge_summaries(self._table.read_all())
