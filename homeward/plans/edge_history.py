"""Edge history with validity periods (SCD Type 2), maintained from a change feed.

When an edge has several changes at the same timestamp, the greatest ``change_id`` takes effect. An effective change
closes the previous version, and an upsert opens a new one. The result does not depend on arrival order or batching,
so a late-arriving or backdated change corrects periods that are already stored.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from homeward.operators.changes import (
    EDGE_VALUE_COLUMNS,
    REVISION_SCHEMA,
    latest_revisions,
    changes_to_revisions,
)
from homeward.runtime.lineage import frees_tables, store
from homeward.runtime.numbering import add_running_totals
from homeward.runtime.skew import skew_join, with_keys
from homeward.sources.versioned import CompactingTable, VersionedTable

_PERIOD_END_COLUMNS = ("valid_to", "ended_by")


class EdgeHistory:
    """A write-once initial snapshot of the edges, plus a table of the validity periods opened by changes.

    Deletes also have periods, because a later load may insert a change before one. The period before an edge's first
    change has a null start. Each load writes only the periods that it adds or modifies.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._first = VersionedTable(
            spark, f"{path}/first", "edge_id long, src long, dst long, weight double"
        )
        schema = f"load int, {REVISION_SCHEMA}, valid_to timestamp, ended_by string"
        self._periods = CompactingTable(
            spark, f"{path}/periods", schema, _keep_latest_load, sort_by=["edge_id"]
        )

    def build(self, edges: DataFrame) -> None:
        """Store ``edges``, including duplicates, as the initial snapshot that predates all changes."""
        self._first.write(edges)

    @frees_tables
    def apply(self, changes: DataFrame) -> int:
        """Merge a batch of changes and return the number of periods added or corrected."""
        revisions = changes_to_revisions(changes)
        affected_edge_ids = store(revisions.select("edge_id").distinct())
        existing_periods = store(
            with_keys(self._periods.read(), "edge_id", affected_edge_ids).drop("load")
        )
        all_revisions = (
            existing_periods.drop(*_PERIOD_END_COLUMNS)
            .unionByName(revisions)
            .unionByName(affected_edge_ids, allowMissingColumns=True)
        )
        changed_periods = store(
            _add_period_ends(all_revisions)
            .select(*existing_periods.columns)
            .exceptAll(existing_periods)
        )
        if count := changed_periods.count():
            self._periods.upsert(
                changed_periods.withColumn("load", lit(self._periods.batches()))
            )
        return count

    def read(self) -> DataFrame:
        """Return ``(edge_id, change_id, src, dst, weight, valid_from, valid_to, ended_by)``; ``valid_to`` is exclusive."""
        periods = self._periods.read().withColumnRenamed("changed_at", "valid_from")
        initial_period_ends = periods.filter("change_id IS NULL").select(
            "edge_id", *_PERIOD_END_COLUMNS
        )
        later_versions = periods.filter("NOT deleted").select(
            "edge_id",
            "change_id",
            *EDGE_VALUE_COLUMNS,
            "valid_from",
            *_PERIOD_END_COLUMNS,
        )
        initial_versions = skew_join(
            self._first.read(), initial_period_ends, ["edge_id"], "left"
        )
        return later_versions.unionByName(initial_versions, allowMissingColumns=True)

    def edges_at(self, as_of: datetime) -> DataFrame:
        """Return a point-in-time snapshot of the graph as ``(edge_id, src, dst, weight)``, ready to be searched."""
        is_outside_period = (col("valid_from") > as_of) | (col("valid_to") <= as_of)
        return (
            self.read()
            .filter(~is_outside_period.eqNullSafe(True))
            .select("edge_id", *EDGE_VALUE_COLUMNS)
        )


def _add_period_ends(revisions: DataFrame) -> DataFrame:
    """Return the effective revisions, each with the next one's timestamp and type. An edge may span many tasks."""
    effective_revisions = latest_revisions(
        revisions.withColumn("instant", col("changed_at")), "instant"
    ).drop("instant")
    numbered_revisions = store(
        add_running_totals(
            store(effective_revisions), ["edge_id"], ["changed_at"], place=lit(1)
        )
    )
    period_ends = numbered_revisions.selectExpr(
        "edge_id",
        "place - 1 AS place",
        "changed_at AS valid_to",
        "IF(deleted, 'delete', 'upsert') AS ended_by",
    )
    return numbered_revisions.join(period_ends, ["edge_id", "place"], "left")


def _keep_latest_load(periods: DataFrame) -> DataFrame:
    key_columns = ["edge_id", "changed_at"]
    latest = periods.groupBy(*key_columns).agg(
        F.max(struct(*periods.drop(*key_columns).columns)).alias("latest")
    )
    return latest.select(*key_columns, "latest.*")
