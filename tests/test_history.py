from __future__ import annotations

from datetime import datetime, timezone

import pytest

from homeward.operators.changes import apply_changes
from homeward.plans.edge_history import EdgeHistory
from homeward.runtime.lineage import literal_table
from homeward.sources.tables import EDGE_CHANGES, EDGES
from tests.comparison import rows_of


def day(number: int) -> datetime:
    return datetime(2024, 3, number, tzinfo=timezone.utc)


@pytest.fixture
def feed(spark):
    def make_changes(*rows):
        """Build a change feed for edge 1 from ``(change_id, op, weight, day)`` tuples."""
        full_rows = [
            (change_id, 1, op, 5, 6, weight, day(change_day), day(30))
            for change_id, op, weight, change_day in rows
        ]
        return literal_table(spark, full_rows, EDGE_CHANGES)

    return make_changes


def test_late_changes_correct_validity_periods_and_reload_is_idempotent(
    spark, tmp_path, feed
):
    edges = literal_table(spark, [(1, 5, 6, 1.0, 1)] * 2 + [(2, 6, 5, 2.0, 1)], EDGES)
    early_changes = feed(
        (10, "upsert", 3.0, 5), (11, "delete", None, 9), (12, "upsert", 4.0, 20)
    )
    late_changes = feed(
        (13, "upsert", 7.0, 7),
        (9, "upsert", 8.0, 9),
        (14, "delete", None, 5),
        (15, "UPSERT", 9.0, 1),
    )
    history = EdgeHistory(spark, str(tmp_path))
    history.build(edges)
    assert history.apply(early_changes) == 4
    history = EdgeHistory(spark, str(tmp_path))
    assert (history.apply(late_changes), history.apply(early_changes)) == (3, 0)
    assert rows_of(history.read().drop("src", "dst")) == [
        *[(1, None, 1.0, None, day(5), "delete")] * 2,
        (1, 12, 4.0, day(20), None, None),
        (1, 13, 7.0, day(7), day(9), "delete"),
        (2, None, 2.0, None, None, None),
    ]
    for as_of in map(day, (4, 7, 9)):
        changes_to_date = early_changes.union(late_changes).filter(
            f"unix_seconds(changed_at) <= {as_of.timestamp()}"
        )
        assert rows_of(history.edges_at(as_of)) == rows_of(
            apply_changes(edges, changes_to_date).drop("change_id")
        )
