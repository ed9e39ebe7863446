"""Tests that a change feed too large to broadcast shuffles only the edges it may affect."""

from __future__ import annotations

import pytest

from homeward.operators.changes import apply_changes, changed_links
from homeward.runtime import skew
from homeward.runtime.settings import overriding
from tests.comparison import rows_of
from tests.test_large_searches import measure_shuffled_rows

EDGES, EVERY = 40_000, 20
CHANGED_EDGE_IDS = range(0, EDGES, EVERY)
EXPECTED_MERGED_EDGES = [
    (n, n, -1, 2.0, n) if n in CHANGED_EDGE_IDS else (n, n, n + 1, 1.0, None)
    for n in range(EDGES)
]
LINKS = [(n, dst) for n in CHANGED_EDGE_IDS for dst in (-1, n + 1)]


@pytest.fixture
def feed(spark):
    """Yield a chain of edges and upserts that redirect some of them, with mismatched ``edge_id`` types (int and long)."""
    edges = spark.range(EDGES).selectExpr(
        "int(id) AS edge_id", "id AS src", "id + 1 AS dst", "1D AS weight"
    )
    changes = spark.range(0, EDGES, EVERY, 1).selectExpr(
        "id AS change_id",
        "id AS edge_id",
        "'upsert' AS op",
        "id AS src",
        "-1L AS dst",
        "2D AS weight",
        "timestamp_seconds(id) AS changed_at",
    )
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield edges, changes


@pytest.mark.parametrize(
    ("step", "expected"),
    [(apply_changes, EXPECTED_MERGED_EDGES), (changed_links, LINKS)],
)
def test_unchanged_edges_are_not_shuffled(spark, feed, step, expected):
    actual, shuffled_rows = measure_shuffled_rows(spark, lambda: rows_of(step(*feed)))
    assert actual == expected
    assert sum(shuffled_rows) < EDGES / 2


def test_saturated_bloom_filter_does_not_drop_false_positive_edges(feed, monkeypatch):
    monkeypatch.setattr(skew, "MAX_FILTER_WORDS", 50)
    assert rows_of(apply_changes(*feed)) == EXPECTED_MERGED_EDGES
    assert rows_of(changed_links(*feed)) == LINKS
