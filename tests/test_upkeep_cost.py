"""Incremental updates must stay cheap, skewed keys must be distributed, and storage must stay bounded."""

from __future__ import annotations

import os

import pytest

from homeward.operators import ripples
from homeward.operators.changes import repair_distances
from homeward.operators.propagation import Network
from homeward.runtime import skew
from homeward.runtime.folders import get_checkpoint_root
from homeward.runtime.lineage import literal_table
from homeward.streaming.network import IncrementalDistances
from homeward.streaming.requests import RouteLookupJob
from tests import brute_force
from tests.comparison import get_executed_plan, rows_of
from tests.networks import edge_table, node_table, street_grid

GRID_SIZE = 60
CORNER_NODE = GRID_SIZE * GRID_SIZE - 1


@pytest.fixture
def offering(monkeypatch):
    """Record the nodes whose incoming edges are read. Building a full ``Network`` fails the test."""
    nodes = set()

    def spy_with_keys(df, key_col, keys_df):
        matched_df = skew.with_keys(df, key_col, keys_df)
        if key_col == "dst":
            assert "Exchange" not in get_executed_plan(matched_df)
            nodes.update(key for (key,) in keys_df.collect())
        return matched_df

    monkeypatch.setattr(ripples, "with_keys", spy_with_keys)
    monkeypatch.setattr(ripples, "EDGES_PER_ACTIVE_NODE", 200)
    monkeypatch.setattr(ripples, "Network", None)
    return nodes


def test_repair_visits_only_the_neighbourhood_of_a_removed_edge(spark, offering):
    old_edges = street_grid(GRID_SIZE)
    routes = brute_force.routes_by_round(old_edges, 0)[-1]
    removed_edge = tuple(routes[CORNER_NODE][1][2:4])
    new_edges = [edge for edge in old_edges if edge[:2] != removed_edge]
    labels = [(node, dist, [*path, None][1]) for node, (dist, path) in routes.items()]
    stored_df = literal_table(spark, labels, "node long, dist double, next_hop long")
    repaired_df = repair_distances(
        stored_df,
        edge_table(spark, new_edges),
        literal_table(spark, [removed_edge], "src long, dst long"),
    )
    assert dict(rows_of(repaired_df.drop("next_hop"))) == brute_force.distances(
        new_edges, 0
    )
    assert 0 < len(offering) < 30


def test_small_batch_avoids_shuffling_existing_edges_and_writes_only_improved_distances(
    spark, tmp_path, offering
):
    edges = street_grid(GRID_SIZE)
    job = IncrementalDistances(spark, str(tmp_path), 0)
    distances = brute_force.distances(edges, 0)
    job._edges.upsert(edge_table(spark, edges), 0)
    job._distances.upsert(
        literal_table(
            spark,
            [row for row in distances.items() if row[0]],
            "node long, dist double",
        ),
        0,
    )
    added_edges = [
        (CORNER_NODE - 1, 0, distances[CORNER_NODE - 1] - 20),
        (9000, CORNER_NODE, 1.0),
        (5, 0, 1e6),
    ]
    job.store_batch(edge_table(spark, added_edges), 1)
    assert dict(rows_of(job.read())) == brute_force.distances(edges + added_edges, 0)
    assert 0 < len(offering) < 30
    assert spark.read.parquet(
        f"{tmp_path}/distances-to-0/batches=00000001-*"
    ).count() == len(offering)


def test_reply_directory_count_stays_bounded_after_twenty_batches(spark, tmp_path):
    job = RouteLookupJob(spark, f"{tmp_path}/job")
    checkpoint_root = get_checkpoint_root(spark).removeprefix("file:")
    job.store_routes(edge_table(spark, "2 1 1; 1 0 1"), node_table(spark, [0]))
    requests_df = literal_table(
        spark, [(request_id, 2, 0) for request_id in range(20)], job.schema
    )
    requests_df.write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/inbox")
    job.catch_up(f"{tmp_path}/inbox", files_per_batch=1, partitions=2)
    assert rows_of(job.read()) == [
        (request_id, 2, 0, 2.0, 1) for request_id in range(20)
    ]
    assert len(os.listdir(tmp_path / "job" / "replies")) <= 6
    assert not [
        name for name in os.listdir(checkpoint_root) if name.startswith("table-")
    ]


@pytest.mark.parametrize("most_listed", [1, 10])
def test_split_by_keys_gives_same_result_with_filter_and_join(
    spark, monkeypatch, most_listed
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", most_listed)
    df = node_table(spark, [None, -(2**63), 1, 1, 2])
    splits = skew.split_by_keys(df, "node", node_table(spark, [None, -(2**63), 1]))
    assert list(map(rows_of, splits)) == [[(-(2**63),), (1,), (1,)], [(None,), (2,)]]
