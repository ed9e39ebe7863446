"""Large searches must minimize shuffling and release disk space they no longer need."""

from __future__ import annotations

import os
import uuid

import pytest

from homeward import NegativeCycleError
from homeward.operators import propagation, search, side_by_side
from homeward.operators.estimates import approx_reach_counts
from homeward.operators.pagerank import node_pagerank
from homeward.operators.route_trees import tied_route_counts
from homeward.runtime.folders import get_checkpoint_root
from tests import brute_force
from tests.comparison import rows_of
from tests.networks import edge_table, node_table, random_network, street_grid


@pytest.fixture
def large(monkeypatch):
    """Force the large-network code path regardless of input size."""
    monkeypatch.setattr(propagation, "LARGE_CROSSINGS", 0, raising=False)


def get_active_shuffle_ids(spark) -> set[int]:
    shuffle_ids = (
        spark._jsc.sc().env().mapOutputTracker().shuffleStatuses().keys().mkString(" ")
    )
    return set(map(int, shuffle_ids.split()))


def list_checkpoint_files(spark) -> set[str]:
    return set(os.listdir(get_checkpoint_root(spark).removeprefix("file:")))


def measure_shuffled_rows(spark, job) -> tuple:
    """Run ``job`` and return its result and the shuffle write record count of each stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = spark._jsc.sc().statusStore()
    stages = {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stages = [stage for stage in stages if tracker.getStageInfo(stage)]
    return result, [
        status_store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in tracked_stages
    ]


def test_unchanged_labels_are_not_shuffled(spark, large):
    edges = [(node, 0, 1.0) for node in range(100, 400)] + [
        (node + 1, node, 1.0) for node in range(10)
    ]
    result_df, shuffle_counts = measure_shuffled_rows(
        spark, lambda: search.shortest_distances(edge_table(spark, edges), 0)
    )
    assert dict(rows_of(result_df)) == brute_force.distances(edges, 0)
    assert len(edges) < sum(shuffle_counts) < 3 * len(edges)


@pytest.mark.parametrize("rule", [search.DISTANCE, search.WITH_ROUTE])
def test_passes_release_shuffle_files_checkpoints_and_caches(spark, large, rule):
    old_shuffles = get_active_shuffle_ids(spark)
    old_files = list_checkpoint_files(spark)
    old_rdd_count = len(spark._jsc.getPersistentRDDs())
    edges = [(node + 1, node, 1.0) for node in range(10)]
    seed_df = search.build_seed_labels(node_table(spark, [0]))
    with propagation.Network(edge_table(spark, edges)) as network:
        for progress in propagation.iterate_passes(network, seed_df, rule):
            assert len(get_active_shuffle_ids(spark) - old_shuffles) <= 4
            assert len(list_checkpoint_files(spark) - old_files) == 1
    assert dict(
        rows_of(progress.final_labels().select("node", "dist"))
    ) == brute_force.distances(edges, 0)
    assert len(spark._jsc.getPersistentRDDs()) <= old_rdd_count


def test_large_search_with_skew_and_inactive_labels_finds_all_distances(
    spark, large, salted, monkeypatch
):
    monkeypatch.setattr(propagation, "MIN_RESTING_LABELS", 1)
    monkeypatch.setattr(propagation, "MAX_ACTIVE_SHARE", 1.0)
    edges = street_grid(5) + [(node, 5, 90.0) for node in range(25)]
    targets = [0, 24, 99]
    result_df = side_by_side.distances_to_targets(
        edge_table(spark, edges), node_table(spark, targets)
    )
    assert rows_of(result_df) == sorted(
        (node, target, dist)
        for target in targets
        for node, dist in brute_force.distances(edges, target).items()
    )


def test_large_and_small_searches_agree_on_tie_breaks_and_tie_counts(spark, request):
    edges_df = edge_table(spark, street_grid(3, weights=(1.0,)) + [(8, 4, 2.0)])
    expected = rows_of(tied_route_counts(edges_df, 0)), rows_of(
        search.search(edges_df, 0, search.WITH_NEXT_HOP)
    )
    request.getfixturevalue("large")
    assert (
        rows_of(tied_route_counts(edges_df, 0)),
        rows_of(search.search(edges_df, 0, search.WITH_NEXT_HOP)),
    ) == expected


def test_sketch_shuffle_stays_bounded_with_a_hot_key(spark, salted):
    edges = [(node, node + 1, 1.0) for node in range(300)] + [
        (-1, -node, 1.0) for node in range(2, 8)
    ]
    result, shuffle_counts = measure_shuffled_rows(
        spark, lambda: approx_reach_counts(edge_table(spark, edges)).collect()
    )
    assert dict(result) == {node: min(node + 1, 5) for node in range(301)} | {
        -1: 1
    } | dict.fromkeys(range(-7, -1), 2)
    assert len(edges) < sum(shuffle_counts) < 8 * len(edges)


def test_multi_target_next_hops_shuffle_at_most_one_row_per_edge(spark, large):
    edges = random_network(2, nodes=12, edges=90)
    targets = range(8)
    edges_df = edge_table(spark, edges)
    targets_df = node_table(spark, targets)
    trees_df, shuffle_counts = measure_shuffled_rows(
        spark, lambda: side_by_side.build_route_trees(edges_df, targets_df)
    )
    assert rows_of(trees_df) == sorted(
        (node, target, dist, [*path, None][1])
        for target in targets
        for node, (dist, path) in brute_force.routes_by_round(edges, target)[-1].items()
    )
    assert max(shuffle_counts) <= len(edges)


def test_routes_to_each_target_preserve_ties_caused_by_rounding(spark):
    edges_df = edge_table(
        spark, [(1, 0, 0.30000000000000004), (1, 2, 0.15), (2, 0, 0.15), (3, 1, 1000.0)]
    )
    routes_df = side_by_side.routes_to_each(edges_df, node_table(spark, [0]))
    assert rows_of(routes_df.select("node", "path")) == [
        (0, [0]),
        (1, [1, 2, 0]),
        (2, [2, 0]),
        (3, [3, 1, 0]),
    ]


def test_routes_to_each_target_raise_when_negative_cycle_reaches_a_target(spark):
    with pytest.raises(NegativeCycleError):
        side_by_side.routes_to_each(
            edge_table(spark, "1 0 1; 1 2 -2; 2 1 1; 8 9 1"), node_table(spark, [0, 9])
        )


def test_edges_per_task_stay_bounded_as_the_network_grows(spark, monkeypatch):
    monkeypatch.setattr(propagation, "MAX_EDGES_PER_TASK", 10_000, raising=False)
    for size in (50_000, 150_000):
        with propagation.Network(
            spark.range(size).selectExpr("id + 1 AS src", "id AS dst")
        ) as network:
            partition_sizes = rows_of(
                network.edges.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count()
            )
        assert sum(edge_count for _, edge_count in partition_sizes) == size
        assert max(edge_count for _, edge_count in partition_sizes) < 20_000


@pytest.mark.parametrize("max_columns", [1, 24])
def test_distances_can_be_filtered_to_requested_nodes(spark, monkeypatch, max_columns):
    monkeypatch.setattr(side_by_side, "MAX_COLUMNS", max_columns)
    edges_df = edge_table(spark, "3 2 1; 2 1 2; 1 0 4")
    requested_df = node_table(spark, [3, 3, 7, None])
    assert rows_of(
        side_by_side.distances_to_targets(
            edges_df, node_table(spark, [0, 1]), requested_df
        )
    ) == [(3, 0, 7), (3, 1, 3)]


def test_search_with_one_round_per_pass_shuffles_only_new_routes(spark, large):
    edges = [(node, 0, 1.0) for node in range(100, 400)] + [
        (node + 1, node, 1.0) for node in range(6)
    ]
    seed_df = search.build_seed_labels(node_table(spark, [0]))
    with propagation.Network(edge_table(spark, edges)) as network:
        rounds = propagation.iterate_passes(
            network, seed_df, search.WITH_ROUTE, rounds_per_pass=1
        )
        (*_, last_round), shuffle_counts = measure_shuffled_rows(
            spark, lambda: list(rounds)
        )
    assert rows_of(last_round.final_labels()) == brute_force.best_routes(edges, 0)
    assert len(edges) < sum(shuffle_counts) < 3 * len(edges)
