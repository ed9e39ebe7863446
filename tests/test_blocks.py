"""Tests that block search matches the join-based search, shuffles less and cleans up intermediate data."""

from __future__ import annotations

from homeward.operators import side_by_side
from homeward.operators.blocks import BlockSearch, explode_targets
from homeward.runtime.lineage import literal_table
from homeward.runtime.skew import apply_bloom_filter
from homeward.streaming.requests import RouteLookupJob
from tests.comparison import rows_of
from tests.networks import edge_table, node_table, parse, random_network, street_grid
from tests.test_large_searches import list_checkpoint_files, measure_shuffled_rows

DECIMAL_WEIGHTS = (0.0, 0.1, 0.2, 0.3, 0.7)
# Node 51's distance improves by so little that the change is lost to floating-point rounding at node 53.
ROUNDING_EDGE_CASE = parse(
    "51 0 0.30000000000000004; 51 52 0.15; 52 0 0.15; 53 51 1000; 54 53 1"
)
MIXED_NETWORK = (
    random_network(8, nodes=20, edges=30, weights=DECIMAL_WEIGHTS)
    + street_grid(4, weights=DECIMAL_WEIGHTS)
    + ROUNDING_EDGE_CASE
)
# Many nodes that reach each of eight targets through a single hub.
HUB_NETWORK = [(node, 50, float(node)) for node in range(100, 400)] + [
    (50, target, 1.0 + target) for target in range(8)
]


def test_block_search_matches_join_search_and_retains_only_the_result(spark, request):
    edges = edge_table(spark, MIXED_NETWORK)
    targets = node_table(spark, [0, 5, 99])
    expected = rows_of(side_by_side.build_route_trees(edges, targets))
    request.getfixturevalue("in_blocks")
    checkpoints_before = list_checkpoint_files(spark)
    num_cached_before = len(spark._jsc.getPersistentRDDs())
    trees = side_by_side.build_route_trees(edges, targets)
    assert rows_of(trees) == expected
    assert len(list_checkpoint_files(spark) - checkpoints_before) == 1
    assert len(spark._jsc.getPersistentRDDs()) <= num_cached_before


def test_handles_empty_blocks_and_distance_overflow(spark):
    max_long = 2**63 - 1
    edges = edge_table(
        spark, [(-1, max_long, 1e308), (max_long, 0, 1e308), (max_long, 7, 1.0)]
    )
    result_df = explode_targets(BlockSearch(edges, 7).with_next_hops([0]), "next_hop")
    assert rows_of(result_df) == [
        (-1, 0, float("inf"), max_long),
        (0, 0, 0.0, None),
        (max_long, 0, 1e308, 0),
    ]


def test_falls_back_to_joins_for_invalid_edges_or_high_out_degree(
    spark, in_blocks, salted
):
    for edges in (
        [(1, 0, -1.0)],
        [(1, 0, None)],
        [(1, None, 1.0)],
        [(0, node, 1.0) for node in range(50)],
    ):
        assert BlockSearch.prepare(edge_table(spark, edges)) is None
    assert BlockSearch.prepare(
        edge_table(spark, [(node, 0, 1.0) for node in range(50)])
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    matched_ids = {
        row.id
        for row in apply_bloom_filter(
            spark.range(20_000), spark.range(0, 20_000, 100)
        ).collect()
    }
    assert set(range(0, 20_000, 100)) <= matched_ids and len(matched_ids) < 1_000


def test_routes_are_stored_without_shuffling_a_row_per_target(
    spark, in_blocks, tmp_path
):
    job = RouteLookupJob(spark, f"{tmp_path}/job")
    _, shuffled_rows = measure_shuffled_rows(
        spark,
        lambda: job.store_routes(
            edge_table(spark, HUB_NETWORK), node_table(spark, range(8))
        ),
    )
    assert sum(shuffled_rows) < 3 * len(HUB_NETWORK)
    literal_table(spark, [(1, 100, 7), (2, 3, 3), (3, 3, 4)], job.schema).write.parquet(
        f"{tmp_path}/inbox"
    )
    job.catch_up(f"{tmp_path}/inbox", partitions=2)
    assert rows_of(job.read()) == [(1, 100, 7, 108.0, 50), (2, 3, 3, 0.0, None)]
    assert rows_of(job.unanswered()) == [(3, 3, 4)]
