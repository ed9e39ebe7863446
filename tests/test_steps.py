from __future__ import annotations

from homeward import (
    best_candidates,
    expand_frontier,
    frontier,
    init_distances,
    merge_distances,
    reachable,
    relax,
    update_counts,
)
from homeward.runtime.lineage import pin
from tests.comparison import rows_of
from tests.networks import FIVE_NODES, edge_table

TARGET_ROW = (0, 0.0, [0], False)
STATES = [
    [(0, 0.0, [0], True), *[(node, None, None, False) for node in (1, 2, 3, 4)]],
    [
        TARGET_ROW,
        (1, None, None, False),
        (2, 5.0, [2, 0], True),
        (3, None, None, False),
        (4, 2.0, [4, 0], True),
    ],
    [
        TARGET_ROW,
        (1, 8.0, [1, 2, 0], True),
        (2, 4.0, [2, 4, 0], True),
        (3, 6.0, [3, 4, 0], True),
        (4, 2.0, [4, 0], False),
    ],
    [
        TARGET_ROW,
        (1, 7.0, [1, 2, 4, 0], True),
        (2, 4.0, [2, 4, 0], False),
        (3, 6.0, [3, 4, 0], False),
        (4, 2.0, [4, 0], False),
    ],
]


def test_single_steps_produce_expected_states(spark):
    edges_df = edge_table(spark, FIVE_NODES)
    state_df = init_distances(edges_df, 0)
    for expected in STATES:
        assert rows_of(state_df) == expected
        state_df = pin(
            merge_distances(
                state_df, best_candidates(expand_frontier(frontier(state_df), edges_df))
            )
        )
    assert frontier(state_df).isEmpty()


def test_relax_produces_expected_states(spark):
    edges_df = edge_table(spark, FIVE_NODES)
    for num_rounds, expected in enumerate(STATES):
        assert (
            rows_of(relax(init_distances(edges_df, 0), edges_df, num_rounds))
            == expected
        )


def test_frontier_and_reachable_filter_rows(spark):
    edges_df = edge_table(spark, FIVE_NODES)
    state_df = relax(init_distances(edges_df, 0), edges_df)
    assert rows_of(frontier(state_df).select("node")) == [(2,), (4,)]
    assert rows_of(reachable(state_df).select("node")) == [(0,), (2,), (4,)]


def test_merge_keeps_existing_route_on_tie_and_inserts_new_nodes(spark):
    edges_df = edge_table(spark, "1 0 2; 2 0 1; 1 2 1; 9 2 4; 0 1 1")
    state_df = relax(init_distances(edges_df, 0), edges_df)
    merged_df = merge_distances(
        state_df, best_candidates(expand_frontier(frontier(state_df), edges_df))
    )
    assert rows_of(merged_df) == [
        TARGET_ROW,
        (1, 2.0, [1, 0], False),
        (2, 1.0, [2, 0], False),
        (9, 5.0, [9, 2, 0], True),
    ]


def test_update_counts_end_at_last_round_with_changes(spark):
    assert rows_of(update_counts(edge_table(spark, FIVE_NODES), 0)) == [
        (1, 2),
        (2, 3),
        (3, 1),
    ]
    assert rows_of(update_counts(edge_table(spark, FIVE_NODES), 99)) == []
