from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homeward.llm import queries, top_k
from homeward.llm.block_index import NO_SCORE, BlockIndex, select_exact_dtype
from homeward.llm.top_k import VectorIndex
from homeward.runtime.lineage import literal_table
from tests.comparison import get_executed_plan, rows_of
from tests.llm.corpora import read_sample_rows, with_clashing_columns, write_corpus

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(
    query_rows: list[tuple], rows: list[tuple], k: int, skip_own: bool = True
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        candidates = list(rows)
        if skip_own:
            candidates.remove((query_id, query))
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def empty_top_k(num_queries: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    return np.zeros((num_queries, k), int), np.full((num_queries, k), NO_SCORE)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.lists(st.integers(-2, 2), min_size=3, max_size=3), min_size=1, max_size=60
    ),
    scale=st.sampled_from([1, 10_001, 700_000_001]),
    k=st.integers(1, 7),
    block_size=st.integers(1, 5),
    shards=st.integers(1, 3),
)
def test_index_matches_brute_force(rows, scale, k, block_size, shards):
    ids = np.arange(len(rows)) * 37 % 41 - 20
    vectors = np.array(rows) * scale
    best_ids, scores = empty_top_k(len(rows), k)
    for shard in np.array_split(np.arange(len(rows)), min(shards, len(rows))):
        index_row = BlockIndex.build(ids[shard], vectors[shard], block_size).to_row()
        BlockIndex.from_row(index_row).improve(vectors, best_ids, scores)
    actual = [
        (ids[q], rank + 1, best_ids[q, rank], scores[q, rank])
        for q, rank in np.argwhere(scores != NO_SCORE)
    ]
    vector_rows = list(zip(ids.tolist(), vectors.tolist()))
    assert sorted(actual) == reference_top_k(
        vector_rows, vector_rows, k, skip_own=False
    )


@pytest.mark.parametrize("spread", [0, 3])
def test_prunes_most_blocks_for_clustered_vectors(spread):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(0, 50, (40, 32))[rng.integers(0, 40, 8000)]
        + rng.normal(0, spread, (8000, 32))
    ).round()
    index = BlockIndex.build(np.arange(8000), vectors, 16)
    assert (
        index.improve(vectors[:100], *empty_top_k(100, 6)) < 0.15 * 100 * index.blocks
    )


def test_rejects_scores_that_overflow_int64():
    with pytest.raises(OverflowError):
        select_exact_dtype(np.array([[2**32]]), np.array([[2**31]]))


def test_query_matches_brute_force(spark, data_dir, tmp_path):
    sample = [row[:2] for row in read_sample_rows(data_dir, "embeddings")]
    valid_rows = (
        sample
        + [(5000 + 25 * n, sample[0][1]) for n in range(9)]
        + [(-50, [-0.001, 3.0]), (6000, [])]
    )
    invalid_rows = [
        (7000, None),
        (7050, [1.0, None]),
        (7100, [math.nan]),
        (7150, [9.0, -math.inf]),
        (None, [9.0] * 64),
    ]
    valid_rows += valid_rows[:3] + [(-50, [9.0, 1.0])]
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    result_df = queries.nearest_vectors(
        spark, write_corpus(spark, tmp_path, embeddings=valid_rows + invalid_rows)
    )
    assert rows_of(result_df) == reference_top_k(
        [row for row in vectors if row[0] % 50 == 0], vectors, 5
    )


def test_batched_search_does_not_shuffle_stored_index(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_COMPONENTS", 24)
    monkeypatch.setattr(top_k, "BATCH_COMPONENTS", 400)
    scan_dfs, original_hits = [], top_k._hits
    monkeypatch.setattr(
        top_k,
        "_hits",
        lambda *args: scan_dfs.append(original_hits(*args)) or scan_dfs[-1],
    )
    vectors = list(
        enumerate(np.random.default_rng(1).integers(-3, 4, (300, 4)).tolist())
    )
    vectors_df = with_clashing_columns(literal_table(spark, vectors, VECTORS_SCHEMA))
    VectorIndex.build(vectors_df, str(tmp_path / "index"), block_size=2)
    result_df = VectorIndex.open(spark, str(tmp_path / "index")).search(vectors_df, 3)
    assert rows_of(result_df) == reference_top_k(vectors, vectors, 3, skip_own=False)
    assert len(scan_dfs) == 6 and not any(
        "Exchange" in get_executed_plan(scan_df) for scan_df in scan_dfs
    )


def test_fewer_candidates_than_k(spark):
    vectors_df = literal_table(spark, [(1, [2]), (2, [-3])], VECTORS_SCHEMA)
    assert rows_of(top_k.top_k(vectors_df, vectors_df, 5, skip_own=True)) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]


def test_rows_with_duplicate_ids_are_all_candidates(spark):
    vectors_df = literal_table(
        spark, [(0, [1, 1]), (1, [1, 1]), (1, [9, 9]), (2, [3, 3])], VECTORS_SCHEMA
    )
    result_df = top_k.top_k(
        vectors_df.filter("vec_id = 0"), vectors_df, 5, skip_own=True
    )
    assert rows_of(result_df) == [(0, 1, 1, 18), (0, 2, 2, 6), (0, 3, 1, 2)]
