from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homeward.llm import jaccard, passages, prefix_signatures, rows, shingle_sets
from homeward.llm.jaccard import similar_groups, similar_pairs
from tests.comparison import sort_rows, rows_of
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    edge_case_texts,
    make_prose,
    read_sample_rows,
    with_clashing_columns,
)


def reference_shingles(text, size=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    } - {()}


def least(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def reference_similarity_join(docs, size=5, percent=80):
    """Return the expected near-duplicate groups and pairs using an all-pairs comparison."""
    shingles = {text or "": reference_shingles(text, size) for _, text, *_ in docs}
    min_doc_id = {
        text: least(row[0] for row in docs if (row[1] or "") == text)
        for text in shingles
    }
    group_by_text = {text: {text} for text in shingles}
    pairs = []
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        union_size = len(shingles[left]) + len(shingles[right]) - overlap
        if overlap and 100 * overlap >= percent * union_size:
            pairs.append(
                (*sorted([min_doc_id[left], min_doc_id[right]]), overlap, union_size)
            )
            group_by_text.update(
                dict.fromkeys(
                    merged := group_by_text[left] | group_by_text[right], merged
                )
            )
    groups = [
        (
            doc_id,
            len(shingles[text]),
            (
                least(map(min_doc_id.get, group_by_text[text]))
                if shingles[text]
                else doc_id
            ),
            min_doc_id[text],
        )
        for doc_id, text in ((row[0], row[1] or "") for row in docs)
    ]
    return sort_rows(groups), sort_rows(pairs)


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = [
            rng.choice(["zip", "zap", f"w{rng.random()}"])
        ]
    return " ".join(words)


def make_similar_texts():
    """Generate edit chains, texts near the similarity threshold, texts with shared boilerplate, and short texts."""
    rng, texts = random.Random(0), []
    for seed in range(12):
        texts.append(make_prose(seed, rng.choice([12, 40, 66, 130, 300])))
        for _ in range(12):
            texts.append(
                apply_random_edits(rng.choice(texts[-3:]), rng.randint(1, 4), rng)
            )
    words = make_prose(99, 104).split()
    texts += [
        " ".join(words[:count]) for count in (104, 84, 83, 68, 67, 9, 8, 6, 5, 4, 1)
    ]
    texts += [make_prose(98, 100) + " " + make_prose(200 + n, 8 + n) for n in range(30)]
    return texts + [texts[5], texts[5].upper(), "One  two", "one\tTWO"]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.integers(1, 150), st.sampled_from([50, 65, 80, 95, 100]), st.integers(0, 2**32)
)
def test_sets_at_threshold_share_signature_that_passes_overlap_bound(
    overlap, percent, seed
):
    rng = np.random.default_rng(seed)
    union_size = overlap * 100 // percent
    tokens = rng.integers(-(2**63), 2**63, union_size)
    magnitudes = np.sort(rng.choice(rng.choice([1, 3, 7, 15], 2), union_size))
    # Place the non-shared tokens either first (the worst case) or at random positions.
    membership = np.append(
        rng.random(union_size - overlap) < rng.random(), [2] * overlap
    )
    membership = rng.permutation(membership) if seed % 2 else membership
    signatures = []
    for mask in (membership != 0, membership != 1):
        keys, num_missing = prefix_signatures.compute_signatures(
            tokens[mask], magnitudes[mask], int(mask.sum()), percent
        )
        signatures.append(set(keys[mask.sum() - num_missing >= overlap]))
    assert signatures[0] & signatures[1]


def test_only_rare_tokens_are_singleton_signatures_and_signature_count_is_bounded():
    tokens = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    for magnitude, expected_singletons in [(1, 4_001), (8, 0), (20, 0)]:
        keys, _ = prefix_signatures.compute_signatures(
            tokens, np.full(20_000, magnitude), 20_000, 80
        )
        assert np.isin(keys, tokens).sum() == expected_singletons and 4_001 <= len(
            keys
        ) < 2 * len(tokens)


@pytest.mark.parametrize("passage_bytes", [7, 1 << 16])
def test_shingles_span_passages(monkeypatch, passage_bytes):
    monkeypatch.setattr(passages, "PASSAGE_BYTES", passage_bytes)
    texts = [
        *edge_case_texts(),
        "a b a b a b a b a b",
        "x" * 20 + "y" + "x" * 20 + " " + "x" * 41,
    ]
    for size in (1, 5):
        shingle_counts = shingle_sets.distinct_shingles(pa.array(texts), size)[1]
        assert shingle_counts.tolist() == [
            len(reference_shingles(text, size)) for text in texts
        ]


def test_groups_match_reference_on_edge_cases(spark, data_dir):
    docs = (
        read_sample_rows(data_dir, "documents")
        + edge_case_documents()
        + list(enumerate(make_similar_texts(), 5_000))
    )
    assert (
        rows_of(similar_groups(with_clashing_columns(documents(spark, docs))))
        == reference_similarity_join(docs)[0]
    )


def test_matches_reference_with_many_shards_frequent_classes_and_multiple_passes(
    spark, salted, monkeypatch
):
    monkeypatch.setattr(shingle_sets, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(prefix_signatures, "CLASS_LIMITS", (1, 3))
    monkeypatch.setattr(jaccard, "FIRST_PIVOTS", 1)
    monkeypatch.setattr(rows, "MAX_BROADCAST_BYTES", 0)
    docs = list(enumerate(make_similar_texts()))
    groups, pairs = reference_similarity_join(docs, size=3, percent=75)
    assert rows_of(similar_groups(documents(spark, docs), 3, 75)) == groups
    assert (
        len(pairs) > 300
        and rows_of(similar_pairs(documents(spark, docs), 3, 75)) == pairs
    )


def test_large_groups_and_shared_templates_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    candidate_counts = []
    original_verified = jaccard._JoinIndex.verified
    monkeypatch.setattr(
        jaccard._JoinIndex,
        "verified",
        lambda *args: candidate_counts.append(args[1].count())
        or original_verified(*args),
    )
    rng = random.Random(1)
    near_duplicates = [
        apply_random_edits(make_prose(1, 200), 1, rng) for _ in range(600)
    ]
    templated_texts = [
        make_prose(2, 170) + " " + make_prose(1_000 + n, 30) for n in range(600)
    ]
    groups = rows_of(
        similar_groups(
            documents(spark, list(enumerate(near_duplicates + templated_texts)))
        )
    )
    assert [row[2] for row in groups] == [0] * 600 + list(range(600, 1_200))
    assert sum(candidate_counts) < 3 * 600


def test_blank_texts_form_singleton_groups(spark):
    groups_df = similar_groups(
        documents(spark, [(1, None), (2, ""), (3, " \n"), (None, "")])
    )
    assert rows_of(groups_df.drop("first_copy")) == [
        (None, 0, None),
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
    ]
