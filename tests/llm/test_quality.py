from __future__ import annotations

import math
import random
import re
import zlib
from bisect import bisect_left
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from homeward.llm import passages, quality, queries
from homeward.llm.corpus import LABELS, Corpus
from homeward.llm.descent import minimize_adam
from homeward.llm.text_profile import (
    BYTE_CLASSES,
    NUM_FEATURES,
    WORD_LENGTH_BUCKETS,
    profiles,
)
from homeward.runtime.lineage import literal_table
from tests.comparison import sort_rows, rows_of
from tests.llm.corpora import (
    documents,
    make_junk_text,
    make_labelled_corpus,
    edge_case_documents,
    edge_case_texts,
    make_prose,
    with_clashing_columns,
)


def plain_profile(text):
    data = (text or "").encode()
    words = re.findall(rb"[^\x00-\x20]+", data)
    byte_counts = [
        sum(data.count(character.encode()) for character in byte_class)
        for byte_class in BYTE_CLASSES
    ]
    length_counts = np.bincount(
        [bisect_left(WORD_LENGTH_BUCKETS, len(word)) for word in words], minlength=8
    )
    bigrams = list(pairwise(words))
    repeat_counts = [
        sum(left == right for left, right in bigrams),
        len(words) - len(set(words)),
        len(bigrams) - len(set(bigrams)),
    ]
    digests = [
        int(digest)
        for batch in passages.iter_hashed_words(words, bytes(range(256)))
        for digest in batch.digest
    ]
    bucket_counts = np.bincount([digest >> 57 for digest in digests], minlength=128)
    ratios = [
        count / (len(data) + 40)
        for count in [*byte_counts, len(data) - sum(byte_counts)]
    ]
    ratios += [
        count / (len(words) + 8)
        for count in [*length_counts, *repeat_counts, *bucket_counts]
    ]
    return np.array([*ratios, *map(math.sqrt, ratios), math.log1p(len(words)) / 10])


@pytest.fixture(scope="module")
def ranker(spark, labelled_dir):
    return queries.fit_quality_ranker(Corpus(spark, labelled_dir))


def test_held_out_documents_are_classified_correctly(spark, labelled_dir):
    scores = rows_of(queries.quality_scores(spark, labelled_dir))
    assert [row[:2] for row in scores] == [
        (n, zlib.crc32(str(n).encode()) % 5 == 0) for n in range(700)
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in scores
    )
    assert (
        np.mean(
            [
                predicted == (doc_id % 7 > 0)
                for doc_id, held_out, _, predicted in scores
                if held_out
            ]
        )
        > 0.98
    )


def test_learns_ranking_from_pairwise_preferences(spark):
    # Texts with a higher proportion of uppercase words are less preferred.
    texts = [
        make_prose(n, 4 * (n % 25) + 1).upper()
        + " "
        + make_prose(-n, 101 - 4 * (n % 25))
        for n in range(300)
    ]
    rng = random.Random(0)
    pairs = [
        sorted(rng.sample(range(200), 2), key=lambda n: n % 25) for _ in range(800)
    ] + [(None, 1), (5, 777)]
    docs = documents(spark, list(enumerate(texts)))
    model = quality.fit_on_preferences(
        docs, literal_table(spark, pairs, "winner long, loser long")
    )
    held_out_rows = rows_of(quality.score_quality(docs, model))[200:]
    assert (
        np.corrcoef(
            [-(row[0] % 25) for row in held_out_rows], [row[1] for row in held_out_rows]
        )[0, 1]
        > 0.95
    )


@pytest.mark.parametrize(("share", "kept"), [(0, 40), (0.25, 30), (1, 0)])
def test_threshold_matches_requested_quantile(spark, ranker, share, kept):
    docs = documents(
        spark,
        [
            (n, make_prose(n, 10 + n) if n % 2 else make_junk_text(n // 2))
            for n in range(40)
        ],
    )
    ranked_rows = sorted(
        rows_of(quality.score_quality(docs, ranker, share)), key=lambda row: -row[1]
    )
    assert [score > 0.5 for _, _, score in ranked_rows] == [True] * kept + [False] * (
        40 - kept
    )


def test_clean_corpus_is_kept(spark, ranker):
    assert (
        quality.filter_by_quality(
            documents(spark, [(n, make_prose(n)) for n in range(5000, 5200)]), ranker
        ).count()
        >= 199
    )


def test_filter_is_consistent_with_scores_on_edge_cases(spark, ranker):
    docs = with_clashing_columns(
        documents(spark, edge_case_documents() + make_labelled_corpus(30)[0])
    )
    scores = rows_of(quality.score_quality(docs, ranker))
    assert len(scores) == docs.count() and all(0 <= row[2] <= 1 for row in scores)
    assert len({row[1:] for row in scores if row[0] in (9000, 9001)}) == 1
    filtered_df = quality.filter_by_quality(docs, ranker)
    assert filtered_df.columns == docs.columns
    assert rows_of(filtered_df.select("doc_id")) == sort_rows(
        row[:1] for row in scores if row[2] > 0.5
    )


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)], [(1, 0)]])
def test_keeps_all_rows_without_preference_pairs(spark, labels):
    docs = documents(spark, make_labelled_corpus(10)[0])
    assert (
        quality.filter_by_quality(
            docs, quality.fit_on_labels(docs, literal_table(spark, labels, LABELS))
        ).count()
        == 10
    )


def test_features_cover_full_text_and_are_independent_of_batching():
    texts = [*edge_case_texts(), make_prose(1, 60_000) + " $$$"]
    batch_features = profiles(pa.array(texts))
    assert np.array_equal(
        batch_features,
        np.vstack([profiles(pa.array([text], pa.string())) for text in texts]),
    )
    assert np.isfinite(batch_features).all() and not np.array_equal(
        batch_features[-1], batch_features[-3]
    )


@pytest.mark.parametrize(
    ("passage_bytes", "bundle_bytes"), [(1 << 16, 1 << 18), (300, 2_000)]
)
def test_features_match_reference_at_any_chunk_size(
    monkeypatch, passage_bytes, bundle_bytes
):
    monkeypatch.setattr(passages, "PASSAGE_BYTES", passage_bytes)
    monkeypatch.setattr(passages, "BUNDLE_BYTES", bundle_bytes)
    repeated_text = " ".join(f"word{n % 9_000}" for n in range(90_000))
    texts = [
        *edge_case_texts(),
        repeated_text,
        make_junk_text(1),
        "beginning-one-ending! beginning-two-ending!",
    ]
    assert profiles(pa.array(texts)) == pytest.approx(
        np.array(list(map(plain_profile, texts))), abs=1e-6
    )


def test_fit_matches_logistic_regression_on_feature_differences(spark):
    texts = [make_junk_text(n) if n < 10 else make_prose(n, 30 + n) for n in range(30)]
    pairs = [
        (good, bad) for good in range(10, 30) for bad in range(good % 2, 10, 2)
    ] + [(3, 12), (20, 21), (21, 20)]
    features = np.array(list(map(plain_profile, texts)))
    differences = [features[winner] - features[loser] for winner, loser in pairs]

    def gradient(weights):
        pair_gradients = [
            -difference / (1 + math.exp(difference @ weights))
            for difference in differences
        ]
        return np.mean(pair_gradients, axis=0) + quality.RIDGE / len(texts) * weights

    expected = minimize_adam(gradient, np.zeros(NUM_FEATURES), rate=0.5)
    docs = documents(spark, list(enumerate(texts)))
    model = quality.fit_on_preferences(
        docs, literal_table(spark, pairs, "winner long, loser long")
    )
    assert model.weights == pytest.approx(expected, abs=0.01)
    raw_scores = [row[1] for row in rows_of(quality.score_quality(docs, model))]
    assert raw_scores == pytest.approx(features @ expected, abs=0.01)


def test_filter_extracts_features_once_per_text(spark, ranker, monkeypatch):
    profiled_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        quality,
        "profiles",
        lambda texts: profiled_count.add(len(texts)) or profiles(texts),
    )
    assert (
        quality.filter_by_quality(
            documents(spark, make_labelled_corpus(70)[0]), ranker
        ).count()
        == 60
        and profiled_count.value == 70
    )
