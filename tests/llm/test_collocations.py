from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from homeward.llm import phrase_counts, word_ids
from homeward.llm.collocations import split_score, mine_collocations, top_collocations
from homeward.llm.quotient_filter import QuotientFilter, pack_keys, unpack_keys
from tests.comparison import sort_rows, rows_of
from tests.llm.corpora import documents, edge_case_documents, with_clashing_columns


def reference_collocations(rows, min_count, max_words=5, subsumption_percent=100):
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, *words[i : i + size]) for i in range(len(words) - size + 1)
                )
    frequent = {
        phrase: count
        for phrase, count in counts.items()
        if len(phrase) > 2 and count >= min_count
    }
    subsumed = {
        (lang, *words[start:end])
        for (lang, *words), count in frequent.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 100 * count >= subsumption_percent * counts[(lang, *words[start:end])]
    }
    for lang, *words in frequent.keys() - subsumed:
        count, total = counts[(lang, *words)], totals[lang]
        splits = [
            (i, counts[(lang, *words[:i])], counts[(lang, *words[i:])])
            for i in range(1, len(words))
        ]
        score, split_index, left, right = min(
            (1000 * count * total // (split[1] * split[2]), *split) for split in splits
        )
        yield lang, " ".join(words), count, left, right, total, score, split_index


def make_random_documents():
    rng = random.Random(0)
    words = [
        "a",
        "A",
        "b",
        "la",
        "la",
        "Ä",
        "ä",
        "\U0001f600",
        "～",
        "x\x00",
        "New York",
    ]
    words.append("one two three four five six")
    separators = [" "] * 12 + ["\t", "  ", *".,;:!?\n\x0b\x0c\r", "\x1c"]
    texts = (
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(60))
        for _ in range(150)
    )
    return [
        (n, text, ["en", "en", "fr", "und", None, ""][n % 6])
        for n, text in enumerate(texts)
    ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.sampled_from([3, 16, 17, 32, 37]),
    st.integers(2, 5),
    st.integers(0, 4),
    st.integers(1, 700),
    st.randoms(),
)
def test_filter_counts_are_exact_after_split_serialize_and_merge(
    bits, num_words, prefix_bits, size, rng
):
    values = [0, 2**bits - 1, *(rng.getrandbits(bits) for _ in range(3))]
    np_rng = np.random.default_rng(rng.getrandbits(16))
    shards = [
        np_rng.choice(np.array(values, np.uint64), (num_words, size)) for _ in range(3)
    ]
    shards.append(np.ones((num_words, size), np.uint64))
    filters_by_prefix, actual = {}, {}
    for shard in shards:
        for part in QuotientFilter.counting(
            pack_keys(shard, bits), num_words * bits
        ).split(prefix_bits):
            filters_by_prefix.setdefault(part.prefix, []).append(
                QuotientFilter.from_bytes(part.to_bytes())
            )
    for filters in filters_by_prefix.values():
        keys, counts = QuotientFilter.merging(filters).items()
        actual |= dict(zip(zip(*unpack_keys(keys, bits, num_words)), counts))
    assert actual == Counter(key for shard in shards for key in zip(*shard))


def test_merge_keeps_keys_with_same_first_limb_distinct():
    left, right = (
        QuotientFilter(80, np.array([[5], [last_limb]], np.uint64), np.array([1]))
        for last_limb in (2, 1)
    )
    merged = QuotientFilter.merging([left, right, left])
    assert merged.limbs.tolist() == [[5, 5], [1, 2]] and merged.counts.tolist() == [
        1,
        2,
    ]


def test_serialized_key_and_count_are_smaller_than_raw_key():
    keys = np.arange(1 << 18, dtype=np.uint64)[None, :]
    assert len(QuotientFilter.counting(keys, 34).to_bytes()) < 27 / 8 * keys.size


def test_collocations_match_reference_on_edge_cases(spark):
    rows = (
        make_random_documents() + edge_case_documents() + [(1, "only rare words", "xx")]
    )
    expected = sort_rows(reference_collocations(rows, min_count=5))
    assert {row[1].count(" ") for row in expected} == {1, 2, 3, 4}
    assert (
        rows_of(
            mine_collocations(
                with_clashing_columns(documents(spark, rows)), min_count=5
            )
        )
        == expected
    )


def test_matches_reference_with_vocabulary_join_multistage_merge_and_coarse_prefilter(
    spark, salted, monkeypatch
):
    monkeypatch.setattr(word_ids, "SHARD_BYTES", 3_000)
    monkeypatch.setattr(word_ids, "MAX_BROADCAST_BYTES", 0)
    for name, value in {
        "FILTER_WORDS": 900,
        "MAX_SPLIT_BITS": 2,
        "SIEVE_BITS": 9,
        "MIN_ID_BITS": 27,
    }.items():
        monkeypatch.setattr(phrase_counts, name, value)
    expected = sorted(
        reference_collocations(make_random_documents(), 3, 3, 80),
        key=lambda row: (-row[6], -row[2], row[1].encode()),
    )
    collocations_df = mine_collocations(
        documents(spark, make_random_documents()),
        min_count=3,
        max_words=3,
        absorbing_percent=80,
    )
    assert rows_of(collocations_df) == sort_rows(expected)
    top_by_language = [
        [row for row in expected if row[0] == lang][:25]
        for lang in ("", "en", "fr", "und")
    ]
    ranked = [
        (*row, rank)
        for top_rows in top_by_language
        for rank, row in enumerate(top_rows, 1)
    ]
    assert rows_of(top_collocations(collocations_df, 25)) == sort_rows(ranked)


def test_scores_are_exact_beyond_64_bits(spark):
    count, total = 10**13 + 7, 10**15 + 3
    for left, right in [(count, total), (count + 1, total), (count + 2, 3 * count)]:
        score = split_score(*map(lit, (count, total, left, right)))
        assert rows_of(spark.range(1).select(score)) == [
            (1000 * count * total // (left * right),)
        ]
