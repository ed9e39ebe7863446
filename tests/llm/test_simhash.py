from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from homeward.llm import golay, link_groups, queries, simhash
from homeward.runtime.lineage import literal_table
from tests.comparison import sort_rows, rows_of
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    make_prose,
    read_sample_rows,
    with_clashing_columns,
)


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [
            words[i : i + shingle_size]
            for i in range(max(1, len(words) - shingle_size + 1))
        ]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def min_node_by_component(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(members) for node, members in components.items()}


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_groups(rows) -> list[tuple]:
    fingerprints = [reference_simhash(row[1]) for row in rows]
    roots = min_node_by_component(fingerprints, find_close_pairs(fingerprints, 2))
    id_root_pairs = sorted(
        (
            (row[0], roots[fp])
            for row, fp in zip(rows, fingerprints)
            if row[0] is not None
        ),
        reverse=True,
    )
    min_id_by_root = {root: doc_id for doc_id, root in id_root_pairs}
    return sort_rows(
        (row[0], fp, min_id_by_root.get(roots[fp]))
        for row, fp in zip(rows, fingerprints)
    )


def make_near_duplicates() -> list[tuple]:
    base_words = make_prose(0, 900).split(" ")
    return [
        (n, " ".join([*base_words[:n], f"edit{n}", *base_words[n:]]))
        for n in range(150)
    ] + [(200, make_prose(0, 900))] * 40


def test_golay_code_is_perfect_and_yields_one_or_six_keys():
    words = np.random.default_rng(0).integers(0, 1 << 23, 5000)
    candidates = golay.nearby_codewords(words)
    codewords = candidates[:, 0] << 11 | golay._syndrome(candidates[:, 0] << 11)
    assert np.bitwise_count(words ^ codewords).max() == 3
    assert {len(set(row)) for row in candidates.tolist()} == {1, 6}


@pytest.mark.parametrize("distance", range(5))
def test_close_fingerprints_always_share_a_key(distance):
    rng = np.random.default_rng(distance)
    masks = np.array(golay.bit_flip_masks(64, distance), np.uint64).view(np.int64)
    masks = np.tile(masks, 3) if distance <= 2 else rng.choice(masks, 6000)
    originals = rng.integers(-(2**63), 2**63, len(masks))

    def get_key_sets(fingerprints, probing):
        keys, counts = golay.keys(fingerprints, distance, probing)
        return [set(part.tolist()) for part in np.split(keys, np.cumsum(counts)[:-1])]

    for probe_keys, index_keys, neighbor_keys in zip(
        get_key_sets(originals, True),
        get_key_sets(originals, False),
        get_key_sets(originals ^ masks, False),
    ):
        assert probe_keys & neighbor_keys and index_keys <= probe_keys


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(2, 1000), (2, 4), (1, 1), (3, 6)]
)
def test_close_links_match_brute_force_components(spark, distance, max_bucket):
    rng = random.Random(distance)
    fingerprints = [0, -1, 2**63 - 1, 0x5555_5555_5555]
    for _ in range(250):
        flipped = rng.choice(fingerprints) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
        )
        fingerprints.append((flipped + 2**63) % 2**64 - 2**63)
    fingerprints_df = literal_table(
        spark, [(value,) for value in set(fingerprints)], "fingerprint long"
    )
    edges = rows_of(simhash.close_links(fingerprints_df, distance, max_bucket))
    assert all(((src ^ dst) % 2**64).bit_count() <= distance for src, dst in edges)
    assert min_node_by_component(fingerprints, edges) == min_node_by_component(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_connected_components_merge_chains_and_hubs_across_partitions(
    spark, salted, monkeypatch
):
    monkeypatch.setattr(
        link_groups, "partitions_for", lambda spark, num_edges: max(2, num_edges // 100)
    )
    nodes = random.Random(0).sample(range(-(10**9), 10**9), 900)
    edges = [
        *zip(nodes[:500], nodes[1:500]),
        *((nodes[500], leaf) for leaf in nodes[501:]),
    ]
    actual = rows_of(
        link_groups.link_groups(literal_table(spark, edges, "one long, other long"))
    )
    assert dict(actual) == min_node_by_component(nodes, edges) and len(actual) == 900


def test_query_matches_brute_force_on_sample(spark, data_dir):
    groups = reference_groups(read_sample_rows(data_dir, "documents"))
    expected = [
        (doc_id, f"{fp:016x}", canonical_id) for doc_id, fp, canonical_id in groups
    ]
    assert rows_of(queries.near_duplicates(spark, data_dir)) == expected


def test_edge_cases_and_oversized_buckets_match_brute_force(spark, salted):
    rows = edge_case_documents() + make_near_duplicates()
    actual = rows_of(
        simhash.near_duplicate_groups(
            with_clashing_columns(documents(spark, rows)), max_bucket=8
        )
    )
    assert sort_rows(
        (doc_id, fp % 2**64, canonical_id) for doc_id, fp, canonical_id in actual
    ) == reference_groups(rows)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = (
        edge_case_documents()
        + make_near_duplicates()
        + [(9100, make_prose(9100), "other language")]
    )
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    canonical_rows = {
        (doc_id, fp)
        for doc_id, fp, canonical_id in reference_groups(rows)
        if doc_id == canonical_id
    }
    assert deduplicated_df.columns == docs.columns
    assert Counter(
        (row.doc_id, reference_simhash(row.text)) for row in deduplicated_df.collect()
    ) == Counter(canonical_rows)


@pytest.mark.parametrize("size", [1, 5])
def test_fingerprint_supports_custom_shingle_sizes(spark, size):
    rows = [*edge_case_documents(), (1, "far" + " " * 200_000 + "apart")]
    actual = documents(spark, rows).select(simhash.fingerprint("text", size)).collect()
    assert [row[0] % 2**64 for row in actual] == [
        reference_simhash(row[1], size) for row in rows
    ]
