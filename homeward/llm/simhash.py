"""Near-duplicate detection using SimHash fingerprints, joined on Golay-code keys and verified by Hamming distance.

Words are split on ASCII whitespace, and only A to Z are lowercased. A fingerprint bit is 1 if it is set in more than
half of the XXH64 hashes of a text's shingles (Charikar, "Similarity Estimation Techniques from Rounding Algorithms",
2002). Fingerprints within ``max_distance`` bits share an edge, and each connected component is a duplicate group.

Identical fingerprints are deduplicated before any join, and only small buckets are compared pairwise. Neither
optimisation affects recall. A text shorter than one shingle is treated as a single shingle. Null, empty and blank texts
all have fingerprint zero and therefore form one group. Texts are never truncated. Empty input gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from homeward.llm import golay
from homeward.llm.link_groups import link_groups
from homeward.llm.passages import split_passages, utf8
from homeward.llm.rows import adaptive_left_join, column, row_key
from homeward.runtime.lineage import frees_tables, pin, store
from homeward.runtime.skew import skew_join

SHINGLE_WORDS, MAX_DISTANCE = 3, 2
SEED = 42
# A bucket probed by more than this many fingerprints is treated as a hot key.
MAX_BUCKET_SIZE = 512

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of each text as a signed 64-bit integer."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in utf8(texts)], pa.int64()
        )

    return simhash(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicate rows.

    ``component_id`` is the smallest id in the row's group, or null if all its ids are null. ``max_bucket`` affects
    only how edges are found, not the result.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance, max_bucket)
    return grouped.select(
        "row.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row per group, with all its columns, choosing the smallest id (nulls last).

    Texts are joined only against the rows to drop, so they are not shuffled unless there are many such rows.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance, max_bucket)
    row_counts = grouped.groupBy("row", expr("row = leader AS leads")).count()
    duplicates = pin(row_counts.filter("NOT leads OR count > 1").drop("count"))
    keyed_docs = docs.select(
        row_key(docs).alias("row"), struct(*map(column, docs.columns)).alias("document")
    )
    flagged_docs = adaptive_left_join(keyed_docs, duplicates, "row")
    deduplicated = flagged_docs.filter("leads IS NULL")
    if not duplicates.filter("leads").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged_docs.filter("leads").dropDuplicates(["row"])
        )
    return deduplicated.select("document.*")


@frees_tables
def close_links(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return edges ``(one, other)`` between distinct fingerprints at most ``max_distance`` bits apart.

    Every such pair is connected, though not necessarily by a direct edge.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {golay.MAX_DISTANCE}")
    indexed = fingerprints.select(
        col("fingerprint").alias("other"),
        _explode_bucket_keys(max_distance, probing=False),
    )
    probes = store(
        fingerprints.select(
            col("fingerprint").alias("one"),
            _explode_bucket_keys(max_distance, probing=True),
        )
    )
    hot_keys = store(
        probes.groupBy("key").count().filter(col("count") > max_bucket).select("key")
    )

    is_close = bit_count(col("one").bitwiseXOR(col("other"))) <= max_distance
    candidates = probes.join(hot_keys, "key", "left_anti").join(
        indexed.join(hot_keys, "key", "left_anti"), "key"
    )
    edges = candidates.filter((col("one") < col("other")) & is_close).select(
        "one", "other"
    )
    # A fingerprint indexed under a key also probes it, so this includes both endpoints of every edge in a hot bucket.
    hot_fingerprints = (
        probes.join(hot_keys, "key", "left_semi").select("one").distinct()
    )
    return (
        edges
        if hot_fingerprints.isEmpty()
        else edges.union(_links_through_midpoints(hot_fingerprints, max_distance))
    )


def _links_through_midpoints(
    hot_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Connect close fingerprints at a per-fingerprint cost that is independent of the number of neighbours.

    Two close fingerprints both lie within half the distance (rounded up) of some midpoint. Each fingerprint is exploded
    to all values within that radius. At each value it is linked to the smallest fingerprint within half the distance
    (rounded down), which is guaranteed to be close to every fingerprint that reaches that value.
    """
    inner_radius = max_distance // 2
    outer_radius = max_distance - max_distance // 2
    masks = np.array(golay.bit_flip_masks(64, outer_radius), np.uint64).view(np.int64)
    exploded = hot_fingerprints.withColumn(
        "mask", expr(f"explode(array({', '.join(f'{mask}L' for mask in masks)}))")
    )
    anchor = F.min(when(bit_count("mask") <= inner_radius, col("one"))).over(
        Window.partitionBy(expr("one ^ mask"))
    )
    return exploded.select("one", anchor.alias("other")).filter("one <> other")


@frees_tables
def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return ``(row, fingerprint, leader)``, where ``leader`` is the smallest row key in the row's group."""
    rows = store(
        docs.select(
            row_key(docs).alias("row"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    fingerprints = store(
        rows.groupBy("fingerprint").agg(
            F.min("row").alias("first"), count("*").alias("copies")
        )
    )
    edges = close_links(fingerprints, max_distance, max_bucket)
    # xxhash64 is collision-free on 64-bit integers.
    components = link_groups(
        edges.select(xxhash64("one").alias("one"), xxhash64("other").alias("other"))
    )
    members = store(
        fingerprints.withColumn("node", xxhash64("fingerprint"))
        .join(components, "node", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .selectExpr("fingerprint", "first", "coalesce(root, node) AS root")
    )
    representatives = store(members.groupBy("root").agg(F.min("first").alias("leader")))
    assignments = store(
        skew_join(members.drop("first"), representatives, ["root"]).drop("root")
    )
    return skew_join(rows, assignments, ["fingerprint"], "left").withColumn(
        "leader", coalesce("leader", "row")
    )


def _explode_bucket_keys(max_distance: int, probing: bool) -> Column:
    @arrow_udf("array<long>")
    def golay_keys(fingerprints: pa.Array) -> pa.Array:
        keys, counts = golay.keys(fingerprints.to_numpy(), max_distance, probing)
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)), keys)

    return explode(golay_keys("fingerprint")).alias("key")


def _simhash(text: bytes, shingle_words: int) -> int:
    byte_counts, num_shingles = np.zeros(8 * 256), 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        byte_bins = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 8 * 256, 256)
        byte_counts += np.bincount(byte_bins.ravel(), minlength=8 * 256)
        num_shingles += len(hashes)
    majority_bits = 2 * byte_counts.reshape(8, 256) @ _BYTE_TO_BITS > num_shingles
    return int.from_bytes(
        np.packbits(majority_bits, bitorder="little").tobytes(), "little", signed=True
    )


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """For each passage of the text, yield an iterator over the shingles that end in it."""
    words, num_words = [], 0
    for passage in split_passages(text):
        new_words = passage.lower().split()
        words = words[max(0, len(words) - shingle_words + 1) :] + new_words
        num_words += len(new_words)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if 0 < num_words < shingle_words:
        yield iter([b" ".join(words)])
