"""Exact Jaccard similarity self-join on word shingles, using prefix filtering on token combinations.

Two documents *match* if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent. Exact
duplicates are collapsed into one set, and :mod:`~homeward.llm.shingle_sets` orders each set by corpus-wide frequency.
Sets that share a signature from :mod:`~homeward.llm.prefix_signatures` fall into the same *bucket*. Candidate pairs
within a bucket are pruned by set size and signature position, then verified on all their shingles. There are no false
negatives.

Null, empty and blank texts have no shingles and match nothing, not even each other. Texts are never truncated.
Duplicate rows are treated like any other exact duplicates. Empty input produces an empty result, and columns other
than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    expr,
    inline,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    unhex,
    xxhash64,
)

from homeward.llm.link_groups import link_groups
from homeward.llm.passages import utf8
from homeward.llm.prefix_signatures import compute_signatures
from homeward.llm.rows import adaptive_left_join
from homeward.llm.shingle_sets import build_shingle_sets
from homeward.operators.edges import nodes, join_endpoint_attributes
from homeward.runtime.lineage import frees_tables, literal_table, store
from homeward.runtime.skew import skew_join

SHINGLE_WORDS, MIN_PERCENT = 5, 80
# The initial pass uses one pivot per bucket and only the signatures completed by this many tokens of each set.
OPENING_TOKENS = 3
# Approximate number of pivots per bucket in the next pass, and its growth factor for each pass after that.
FIRST_PIVOTS, PIVOT_GROWTH = 16, 16


@frees_tables
def similar_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id, first_copy)`` for every row.

    ``component_id`` is the smallest id in the row's connected component, including its own, and ``first_copy`` is the
    smallest id with identical text. Either is null if there is no such id.

    Pairs are verified only if they could merge two components, so a cluster of near-duplicates costs about one
    comparison per member. All-pairs comparison is needed only when many sets fall just below the threshold.
    """
    index = _JoinIndex.build(docs, shingle_words, min_percent)
    texts = index.sets.select("digest", "size", "node").join(
        index.first_copies(), "digest"
    )
    clustered = store(
        texts.join(_find_components(index), "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    component_ids = clustered.groupBy("root").agg(F.min("first_copy").alias("leader"))
    labeled = store(
        skew_join(clustered, store(component_ids), ["root"]).drop("root", "node")
    )
    return skew_join(index.rows, labeled, ["digest"]).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "IF(size = 0, doc_id, leader) AS component_id",
        "first_copy",
    )


@frees_tables
def similar_pairs(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Return ``(doc_id, other_id, intersection, union)`` for each matching pair of distinct texts, smaller id first.

    Each text is identified by the smallest id among its exact duplicates. The output is quadratic in the size of a
    near-duplicate cluster, so use :func:`similar_groups` unless you need the individual pairs.
    """
    index = _JoinIndex.build(docs, shingle_words, min_percent)
    entries = index.entries.withColumn("root", col("node"))
    edges = store(
        index.verified(_candidate_pairs(entries, entries.filter("size <= reach")))
    )
    doc_ids = index.sets.join(index.first_copies(), "digest").select(
        "node", "first_copy"
    )
    ids = array_sort(array("src_first_copy", "dst_first_copy"))
    return join_endpoint_attributes(edges, doc_ids).select(
        ids[0].alias("doc_id"), ids[1].alias("other_id"), "intersection", "union"
    )


@dataclass(frozen=True)
class _JoinIndex:
    """Intermediate tables of the similarity join.

    Attributes:
        rows: ``(doc_id, digest)`` for every document.
        sets: ``(node, digest, size, tokens)`` for every distinct text.
        entries: ``(signature, node, size, reach, novelty)``. ``reach`` is the maximum size of a matching set if this
            is the first shared signature, and ``novelty`` is the fraction of shingles unique to this text.
    """

    rows: DataFrame
    sets: DataFrame
    entries: DataFrame
    min_percent: int

    @classmethod
    def build(cls, docs: DataFrame, shingle_words: int, min_percent: int) -> _JoinIndex:
        if shingle_words < 1 or not 50 <= min_percent <= 100:
            raise ValueError(
                "a shingle needs at least one word, and min_percent must lie between 50 and 100"
            )
        texts = docs.select(
            "doc_id", unhex(md5(coalesce("text", lit("")))).alias("digest"), "text"
        )
        rows = store(
            texts.select("doc_id", "digest", octet_length("text").alias("bytes"))
        )
        sets = build_shingle_sets(
            texts, rows.agg(F.sum("bytes")).first()[0] or 0, shingle_words, min_percent
        )
        # xxhash64 is collision-free on 64-bit integers, so node ids stay unique.
        sets = store(sets.withColumn("node", xxhash64(monotonically_increasing_id())))
        indexable = sets.filter("tokens IS NOT NULL").withColumn(
            "shared", F.size("tokens").cast("long")
        )
        entries = indexable.select(
            "node", "size", "shared", inline(_signatures(min_percent))
        ).selectExpr(
            "signature",
            "node",
            "size",
            f"(shared - lacking) * {100 + min_percent} DIV {min_percent} - size AS reach",
            "float(1 - shared / size) AS novelty",
            f"lacking < {OPENING_TOKENS} AS opening",
        )
        return cls(rows.drop("bytes"), sets, store(entries), min_percent)

    def first_copies(self) -> DataFrame:
        return self.rows.groupBy("digest").agg(F.min("doc_id").alias("first_copy"))

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return ``(src, dst, intersection, union)`` for the candidate pairs that meet the similarity threshold."""
        pairs = store(pairs)
        sets = self.sets.filter("tokens IS NOT NULL").select("node", "size", "tokens")
        candidate_sets = (
            adaptive_left_join(
                sets, nodes(pairs).withColumn("needed", lit(True)), "node"
            )
            .filter("needed")
            .drop("needed")
        )
        return (
            join_endpoint_attributes(pairs, candidate_sets)
            .selectExpr(
                "*",
                "explode(array(bigint(size(array_intersect(src_tokens, dst_tokens))))) AS intersection",
            )
            .selectExpr(
                "src",
                "dst",
                "intersection",
                "src_size + dst_size - intersection AS union",
            )
            .filter(f"100 * intersection >= {self.min_percent} * union")
        )


def _find_components(index: _JoinIndex) -> DataFrame:
    """Compute connected components and return ``(node, root)`` for every set that has a match.

    Each pass selects a few members of every bucket as *pivots*, compares them with the members from other components,
    and then removes them from the bucket. A bucket is dropped once it can no longer merge components, which happens
    immediately for near-duplicates.
    """
    roots = literal_table(index.rows.sparkSession, [], "node long, root long")
    entries = index.entries.filter("opening")
    num_pivots = 0
    while True:
        active = _with_pivots(entries.drop("opening"), roots, num_pivots)
        if not active.isEmpty():
            edges = store(
                index.verified(_candidate_pairs(active, active.filter("pivot"))).select(
                    "src", "dst"
                )
            )
            roots = (
                roots
                if edges.isEmpty()
                else link_groups(roots.union(edges).toDF("one", "other"))
            )
        elif num_pivots:
            return roots
        entries = (
            active.filter("NOT pivot").drop("root", "pivot")
            if num_pivots
            else index.entries
        )
        num_pivots = num_pivots * PIVOT_GROWTH or FIRST_PIVOTS


def _with_pivots(entries: DataFrame, roots: DataFrame, num_pivots: int) -> DataFrame:
    """Return the entries of the active buckets, with their component ``root`` and a ``pivot`` flag.

    Every new edge has an endpoint outside the bucket's largest component, and an endpoint that could be the smaller
    set of a pair. Pivots are sampled from whichever category has fewer members. The member with the lowest novelty is
    always a pivot, since it is the most likely to match.
    """
    entries = adaptive_left_join(entries, roots, "node").withColumn(
        "root", coalesce("root", "node")
    )
    component_stats = entries.groupBy("signature", "root").agg(
        expr("count(*) AS members"),
        expr("count_if(size <= reach) AS smaller"),
        expr("min(size) AS least_size"),
        expr("max(reach) AS most_reach"),
        F.min(_pivot_priority()).alias("best"),
    )
    bucket_stats = component_stats.groupBy("signature").agg(
        expr("sum(members) - max(members) AS outsiders"),
        expr("max_by(root, members) AS largest"),
        expr("sum(smaller) AS smaller"),
        expr("min(least_size) AS least_size"),
        expr("max(most_reach) AS most_reach"),
        expr("min(best) AS best"),
    )
    with_stats = adaptive_left_join(
        entries, bucket_stats.filter("outsiders > 0 AND smaller > 0"), "signature"
    )
    is_eligible = expr("IF(outsiders <= smaller, root <> largest, size <= reach)")
    is_sampled = expr(
        f"(node / pow(2, 64) + 0.5D) * least(outsiders, smaller) <= {num_pivots}"
    )
    is_pivot = (is_eligible & is_sampled) | (_pivot_priority() == col("best"))
    candidates = with_stats.filter("least_size <= reach AND size <= most_reach")
    return store(candidates.select(*entries.columns, is_pivot.alias("pivot")))


def _pivot_priority() -> Column:
    """Return a packed sort key that orders sets by novelty and breaks ties pseudo-randomly."""
    return expr("shiftleft(bigint(novelty * 1000), 50) | shiftrightunsigned(node, 14)")


def _candidate_pairs(entries: DataFrame, pivots: DataFrame) -> DataFrame:
    """Return distinct ``(src, dst)`` pairs of a pivot and a size-compatible bucket member from another component."""
    joined = skew_join(
        entries,
        pivots.selectExpr("signature", "(node, root, size, reach) AS other"),
        ["signature"],
    )
    candidates = joined.filter(
        "root <> other.root AND size <= other.reach AND other.size <= reach"
    )
    return candidates.selectExpr(
        "least(node, other.node) AS src", "greatest(node, other.node) AS dst"
    ).distinct()


def _signatures(min_percent: int) -> Column:
    @arrow_udf("array<struct<signature: long, lacking: long>>")
    def prefix_signatures(
        sets: pa.Array, magnitudes: pa.Array, sizes: pa.Array
    ) -> pa.Array:
        results = [(np.zeros(0, np.int64),) * 2]
        for tokens, magnitude_bytes, size in zip(
            sets, utf8(magnitudes), sizes.to_pylist()
        ):
            results.append(
                compute_signatures(
                    tokens.values.to_numpy(),
                    np.frombuffer(magnitude_bytes, np.uint8),
                    size,
                    min_percent,
                )
            )
        entries = pa.StructArray.from_arrays(
            list(map(np.concatenate, zip(*results))), ["signature", "lacking"]
        )
        return pa.ListArray.from_arrays(
            np.cumsum([len(keys) for keys, _ in results]), entries
        )

    return prefix_signatures("tokens", "magnitudes", "size")
