"""Incremental multiset hashing of a text's paragraphs, using only DataFrame expressions.

Each paragraph is hashed to a vector, and a fingerprint is the sum of those vectors modulo ``2 ** 32`` in every lane
(Bellare and Micciancio, "A New Paradigm for Collision-free Hashing", 1997). The fingerprint is therefore independent
of paragraph order, and a paragraph can be inserted or deleted by adding or subtracting its vector, without rehashing
the full text.

The entries of a paragraph's vector are small, odd and centred on zero. Odd entries ensure that repeated paragraphs
cannot cancel out at any feasible text length. Small entries rarely overflow when summed, so inner products estimate
how many paragraphs two texts share. Fingerprints resist accidental collisions, but not adversarial ones.

A paragraph is a non-empty line. Null and empty texts have no paragraphs and an all-zero fingerprint. Texts are never
truncated. The column functions process each row independently of other rows and columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    conv,
    expr,
    greatest,
    lit,
    lower,
    lpad,
    md5,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    split,
    substr,
    substring_index,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from homeward.llm.successors import with_successors
from homeward.runtime.skew import skew_join

NUM_LANES = 64
LANE_BITS, ENTRY_BITS = 32, 12
PARAGRAPH_BREAK = r"\r?\n"

_LANE_MASK = (1 << LANE_BITS) - 1
_LANE_DIGITS = LANE_BITS // 4


def fingerprint(text: Column | str, num_lanes: int = NUM_LANES) -> Column:
    """Compute the fingerprint of a text as an array of ``num_lanes`` unsigned integers."""
    paragraphs = array_remove(split(coalesce(text, lit("")), PARAGRAPH_BREAK), "")

    def sum_vectors(digests: Column) -> Column:
        def sum_lane(lane: Column) -> Column:
            total = aggregate(
                digests,
                lit(0).cast("long"),
                lambda acc, digest: acc + _lane_hash(digest, lane),
            )
            return _wrap_to_lane(total)

        return transform(sequence(lit(1), lit(num_lanes)), sum_lane)

    # Wrap the digests in a single-element array so they are computed once rather than once per lane.
    return transform(
        array(transform(paragraphs, lambda paragraph: unhex(md5(paragraph)))),
        sum_vectors,
    )[0]


def insert(current: Column | str, added: Column | str) -> Column:
    """Return the fingerprint ``current`` after inserting the paragraphs whose fingerprint is ``added``."""
    return zip_with(current, added, lambda left, right: _wrap_to_lane(left + right))


def delete(current: Column | str, removed: Column | str) -> Column:
    """Return the fingerprint ``current`` after deleting the paragraphs whose fingerprint is ``removed``."""
    return zip_with(current, removed, lambda left, right: _wrap_to_lane(left - right))


def replace_suffix(
    current: Column | str,
    text: Column | str,
    prefix_length: Column,
    suffix: Column,
    num_lanes: int = NUM_LANES,
) -> Column:
    """Return the updated fingerprint when ``suffix`` replaces all text after the first ``prefix_length`` characters.

    Only the paragraphs from the split point onward are hashed: the old ones are deleted and the new ones inserted.
    """
    partial_paragraph = substring_index(F.left(text, prefix_length), "\n", -1)
    old, new = (
        fingerprint(concat(partial_paragraph, tail), num_lanes)
        for tail in (substr(text, prefix_length + 1), suffix)
    )
    return insert(delete(current, old), new)


def compare_revisions(
    docs: DataFrame, prefix_length: Column, suffix: Column
) -> DataFrame:
    """Fingerprint each document and estimate its similarity to a revision of itself and to the next document.

    The revision is the first ``prefix_length`` characters followed by ``suffix``. Both are expressions over the
    ``text`` and ``next_text`` columns of :mod:`~homeward.llm.successors`. Each ``(doc_id, text)`` row produces one
    ``(doc_id, text, revision, fingerprint, revised_fingerprint, near_revision, near_next)`` row, even if its id is null
    or duplicated.
    """
    paired = with_successors(docs, fingerprint=fingerprint("text")).withColumns(
        {"kept": prefix_length, "ending": suffix}
    )
    revised_fingerprint = replace_suffix(
        "fingerprint", "text", col("kept"), col("ending")
    )
    return paired.withColumn("revised_fingerprint", revised_fingerprint).select(
        "doc_id",
        "text",
        expr("left(text, kept) || ending AS revision"),
        "fingerprint",
        "revised_fingerprint",
        estimate_similarity("fingerprint", "revised_fingerprint").alias(
            "near_revision"
        ),
        estimate_similarity("fingerprint", "next_fingerprint").alias("near_next"),
    )


def apply_edits(
    fingerprints: DataFrame, edits: DataFrame, num_lanes: int = NUM_LANES
) -> DataFrame:
    """Incrementally update ``(doc_id, fingerprint)`` rows from paragraph edits ``(doc_id, inserted, deleted)``.

    Every edit is applied, including duplicates, and order does not matter. Edits with null or unknown ids are ignored.
    """
    delta = delete(
        fingerprint("inserted", num_lanes), fingerprint("deleted", num_lanes)
    )
    net_delta = array(
        *[F.sum(_sign_extend(col("change")[lane])) for lane in range(num_lanes)]
    )
    deltas = (
        edits.select("doc_id", delta.alias("change"))
        .groupBy("doc_id")
        .agg(net_delta.alias("change"))
    )
    joined = skew_join(
        fingerprints.select("doc_id", "fingerprint"), deltas, ["doc_id"], "left"
    )
    return joined.select(
        "doc_id",
        coalesce(insert("fingerprint", "change"), "fingerprint").alias("fingerprint"),
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' paragraphs from their fingerprints, from 0 to 1.

    Equal fingerprints give 1. For unrelated texts, the standard error is about ``0.5 / sqrt(num_lanes)``.
    """

    def squared_norm(vector: Column) -> Column:
        return aggregate(
            vector, lit(0.0), lambda acc, lane: acc + F.pow(_sign_extend(lane), 2)
        )

    # For vectors a and b, a.b / (a.a + b.b - a.b) can be derived from the ratio of |a - b| to |a + b|.
    ratio = squared_norm(delete(left, right)) / greatest(
        squared_norm(insert(left, right)), lit(1.0)
    )
    return greatest((4 / (1 + 3 * ratio) - 1) / 3, lit(0.0))


def to_hex(vector: Column | str) -> Column:
    return lower(
        array_join(
            transform(vector, lambda lane: lpad(F.hex(lane), _LANE_DIGITS, "0")), ""
        )
    )


def from_hex(hex_string: Column | str) -> Column:
    chunks = regexp_extract_all(hex_string, lit("." * _LANE_DIGITS), 0)
    return transform(chunks, lambda chunk: conv(chunk, 16, 10).cast("long"))


def _lane_hash(digest: Column, lane: Column) -> Column:
    return shiftright(xxhash64(lane, digest), 64 - ENTRY_BITS).bitwiseOR(1)


def _wrap_to_lane(total: Column) -> Column:
    return total.bitwiseAND(_LANE_MASK)


def _sign_extend(lane: Column) -> Column:
    return shiftright(shiftleft(lane, 64 - LANE_BITS), 64 - LANE_BITS)
