from __future__ import annotations

import hashlib
import re
import struct
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id
from xxhash import xxh64_intdigest

from homeward.llm import successors
from homeward.llm.multiset_hash import (
    apply_edits,
    compare_revisions,
    delete,
    fingerprint,
    from_hex,
    insert,
    estimate_similarity,
    replace_suffix,
    to_hex,
)
from homeward.runtime.lineage import literal_table
from tests.comparison import sort_rows, get_executed_plan, rows_of
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    make_prose,
    with_clashing_columns,
)


def plain_fingerprint(text: str | None) -> list[int]:
    digests = [
        hashlib.md5(line.encode()).digest()
        for line in re.split(r"\r?\n", text or "")
        if line
    ]

    def hash_lane(digest, lane):
        hashed = xxh64_intdigest(digest, xxh64_intdigest(struct.pack("<i", lane), 42))
        return (hashed + 2**63) % 2**64 - 2**63 >> 52 | 1

    return [
        sum(hash_lane(digest, lane) for digest in digests) % 2**32
        for lane in range(1, 65)
    ]


def reference_successors(rows):
    def sort_key(row):
        return (
            row[0] is None,
            -(row[0] or 0),
            (xxh64_intdigest(row[1].encode(), 42) + 2**63) % 2**64,
        )

    sorted_rows = sorted(
        ((doc_id, text or "") for doc_id, text, *_ in rows), key=sort_key
    )
    return [
        (*row, next_text)
        for row, (_, next_text) in zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1])
    ]


def lines(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_edge_case_fingerprints_match_reference_without_udf_or_shuffle(spark):
    docs = with_clashing_columns(documents(spark, edge_case_documents()))
    result_df = docs.select(
        "doc_id", fingerprint("text"), from_hex(to_hex(fingerprint("text")))
    )
    assert rows_of(result_df) == sort_rows(
        (row[0], *[plain_fingerprint(row[1])] * 2) for row in edge_case_documents()
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))


def test_fingerprint_ignores_order_but_counts_duplicates(spark):
    texts = ["a\nb\nc", "c\r\n\na\nb\n", "a\nb\nc\nc", "a\nb", "", "a\n" * 65_536]
    actual = [
        row[0]
        for row in documents(spark, list(enumerate(texts)))
        .select(to_hex(fingerprint("text")))
        .collect()
    ]
    assert actual[0] == actual[1] and len(set(actual)) == 5 and actual[4] == "0" * 512


def test_insert_and_delete_update_fingerprint_incrementally(spark):
    original, added, removed = (
        fingerprint(lit(lines(numbers))) for numbers in (range(9), [20, 3], [0, 8])
    )
    updated_df = spark.range(1).select(delete(insert(original, added), removed))
    assert rows_of(updated_df) == [
        (plain_fingerprint(lines([1, 2, 3, 3, 4, 5, 6, 7, 20])),)
    ]


def test_apply_edits_updates_stored_fingerprints(spark):
    docs = documents(spark, [(1, "a\nb"), (2, "c"), (3, None), (None, "d")])
    stored_df = docs.withColumn("fingerprint", fingerprint("text"))
    edits = [
        (1, "x", "a"),
        (1, "y\nz", None),
        (1, None, "z"),
        (3, "e", ""),
        (3, "e", ""),
    ]
    edits += [(9, "f", ""), (None, "g", "")]
    updated_df = apply_edits(
        stored_df,
        literal_table(spark, edits, "doc_id long, inserted string, deleted string"),
    )
    expected = [(None, "d"), (1, "b\nx\ny"), (2, "c"), (3, "e\ne")]
    assert rows_of(updated_df) == [
        (doc_id, plain_fingerprint(text)) for doc_id, text in expected
    ]


def test_similarity_approximates_paragraph_jaccard_index(spark):
    pairs = [
        (lines(range(60)), lines(range(shift, 60 + shift))) for shift in (0, 10, 30, 60)
    ] + [("", None), ("a", "")]
    pairs_df = literal_table(spark, pairs, "one string, other string")
    actual = [
        row[0]
        for row in pairs_df.select(
            estimate_similarity(fingerprint("one", 1024), fingerprint("other", 1024))
        ).collect()
    ]
    assert actual[:4] == [
        1.0,
        *(pytest.approx(jaccard, abs=0.05) for jaccard in (50 / 70, 30 / 90, 0)),
    ]
    assert actual[4:] == [1.0, 0.0]


def test_empty_table(spark):
    assert rows_of(documents(spark, []).select(fingerprint("text"))) == []
    assert rows_of(compare_revisions(documents(spark, []), lit(0), lit(""))) == []


def test_replace_suffix_matches_reference_at_any_offset(spark):
    text = "é1\r\nb\n\nb\rc\n"
    cases = [
        (offset, suffix)
        for offset in range(len(text) + 2)
        for suffix in ("", "x", "\nb", "\r\ny\n")
    ]
    cases_df = literal_table(spark, cases, "kept int, ending string").withColumn(
        "text", lit(text)
    )
    result_df = cases_df.select(
        "kept",
        "ending",
        replace_suffix(fingerprint("text"), "text", col("kept"), col("ending")),
    )
    assert rows_of(result_df) == sorted(
        (offset, suffix, plain_fingerprint(text[:offset] + suffix))
        for offset, suffix in cases
    )


def test_compare_revisions_handles_edge_cases_without_udf(spark):
    rows = edge_case_documents() + [
        (doc_id, make_prose(doc_id)) for doc_id in (-(2**63), 0, 2**63 - 1)
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result_df = compare_revisions(
        docs, expr("length(text) DIV 2"), expr("left(next_text, 200)")
    )
    revisions = [
        (n, text, text[: len(text) // 2] + next_text[:200])
        for n, text, next_text in reference_successors(rows)
    ]
    actual = rows_of(result_df)
    assert [row[:5] for row in actual] == sort_rows(
        (*row, *map(plain_fingerprint, row[1:])) for row in revisions
    )
    assert all(
        0 <= similarity <= 1 for row in actual for similarity in row[5:]
    ) and not re.search("Python|Arrow", get_executed_plan(result_df))


def test_null_ids_hot_keys_and_duplicate_rows_do_not_skew_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(successors, "RANGE_BYTES", 30_000)
    rows = [
        row
        for n in range(400)
        for row in [
            (None, make_prose(n, 30)),
            (7, make_prose(-n, 30)),
            (8, make_prose(1, 30)),
        ]
    ]
    successors_df = successors.with_successors(documents(spark, rows)).withColumn(
        "task", spark_partition_id()
    )
    actual = rows_of(successors_df)
    assert [row[:3] for row in actual] == sort_rows(reference_successors(rows))
    assert max(Counter(row[3] for row in actual).values()) < 100
