from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homeward.llm import licenses, queries
from tests.comparison import sort_rows, rows_of
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    make_prose,
    read_sample_rows,
    with_clashing_columns,
    write_corpus,
)

RULES = licenses.load_default_signatures()
BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice. "
)
CASES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["mit", "apache-2"],
    "SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0 OR Vim) AND Zlib": [
        "gpl-2",
        "zlib",
    ],
    "It is not licensed under the terms of the GNU General Public License version 3.": [],
    "No longer available under the GNU GPL, but under the MIT License.": ["mit"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "See the GNU General Public License for details.": ["gpl"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License, Version 3": ["agpl-3"],
    "Dual: GPLv2 or the Apache\nLicense, Version 2.0": ["gpl-2", "apache-2"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike 3.0": ["cc-by-sa"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "This is not licensed under the GPL. All rights reserved.": ["all-rights-reserved"],
    "Tous droits réservés.": ["all-rights-reserved"],
    "Non-commercial use is not permitted either.": [],
    BSD_START: ["bsd-2-clause"],
    BSD_START
    + "3. The name may not be used to endorse or promote products.": ["bsd-3-clause"],
    "Er kam mit dem Zug; submit licenses to the summit licensee.": [],
}


@pytest.mark.parametrize("text", CASES)
def test_overlapping_matches_are_resolved(text):
    assert [
        detection[0] for detection in licenses._Scanner(RULES).scan(text.encode())[1]
    ] == CASES[text]


@pytest.mark.parametrize("kind", sorted({rule.kind for rule in RULES}))
def test_prefilter_has_no_false_negatives(kind):
    for rule in (rule for rule in RULES if rule.kind == kind):

        @settings(max_examples=12, deadline=None, derandomize=True, database=None)
        @given(
            st.from_regex(
                rule.pattern.replace(r"\S+", "x").replace(r"\S*", ""), fullmatch=True
            )
        )
        def assert_contains_keyword(text):
            assert set(rule.keywords) & set(text.split(" ")), rule
            assert (
                re.fullmatch(r"[^\x00-\x1F\x21-\x2F\x3A-\x60\x7B-\x7F]+", text)
                and "  " not in text
            ), rule

        assert_contains_keyword()


def test_query_finds_every_watched_phrase(spark, data_dir, tmp_path):
    license_texts = [
        "cc by nc CC-BY-NC-SA cc_by_nc; not under the MIT license",
        "écc by nc, Apache License Version 20, under the mit licenses",
        make_prose(1, 60_000) + " apache" + " " * 100_000 + "LICENSE, version 2.0",
    ]
    rows = (
        read_sample_rows(data_dir, "documents")
        + edge_case_documents()
        + list(enumerate(license_texts, 9500))
    )
    expected = []
    for doc_id, text, *_ in rows:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        phrases = [
            (phrase.split(), label) for phrase, label in queries.WATCHED_PHRASES.items()
        ]
        offsets = range(len(words))
        label_by_offset = {
            i: label
            for tokens, label in phrases
            for i in offsets
            if words[i : i + len(tokens)] == tokens
        }
        offset_bounds = min(label_by_offset, default=None), max(
            label_by_offset, default=None
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(label_by_offset),
                *offset_bounds,
                ",".join(sorted(set(label_by_offset.values()))),
            )
        )
    actual = rows_of(
        queries.license_findings(spark, write_corpus(spark, tmp_path, documents=rows))
    )
    assert sort_rows(row[:6] for row in actual) == sort_rows(expected)
    for *_, watched_labels, labels, score in actual:
        assert set(watched_labels.split(",")) - {""} <= set(labels.split(",")) and (
            0 < score <= 1 if labels else score == 0
        )
    assert {row[0]: row[6] for row in actual}[9500] == "cc-by-nc,cc-by-nc-sa,mit"


def test_detections_include_word_offsets(spark):
    docs_df = with_clashing_columns(
        documents(spark, [(1, "Text. (c) 2020, all rights reserved!")])
    )
    detection = {
        "label": "all-rights-reserved",
        "kind": "reservation",
        "confidence": 0.7,
        "start": 3,
        "end": 6,
    }
    assert rows_of(docs_df.select(licenses.scan("text"))) == [
        ({"n_words": 6, "detections": [detection]},)
    ]


def reference_scan(text):
    """Match every rule at every word offset, then resolve overlaps by comparing all pairs of matches."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    matches = []
    padded_text = " ".join(["", *words, ""])
    for offset, space in enumerate(re.finditer(" ", padded_text)):
        for rule_index, rule in enumerate(RULES):
            if regex_match := re.compile(f"(?:{rule.pattern})(?= )").match(
                padded_text, space.end()
            ):
                end = offset + len(regex_match[0].split())
                matches.append(
                    (
                        end - len(regex_match[regex_match.re.groups].split()),
                        -end,
                        rule_index,
                        rule,
                    )
                )
    matches.sort()

    def suppresses(i, j):
        (start, neg_end, _, rule), (other_start, other_neg_end, _, other_rule) = (
            matches[i],
            matches[j],
        )
        wins_tie = i < j and (
            neg_end <= other_neg_end or rule.label == other_rule.label
        )
        return (
            start < -other_neg_end
            and other_start < -neg_end
            and (rule.priority, wins_tie) > (other_rule.priority, False)
        )

    resolved = (
        match
        for j, match in enumerate(matches)
        if not any(suppresses(i, j) for i in range(len(matches)))
    )
    return [
        (rule.label, rule.kind, rule.confidence, start, -neg_end)
        for start, neg_end, _, rule in resolved
        if rule.label != "-"
    ]


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*CASES, "not licensed under", "SPDX-License-Identifier:", "ISC or"]
        ),
        max_size=4,
    )
)
def test_scan_matches_reference_without_prefilter(fragments):
    assert licenses._Scanner(RULES).scan(" ".join(fragments).encode())[
        1
    ] == reference_scan(" ".join(fragments))
