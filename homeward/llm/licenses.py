"""Detect licence statements using ordered signature rules.

Text is tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A rule is
evaluated only if one of its keywords occurs in the text. When matches overlap, the higher priority wins. At equal
priority, a match contained in another is suppressed, so "CC BY-NC-SA" does not also produce a match for its prefix.
Overlapping matches with the same label are deduplicated. A rule may require context, such as the tag before an SPDX
expression; in that case only the span of its single capturing group is reported and used to resolve overlaps.

Null and empty texts have no words and no detections. Texts are never truncated. :func:`scan` takes and returns a
column, so duplicate rows and other column names do not affect it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, array_sort, arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from homeward.llm.passages import split_passages, utf8

NO_LABEL = "-"

_DETECTION_FIELDS = {
    "label": pa.string(),
    "kind": pa.string(),
    "confidence": pa.float64(),
}
_SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64()}
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "detections": pa.list_(pa.struct(_DETECTION_FIELDS | _SPAN_FIELDS)),
    }
)
_NORMALIZE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


class Signature(NamedTuple):
    """A detection rule, as in ``license_signatures.txt``. Rules without a priority are excluded from overlap resolution."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    kind: str
    priority: int | None
    confidence: float


class _Match(NamedTuple):
    start: int
    end: int
    order: int
    rule: Signature


def load_default_signatures() -> list[Signature]:
    """Load the rules bundled with the library, in file order."""
    rules, section, macros = [], (), {}
    for line in (
        files(__package__)
        .joinpath("license_signatures.txt")
        .read_text("utf-8")
        .splitlines()
    ):
        if line.startswith("["):
            kind, priority, confidence = line.strip("[]").split()
            section = (kind, int(priority), float(confidence))
        elif line.startswith("@"):
            name, macros[name] = line.split(maxsplit=1)
        elif line and not line.startswith("#"):
            label, keywords, pattern = re.sub(
                "@[a-z]+", lambda match: macros[match[0]], line
            ).split(maxsplit=2)
            rules.append(
                Signature(label, tuple(keywords.split("|")), pattern, *section)
            )
    return rules


def make_watchlist_signature(
    phrase: str, label: str, confidence: float = 0.9
) -> Signature:
    """Build a ``watched`` rule that reports every occurrence of the normalized phrase, regardless of other matches."""
    words = phrase.encode().translate(_NORMALIZE_TABLE).split()
    return Signature(
        label,
        (max(words, key=len).decode(),),
        b" ".join(words).decode(),
        "watched",
        None,
        confidence,
    )


def scan(text: Column | str, signatures: Sequence[Signature] | None = None) -> Column:
    """Scan a text column and return a struct of ``n_words`` and ``detections``, ordered by position.

    Uses the bundled signatures by default. Each detection has the ``label``, ``kind`` and ``confidence`` of its rule,
    and the zero-based word offsets ``start`` (inclusive) and ``end`` (exclusive).
    """
    rules = load_default_signatures() if signatures is None else list(signatures)

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan_licenses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(rules)
        for texts in batches:
            yield pa.array(
                [scanner.scan(text) for text in utf8(texts)], _SCAN_RESULT_TYPE
            )

    return scan_licenses(text)


def distinct_labels(detections: Column) -> Column:
    """Return the sorted, distinct labels of an array of detections."""
    return array_sort(array_distinct(detections["label"]))


class _Scanner:
    def __init__(self, rules: Sequence[Signature]):
        self._rules = rules
        self._compiled = {}
        self._gated_by = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gated_by[keyword.encode()].append(rule_id)
        self._keywords = frozenset(self._gated_by)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        chunks, found_keywords, n_words = [], set(), 0
        for passage in split_passages(text.translate(_NORMALIZE_TABLE)):
            if words := passage.split():
                chunks.append(b" ".join(words))
                found_keywords |= self._keywords.intersection(words)
                n_words += len(words)
        normalized = b" ".join([b"", *chunks, b""])
        rule_ids = {
            rule_id for keyword in found_keywords for rule_id in self._gated_by[keyword]
        }
        matches = _filter_suppressed(
            [
                match
                for rule_id in rule_ids
                for match in self._matches(rule_id, normalized)
            ]
        )
        return n_words, [
            (rule.label, rule.kind, rule.confidence, start, end)
            for start, end, _, rule in matches
        ]

    def _matches(self, rule_id: int, normalized: bytes) -> Iterator[_Match]:
        """Yield a rule's matches at every word offset, including overlapping ones."""
        if rule_id not in self._compiled:
            self._compiled[rule_id] = re.compile(
                f" (?:{self._rules[rule_id].pattern})(?= )".encode()
            )
        byte_offset, word_offset = 0, 0
        while match := self._compiled[rule_id].search(normalized, byte_offset):
            start = word_offset + normalized.count(b" ", byte_offset, match.start())
            span_start = (
                start + normalized.count(b" ", match.start() + 1, match.start(1))
                if match.re.groups
                else start
            )
            yield _Match(
                span_start, start + match[0].count(b" "), rule_id, self._rules[rule_id]
            )
            byte_offset = match.start() + 1
            word_offset = start + 1


def _filter_suppressed(matches: list[_Match]) -> list[_Match]:
    """Resolve overlaps with a left-to-right sweep, longest first, comparing each match with those still active."""
    matches.sort(key=lambda match: (match.start, -match.end, match.order))
    suppressed, active = set(), []
    for match in (match for match in matches if match.rule.priority is not None):
        active = [earlier for earlier in active if earlier.end > match.start]
        for earlier in active:
            is_redundant = (
                earlier.end >= match.end or earlier.rule.label == match.rule.label
            )
            if earlier.rule.priority < match.rule.priority:
                suppressed.add(earlier)
            elif earlier.rule.priority > match.rule.priority or is_redundant:
                suppressed.add(match)
        active.append(match)
    return [
        match
        for match in matches
        if match not in suppressed and match.rule.label != NO_LABEL
    ]
