"""Split texts of any length into passages to bound each task's memory usage.

Passages end at whitespace, so words are never split, and concatenating a text's passages reproduces the text.
The size constants below affect only speed and memory usage, never results.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PASSAGE_BYTES = 1 << 16
BUNDLE_BYTES = 1 << 18
BUNDLE_PASSAGES = 512

_BLANK = re.compile(rb"\s")
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The multipliers of the SplitMix64 generator.
_MIXERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """Lazily yield each text as bytes, treating nulls as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def split_passages(text: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        whitespace = _BLANK.search(text, start + PASSAGE_BYTES)
        end = whitespace.end() if whitespace else len(text)
        yield text[start:end]
        start = end


def batch_passages(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Yield ``(text_indices, passages)`` batches large enough to benefit from vectorized operations."""
    text_indices, batch, batch_bytes = [], [], 0
    for text_index, text in enumerate(texts):
        remaining_bytes = len(text)
        for passage in split_passages(text):
            text_indices.append(text_index)
            batch.append(passage)
            batch_bytes = batch_bytes + len(passage)
            remaining_bytes = remaining_bytes - len(passage)
            ends_long_text = not remaining_bytes and len(passage) < len(text)
            if (
                batch_bytes >= BUNDLE_BYTES
                or len(batch) == BUNDLE_PASSAGES
                or ends_long_text
            ):
                yield np.array(text_indices), batch
                text_indices, batch, batch_bytes = [], [], 0
    if batch:
        yield np.array(text_indices), batch


class TokenizedBatch:
    """A batch of passages, split into words on spaces after applying ``translation_table`` to its bytes.

    Attributes:
        bytes: The translated bytes of the batch.
        passage: Index of each word's passage within the batch.
        start: Offset of each word in ``bytes``.
        length: Length of each word in bytes.
    """

    def __init__(self, passages: list[bytes], translation_table: bytes):
        padded = b" ".join([b"", *passages, b" " * 8]).translate(translation_table)
        self.bytes = np.frombuffer(padded, np.uint8)
        self._eight_bytes_from = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        in_word = self.bytes != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.start = boundaries[::2]
        self.length = boundaries[1::2] - boundaries[::2]
        cum_word_counts = np.searchsorted(
            self.start, np.cumsum([len(passage) + 1 for passage in passages])
        )
        self.passage = np.repeat(
            np.arange(len(passages)), np.diff(cum_word_counts, prepend=0)
        )

    def digests(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each byte span."""
        hashes = self._first_eight(starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        span_indices, chunk_indices = expand_counts((lengths[long_spans] - 1) // 8)
        span_indices = long_spans[span_indices]
        offsets = 8 * chunk_indices + 8
        chunk_hashes = self._first_eight(
            starts[span_indices] + offsets, lengths[span_indices] - offsets
        )
        np.add.at(hashes, span_indices, mix64(chunk_hashes + offsets.view(np.uint64)))
        return mix64(hashes + lengths.view(np.uint64))

    def _first_eight(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return mix64(
            self._eight_bytes_from[starts] & _LOW_BYTES.take(lengths, mode="clip")
        )


class HashedWords(NamedTuple):
    """The text index, byte length and hash of every word in one or more complete texts, in order."""

    text: np.ndarray
    length: np.ndarray
    digest: np.ndarray


def iter_hashed_words(
    texts: Iterable[bytes], translation_table: bytes
) -> Iterator[HashedWords]:
    """Yield hashed words in batches of complete texts, skipping texts that have no words."""
    pending = []
    for text_indices, passages in batch_passages(texts):
        if pending and pending[-1].text[-1] != text_indices[0]:
            yield HashedWords(*map(np.concatenate, zip(*pending)))
            pending = []
        words = TokenizedBatch(passages, translation_table)
        if len(words.start):
            pending.append(
                HashedWords(
                    text_indices[words.passage],
                    words.length,
                    words.digests(words.start, words.length),
                )
            )
    if pending:
        yield HashedWords(*map(np.concatenate, zip(*pending)))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, j)`` with ``0 <= j < counts[i]``, in order, as two parallel arrays."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = (values ^ (values >> np.uint64(30))) * _MIXERS[0]
    mixed = (mixed ^ (mixed >> np.uint64(27))) * _MIXERS[1]
    return mixed ^ (mixed >> np.uint64(31))


def hash_to_bucket(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Map hashes to bucket indices below ``2 ** num_bits`` using their high bits."""
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)
