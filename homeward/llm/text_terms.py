"""Extract hashed *terms* for toxicity scoring, along with the fixed-size *chunk* of text in which each occurs.

Texts are case-folded, and ASCII punctuation is treated as whitespace. The terms of a word are the hash of the whole
word and the hashes of its prefixes, which inflected forms share. A very long word, or one in a script with three-byte
characters, may be several unsegmented words, so its character n-grams are emitted both as words and as prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from homeward.llm.passages import (
    TokenizedBatch,
    hash_to_bucket,
    batch_passages,
    mix64,
    expand_counts,
    utf8,
)

TERM_BITS = 22
CHUNK_BYTES = 1_024
LONG_WORD_BYTES = 24
# Prefix lengths in bytes, as (narrow, wide) pairs. Wide applies if the first character has three or more bytes.
PREFIX_BYTES = ((4, 3), (5, 6), (6, 9), (7, 12))

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
# Smallest UTF-8 lead byte of a character with three or more bytes. Continuation bytes start with the bits 10.
_MIN_THREE_BYTE_LEAD = 0xE0


class TermOccurrences(NamedTuple):
    """A batch of term occurrences as parallel arrays of text index, chunk index (``stretch``) and term."""

    text: np.ndarray
    stretch: np.ndarray
    term: np.ndarray


def extract_terms(texts: pa.Array) -> Iterator[TermOccurrences]:
    """Yield all term occurrences in the texts, in batches."""
    bytes_read = [0] * len(texts)
    for text_indices, passages in batch_passages(utf8(texts)):
        casefolded = list(map(_casefold, passages))
        offset_deltas = []
        batch_offset = 1
        for text_idx, passage in zip(text_indices, casefolded):
            offset_deltas.append(bytes_read[text_idx] - batch_offset)
            bytes_read[text_idx] += len(passage)
            batch_offset += len(passage) + 1
        words = TokenizedBatch(casefolded, _PUNCTUATION_TO_SPACE)
        for passage, starts, digests in _hash_spans(words):
            chunk_idx = (starts + np.take(offset_deltas, passage)) // CHUNK_BYTES
            yield TermOccurrences(
                text_indices[passage], chunk_idx, hash_to_bucket(digests, TERM_BITS)
            )


def _hash_spans(
    words: TokenizedBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the passage index, start offset and hash of whole words, then of the prefixes and n-grams of each size."""
    yield words.passage, words.start, mix64(words.digests(words.start, words.length))
    is_unsegmented = words.length > LONG_WORD_BYTES
    is_unsegmented[
        np.searchsorted(
            words.start, np.flatnonzero(words.bytes >= _MIN_THREE_BYTE_LEAD), "right"
        )
        - 1
    ] = True
    word_idx, offset = expand_counts(np.where(is_unsegmented, words.length, 1))
    starts = words.start[word_idx] + offset
    remaining_bytes = words.length[word_idx] - offset
    lead_bytes = words.bytes[starts]
    for narrow_size, wide_size in PREFIX_BYTES:
        size = np.where(lead_bytes >= _MIN_THREE_BYTE_LEAD, wide_size, narrow_size)
        valid_idx = np.flatnonzero(
            (size <= remaining_bytes) & (lead_bytes >> 6 != 0b10)
        )
        passage = words.passage[word_idx[valid_idx]]
        start = starts[valid_idx]
        digest = words.digests(starts[valid_idx], size[valid_idx])
        is_prefix = size[valid_idx] < remaining_bytes[valid_idx]
        may_be_word = is_unsegmented[word_idx[valid_idx]]
        yield passage[is_prefix], start[is_prefix], digest[is_prefix]
        yield passage[may_be_word], start[may_be_word], mix64(digest[may_be_word])


def _casefold(passage: bytes) -> bytes:
    return (
        passage.lower()
        if passage.isascii()
        else passage.decode(errors="replace").casefold().encode()
    )
