"""Fuzzy hash keys based on the binary Golay code. 64-bit fingerprints within a small Hamming distance always share a key.

The code is perfect: each 23-bit word is within three bits of exactly one of its 4,096 codewords, its nearest codeword.
The *nearby* codewords of a word are the nearest codewords of the word and of its one-bit neighbours; there are either
one or six. If two words differ in one bit, each one's nearest codeword is among the other's nearby codewords. If they
differ in two bits, they share a nearby codeword (Berkovich and El-Qawasmeh, "Reversing the Error-Correction Scheme for
a Fault-Tolerant Indexing", 2000).

A fingerprint is split into three segments. By the pigeonhole principle, for any ``d`` differing bits, some segment
contains at most ``d // 3`` of them while the next one (cyclically) contains at most ``2 * d // 3``. Each key combines
two consecutive segments, encoded to tolerate those numbers of bit errors.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS, CHECK_BITS = 23, 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101
SEGMENT_BITS = (22, 21, 21)
MAX_DISTANCE = 4


def bit_flip_masks(width: int, radius: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    ]


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Return the syndrome of each word: its remainder modulo the generator polynomial."""
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


_CORRECTABLE_ERRORS = np.array(bit_flip_masks(WORD_BITS, 3))
_SYNDROME_TO_ERROR = _CORRECTABLE_ERRORS[np.argsort(_syndrome(_CORRECTABLE_ERRORS))]
_SINGLE_FLIP_MASKS = np.array(bit_flip_masks(WORD_BITS, 1))


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return one row per word with the 12-bit indices of its nearby codewords, nearest first, including duplicates."""
    errors = _SYNDROME_TO_ERROR[
        _syndrome(words)[:, None] ^ _syndrome(_SINGLE_FLIP_MASKS)
    ]
    return (words[:, None] ^ _SINGLE_FLIP_MASKS ^ errors) >> CHECK_BITS


def keys(
    fingerprints: np.ndarray, max_distance: int, probing: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of all fingerprints as a flat array, and the number of keys per fingerprint.

    Returns probe keys if ``probing`` is true and index keys otherwise. For two fingerprints within ``max_distance``
    bits, each has a probe key that matches an index key of the other. At distance 2, a fingerprint has three index keys
    of about 32 bits and at most eighteen probe keys.
    """
    shifts = np.cumsum([0, *SEGMENT_BITS[:-1]])
    segments = [
        fingerprints >> shift & (1 << bits) - 1
        for shift, bits in zip(shifts, SEGMENT_BITS)
    ]
    table_keys = []
    for table_id, segment in enumerate(segments):
        high_parts = _parts(segment, max_distance // 3, probing)[:, :, None]
        low_parts = _parts(
            segments[(table_id + 1) % len(segments)], 2 * max_distance // 3, probing
        )[:, None, :]
        packed_keys = table_id << 2 * WORD_BITS | high_parts << WORD_BITS | low_parts
        table_keys.append(
            packed_keys.reshape(len(segment), high_parts.shape[1] * low_parts.shape[2])
        )
    sorted_keys, is_distinct = _sort_rows_with_distinct_mask(np.hstack(table_keys))
    return sorted_keys[is_distinct], is_distinct.sum(axis=1)


def _parts(segments: np.ndarray, max_errors: int, probing: bool) -> np.ndarray:
    """Encode each segment as key components that tolerate up to ``max_errors`` differing bits."""
    if max_errors == 0:
        return segments[:, None]
    if max_errors == 1 and not probing:
        return nearby_codewords(segments)[:, :1]
    codewords, is_distinct = _sort_rows_with_distinct_mask(nearby_codewords(segments))
    return np.take_along_axis(
        codewords, np.argsort(~is_distinct, axis=1, kind="stable")[:, :6], axis=1
    )


def _sort_rows_with_distinct_mask(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sorted_values = np.sort(values, axis=1)
    return sorted_values, np.diff(sorted_values, axis=1, prepend=-1) != 0
