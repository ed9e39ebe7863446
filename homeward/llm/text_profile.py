"""Feature extraction for text quality ranking. Features are ratios of counts over the whole text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from homeward.llm.passages import (
    HashedWords,
    hash_to_bucket,
    batch_passages,
    iter_hashed_words,
    utf8,
)

# Groups of bytes that are counted together. All other bytes, including non-ASCII ones, form one additional class.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".",
    ",;:",
    "!?",
    "\"'`",
    "()[]{}<>",
    "|/\\",
    "-_=+~^",
    "#$%&*@",
)
WORD_LENGTH_BUCKETS = (1, 2, 3, 5, 8, 12, 20)
VOCABULARY_BITS = 7
# Smoothing constants added to the byte and word denominators to stabilise the ratios of very short texts.
EXTRA_BYTES, EXTRA_WORDS = 40, 8

_NUM_BYTE_BINS = len(BYTE_CLASSES) + 1
_NUM_LENGTH_BINS = len(WORD_LENGTH_BUCKETS) + 1
_NUM_REPEAT_COUNTS = 3
_NUM_COUNTS = (
    _NUM_BYTE_BINS + _NUM_LENGTH_BINS + _NUM_REPEAT_COUNTS + (1 << VOCABULARY_BITS)
)
NUM_FEATURES = 2 * _NUM_COUNTS + 1

_BYTE_TO_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(BYTE_CLASSES) if chr(byte) in chars),
            len(BYTE_CLASSES),
        )
        for byte in range(256)
    ]
)
_CONTROLS_TO_SPACE = bytes(max(byte, ord(" ")) for byte in range(256))


def profiles(texts: pa.Array) -> np.ndarray:
    """Return ``NUM_FEATURES`` features per text: the ratios, their square roots, and the log-scaled word count.

    The ratios cover byte classes, word lengths, repeated words and bigrams, and hashed word buckets.
    """
    byte_counts, word_counts = np.hsplit(
        np.zeros((len(texts), _NUM_COUNTS)), [_NUM_BYTE_BINS]
    )
    for text_indices, passages in batch_passages(utf8(texts)):
        histograms = np.array(
            [
                np.bincount(np.frombuffer(passage, np.uint8), minlength=256)
                for passage in passages
            ]
        )
        np.add.at(
            byte_counts,
            text_indices,
            histograms @ np.eye(_NUM_BYTE_BINS)[_BYTE_TO_CLASS],
        )
    for words in iter_hashed_words(utf8(texts), _CONTROLS_TO_SPACE):
        is_text_start = np.diff(words.text, prepend=-1) > 0
        word_counts[words.text[is_text_start]] = _word_counts(
            words._replace(text=np.cumsum(is_text_start) - 1)
        )
    num_bytes = byte_counts.sum(axis=1, keepdims=True)
    words = word_counts[:, :_NUM_LENGTH_BINS].sum(axis=1, keepdims=True)
    ratios = np.hstack(
        [byte_counts / (num_bytes + EXTRA_BYTES), word_counts / (words + EXTRA_WORDS)]
    )
    return np.hstack([ratios, np.sqrt(ratios), np.log1p(words) / 10]).astype(np.float32)


def _word_counts(words: HashedWords) -> np.ndarray:
    num_texts = words.text[-1] + 1

    def histogram(values: np.ndarray, num_bins: int) -> np.ndarray:
        return np.bincount(
            words.text * num_bins + values, minlength=num_texts * num_bins
        ).reshape(-1, num_bins)

    def count_adjacent_duplicates(keys: np.ndarray) -> np.ndarray:
        return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 48, minlength=num_texts)[
            :, None
        ]

    length_to_bin = np.searchsorted(
        WORD_LENGTH_BUCKETS, np.arange(WORD_LENGTH_BUCKETS[-1] + 2)
    )
    unigrams = words.text << 48 | hash_to_bucket(words.digest, 48)
    bigrams = (unigrams[:-1] ^ hash_to_bucket(words.digest[1:], 47))[
        words.text[:-1] == words.text[1:]
    ]
    return np.hstack(
        [
            histogram(length_to_bin.take(words.length, mode="clip"), _NUM_LENGTH_BINS),
            *map(
                count_adjacent_duplicates,
                (unigrams, np.sort(unigrams), np.sort(bigrams)),
            ),
            histogram(
                hash_to_bucket(words.digest, VOCABULARY_BITS), 1 << VOCABULARY_BITS
            ),
        ]
    )
