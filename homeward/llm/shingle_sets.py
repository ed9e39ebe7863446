"""Build the word shingle set of each distinct text, ordered by ascending document frequency.

Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one shingle is treated as a
single shingle. Each shingle is identified by a 64-bit hash of all its bytes, called a *token*.

Texts are sharded by digest once. Each shard requests the frequencies of its tokens, packed by hash range, and receives
their magnitudes (log2 of the frequency, rounded up). A token is therefore shuffled as four bytes, with at most one
entry per shard regardless of its frequency. Four-byte collisions can overestimate a frequency but never underestimate
it, and every shard receives the same value. The join relies only on these two guarantees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from homeward.llm.passages import HashedWords, iter_hashed_words, mix64, utf8
from homeward.llm.rows import group_round_robin
from homeward.runtime.settings import MAX_PARTITIONS

SHARD_BYTES = 12 << 20
MIN_SHARD_BYTES = 256 << 10

_SPACING = bytes.maketrans(b"\t\n\x0b\x0c\r", b" " * 5).lower()
_HALF = np.uint64(32)
_SETS = "digest binary, size long, tokens array<long>, magnitudes binary"


def build_shingle_sets(
    texts: DataFrame, text_bytes: int, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return ``(digest, size, tokens, magnitudes)`` for each distinct ``(digest, text)``.

    ``text_bytes`` is the approximate total size of the texts. ``tokens`` holds the tokens that may be shared with other
    texts, sorted by magnitude and then by value. A token of magnitude ``m`` occurs in at most ``2 ** m`` texts. Both
    columns are null if there are no shared tokens or they make up less than ``min_percent`` of the set.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        1,
        math.ceil(text_bytes / SHARD_BYTES),
        min(parallelism, text_bytes // MIN_SHARD_BYTES),
    )
    num_partitions = min(num_shards, MAX_PARTITIONS)

    def build_requests(shard: pa.Table) -> pa.Table:
        tokens, _ = distinct_shingles(_deduplicate_shard(shard)["text"], shingle_words)
        keys, counts = np.unique(_short_keys(tokens, num_shards), return_counts=True)
        ranges, starts = np.unique(keys >> _HALF, return_index=True)
        suffixes = _pack_binary(keys.astype("<u4"), starts)
        counts = _pack_binary(counts.clip(max=0xFFFF).astype("<u2"), starts)
        shard_ids = np.full(len(ranges), shard["shard"][0].as_py())
        return pa.table(
            {
                "shard": shard_ids,
                "range": ranges.view(np.int64),
                "rests": suffixes,
                "counts": counts,
            }
        )

    def build_sorted_sets(shard: pa.Table, responses: pa.Table) -> pa.Table:
        shard = _deduplicate_shard(shard)
        tokens, sizes = distinct_shingles(shard["text"], shingle_words)
        request_idx = np.unique(_short_keys(tokens, num_shards), return_inverse=True)[1]
        magnitudes = _unpack_binary(responses.sort_by("range")["magnitudes"], "u1")[0][
            request_idx
        ]
        sorted_sets = [
            _sort_by_rarity(tokens[start:end], magnitudes[start:end], min_percent)
            for start, end in pairwise([0, *np.cumsum(sizes)])
        ]
        columns = map(pa.array, zip(*sorted_sets), (pa.list_(pa.int64()), pa.binary()))
        return pa.table(
            [shard["digest"], sizes, *columns],
            ["digest", "size", "tokens", "magnitudes"],
        )

    deduplicated = texts.select("digest", "text").mapInArrow(
        _deduplicate_batches, "digest binary, text string"
    )
    sharded = group_round_robin(
        deduplicated.withColumn("shard", pmod(xxhash64("digest"), lit(num_shards))),
        "shard",
        num_partitions,
    )
    requests = sharded.applyInArrow(
        build_requests, "shard long, range long, rests binary, counts binary"
    )
    responses = group_round_robin(requests, "range", num_partitions).applyInArrow(
        _resolve_magnitude_requests, "shard long, range long, magnitudes binary"
    )
    return sharded.cogroup(
        group_round_robin(responses, "shard", num_partitions)
    ).applyInArrow(build_sorted_sets, _SETS)


def distinct_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct tokens of each text, concatenated, and the number of tokens per text."""
    token_arrays = [np.zeros(0, np.uint64)]
    sizes = np.zeros(len(texts), np.int64)
    for words in iter_hashed_words(utf8(texts), _SPACING):
        text_idx, tokens = _all_shingles(words, shingle_words)
        is_text_start = np.diff(text_idx, prepend=-1) > 0
        for start, end in pairwise([*np.flatnonzero(is_text_start), len(text_idx)]):
            tokens[start:end].sort()
        is_new = is_text_start | (tokens != np.roll(tokens, 1))
        token_arrays.append(tokens[is_new])
        sizes[text_idx[is_text_start]] = np.add.reduceat(
            is_new, np.flatnonzero(is_text_start)
        )
    return np.concatenate(token_arrays), sizes


def _all_shingles(
    words: HashedWords, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and token of each shingle. Texts shorter than one shingle are zero-padded."""
    num_words = len(words.text)
    text_idx = np.pad(words.text, (0, shingle_words), constant_values=-1)
    digests = np.pad(words.digest, (0, shingle_words))
    tokens = np.zeros(num_words, np.uint64)
    for offset in range(shingle_words):
        in_same_text = text_idx[offset : offset + num_words] == words.text
        tokens = mix64(tokens + digests[offset : offset + num_words] * in_same_text)
    is_shingle_start = in_same_text | (np.diff(words.text, prepend=-1) > 0)
    return words.text[is_shingle_start], tokens[is_shingle_start]


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate by digest across batches, so that each text is shuffled at most once per task."""
    seen = set()
    for batch in batches:
        index_by_digest = {
            digest: i
            for i, digest in enumerate(batch["digest"].to_pylist())
            if digest not in seen
        }
        seen.update(index_by_digest)
        yield batch.take(pa.array(index_by_digest.values(), pa.int64()))


def _deduplicate_shard(shard: pa.Table) -> pa.Table:
    return pa.Table.from_batches(_deduplicate_batches(shard.to_batches()))


def _short_keys(tokens: np.ndarray, num_ranges: int) -> np.ndarray:
    """Return keys with each token's hash range in the upper 32 bits and its low four bytes in the lower 32."""
    return (tokens >> _HALF) * np.uint64(num_ranges) >> _HALF << _HALF | tokens.astype(
        np.uint32
    )


def _resolve_magnitude_requests(questions: pa.Table) -> pa.Table:
    """Return the magnitude of each token in one hash range, preserving each shard's request order."""
    (suffixes, starts), (counts, _) = _unpack_binary(
        questions["rests"], "<u4"
    ), _unpack_binary(questions["counts"], "<u2")
    token_idx = np.unique(suffixes, return_inverse=True)[1]
    magnitudes = np.ceil(np.log2(np.bincount(token_idx, counts))).astype(np.uint8)
    return questions.select(["shard", "range"]).append_column(
        "magnitudes", _pack_binary(magnitudes[token_idx], starts)
    )


def _sort_by_rarity(
    tokens: np.ndarray, magnitudes: np.ndarray, min_percent: int
) -> tuple:
    num_shared = np.count_nonzero(magnitudes)
    if not num_shared or 100 * num_shared < min_percent * len(tokens):
        return None, None
    order = np.argsort(magnitudes, kind="stable")[-num_shared:]
    return tokens[order].view(np.int64), magnitudes[order].tobytes()


def _pack_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``values`` at ``starts`` and pack each slice into one binary value."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _unpack_binary(packed: pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    combined = packed.cast(pa.large_binary()).combine_chunks()
    offsets = np.frombuffer(
        combined.buffers()[1], np.int64, len(combined) + 1, 8 * combined.offset
    )
    values = np.frombuffer(combined.buffers()[2][offsets[0] : offsets[-1]], kind)
    return values, (offsets[:-1] - offsets[0]) // values.itemsize
