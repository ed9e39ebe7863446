"""Count frequent phrases exactly, using counting quotient filters merged across shards.

Each phrase's word ids are packed into a single key, and each task counts its keys in filters of bounded size. A
*merge step* splits every filter into N quotient ranges and merges groups of N parts from the same range into one
filter. Filter size therefore stays constant while the ranges narrow, until each range has a single filter. A phrase has
at most one entry per filter regardless of its frequency, and three steps are enough for millions of filters.

Phrases are counted one length at a time, with Apriori pruning. A phrase cannot be more frequent than its subphrases, so
it is counted only if its prefix and suffix were both frequent at the previous length. A fixed-size bitmap *prefilter*
performs that membership test. Its false positives cost time but do not affect the counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from homeward.llm.passages import hash_to_bucket, mix64, utf8
from homeward.llm.quotient_filter import (
    QuotientFilter,
    pack_keys,
    unpack_keys,
    decode_byte_planes,
)
from homeward.llm.rows import group_round_robin
from homeward.llm.word_ids import IndexedCorpus
from homeward.runtime.lineage import literal_table, store
from homeward.runtime.settings import MAX_PARTITIONS

# Each initial filter is built from this many word ids. A merge step splits it into at most 2 ** MAX_SPLIT_BITS parts.
FILTER_WORDS = 1 << 21
MAX_SPLIT_BITS = 8
MIN_ID_BITS = 16
# The prefilter bitmap has 2 ** SIEVE_BITS bits (16 MB).
SIEVE_BITS = 27

_PARTS = "prefix long, filter binary"
_PHRASES = "ids array<long>, count long, mesh long"


def frequent_phrases(
    corpus: IndexedCorpus, min_count: int, max_words: int
) -> DataFrame:
    """Return ``(ids, count)`` for each phrase of 2 to ``max_words`` words that occurs at least ``min_count`` times."""
    spark = corpus.sequences.sparkSession
    result_df = literal_table(spark, [], _PHRASES)
    prefilter = None
    for words in range(2, max_words + 1):
        phrases_df = store(_count_phrases(corpus, words, min_count, prefilter))
        result_df = result_df.union(phrases_df)
        if (
            words == max_words
            or not (cells := _build_prefilter_cells(phrases_df)).num_rows
        ):
            break
        prefilter = spark.sparkContext.broadcast(
            (cells["cell"].to_numpy(), cells["bits"].to_numpy())
        )
    return result_df.drop("mesh")


def _count_phrases(
    corpus: IndexedCorpus, words: int, min_count: int, prefilter: Broadcast | None
) -> DataFrame:
    id_bits = max(corpus.id_bits, MIN_ID_BITS)
    parallelism = corpus.sequences.sparkSession.sparkContext.defaultParallelism
    final_bits = math.ceil(math.log2(max(corpus.length / FILTER_WORDS, parallelism, 2)))
    prefix_bits_by_step = sorted(range(final_bits, 0, -MAX_SPLIT_BITS))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in _phrase_keys(batches, words, id_bits, prefilter):
            yield _parts(
                QuotientFilter.counting(keys, words * id_bits), prefix_bits_by_step[0]
            )

    def merge_and_split(parts: pa.Table) -> pa.Table:
        merged = _merged(parts)
        return pa.table(_parts(merged, merged.prefix_bits + MAX_SPLIT_BITS))

    def merge_and_extract_phrases(parts: pa.Table) -> pa.Table:
        keys, counts = _merged(parts).items(min_count)
        ids = np.array(list(unpack_keys(keys, id_bits, words)))
        id_lists = pa.ListArray.from_arrays(
            np.arange(len(counts) + 1) * words, ids.T.ravel().view(np.int64)
        )
        return pa.table(
            {"ids": id_lists, "count": counts, "mesh": _prefilter_bit_index(ids)}
        )

    parts_df = corpus.sequences.mapInArrow(count_partition, _PARTS)
    num_partitions = min(1 << final_bits, MAX_PARTITIONS)
    for prefix_bits in prefix_bits_by_step:
        num_salts = 1 << final_bits - prefix_bits
        salted_df = parts_df.withColumn(
            "merge",
            col("prefix") * num_salts + pmod(xxhash64("filter"), lit(num_salts)),
        )
        func_and_schema = (
            (merge_and_split, _PARTS)
            if num_salts > 1
            else (merge_and_extract_phrases, _PHRASES)
        )
        parts_df = group_round_robin(salted_df, "merge", num_partitions).applyInArrow(
            *func_and_schema
        )
    return parts_df


def _phrase_keys(
    batches: Iterator[pa.RecordBatch],
    words: int,
    id_bits: int,
    prefilter: Broadcast | None,
) -> Iterator[np.ndarray]:
    """Yield the packed key of every candidate phrase occurrence, in one array per quotient filter."""
    bitmap = np.zeros(max(1, (1 << SIEVE_BITS) // 64), np.int64)
    if prefilter:
        bitmap[prefilter.value[0]] = prefilter.value[1]
    for ids in _overlapping_chunks(batches, words):
        subphrase_columns = [
            ids[offset : len(ids) - words + 2 + offset] for offset in range(words - 1)
        ]
        is_candidate = np.logical_and.reduce(
            [column > 0 for column in subphrase_columns]
        )
        if prefilter:
            bit_indices = _prefilter_bit_index(
                column[is_candidate] for column in subphrase_columns
            )
            is_candidate[is_candidate] = (
                bitmap[bit_indices >> 6] >> (bit_indices & 63) & 1
            )
        if len(starts := np.flatnonzero(is_candidate[:-1] & is_candidate[1:])):
            yield pack_keys([ids[starts + offset] for offset in range(words)], id_bits)


def _overlapping_chunks(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[np.ndarray]:
    """Yield a partition's word ids in chunks that overlap by ``words - 1``, so each phrase falls in exactly one."""
    ids = np.zeros(0, np.uint64)
    for batch in batches:
        for encoded_ids, size in zip(utf8(batch["ids"]), batch["size"].to_pylist()):
            ids = np.append(ids, decode_byte_planes(encoded_ids, size))
            while len(ids) >= FILTER_WORDS + words:
                yield ids[: FILTER_WORDS + words - 1]
                ids = ids[FILTER_WORDS:]
    if len(ids) >= words:
        yield ids


def _prefilter_bit_index(ids: Iterable[np.ndarray]) -> np.ndarray:
    """Return the prefilter bit index of each phrase, given one id array per word position."""
    hashes = np.uint64(0)
    for column in ids:
        hashes = mix64(hashes + column)
    return hash_to_bucket(hashes, SIEVE_BITS)


def _build_prefilter_cells(phrases_df: DataFrame) -> pa.Table:
    """Collect the nonzero 64-bit cells of the prefilter bitmap."""
    grouped = phrases_df.groupBy(expr("int(mesh DIV 64)").alias("cell"))
    return grouped.agg(expr("bit_or(shiftleft(1L, int(mesh % 64))) AS bits")).toArrow()


def _parts(counts: QuotientFilter, prefix_bits: int) -> pa.RecordBatch:
    parts = list(counts.split(prefix_bits))
    return pa.record_batch(
        {
            "prefix": [part.prefix for part in parts],
            "filter": [part.to_bytes() for part in parts],
        }
    )


def _merged(parts: pa.Table) -> QuotientFilter:
    return QuotientFilter.merging(
        list(map(QuotientFilter.from_bytes, utf8(parts["filter"])))
    )
