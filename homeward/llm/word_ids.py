"""Encode a corpus as sequences of word ids, for a vocabulary of any size.

Each task splits its texts into single-language *shards* and dictionary-encodes each shard. Only the shard dictionaries
are aggregated, so a word contributes at most one row per shard regardless of its frequency. The resulting vocabulary is
broadcast if it is small enough, and otherwise joined with the dictionaries.

Only A to Z are lower-cased. Spaces and tabs separate words. Line breaks and ``.,;:!?`` also end a text segment, called
a *piece*.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from homeward.llm.passages import utf8
from homeward.llm.quotient_filter import encode_byte_planes, decode_byte_planes
from homeward.runtime.lineage import store
from homeward.runtime.numbering import add_running_totals

UNKNOWN_LANGUAGE = "und"
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
SHARD_BYTES = 24 << 20
MAX_BROADCAST_BYTES = 48 << 20

_PLAIN = bytes.maketrans(b"\t" + PIECE_ENDS, b" " + b"." * len(PIECE_ENDS)).lower()
_SEQUENCES = "size long, ids binary"
_SHARDS = pa.schema(
    {
        "lang": pa.string(),
        "size": pa.int64(),
        "sequence": pa.binary(),
        "total": pa.int64(),
        "words": pa.list_(pa.binary()),
        "counts": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class IndexedCorpus:
    """An encoded corpus. Its materialized tables are valid only within the enclosing working-table scope.

    Attributes:
        vocabulary: ``(lang, word, count, id)`` for the frequent words. Ids start at 1 and are unique across languages.
        languages: ``(lang, total)``, the total word count per language, including rare words.
        sequences: ``(size, ids)`` per shard, packed by ``encode_byte_planes``. Id 0 marks a rare word or the end of a
            piece.
        id_bits: Bit length of the largest id.
        length: Total length of all sequences.
    """

    vocabulary: DataFrame
    languages: DataFrame
    sequences: DataFrame
    id_bits: int
    length: int


def assign_word_ids(docs: DataFrame, min_count: int) -> IndexedCorpus:
    """Assign an id to each word of ``(lang, text)`` rows that occurs at least ``min_count`` times in its language."""
    texts = docs.select(coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    tokenized = texts.mapInArrow(_split_into_shards, from_arrow_schema(_SHARDS))
    shards = store(tokenized.withColumn("shard", monotonically_increasing_id()))
    by_word = shards.selectExpr(
        "lang", "inline(arrays_zip(words, counts)) AS (word, count)"
    ).groupBy("lang", "word")
    frequent_words = by_word.agg(F.sum("count").alias("count")).where(
        col("count") >= min_count
    )
    vocabulary = store(
        add_running_totals(store(frequent_words), [], ["lang", "word"], id=lit(1))
    )
    vocab_size, vocab_bytes = vocabulary.agg(
        count("*"), expr("sum(octet_length(lang) + octet_length(word) + 16)")
    ).first()
    encode = (
        _encode_with_broadcast
        if (vocab_bytes or 0) <= MAX_BROADCAST_BYTES
        else _encode_with_join
    )
    languages = shards.groupBy("lang").agg(F.sum("total").alias("total"))
    length = shards.agg(F.sum("size")).first()[0] or 0
    return IndexedCorpus(
        vocabulary,
        languages,
        store(encode(shards, vocabulary)),
        vocab_size.bit_length(),
        length,
    )


def _encode_with_broadcast(shards: DataFrame, vocabulary: DataFrame) -> DataFrame:
    broadcast_vocab = shards.sparkSession.sparkContext.broadcast(
        vocabulary.select("lang", "word", "id").toArrow()
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch.to_struct_array()):
            lang_vocab = broadcast_vocab.value.filter(
                pc.equal(broadcast_vocab.value["lang"], shard["lang"])
            )
            indices = pc.index_in(lang_vocab["word"], shard["words"].values)
            yield _encode_shard(
                shard, indices.drop_null(), lang_vocab["id"].filter(indices.is_valid())
            )

    return shards.select("size", "sequence", "lang", "words").mapInArrow(
        encode_batches, _SEQUENCES
    )


def _encode_with_join(shards: DataFrame, vocabulary: DataFrame) -> DataFrame:
    id_mappings = (
        shards.selectExpr("shard", "lang", "posexplode(words) AS (place, word)")
        .join(vocabulary, ["lang", "word"])
        .groupBy("shard")
        .agg(collect_list(struct("place", "id")).alias("known"))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch.to_struct_array()):
            yield _encode_shard(shard, *shard["known"].values.flatten())

    return (
        shards.join(id_mappings, "shard")
        .select("size", "sequence", "known")
        .mapInArrow(encode_batches, _SEQUENCES)
    )


def _split_into_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer texts by language, flushing the largest buffer as a shard whenever the total reaches ``SHARD_BYTES``."""
    buffers = defaultdict(list)
    sizes = Counter()
    total_bytes = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), utf8(batch["text"])):
            buffers[lang].append(
                normalized := text.translate(_PLAIN).replace(b".", b" . ") + b" ."
            )
            sizes[lang], total_bytes = sizes[lang] + len(normalized), total_bytes + len(
                normalized
            )
            if total_bytes >= SHARD_BYTES:
                largest_lang = max(sizes, key=sizes.get)
                total_bytes -= sizes.pop(largest_lang)
                yield _shard(largest_lang, buffers.pop(largest_lang))
    yield from map(_shard, buffers, buffers.values())


def _shard(lang: str, texts: list[bytes]) -> pa.RecordBatch:
    """Dictionary-encode the texts as 1-based indices into ``words``, with 0 marking the end of a piece."""
    # Reserve the first two dictionary entries for the empty token (from consecutive spaces) and the piece delimiter.
    tokens = (
        pc.split_pattern(pa.array([b" .", *texts], pa.large_binary()), b" ")
        .flatten()
        .dictionary_encode()
    )
    indices = tokens.indices.to_numpy()
    sequence = indices[indices > 0] - 1
    words = tokens.dictionary[2:].cast(pa.binary())
    counts = np.bincount(sequence)[1:]
    list_arrays = [
        pa.ListArray.from_arrays([0, len(words)], values) for values in (words, counts)
    ]
    packed = encode_byte_planes(sequence, len(words).bit_length())
    return pa.record_batch(
        [[lang], [len(sequence)], [packed], [counts.sum()], *list_arrays],
        schema=_SHARDS,
    )


def _encode_shard(
    shard: pa.StructScalar, indices: pa.Array, ids: pa.Array
) -> pa.RecordBatch:
    """Remap a shard's sequence from dictionary ``indices`` to global word ``ids``. Unmapped words become 0."""
    sequence = decode_byte_planes(
        shard["sequence"].as_py(), shard["size"].as_py()
    ).view(np.int64)
    id_lookup = np.zeros(sequence.max() + 1, np.int64)
    id_lookup[indices.to_numpy() + 1] = ids.to_numpy()
    return pa.record_batch(
        {
            "size": [len(sequence)],
            "ids": [
                encode_byte_planes(
                    id_lookup[sequence], int(id_lookup.max()).bit_length()
                )
            ],
        }
    )
