"""Encode text to SentencePiece token ids with the ``tokenizers`` library, and decode ids back to text.

Pieces never cross word boundaries, so each distinct word in a batch is encoded once, using multiple threads, and each
text's ids are assembled from the ids of its words. This also makes it cheap to verify every word against the
``sentencepiece`` library. Spaces are replaced with markers here rather than in the ``Metaspace`` step of
``tokenizers``, which would split runs of spaces and omit the dummy prefix for text that starts with a space.

Nulls propagate through encoding and decoding, an empty string yields no ids, and texts are never truncated. The
functions take and return columns, so duplicate rows and the names of other columns do not affect them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from homeward.llm.passages import utf8
from homeward.llm.piece_model import CONTROL, SPACE_MARKER, SentencePieceModel

DEFAULT_MODEL = "piece_bpe_32k.model"
THREADS = 2
BYTES_AT_ONCE = 6 << 20
IDS_AT_ONCE = 1 << 20
WORDS_PER_LINE, LINES_AT_ONCE = 128, 128

# Appending this protobuf field to a model disables its character map, dummy prefix and extra whitespace removal.
_NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# The surrogateescape error handler maps each invalid byte to one of these code points.
_REPLACE_BAD_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)


def read_model(path: str | None = None) -> bytes:
    """Read and validate a model file, by default ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``. Only the driver needs it."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of a model, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}"
        )
    serialized = Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    SentencePieceModel.parse(serialized)
    return serialized


def encode(text: Column | str, model: bytes, threads: int = THREADS) -> Column:
    """Encode each text to token ids, without BOS or EOS. ``threads`` takes effect when a worker first encodes."""

    @arrow_udf("array<int>")
    def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(SentencePieceModel.parse(model), threads)
        for texts in batches:
            yield from (
                encoder.encode(chunk)[0]
                for chunk in _slice_by_size(
                    texts, pc.binary_length(texts), BYTES_AT_ONCE
                )
            )

    return encode_pieces(text)


def encode_verified(text: Column | str, model: bytes, threads: int = THREADS) -> Column:
    """Encode each text to a struct of ``ids`` and two validation flags, all null if the text is null.

    ``parity`` is true if the ``sentencepiece`` library produces the same normalised text and the same ids for every
    word. ``round_trip`` is true if the ids decode back to the input, which fails if normalisation changes the text or
    if it contains the space marker U+2581.
    """

    @arrow_udf("struct<ids: array<int>, parity: boolean, round_trip: boolean>")
    def encode_and_verify_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parsed_model = SentencePieceModel.parse(model)
        encoder = _Encoder(parsed_model, threads, verify_with=model)
        decoder = _Decoder(parsed_model)
        for texts in batches:
            for chunk in _slice_by_size(texts, pc.binary_length(texts), BYTES_AT_ONCE):
                ids, parity = encoder.encode(chunk)
                round_trip = pc.equal(decoder.decode(ids), chunk)
                yield pa.StructArray.from_arrays(
                    [ids, parity, round_trip], ["ids", "parity", "round_trip"]
                )

    return encode_and_verify_pieces(text)


def decode(ids: Column | str, model: bytes) -> Column:
    """Decode each id array to text. Control ids are dropped; null or out-of-range ids decode as the unknown piece."""

    @arrow_udf("string")
    def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Decoder(SentencePieceModel.parse(model)).decode, batches)

    return decode_pieces(ids)


class _Encoder:
    def __init__(
        self, model: SentencePieceModel, threads: int, verify_with: bytes | None = None
    ):
        os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
        self._model = model
        self._normalizer = model.normalizer()
        self._tokenizer = model.word_tokenizer()
        self._original = self._original_for_texts = None
        if verify_with:
            self._original = SentencePieceProcessor(
                model_proto=verify_with + _NO_NORMALISATION
            )
            self._original_for_texts = (
                SentencePieceProcessor(model_proto=verify_with)
                if self._normalizer
                else None
            )

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's token ids and whether they match ``sentencepiece``, if verification is enabled."""
        normalised = [self._normalise(text) for text in utf8(texts)]
        words, word_offsets = _split_words(normalised)
        ids_by_word, is_mismatch = self._encode_words(words.dictionary)
        ids = ids_by_word.take(words.indices)
        mismatch_offsets = np.searchsorted(
            np.flatnonzero(is_mismatch[words.indices.to_numpy()]), word_offsets
        )
        parity = np.diff(mismatch_offsets) == 0
        is_null = texts.is_null()
        if self._original_for_texts is not None:
            expected = (
                self._original_for_texts.normalize(_decode_utf8(text))
                for text in utf8(texts)
            )
            parity &= [
                actual == ref.replace(SPACE_MARKER, " ").encode()
                for actual, ref in zip(normalised, expected)
            ]
        return (
            pa.ListArray.from_arrays(
                ids.offsets.take(word_offsets), ids.values, mask=is_null
            ),
            pc.if_else(is_null, None, parity),
        )

    def _normalise(self, text: bytes) -> bytes:
        if self._normalizer:
            text = self._normalizer.normalize_str(_decode_utf8(text)).encode()
        prefix = b" " if text and self._model.add_dummy_prefix else b""
        return prefix + text.replace(SPACE_MARKER.encode(), b" ")

    def _encode_words(
        self, distinct_words: pa.Array
    ) -> tuple[pa.ListArray, np.ndarray]:
        ids = [np.zeros(0, np.int32)]
        lengths = [[0]]
        mismatches = [np.zeros(0, bool)]
        for start in range(0, len(distinct_words), WORDS_PER_LINE * LINES_AT_ONCE):
            words = _with_space_markers(
                distinct_words.slice(start, WORDS_PER_LINE * LINES_AT_ONCE)
            )
            lines = [
                words[i : i + WORDS_PER_LINE]
                for i in range(0, len(words), WORDS_PER_LINE)
            ]
            encoded = self._tokenizer.encode_batch_fast(
                [" ".join(line) + " " for line in lines]
            )
            flat_ids = np.fromiter(
                chain.from_iterable(line.ids for line in encoded), np.int32
            )
            is_separator = flat_ids == len(self._model.pieces)
            ids.append(flat_ids[~is_separator])
            lengths.append(np.diff(np.flatnonzero(is_separator), prepend=-1) - 1)
            mismatches.append(self._disputed(lines, ids[-1], lengths[-1]))
        offsets = np.cumsum(np.concatenate(lengths))
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids)), np.concatenate(
            mismatches
        )

    def _disputed(
        self, lines: list[list[str]], ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Flag words that ``sentencepiece`` encodes differently. Only mismatched lines are compared word by word."""
        is_mismatch = np.zeros(len(lengths), bool)
        offsets = np.append(0, np.cumsum(lengths))

        def differs(text: str, start: int, count: int) -> bool:
            return (
                self._original.encode(text)
                != ids[offsets[start] : offsets[start + count]].tolist()
            )

        for line_index, line in enumerate(lines if self._original is not None else []):
            start = line_index * WORDS_PER_LINE
            if differs("".join(line), start, len(line)):
                is_mismatch[start : start + len(line)] = [
                    differs(word, i, 1) for i, word in enumerate(line, start)
                ]
        return is_mismatch


class _Decoder:
    def __init__(self, model: SentencePieceModel):
        self._model = model
        self._unknown_id = model.unknown_id
        self._surfaces = pa.array(model.surfaces(), pa.binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        chunks = _slice_by_size(id_lists, id_lists.value_lengths(), IDS_AT_ONCE)
        return pa.array(chain.from_iterable(map(self._decode, chunks)), pa.string())

    def _decode(self, id_lists: pa.Array) -> Iterator[str | None]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0)))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._surfaces.take(ids), mask=id_lists.is_null()
            ),
            b"",
        )
        for text, (start, end) in zip(joined.to_pylist(), pairwise(offsets)):
            yield (
                None
                if text is None
                else _decode_utf8(text[self._added_spaces(ids[start:end]) :])
            )

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces to strip in order to remove the dummy prefix added during encoding."""
        model, num_spaces = self._model, 0
        if model.add_dummy_prefix or model.remove_extra_spaces:
            for piece in (model.pieces[piece_id] for piece_id in ids):
                num_spaces += piece.text.startswith(SPACE_MARKER)
                if piece.kind != CONTROL and not (
                    piece.text == SPACE_MARKER and model.remove_extra_spaces
                ):
                    break
        return num_spaces


def _slice_by_size(
    rows: pa.Array, sizes: pa.Array, target_size: int
) -> Iterator[pa.Array]:
    """Split rows into contiguous chunks of about ``target_size``. A chunk's last row may push it over the target."""
    sizes = sizes.fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // target_size)) + 1
    )
    return (rows[start:end] for start, end in pairwise([0, *split_points, len(rows)]))


def _split_words(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words, including leading spaces, and the word offsets that delimit each text."""
    joined = b"".join(texts)
    text_starts = np.cumsum([0, *map(len, texts)])
    is_space = np.frombuffer(joined, np.uint8) == ord(" ")
    is_word_start = np.zeros(len(joined) + 1, bool)
    is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[text_starts] = True
    starts = np.flatnonzero(is_word_start)
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts) - 1, [None, *map(pa.py_buffer, (starts, joined))]
    )
    return words.dictionary_encode(), np.searchsorted(starts, text_starts)


def _with_space_markers(words: pa.Array) -> list[str]:
    return list(
        map(
            _decode_utf8,
            pc.replace_substring(words, " ", SPACE_MARKER).to_numpy(
                zero_copy_only=False
            ),
        )
    )


def _decode_utf8(encoded: bytes) -> str:
    """Decode UTF-8 as SentencePiece does, with one replacement character per invalid byte."""
    try:
        return encoded.decode()
    except UnicodeDecodeError:
        return encoded.decode(errors="surrogateescape").translate(_REPLACE_BAD_BYTES)
