"""Parse a SentencePiece model file without the protobuf library and convert it for the ``tokenizers`` library."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


class SentencePiece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class SentencePieceModel:
    """The model fields that determine how text is encoded. A piece's id is its index in ``pieces``."""

    pieces: list[SentencePiece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> SentencePieceModel:
        """Parse a unigram or BPE model. Raises ``ValueError`` if its token ids cannot be reproduced."""
        fields = list(_fields(serialized))
        entries = (
            dict(_fields(value)) for field_number, value in fields if field_number == 1
        )
        pieces = [
            SentencePiece(
                e[1].decode(),
                *struct.unpack("<f", e.get(2, bytes(4))),
                e.get(3, NORMAL),
            )
            for e in entries
        ]
        messages = (
            b"".join(
                value for field_number, value in fields if field_number == spec_field
            )
            for spec_field in (2, 3)
        )
        trainer_spec, normalizer_spec = (dict(_fields(message)) for message in messages)
        model = cls(
            pieces=pieces,
            algorithm=trainer_spec.get(3, UNIGRAM),
            byte_fallback=bool(trainer_spec.get(35, False)),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()),
            character_map=normalizer_spec.get(2, b""),
            add_dummy_prefix=bool(normalizer_spec.get(3, True)),
            remove_extra_spaces=bool(normalizer_spec.get(4, True)),
        )
        whitespace_as_suffix = trainer_spec.get(24, False)
        escape_whitespaces = normalizer_spec.get(5, True)
        if model.algorithm not in (UNIGRAM, BPE) or not any(
            piece.kind == UNKNOWN for piece in pieces
        ):
            raise ValueError(
                "only unigram and BPE models with an unknown piece are supported"
            )
        spans_words = re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}").search
        if (
            whitespace_as_suffix
            or not escape_whitespaces
            or any(spans_words(piece.text) for piece in pieces)
        ):
            raise ValueError(
                "only models that mark the start of each word and keep pieces within words are supported"
            )
        return model

    def normalizer(self) -> normalizers.Normalizer | None:
        """Build a normalizer that maps characters and collapses spaces, or return None if the model does neither."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.remove_extra_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""))
        return normalizers.Sequence(steps) if steps else None

    def word_tokenizer(self) -> Tokenizer:
        """Build a tokenizer for normalized words, each prefixed with the markers for its preceding spaces.

        To encode several words in one call, separate them with a plain space, which gets the id ``len(pieces)``.
        """
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.add_tokens(
            [
                AddedToken(p.text, normalized=False)
                for p in self.pieces
                if p.kind == USER_DEFINED
            ]
        )
        # Prevent literal text such as "<0x41>" from matching a byte token when some of its characters are unknown.
        unknown_chars = set("<x>0123456789ABCDEF") - {
            piece.text for piece in self.pieces
        }
        if self.byte_fallback and unknown_chars:
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                Regex(f"[{''.join(unknown_chars)}]"), "isolated"
            )
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        special_surfaces = {UNKNOWN: self.unknown_surface, CONTROL: b""}
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == BYTE
                else special_surfaces.get(
                    kind, text.replace(SPACE_MARKER, " ").encode()
                )
            )
            for text, _, kind in self.pieces
        ]

    @property
    def unknown_id(self) -> int:
        return next(
            piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == UNKNOWN
        )

    def _names(self) -> list[str]:
        # The tokenizer's input never has two consecutive spaces, so a piece with that prefix can never match.
        return [
            *(
                f"  {text}" if kind in (UNKNOWN, CONTROL, UNUSED) else text
                for text, _, kind in self.pieces
            ),
            " ",
        ]

    def _unigram(self) -> models.Model:
        # Byte tokens are six characters long. Score them below any six pieces so they never match literal text.
        byte_score = 7 * min(
            -1.0, *(piece.score for piece in self.pieces if piece.kind == NORMAL)
        )
        scores = [
            byte_score if piece.kind == BYTE else piece.score for piece in self.pieces
        ]
        return models.Unigram(
            list(zip(self._names(), [*scores, 0.0])),
            self.unknown_id,
            self.byte_fallback,
        )

    def _bpe(self) -> models.Model:
        """Build the BPE model, deriving the merge rules because the model file does not store them.

        Two pieces merge if their concatenation is also a piece, highest score first. Ties merge from the left, which
        is achieved by ranking the longest left part first.
        """
        scores = {text: score for text, score, kind in self.pieces if kind == NORMAL}
        ranked_merges = sorted(
            (-score, -split_pos, text[:split_pos], text[split_pos:])
            for text, score in scores.items()
            for split_pos in range(1, len(text))
            if text[:split_pos] in scores and text[split_pos:] in scores
        )
        tokens = self._names()
        return models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            [(left, right) for _, _, left, right in ranked_merges],
            unk_token=tokens[self.unknown_id],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            cache_capacity=0,
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a serialized protobuf message."""
    pos = 0
    while pos < len(message):
        key, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(key, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), pos)
            )
            if size is None or pos + size > len(message):
                raise ValueError("not a SentencePiece model")
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[start : start + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, start + i + 1
    raise ValueError("not a SentencePiece model")
