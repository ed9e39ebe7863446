from __future__ import annotations

import struct
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from homeward.llm import piece_model, pieces, queries
from homeward.llm.piece_model import SentencePieceModel
from homeward.runtime.lineage import literal_table
from tests.comparison import sort_rows, rows_of
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    read_sample_rows,
    with_clashing_columns,
)

FRAGMENTS = [
    *"ab c\n\té日😀▁",
    "  ",
    " " * 19,
    "the",
    "ab",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "<tag>",
]


def encode_proto_field(field_number: int, value: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(value)]) + value


def build_toy_model(
    algorithm: int, byte_fallback: bool, remove_extra_whitespaces: bool
) -> bytes:
    """Build a small serialized SentencePiece model with synthetic pieces and scores."""
    words = [
        "▁",
        "a",
        "b",
        "c",
        "t",
        "h",
        "e",
        "ab",
        "▁a",
        "▁ab",
        "bc",
        "he",
        "the",
        "▁the",
        "<",
        "s",
        ">",
    ]
    entries = [
        ("<unk>", 0, piece_model.UNKNOWN),
        ("<s>", 0, piece_model.CONTROL),
        ("</s>", 0, piece_model.CONTROL),
    ]
    entries += [("<tag>", 0, piece_model.USER_DEFINED)]
    entries += [
        (f"<0x{byte:02X}>", 0, piece_model.BYTE) for byte in range(256 * byte_fallback)
    ]
    entries += [(word, -2 - i**0.5, piece_model.NORMAL) for i, word in enumerate(words)]
    piece_protos = [
        encode_proto_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in entries
    ]
    trainer_spec = bytes([0x18, algorithm, 0x98, 0x02, byte_fallback])
    return (
        b"".join(encode_proto_field(1, proto) for proto in piece_protos)
        + encode_proto_field(2, trainer_spec)
        + encode_proto_field(3, bytes([0x20, remove_extra_whitespaces]))
    )


MODELS = {
    "published": pieces.read_model,
    "unigram with bytes": lambda: build_toy_model(piece_model.UNIGRAM, True, False),
    "unigram that squeezes": lambda: build_toy_model(piece_model.UNIGRAM, False, True),
    "bpe without bytes": lambda: build_toy_model(piece_model.BPE, False, True),
}


@pytest.fixture(scope="module", params=MODELS)
def codec(request):
    if request.param == "published":
        request.getfixturevalue("tokenizer_files")
    serialized = MODELS[request.param]()
    model = SentencePieceModel.parse(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    return pieces._Encoder(model, 2, serialized), pieces._Decoder(model), reference


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_encode_and_decode_match_sentencepiece(codec, texts):
    encoder, decoder, reference = codec
    ids, parity = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode(text) for text in texts] and all(
        parity.to_pylist()
    )
    assert decoder.decode(ids).to_pylist() == [
        reference.decode(reference.encode(text)) for text in texts
    ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(numbers=st.lists(st.integers(3, 400), max_size=8))
def test_decoding_arbitrary_ids_matches_sentencepiece(codec, numbers):
    _, decoder, reference = codec
    ids = [1, *(3 + number % (reference.vocab_size() - 3) for number in numbers), 0, 2]
    assert decoder.decode(pa.array([ids])).to_pylist() == [reference.decode(ids)]


def test_character_map_is_rebuilt_and_verified():
    nfkc_proto = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    default_whitespace_spec = encode_proto_field(3, bytes([0x18, 1, 0x20, 1, 0x28, 1]))
    serialized = (
        build_toy_model(piece_model.UNIGRAM, True, True)
        + nfkc_proto
        + default_whitespace_spec
    )
    model = SentencePieceModel.parse(serialized)
    texts = ["ab", " ｔｈｅ\tﬁ\u00a0 ½ e\u0301\n"]
    ids, parity = pieces._Encoder(model, 1, serialized).encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=serialized).encode(
        texts
    ) and all(parity.to_pylist())
    _, parity = pieces._Encoder(
        replace(model, character_map=b""), 1, serialized
    ).encode(pa.array(texts))
    assert parity.to_pylist() == [True, False]


def test_parity_check_detects_model_mismatch():
    serialized = build_toy_model(piece_model.UNIGRAM, True, False)
    mismatched_model = replace(
        SentencePieceModel.parse(serialized), byte_fallback=False
    )
    encoder = pieces._Encoder(mismatched_model, 1, serialized)
    assert encoder.encode(pa.array(["the ab", "ab é", None, "ab"]))[1].to_pylist() == [
        True,
        False,
        None,
        True,
    ]


@pytest.mark.parametrize(
    "serialized", [b"", b"\xff\xff", b"\x0a\x7f", build_toy_model(3, False, False)]
)
def test_rejects_invalid_model(serialized):
    with pytest.raises(ValueError):
        SentencePieceModel.parse(serialized)


def test_encodes_sample_and_edge_case_rows_without_truncation(
    spark, data_dir, tokenizer_files
):
    rows = (
        read_sample_rows(data_dir, "documents") + edge_case_documents() + [(1, "a▁b")]
    )
    reference = SentencePieceProcessor(model_proto=pieces.read_model())
    expected = [
        (doc_id, None, None, None, 0) for doc_id, text, *_ in rows if text is None
    ]
    for doc_id, text, *_ in (row for row in rows if row[1] is not None):
        expected.append(
            (
                doc_id,
                reference.encode(text),
                True,
                "▁" not in text,
                len(reference.encode(text)),
            )
        )
    assert rows_of(
        queries.encode_documents(with_clashing_columns(documents(spark, rows)))
    ) == sort_rows(expected)


def test_round_trip_through_spark_in_small_batches(spark, monkeypatch, tokenizer_files):
    monkeypatch.setattr(pieces, "BYTES_AT_ONCE", 10)
    monkeypatch.setattr(pieces, "IDS_AT_ONCE", 10)
    model = pieces.read_model()
    docs = documents(spark, edge_case_documents())
    encoded_df = docs.select("doc_id", pieces.encode("text", model).alias("ids"))
    assert rows_of(encoded_df.select("doc_id", pieces.decode("ids", model))) == rows_of(
        docs.select("doc_id", "text")
    )
    invalid_ids_df = literal_table(spark, [([None, -1, 10**6],)], "ids array<int>")
    assert rows_of(invalid_ids_df.select(pieces.decode("ids", model))) == [(" ⁇ " * 3,)]


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        pieces.read_model()
