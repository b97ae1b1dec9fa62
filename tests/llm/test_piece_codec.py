"""Tests that the rebuilt tokenizer matches SentencePiece token IDs and round-trips losslessly."""

import random
import struct
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from rainledger.llm import piece_model, queries
from rainledger.llm.corpus import resolve_tokenizer_path
from rainledger.llm.piece_codec import decode_pieces, encode_pieces
from rainledger.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

MODEL_PATH = resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL)


def encode_protobuf_field(field_number, value):
    """Encode a small integer, float or short byte string as a protobuf field."""
    if isinstance(value, float):
        return bytes([field_number << 3 | 5]) + struct.pack("<f", value)
    tag = field_number << 3 | (2 if isinstance(value, bytes) else 0)
    tag_bytes = bytes([tag] if tag < 128 else [tag & 127 | 128, tag >> 7])
    return tag_bytes + (
        bytes([len(value)]) + value if isinstance(value, bytes) else bytes([value])
    )


def build_unigram_model(
    vocab, byte_fallback=True, squeeze=True, dummy_prefix=True, kind=NORMAL
):
    """Build a serialized unigram model with synthetic scores."""
    rng = random.Random(0)
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [(token, -rng.uniform(2, 9), kind) for token in vocab]
    encoded_pieces = (
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, t.encode())
            + encode_protobuf_field(2, s)
            + encode_protobuf_field(3, k),
        )
        for t, s, k in pieces
    )
    trainer_spec = encode_protobuf_field(
        2,
        encode_protobuf_field(3, piece_model.UNIGRAM)
        + encode_protobuf_field(35, byte_fallback),
    )
    return (
        b"".join(encoded_pieces)
        + trainer_spec
        + encode_protobuf_field(
            3,
            encode_protobuf_field(3, dummy_prefix) + encode_protobuf_field(4, squeeze),
        )
    )


def generate_random_texts(alphabet, count=300):
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 14))) for _ in range(count)]


def encode_and_compare_with_sentencepiece(spark, texts, model_path):
    docs = with_conflicting_columns(documents(spark, texts))
    rows = (
        decode_pieces(encode_pieces(docs, model_path), model_path)
        .sort("doc_id")
        .collect()
    )
    processor = SentencePieceProcessor(model_file=model_path)
    assert [row.ids for row in rows] == processor.encode([text or "" for text in texts])
    assert all(row.parity for row in rows)
    return rows


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 50_000),
        *generate_random_texts([*"ab\né1🙂", " ", "   ", "the", "΁"]),
    ]
    rows = encode_and_compare_with_sentencepiece(spark, texts, MODEL_PATH)
    assert [row.text for row in rows] == [text or "" for text in texts]
    assert all(row.round_trip for row in rows)
    tokenizer = PieceModel.parse(Path(MODEL_PATH).read_bytes()).tokenizer()
    assert tokenizer.decode_batch([row.ids for row in rows]) == [
        row.text for row in rows
    ]


def test_text_with_whitespace_marker_reports_failed_round_trip(spark):
    rows = encode_and_compare_with_sentencepiece(spark, ["a▁ b", "▁"], MODEL_PATH)
    assert not any(row.round_trip for row in rows)


@pytest.mark.parametrize(
    "extra, options",
    [
        ([], {}),
        ([], {"byte_fallback": False, "squeeze": False}),
        (["a▁b"], {"dummy_prefix": False}),
    ],
)
def test_unigram_models_match_sentencepiece(spark, tmp_path, extra, options):
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        build_unigram_model(
            [*"▁abc", "▁a", "ab", "bc", "▁ab", "abc", *extra], **options
        )
    )
    encode_and_compare_with_sentencepiece(
        spark, generate_random_texts("aabbcc  é"), str(model_path)
    )


@pytest.mark.parametrize(
    "alphabet, backend_agrees",
    [("abcé  \t\r\n\x01\u00a0\u3000ﬁａ①", True), ("aeａﬁｶ \u0301\u0308\uff9e", False)],
    ids=["single_characters", "combining_marks"],
)
def test_character_map_normalization_matches_sentencepiece(
    spark, tmp_path, alphabet, backend_agrees
):
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    model_path = tmp_path / "normalising.model"
    model_path.write_bytes(
        build_unigram_model([*"▁abcé", "▁a", "ab", "fi"])
        + normalizer.serialized_model_proto()
    )
    texts = generate_random_texts(alphabet)
    rows = (
        encode_pieces(documents(spark, texts), str(model_path)).sort("doc_id").collect()
    )
    assert [row.ids for row in rows] == SentencePieceProcessor(
        model_file=str(model_path)
    ).encode(texts)
    assert all(row.parity for row in rows) == backend_agrees


def test_decodes_edge_case_token_ids(spark):
    id_rows = [(None,), ([],), ([1, 2],), ([None, 99_999],), ([3 + 0xC3],)]
    decoded_df = decode_pieces(
        spark.createDataFrame(id_rows, "ids array<int>"), MODEL_PATH
    )
    assert [row.text for row in decoded_df.collect()] == ["", "", "", "⁇  ⁇ ", "�"]


def test_encoding_preserves_row_count(spark):
    assert (
        encode_pieces(documents(spark, ["a"] * 3, ids=[1, 1, None]), MODEL_PATH).count()
        == 3
    )
    assert encode_pieces(documents(spark, []), MODEL_PATH).isEmpty()


@pytest.mark.parametrize(
    "content",
    [b"", b"\x0a\x7f", b"{}", build_unigram_model("ab", kind=piece_model.USER_DEFINED)],
)
def test_rejects_invalid_or_unsupported_model_files(content):
    with pytest.raises(ValueError):
        PieceModel.parse(content)


def test_sentencepiece_ids_query_on_generated_documents(spark, generated_dir):
    table = pq.read_table(f"{generated_dir}/documents.parquet").sort_by("doc_id")
    result = queries.sentencepiece_ids(spark, generated_dir).toArrow().sort_by("doc_id")
    expected = SentencePieceProcessor(model_file=MODEL_PATH).encode(
        table["text"].to_pylist()
    )
    assert result["ids"].to_pylist() == expected and all(
        result["round_trip"].to_pylist()
    )
