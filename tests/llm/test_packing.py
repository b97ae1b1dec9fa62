"""Tests that packed sequences contain every token of every document exactly once."""

import itertools
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rainledger.llm import packing, queries
from rainledger.llm.corpus import resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

BPE_TOKENIZER_PATH = resolve_tokenizer_path(queries.BYTE_PAIR_TOKENIZER)


def encode_with_reference_tokenizer(texts, path=BPE_TOKENIZER_PATH):
    encodings = Tokenizer.from_file(path).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


def get_sequence_lengths(pieces, capacity):
    """Return the length of each sequence, asserting that its pieces have no gaps or overlaps."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return lengths


@given(
    st.dictionaries(st.integers(1, 20), st.integers(0, 3), max_size=5),
    st.integers(0, 40),
)
def test_subset_sum_minimises_unused_capacity(available, capacity):
    subset = packing.solve_subset_sum(available, capacity)
    choices = itertools.product(*(range(count + 1) for count in available.values()))
    sums = (
        sum(n * length for n, length in zip(choice, available)) for choice in choices
    )
    assert subset <= Counter(available)
    assert sum(subset.elements()) == max(total for total in sums if total <= capacity)


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**12)))
def test_bounded_number_of_patterns_covers_any_histogram(histogram):
    patterns = list(packing.generate_packing_patterns(histogram, 32))
    packed_counts = Counter()
    for pattern, num_sequences in patterns:
        assert num_sequences > 0 and sum(pattern.elements()) <= 32
        packed_counts.update(
            {length: count * num_sequences for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(patterns) <= 32 * 6


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError):
        list(packing.generate_packing_patterns({33: 1}, 32))


@pytest.mark.parametrize("name", [queries.BYTE_PAIR_TOKENIZER, "word_bpe_49k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(n, 3 * n) for n in range(30)),
        prose(99, 20_000),
        "same",
        "same",
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(docs_df, resolve_tokenizer_path(name), 48), 48
    )
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 48).collect()
    }
    pieces = packed_df.sort("start").collect()
    token_ids_by_doc = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(token_ids_by_doc[piece.doc_id])
        token_ids_by_doc[piece.doc_id] += sequences[piece.sequence_id].ids[
            piece.offset :
        ][: piece.length]
    assert token_ids_by_doc == dict(
        enumerate(encode_with_reference_tokenizer(texts, resolve_tokenizer_path(name)))
    )
    assert {n: row.n_tokens for n, row in sequences.items()} == get_sequence_lengths(
        pieces, 48
    )


@pytest.mark.parametrize("text, size", [("a b c", 4), ("a b c d", 1024)])
def test_power_of_two_length_is_not_padded(spark, text, size):
    docs_df = documents(spark, [text] * 3, ids=[5, 5, None])
    (row,) = packing.assemble_sequences(
        packing.pack_pieces(packing.tokenize_and_split(docs_df, BPE_TOKENIZER_PATH))
    ).collect()
    assert len(row.ids) == size and row.offsets == [0]


def test_empty_input_returns_no_pieces(spark):
    assert packing.pack_pieces(
        packing.tokenize_and_split(documents(spark, []), BPE_TOKENIZER_PATH)
    ).isEmpty()


def test_query_packs_generated_documents(spark, generated_dir):
    table = pq.read_table(f"{generated_dir}/documents.parquet").to_pydict()
    token_ids_by_doc = dict(
        zip(table["doc_id"], encode_with_reference_tokenizer(table["text"]))
    )
    pieces = queries.packed_pieces(spark, generated_dir).collect()
    for piece in pieces:
        piece_token_ids = token_ids_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *piece_token_ids)
        )
        assert piece.doc_tokens == len(token_ids_by_doc[piece.doc_id])
    lengths = get_sequence_lengths(pieces, 1024)
    assert (
        lengths.total()
        == sum(map(len, token_ids_by_doc.values()))
        > 0.99 * 1024 * len(lengths)
    )
