"""Tests that prefix doubling finds the same repeated bytes as a brute-force sliding window count."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from rainledger.llm import queries
from rainledger.llm.repeated_spans import remove_spans, find_repeated_spans
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


def compute_coverage_brute_force(texts, window_size):
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + window_size]
        for text in encoded_texts
        for i in range(len(text) - window_size + 1)
    )
    for text in encoded_texts:
        mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if window_counts[text[i : i + window_size]] > 1:
                mask[i : i + window_size] = b"\1" * window_size
        yield text, mask


def get_covered_spans(mask):
    runs = (
        list(offsets)
        for is_covered, offsets in groupby(range(len(mask)), mask.__getitem__)
        if is_covered
    )
    return [(run[0], run[-1] + 1) for run in runs]


def assert_matches_brute_force(spark, texts, min_bytes=200, **options):
    docs = with_conflicting_columns(documents(spark, texts))
    rows = (
        remove_spans(docs, find_repeated_spans(docs, min_bytes, **options))
        .sort("doc_id")
        .collect()
    )
    for row, (text, mask) in zip(
        rows, compute_coverage_brute_force(texts, min_bytes), strict=True
    ):
        assert [tuple(span) for span in row.spans] == get_covered_spans(
            mask
        ), row.doc_id
        assert row.kept == bytes(
            byte for byte, is_covered in zip(text, mask) if not is_covered
        )


def test_removes_repeated_spans_at_exact_byte_offsets(spark):
    passage = prose(0, 400).encode("ascii", "ignore").decode()
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 199,
        "b" * 200,
        "c" * 201,
        "ha " * 300,
        "é" * 150,
        "ũé" + "é" * 99,
    ]
    for i, size in enumerate([150, 199, 200, 201, 230, 300, 450]):
        shared_text = prose(100 + i, 200).encode("ascii", "ignore").decode()[:size]
        texts += [
            f"{prose(i + 1, 30)}<{shared_text}>",
            f"[{shared_text}]{prose(i + 50, 70)}",
        ]
    texts += [passage, passage, f"{passage[:700]}#{passage[701:]}"]
    repeated_text = prose(200, 60)
    split_text = prose(201, 50)
    texts += [
        f"{repeated_text} 1 {repeated_text}",
        split_text[:120],
        split_text[120:],
        split_text,
    ]
    texts.append(f"{prose(300, 60_000)} {passage[300:900]} {prose(301, 20_000)}")
    assert_matches_brute_force(spark, texts)


@pytest.mark.parametrize(
    "min_bytes, seed, lot_rows", [(12, 3, 4), (30, 15, 10_000), (41, 9, 2)]
)
def test_finds_dense_overlapping_repeats_across_seed_and_batch_sizes(
    spark, min_bytes, seed, lot_rows
):
    rng = random.Random(min_bytes)
    fragments = [
        "".join(rng.choices("abc", k=rng.randint(1, min_bytes // 2))) for _ in range(9)
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(60)]
    assert_matches_brute_force(spark, texts, min_bytes, seed=seed, lot_rows=lot_rows)


def test_ignores_duplicate_rows_and_null_ids(spark):
    text = prose(1, 200)
    assert find_repeated_spans(documents(spark, [text] * 3, ids=[7, 7, None])).isEmpty()


def test_empty_table_has_no_spans(spark):
    assert find_repeated_spans(documents(spark, [])).isEmpty()


def test_rejects_seed_too_long_for_min_bytes(spark):
    with pytest.raises(ValueError):
        find_repeated_spans(documents(spark, []), 100, seed=51)


def test_repeated_bytes_query_on_generated_documents(spark, generated_dir):
    table = pq.read_table(f"{generated_dir}/documents.parquet").to_pydict()
    expected = []
    for doc_id, (text, mask) in zip(
        table["doc_id"], compute_coverage_brute_force(table["text"], 200)
    ):
        remaining_bytes = bytes(
            byte for byte, is_covered in zip(text, mask) if not is_covered
        )
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        expected.append(
            (doc_id, len(text), sum(mask), len(get_covered_spans(mask)), digest)
        )
    assert_rows_equal(queries.repeated_bytes(spark, generated_dir), expected)
