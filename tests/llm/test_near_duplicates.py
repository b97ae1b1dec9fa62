"""Tests that near-duplicate clusters match a brute-force all-pairs alignment."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rainledger.llm.alignment import edit_distance
from rainledger.llm.near_duplicates import (
    ROWS_PER_GROUP,
    OrderMinHash,
    cluster_near_duplicates,
)
from tests.llm.samples import documents, prose, with_conflicting_columns, replace_words


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def cluster_by_brute_force(texts):
    doc_words = [text.lower().split() for text in texts]
    shingles = [
        [tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))]
        for words in doc_words
    ]
    class_ids = list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingles), 2):
        if class_ids[i] != class_ids[j] and 5 * len({*left} & {*right}) >= 4 * len(
            {*left, *right}
        ):
            if 5 * reference_edit_distance(left, right) <= max(len(left), len(right)):
                min_id, max_id = sorted((class_ids[i], class_ids[j]))
                class_ids = [
                    min_id if class_id == max_id else class_id for class_id in class_ids
                ]
    return class_ids


def get_class_ids(docs_df, method=OrderMinHash(), **options):
    clusters_df = cluster_near_duplicates(docs_df, method, **options)
    return [row.class_id for row in clusters_df.sort("doc_id").collect()]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2)), st.lists(st.integers(0, 2)), st.integers(0, 12))
def test_banded_edit_distance_is_exact_within_limit(left, right, limit):
    expected = reference_edit_distance(left, right)
    actual = edit_distance(np.array(left, np.uint64), np.array(right, np.uint64), limit)
    assert actual == (expected if expected <= limit else None)


def test_band_widens_for_large_edit_distance():
    left, right = (
        np.random.default_rng(n).integers(0, 4, 600 + n, np.uint64) for n in (0, 30)
    )
    assert (
        edit_distance(left, right, 600)
        == reference_edit_distance(left.tolist(), right.tolist())
        > 240
    )


@pytest.mark.parametrize("lot_rows", [1, ROWS_PER_GROUP])
def test_clusters_match_brute_force(spark, lot_rows):
    rng, texts = random.Random(0), []
    for seed in range(6):
        text = prose(seed, 104)
        for num_edits in range(8):
            texts.append(
                replace_words(text, rng.sample(range(104), num_edits), f"e{num_edits}-")
            )
    edit_chain_base = prose(10, 104)
    texts += [replace_words(edit_chain_base, range(4, 10 * n, 5)) for n in range(7)]
    texts += [f"{prose(11, 80)} {prose(20 + n, 3 * n)}" for n in range(20)]
    texts += [f"{prose(12, 60)} {prose(13, 60)}", f"{prose(13, 60)} {prose(12, 60)}"]
    texts += [texts[0], texts[0].upper(), "two words", "Two  words", "two other words"]
    rng.shuffle(texts)
    expected = cluster_by_brute_force(texts)
    assert 20 < len(set(expected)) < len(texts) - 20
    assert (
        get_class_ids(
            with_conflicting_columns(documents(spark, texts)), lot_rows=lot_rows
        )
        == expected
    )


def test_finds_duplicates_despite_false_positives_in_bucket(spark):
    shared_prefix = prose(0, 70)
    distinct_texts = [f"{shared_prefix} {prose(n, 30)}" for n in range(1, 25)]
    texts = [*distinct_texts, *(f"{text} more" for text in distinct_texts)]
    class_ids = get_class_ids(
        documents(spark, texts), OrderMinHash(sketches=3, picks=1)
    )
    assert class_ids == [*range(24), *range(24)]


def test_shared_passage_does_not_cause_all_pairs_comparison(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    class CountingOrderMinHash(OrderMinHash):
        def _similar(self, left, right):
            comparison_count.add(1)
            return super()._similar(left, right)

    texts = [f"{prose(0, 89)} {n} {prose(n, 14)}" for n in range(1, 301)]
    assert get_class_ids(documents(spark, texts), CountingOrderMinHash()) == list(
        range(300)
    )
    assert 0 < comparison_count.value < 10 * len(texts)


def test_handles_large_cluster_and_long_text(spark, as_if_large):
    text, long_text = prose(1, 200), prose(2, 60_000)
    variants = [replace_words(text, [n % 200], f"v{n}-") for n in range(600)]
    texts = [*variants, long_text, replace_words(long_text, range(0, 60_000, 500))]
    assert get_class_ids(documents(spark, texts)) == [0] * 600 + [600] * 2


def test_handles_edge_case_rows(spark):
    docs_df = documents(
        spark, [None, "", " ", "a", "a", "a", "a"], ids=[0, 1, 2, 3, 3, None, -4]
    )
    assert get_class_ids(docs_df) == [-4, 0, 0, 2, -4]
    assert get_class_ids(documents(spark, [])) == []
