"""Tests for pattern- and CRF-based PII detection. All names, keys and numbers are synthetic."""

import hashlib
import itertools
import re
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rainledger.llm import queries
from rainledger.llm.personal_data import default_tagger, mask_pii, detect_pii_spans
from rainledger.llm.personal_examples import generate_annotated_examples
from rainledger.llm.personal_patterns import PATTERN_KINDS, find_pattern_spans
from rainledger.llm.skip_chain import CHAIN, SKIP, Graph, SkipChainCrf
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose


def find_matches_with_python(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        weighted_digits = (
            d * (1 + pos % 2) for pos, d in enumerate(reversed(extract_digits(value)))
        )
        return sum(d - 9 if d > 9 else d for d in weighted_digits) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def mask_texts(spark, texts, tagger=None):
    masked_df = (
        documents(spark, texts)
        .select("doc_id", mask_pii("text", tagger))
        .sort("doc_id")
    )
    return [row[1] for row in masked_df.collect()]


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"a@._+-( 1é", "a@b.c", "0255.", "1.2.3", "4111 1111", "11111111"]
        )
    )
)
def test_patterns_match_reference_implementation(parts):
    assert find_pattern_spans("".join(parts)) == find_matches_with_python(
        "".join(parts)
    )


def test_patterns_run_in_linear_time():
    assert (
        find_pattern_spans(
            "a" * 300_000 + "@ " + "1" * 300_000 + ".1.1.1" + " @b.c" * 50_000
        )
        == []
    )


@pytest.mark.parametrize("skips, tolerance", [([], 1e-4), ([(0, 3, SKIP)], 0.03)])
def test_marginals_are_exact_on_chain_and_approximate_on_loopy_graph(skips, tolerance):
    rng = np.random.default_rng(0)
    feature_index = {name: index for index, name in enumerate("abcd")}
    model = SkipChainCrf(
        feature_index, rng.normal(size=(4, 3)), rng.normal(size=(2, 3, 3))
    )
    graph = Graph(
        [[name] for name in feature_index],
        [(0, 1, CHAIN), (1, 2, CHAIN), (2, 3, CHAIN), *skips],
    )
    exact = np.zeros((4, 3))
    for labels in itertools.product(range(3), repeat=4):
        pairwise_score = sum(
            model.pairwise[kind, labels[src], labels[dst]]
            for src, dst, kind in graph.edges
        )
        exact[range(4), labels] += np.exp(
            model.unary[range(4), labels].sum() + pairwise_score
        )
    assert np.allclose(
        model.marginals(graph), exact / exact.sum(1, keepdims=True), atol=tolerance
    )


def test_held_out_examples_are_tagged_accurately(spark):
    texts, expected_spans = zip(*generate_annotated_examples(300, seed=1))
    rows = documents(spark, texts).select("doc_id", detect_pii_spans("text")).collect()

    def get_tagged_characters(spans_by_text):
        spans = (
            (n, *span)
            for n, doc_spans in spans_by_text
            for span in doc_spans
            if span[0] not in PATTERN_KINDS
        )
        return {
            (n, kind, pos)
            for n, kind, start, stop in spans
            for pos in range(start, stop)
            if texts[n][pos] != " "
        }

    predicted = get_tagged_characters(rows)
    expected = get_tagged_characters(enumerate(expected_spans))
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_distant_mention_is_detected_only_with_skip_edges(spark):
    filler = prose(1, 20_000)
    text = f"We met Dr. Okafor in Lisbon. {filler}. Then we saw Okafor leave Lisbon."
    assert mask_texts(spark, [text]) == [text.replace("Okafor", "<NAME>")]
    tagger = default_tagger()
    linear_chain_tagger = replace(
        tagger, pairwise=tagger.pairwise * np.array([1, 0])[:, None, None]
    )
    assert mask_texts(spark, [text], linear_chain_tagger)[0].endswith(
        "saw Okafor leave Lisbon."
    )


def test_masks_pii_and_preserves_other_text(spark):
    cases = {
        "write to ada.byron@mail.example.com, said Byron": "write to <EMAIL>, said <NAME>",
        "from 10.0.0.255 but not 10.0.0.256": "from <IP> but not 10.0.0.256",
        "é 4111-1111-1111-1111 or +1 (202) 555-0100": "é <CARD> or <PHONE>",
        "root@10.0.0.1 once": "<EMAIL> once",
        'set token = "9f8e7d6c5b4a" and send 9f8e7d6c5b4a': 'set token = "<SECRET>" and send <SECRET>',
        "My name is Ada Byron, call 202-555-0100 now": "My name is <NAME>, call <NUMBER> now",
    }
    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        "The key to Paris is its river.",
        "Licensed under CC BY-NC 4.0.",
        "@",
        "Dr",
    ]
    assert mask_texts(spark, [*cases, *non_pii_texts]) == [
        *cases.values(),
        *non_pii_texts,
    ]
    assert mask_texts(spark, []) == []


def test_query_detects_pii_in_generated_documents(spark, generated_dir):
    table = pq.read_table(f"{generated_dir}/documents.parquet").sort_by("doc_id")
    rows = queries.personal_data(spark, generated_dir).sort("doc_id").collect()
    for row, text in zip(rows, table["text"].to_pylist(), strict=True):
        matches = find_matches_with_python(text)
        serialised_spans = ",".join(
            f"{kind}:{start}:{stop}" for kind, start, stop in matches
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(m[0] == kind for m in matches) for kind in PATTERN_KINDS
        )
        assert row.spans.startswith(serialised_spans) and (
            row.spans == serialised_spans or '"' in text
        )
