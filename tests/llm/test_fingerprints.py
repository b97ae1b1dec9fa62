"""Tests that fingerprints match a reference implementation and track edit distance."""

import struct
from collections import Counter, defaultdict

import xxhash

from rainledger.llm.fingerprints import fingerprint, fingerprint_similarity
from tests.compare import get_physical_plan
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, replace_words


def spark_hash(*parts: bytes) -> int:
    digest = 42
    for part in parts:
        digest = xxhash.xxh64_intdigest(part, digest)
    return digest


def reference_fingerprint(words):
    kmer_counts, bins = Counter(), defaultdict(list)
    for pos in range(max(len(words) - 1, min(len(words), 1))):
        kmer = spark_hash(*(word.encode() for word in words[pos : pos + 2])) % 2**36
        occurrence_hash = (
            spark_hash(
                struct.pack("<Q", kmer << 28), struct.pack("<i", kmer_counts[kmer])
            )
            % 2**36
        )
        priority = occurrence_hash if kmer_counts[kmer] else kmer
        kmer_counts[kmer] += 1
        bins[(priority >> 30) ^ 32].append((priority, pos))
    bin_digests = ["----"] * 64
    for bin_index, entries in bins.items():
        in_text_order = sorted(sorted(entries)[:2], key=lambda entry: entry[1])
        digest = spark_hash(
            *(struct.pack("<Q", p >> 1 << 29) for p, _ in in_text_order)
        )
        bin_digests[bin_index] = f"{digest % 2**16:04x}"
    return "".join(bin_digests)


def compute_similarities(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    return [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(fingerprint("one"), fingerprint("other"))
        ).collect()
    ]


def test_matches_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS[:6],
        prose(1, 300),
        "la " * 500,
        prose(2, 40_000),
        "a b a b c a b",
    ]
    rows = documents(spark, texts).sort("doc_id").select(fingerprint("text")).collect()
    assert [row[0] for row in rows] == [
        reference_fingerprint((text or "").split()) for text in texts
    ]


def test_similarity_decreases_with_edit_count(spark):
    text = prose(1, 2000)
    edited = [replace_words(text, range(0, 2000, step)) for step in (100, 12, 4)]
    scores = compute_similarities(
        spark, [(text, other) for other in (text, *edited, prose(2, 2000))]
    )
    assert scores[0] == 1 and scores[-1] < 0.05
    assert scores[0] > scores[1] > scores[2] > scores[3] >= scores[4]


def test_similarity_is_sensitive_to_kmer_order_and_repetition(spark):
    first, second = prose(1, 1000), prose(2, 1000)
    swapped, repeated = compute_similarities(
        spark, [(f"{first} {second}", f"{second} {first}"), (first, f"{first} " * 4)]
    )
    assert 0.25 < swapped < 0.75 and repeated < 0.3


def test_handles_edge_case_texts(spark):
    cjk_text = "".join(chr(0x4E00 + n * n % 5003) for n in range(900))
    pairs = [(None, ""), (None, "word"), ("word", "word"), (cjk_text, cjk_text[:-9])]
    *short_text_scores, cjk_score = compute_similarities(spark, pairs)
    assert short_text_scores == [1, 0, 1] and cjk_score > 0.85
    assert documents(spark, []).select(fingerprint("text")).collect() == []


def test_plan_has_no_python_udf_or_shuffle(spark, generated_dir):
    docs_df = spark.read.parquet(f"{generated_dir}/documents.parquet")
    plan = get_physical_plan(docs_df.select(fingerprint("text")))
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
