"""Tests that the quality and toxicity classifiers generalise to held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rainledger.llm import quality, queries, toxicity
from rainledger.llm.learning import sigmoid
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


def make_labels_df(spark, rows, *label_cols):
    return spark.createDataFrame(
        rows, ", ".join(["doc_id bigint", *(f"{c} int" for c in label_cols)])
    )


def shouted(seed, words):
    return prose(seed, words).upper().replace(" ", "!! ")


@pytest.mark.parametrize(
    "query, label, accuracy",
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.93),
    ],
)
def test_held_out_accuracy_on_generated_documents(
    spark, generated_dir, query, label, accuracy
):
    labels_df = spark.read.parquet(f"{generated_dir}/labels.parquet")
    rows = (
        query(spark, generated_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert (
        len(rows) > 50
        and np.mean([row.predicted == row[label] for row in rows]) >= accuracy
    )
    train_ids = {
        row.doc_id
        for row in queries.read_training_labels(spark, generated_dir).collect()
    }
    assert train_ids.isdisjoint(row.doc_id for row in rows)


def test_word_vectors_depend_on_context_not_partitioning(spark):
    docs_df = documents(spark, ["the cat sat", "the dog sat", "a bird flew", None])
    vectors = quality.fit_word_vectors(docs_df)
    cat, dog, bird = quality.pool_word_vectors(
        pa.array(["cat", "dog", "bird"]), vectors
    )
    assert np.array_equal(cat, dog) and not np.allclose(cat, bird)
    assert np.array_equal(vectors, quality.fit_word_vectors(docs_df.coalesce(1)))


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(float)
    assert quality.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_quality_model_handles_edge_case_rows(spark):
    train_texts = [(prose if n % 2 else shouted)(n, 20 + 5 * n) for n in range(80)]
    labels = [*((n, n % 2) for n in range(80)), (0, 0), (1, None), (None, 1), (999, 1)]
    model = quality.fit_quality(
        documents(spark, train_texts), make_labels_df(spark, labels, "quality"), 60
    )
    test_texts = [prose(100, 100_000), shouted(101, 90), *EDGE_CASE_TEXTS]
    docs_df = with_conflicting_columns(
        documents(spark, test_texts, ids=[None, *[1] * (len(test_texts) - 1)])
    )
    scores = dict(
        quality.with_quality(docs_df, model).select("text", "score").collect()
    )
    assert (
        scores[test_texts[0]] > 0.7 > scores[test_texts[1]]
        and scores[None] == scores[" "] == 0
    )
    assert len(scores) == len(test_texts) and all(
        0 <= score <= 1 for score in scores.values()
    )


@pytest.mark.parametrize("texts, labels, score", [([], [], 1), (["a"], [(0, 0)], 0)])
def test_quality_model_handles_fewer_than_two_classes(spark, texts, labels, score):
    model = quality.fit_quality(
        documents(spark, texts), make_labels_df(spark, labels, "quality")
    )
    assert model.scores(pa.array(["some words"])).tolist() == [score]


def test_classifier_chain_learns_multiple_categories(spark):
    # "grr" and "boo" are placeholders for an insult and a threat.
    rng = random.Random(0)
    flags = [(rng.random() < 0.2, rng.random() < 0.1) for _ in range(400)]
    train_texts = [
        prose(n, 40) + " Grr" * insult + " boo!" * threat
        for n, (insult, threat) in enumerate(flags)
    ]
    categories = "insult", "threat", "toxic"
    rows = [
        (n, int(insult), int(threat), int(insult or threat))
        for n, (insult, threat) in enumerate(flags)
    ]
    labels_df = make_labels_df(
        spark, [*rows, rows[0], (None, 1, 1, 1), (1, None, 0, 0)], *categories
    )
    chain = toxicity.fit_toxicity(
        documents(spark, train_texts), labels_df, categories, category_words={}
    )
    test_texts = [f"{prose(500, 50_000)} grr", "BOO", prose(501, 200), *EDGE_CASE_TEXTS]
    scored_df = toxicity.score_toxicity(
        with_conflicting_columns(documents(spark, test_texts)), chain
    )
    predictions = [
        tuple(round(p) for p in row[1:]) for row in scored_df.sort("doc_id").collect()
    ]
    assert predictions == [(1, 0, 1), (0, 1, 1), *[(0, 0, 0)] * (len(test_texts) - 2)]
    assert (chain.links["toxic"].earlier_weights > 1).all()


def test_out_of_fold_predictions_do_not_leak_labels():
    one_hot_examples = toxicity.Examples.of(pa.array([[n] for n in range(60)]))
    labels = (np.arange(60) < 30).astype(float)
    in_sample = toxicity.ChainLink.fit(
        one_hot_examples, labels, labels >= 0, 60
    ).probabilities(one_hot_examples)
    out_of_fold = toxicity.predict_out_of_fold(one_hot_examples, labels, 60)
    assert in_sample[:30].min() > in_sample[30:].max()
    assert out_of_fold[:30].mean() == pytest.approx(out_of_fold[30:].mean())


def test_empty_training_set_predicts_non_toxic(spark):
    chain = toxicity.fit_toxicity(
        documents(spark, []), make_labels_df(spark, [], "toxic")
    )
    rows = toxicity.score_toxicity(
        documents(spark, ["fool"] * 3, ids=[1, 1, None]), chain
    ).collect()
    assert len(rows) == 3 and all(row.toxic < 0.1 for row in rows)
