"""Multi-label toxicity classification with a chain of linear classifiers (Read et al., 2011).

Each link is a logistic regression over a text's terms and the probabilities predicted by earlier
links. Training uses out-of-fold probabilities, so that each link learns how reliable its
predecessors are on unseen text.

A term is a lower-cased word or its first five bytes, which lets rare forms share their stem's weight.
Term features are binary and their weights are non-negative, so one insult in a long text is not
diluted and benign padding cannot hide it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.llm.batches import (
    ALNUM_CLASSES,
    TextBuffer,
    to_list_array,
    sizes_to_offsets,
    split_batches,
    find_run_starts,
)
from rainledger.llm.corpus import sample_labelled_docs, deduplicate_by_key, select_texts
from rainledger.llm.learning import Adam, sigmoid
from rainledger.scratch import materialize, scratch_scope

MAX_TRAINING_ROWS = 100_000
MAX_TERMS = 8192
FOLDS = 3

# Keywords used to assign a category to documents that are labelled only as toxic.
CATEGORY_WORDS = {
    "insult": "clown dumb fool idiot imbecile jerk loser moron stupid".split(),
    "contempt": "disgusting hopeless pathetic revolting useless worthless".split(),
    "dehumanising": "filth garbage parasite scum subhuman trash vermin".split(),
}

_STEM_BYTES = 5
# Feature selection: a term must exceed this odds ratio and pass a G-test at p < 0.001.
_MIN_ODDS_RATIO = 4
_MIN_G_STATISTIC = 10.83
_TRAINING_STEPS = 150
_TERM_PENALTY = 0.3
_CHAIN_PENALTY = 0.05


@dataclass(frozen=True)
class Examples:
    """Sparse term features in COO format: row ``rows[i]`` contains term ``terms[i]``.

    ``earlier`` holds one column of predicted probabilities per earlier link.
    """

    rows: np.ndarray
    terms: np.ndarray
    earlier: np.ndarray

    @classmethod
    def of(cls, terms: pa.ListArray) -> Examples:
        row_indices = terms.value_parent_indices().to_numpy().astype(np.intp)
        return cls(
            row_indices,
            terms.flatten().to_numpy().astype(np.intp),
            np.empty((len(terms), 0)),
        )

    def after(self, probabilities: np.ndarray) -> Examples:
        return Examples(
            self.rows, self.terms, np.column_stack([self.earlier, probabilities])
        )


@dataclass(frozen=True)
class ChainLink:
    term_weights: np.ndarray
    earlier_weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Examples,
        labels: np.ndarray,
        train_mask: np.ndarray,
        n_terms: int,
    ) -> ChainLink:
        """Fit a logistic regression on the ``train_mask`` rows, with sparse, non-negative term weights."""
        prior_odds = (labels[train_mask].sum() + 0.01) / (
            (1 - labels[train_mask]).sum() + 1
        )
        weights = (
            np.zeros(n_terms),
            np.zeros(examples.earlier.shape[1]),
            np.log([prior_odds]),
        )
        link = cls(*weights)
        optimizer = Adam(weights, rate=0.3)
        for _ in range(_TRAINING_STEPS):
            errors = (link.probabilities(examples) - labels) * train_mask
            optimizer.step(
                [
                    np.bincount(examples.terms, errors[examples.rows], n_terms)
                    + _TERM_PENALTY,
                    errors @ examples.earlier + _CHAIN_PENALTY * link.earlier_weights,
                    errors.sum(keepdims=True),
                ]
            )
            np.maximum(link.term_weights, 0, out=link.term_weights)
        return link

    def probabilities(self, examples: Examples) -> np.ndarray:
        term_scores = np.bincount(
            examples.rows, self.term_weights[examples.terms], len(examples.earlier)
        )
        return sigmoid(
            term_scores + examples.earlier @ self.earlier_weights + self.bias
        )


@dataclass(frozen=True)
class ClassifierChain:
    """An ordered chain with one classifier per category. ``vocabulary`` holds the sorted term hashes."""

    vocabulary: np.ndarray
    links: dict[str, ChainLink]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        examples = Examples.of(_lookup_term_indices(texts, self.vocabulary))
        for link in self.links.values():
            examples = examples.after(link.probabilities(examples))
        return examples.earlier


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    category_words: Mapping[str, Sequence[str]] = CATEGORY_WORDS,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
) -> ClassifierChain:
    """Fit a chain on at most ``max_rows`` documents, with ``categories`` as 0/1 columns of ``labels``.

    The chain starts with the categories in ``category_words``, whose labels are derived: a document
    is positive if it is positive for the last of ``categories`` and contains one of the keywords.
    Label rows containing nulls are ignored, texts are deduplicated, and a category with no positive
    examples is never predicted.
    """
    binary_labels = labels.select(
        "doc_id", *((F.col(c).cast("int") > 0).alias(c) for c in categories)
    )

    def add_label_flags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            derived_labels = [
                pc.and_(chunk[categories[-1]], _contains_any_word(chunk["text"], words))
                for words in category_words.values()
            ]
            flags = np.column_stack(
                [*derived_labels, *(chunk[name] for name in categories)]
            )
            yield chunk.select(["doc_id", "text"]).append_column(
                "flags", to_list_array(list(flags), np.int8)
            )

    with scratch_scope(docs.sparkSession):
        labelled = sample_labelled_docs(
            deduplicate_by_key(select_texts(docs)), binary_labels, max_rows
        )
        sample = materialize(
            labelled.mapInArrow(
                add_label_flags, "doc_id bigint, text string, flags array<byte>"
            )
        )
        deduplicated_ids = sample.groupBy(F.xxhash64("text")).agg(
            F.min("doc_id").alias("doc_id")
        )
        sample = sample.join(
            F.broadcast(materialize(deduplicated_ids.select("doc_id"))), "doc_id"
        )
        category_names = [*category_words, *categories]
        vocabulary = _select_informative_terms(sample, max_terms)

        def extract_features(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches):
                terms = _lookup_term_indices(chunk["text"], vocabulary)
                yield chunk.drop_columns("text").append_column("terms", terms)

        features = sample.mapInArrow(
            extract_features, "doc_id bigint, flags array<byte>, terms array<int>"
        )
        train_table = features.toArrow().sort_by("doc_id")
    flags = (
        train_table["flags"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(category_names))
    )
    links = fit_chain(
        Examples.of(train_table["terms"].combine_chunks()), flags, len(vocabulary)
    )
    return ClassifierChain(vocabulary, dict(zip(category_names, links)))


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Return ``doc_id`` and a document-level probability column named after each category.

    Rows are scored independently, so null and duplicate ids pass through. Null or empty text scores
    the same as text with no in-vocabulary terms.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            columns = chain.probabilities(chunk["text"]).T.copy()
            yield pa.record_batch([chunk["doc_id"], *columns], ["doc_id", *chain.links])

    schema = ", ".join(["doc_id bigint", *(f"`{name}` double" for name in chain.links)])
    return select_texts(docs).mapInArrow(score_batches, schema)


def fit_chain(
    examples: Examples, label_matrix: np.ndarray, n_terms: int
) -> list[ChainLink]:
    """Fit one link per label column, using earlier links' out-of-fold probabilities as features."""
    links = []
    for labels in label_matrix.T.astype(float):
        links.append(
            ChainLink.fit(examples, labels, np.ones(len(labels), bool), n_terms)
        )
        if len(links) < label_matrix.shape[1]:
            examples = examples.after(predict_out_of_fold(examples, labels, n_terms))
    return links


def predict_out_of_fold(
    examples: Examples, labels: np.ndarray, n_terms: int
) -> np.ndarray:
    """Predict each row's probability using a link fitted on the other folds."""
    fold_ids = np.arange(len(labels)) % FOLDS
    predictions = np.empty(len(labels))
    for fold in range(FOLDS):
        link = ChainLink.fit(examples, labels, fold_ids != fold, n_terms)
        predictions[fold_ids == fold] = link.probabilities(examples)[fold_ids == fold]
    return predictions


def _select_informative_terms(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Select up to ``max_terms`` terms most significantly associated with any positive label."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, max_bytes=1 << 22):
            terms = to_list_array(_extract_term_hashes(chunk["text"]))
            flagged = chunk["flagged"].take(terms.value_parent_indices())
            table = pa.table({"term": terms.values, "flagged": flagged})
            aggregations = [("flagged", "sum"), ("flagged", "count")]
            counts = table.group_by("term", use_threads=False).aggregate(aggregations)
            yield from counts.rename_columns(["term", "hits", "docs"]).to_batches()

    sample = sample.select("text", F.array_max("flags").cast("bigint").alias("flagged"))
    base_rate = sample.agg(
        F.expr("(nvl(sum(flagged), 0) + 0.5D) / (count(*) + 1)")
    ).first()[0]
    positives = F.col("hits")
    negatives = F.col("docs") - F.col("hits")
    doc_freq = F.col("docs")
    log_likelihood_ratio = positives * F.log(positives / doc_freq / base_rate)
    log_likelihood_ratio += F.when(
        negatives > 0, negatives * F.log(negatives / doc_freq / (1 - base_rate))
    ).otherwise(0)
    top_terms = (
        sample.mapInArrow(count_terms, "term bigint, hits bigint, docs bigint")
        .groupBy("term")
        .agg(F.sum("hits").alias("hits"), F.sum("docs").alias("docs"))
        .filter(positives * (1 - base_rate) > _MIN_ODDS_RATIO * negatives * base_rate)
        .filter(2 * log_likelihood_ratio >= _MIN_G_STATISTIC)
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
    )
    return np.sort(top_terms.toArrow()["term"].to_numpy())


def _extract_term_hashes(column: pa.Array) -> list[np.ndarray]:
    """Return the sorted, distinct term hashes of each text."""
    texts = TextBuffer(pc.utf8_lower(column))
    tokens = texts.tokens(ALNUM_CLASSES)
    stem_stops = np.minimum(tokens.stops, tokens.starts + _STEM_BYTES)
    term_hashes = np.column_stack(
        [texts.hashes(tokens.starts, stops) for stops in (tokens.stops, stem_stops)]
    )
    sorted_hashes = (
        np.sort(hashes, axis=None)
        for hashes in tokens.by_text(term_hashes.view(np.int64))
    )
    return [hashes[find_run_starts(hashes)] for hashes in sorted_hashes]


def _lookup_term_indices(texts: pa.Array, vocabulary: np.ndarray) -> pa.ListArray:
    """Return the vocabulary indices of each text's terms, skipping out-of-vocabulary terms."""
    terms = to_list_array(_extract_term_hashes(texts))
    indices = pc.index_in(terms.values, value_set=pa.array(vocabulary, pa.int64()))
    valid_offsets = sizes_to_offsets(indices.is_valid().to_numpy(zero_copy_only=False))
    return pa.ListArray.from_arrays(
        valid_offsets[terms.offsets.to_numpy()], indices.drop_null()
    )


def _contains_any_word(texts: pa.Array, words: Sequence[str]) -> pa.Array:
    return pc.match_substring_regex(
        texts, rf"(?i)\b(?:{'|'.join(map(re.escape, words))})\b"
    )
