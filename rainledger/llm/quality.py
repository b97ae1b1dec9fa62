"""Quality scores from random-indexing word vectors and a small calibrated network.

Every word has a fixed sparse *index vector* of a few random signs. Its *word vector* is the sum of
the index vectors of its neighbours throughout the corpus (Kanerva et al., 2000), so words that are
used alike get similar vectors without any training. A document is described by pooling the vectors
of its words, and a two-layer network turns that description into a probability.

Words, and runs of signs such as ``!!``, are hashed into a fixed number of slots. That bounds the
vectors at 12 MB whatever the corpus, so they can be summed in every task and broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.llm.batches import (
    ALNUM_PUNCT_CLASSES,
    TokenSpans,
    to_list_array,
    split_batches,
    tokenize_and_hash,
    mix64,
)
from rainledger.llm.corpus import sample_labelled_docs, select_texts, sanitize_text
from rainledger.llm.learning import Adam, sigmoid

HASH_BUCKETS = 1 << 16
DIMENSIONS = 48
NONZEROS_PER_WORD = 4
POOLED_SIZE = 2 * DIMENSIONS + 2
QUALITY_THRESHOLD = 0.7
MAX_TRAINING_ROWS = 40_000

_SUM_BLOCKS = 1024
_HIDDEN_UNITS = 48
_TRAINING_STEPS = 2000
_MINIBATCH_SIZE = 128
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class Network:
    """Standardised inputs, one layer of rectified units and one logit."""

    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def layers(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (pooled - self.centre) / self.spread
        units = np.maximum(inputs @ self.hidden + self.hidden_bias, 0)
        return inputs, units, units @ self.output + self.output_bias

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return sigmoid(self.layers(pooled)[2] / self.temperature)


@dataclass(frozen=True)
class QualityModel:
    """Without a ``network``, every text with words gets the score ``prior``."""

    vectors: np.ndarray
    network: Network | None
    prior: float = 1.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        pooled = pool_word_vectors(texts, self.vectors)
        scores = self.network.probabilities(pooled) if self.network else self.prior
        return np.where(pooled.any(axis=1), scores, 0.0)


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Learn word vectors from all ``docs``, and the network from ``labels`` (doc_id, quality).

    The network sees at most ``max_rows`` labelled documents, each once. Null labels are ignored.
    If the labels are all alike the model repeats them, and with none it accepts every text.
    """
    vectors = fit_word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            pooled = to_list_array(
                list(pool_word_vectors(chunk["text"], shared.value)), np.float32
            )
            yield chunk.select(["doc_id", "good"]).append_column("pooled", pooled)

    verdicts = labels.select("doc_id", (F.col("quality").cast("int") > 0).alias("good"))
    sample = (
        sample_labelled_docs(docs, verdicts, max_rows)
        .mapInArrow(describe, "doc_id bigint, good boolean, pooled array<float>")
        .groupBy("doc_id", "good")
        .agg(F.max("pooled").alias("pooled"))
        .toArrow()
        .sort_by("doc_id")
    )
    shared.destroy()
    good = sample["good"].to_numpy().astype(float)
    if good.all() or not good.any():
        return QualityModel(vectors, None, float(good.all()))
    pooled = (
        sample["pooled"].combine_chunks().flatten().to_numpy().reshape(-1, POOLED_SIZE)
    )
    return QualityModel(vectors, fit_network(pooled, good))


def with_quality(
    docs: DataFrame, model: QualityModel, column: str = "score"
) -> DataFrame:
    """Set ``column`` to the probability that each whole ``text`` is good.

    Every row is scored on its own, whatever its other columns hold. Null texts and texts without
    words score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = split_batches([pa.record_batch([texts], ["text"])])
        return pa.array(
            np.concatenate([[], *(shared.value.scores(p["text"]) for p in parts)])
        )

    # Left as deterministic, the function would be copied into a later filter and run twice.
    return docs.withColumn(column, score.asNondeterministic()(sanitize_text()))


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """One vector of length 1 for every slot in use, from the neighbours of all its words."""

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes, signs = _index_vectors()
        sums = np.zeros(HASH_BUCKETS * DIMENSIONS, np.int32)
        for chunk in split_batches(batches):
            tokens, slots = _slots(chunk["text"])
            owners = tokens.owners()
            adjacent = owners[1:] == owners[:-1]
            left = slots[:-1][adjacent]
            right = slots[1:][adjacent]
            for rows, neighbours in (left * DIMENSIONS, right), (
                right * DIMENSIONS,
                left,
            ):
                for axis, sign in zip(axes, signs):
                    np.add.at(sums, rows + axis[neighbours], sign[neighbours])
        yield _blocks_to_batch(
            {
                n: part
                for n, part in enumerate(np.split(sums, _SUM_BLOCKS))
                if part.any()
            }
        )

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(batch["block"].to_pylist(), batch["cells"]):
                part = np.frombuffer(cells.as_buffer(), np.int32).astype(np.int64)
                totals[block] = part + totals.get(block, 0)
        yield _blocks_to_batch(
            {block: total.astype(np.float32) for block, total in totals.items()}
        )

    schema = "block int, cells binary"
    partial = select_texts(docs).select("text").mapInArrow(gather, schema)
    vectors = np.zeros((HASH_BUCKETS, DIMENSIONS), np.float32)
    for block, cells in (
        partial.repartition("block").mapInArrow(add_up, schema).collect()
    ):
        vectors.reshape(_SUM_BLOCKS, -1)[block] = np.frombuffer(cells, np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Per text: the mean and spread of its word vectors, their number, and how many differ."""
    tokens, slots = _slots(texts)
    pooled = np.zeros((len(texts), POOLED_SIZE), np.float32)
    for row, words in zip(pooled, tokens.by_text(slots)):
        if len(words):
            distinct, counts = np.unique(words, return_counts=True)
            own = vectors[distinct]
            shares = (counts / len(words)).astype(np.float32)
            row[:DIMENSIONS] = mean = shares @ own
            row[DIMENSIONS:-2] = np.sqrt(shares @ np.square(own - mean))
            row[-2:] = np.log1p(len(words)), np.log(len(distinct) / len(words))
    return pooled


def fit_network(pooled: np.ndarray, good: np.ndarray) -> Network:
    """Train on four fifths of each class, and choose the temperature on the rest."""
    random = np.random.default_rng(0)
    by_class = np.lexsort((random.random(len(good)), good))
    calibration = by_class[2:-1:5]
    training = np.delete(by_class, np.s_[2:-1:5])
    weights = [
        random.normal(0, pooled.shape[1] ** -0.5, (pooled.shape[1], _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        random.normal(0, _HIDDEN_UNITS**-0.5, _HIDDEN_UNITS),
        np.zeros(1),
    ]
    network = Network(pooled.mean(axis=0), pooled.std(axis=0) + 1e-3, *weights)
    descent = Adam(weights, rate=3e-3)
    for rows in random.choice(training, (_TRAINING_STEPS, _MINIBATCH_SIZE)):
        inputs, units, logits = network.layers(pooled[rows])
        errors = (sigmoid(logits) - good[rows]) / _MINIBATCH_SIZE
        unit_errors = np.outer(errors, network.output) * (units > 0)
        descent.step(
            [
                inputs.T @ unit_errors + _WEIGHT_DECAY * network.hidden,
                unit_errors.sum(axis=0),
                units.T @ errors + _WEIGHT_DECAY * network.output,
                errors.sum(keepdims=True),
            ]
        )
    logits = network.layers(pooled[calibration])[2]
    return replace(network, temperature=fit_temperature(logits, good[calibration]))


def fit_temperature(logits: np.ndarray, good: np.ndarray) -> float:
    """The divisor of the logits with the least log loss; 1 unless both classes are present.

    The targets are softened as Platt (1999) does, or rows that are all classified correctly would
    push the temperature to zero.
    """
    positives = good.sum()
    negatives = (1 - good).sum()
    if not positives or not negatives:
        return 1.0
    targets = np.where(good, (positives + 1) / (positives + 2), 1 / (negatives + 2))

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return float(np.mean(np.logaddexp(0, scaled) - targets * scaled))

    return float(min(np.geomspace(0.1, 10, 81), key=loss))


def _slots(texts: pa.Array) -> tuple[TokenSpans, np.ndarray]:
    tokens, hashes = tokenize_and_hash(texts, ALNUM_PUNCT_CLASSES)
    return tokens, (hashes & np.uint64(HASH_BUCKETS - 1)).astype(np.intp)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each of a word's signs, its axis and its value, by slot."""
    draws = mix64(
        np.arange(1, NONZEROS_PER_WORD * HASH_BUCKETS + 1, dtype=np.uint64)
    ).reshape(-1, HASH_BUCKETS)
    axes = (draws % np.uint64(DIMENSIONS)).astype(np.uint8)
    return axes, np.where(draws >> np.uint64(63), 1, -1).astype(np.int32)


def _blocks_to_batch(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    cells = pa.array([part.tobytes() for part in parts.values()], pa.binary())
    return pa.record_batch(
        [pa.array(parts.keys(), pa.int32()), cells], ["block", "cells"]
    )
