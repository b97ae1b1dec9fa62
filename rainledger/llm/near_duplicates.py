"""Near-duplicate clustering with Order MinHash candidates and banded alignment verification.

Each text is represented as a sequence of lower-cased five-word shingles. Two texts match if they
are similar in both content and order: the Jaccard similarity of their shingle sets and the edit
similarity of their sequences (1 - edit distance / max length) must both reach the threshold.
Matching pairs are the edges of a graph whose connected components are the clusters.

1. Exact duplicates are removed, keeping the document with the smallest id.
2. Order MinHash (Marçais et al., 2019) numbers the occurrences of each shingle, takes the few with
   the lowest hashes and hashes them *in text order*. Texts with the same hash share a bucket.
3. Each bucket's members are aligned only with its centre, so the cost is linear even for a very
   large group of near-duplicates.
4. A bucket that still spans several clusters may contain missed matches. Its members go through an
   exact similarity join with prefix filtering: similar texts must share one of their rarest
   shingles, which texts that only have a passage in common do not. Bucket sizes are never capped,
   and no pairs are generated within a cluster.

Digests, buckets, centres and shingles are counted first, so that joins on hot keys can be salted.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainledger.llm.alignment import edit_distance
from rainledger.llm.batches import (
    NON_SPACE_CLASSES,
    GOLDEN_RATIO_64,
    to_list_array,
    split_batches,
    tokenize_and_hash,
    mix64,
    find_run_starts,
    shingles,
)
from rainledger.llm.corpus import deduplicate_by_key, select_texts
from rainledger.operators.components import connected_components
from rainledger.operators.skew import SaltingPlan, split_by_keys
from rainledger.scratch import (
    materialize,
    materialize_step,
    new_scratch_path,
    scratch_scope,
)

ROWS_PER_GROUP = 1_000

# Factor by which the number of probe texts grows in each round of the exact similarity join.
_WAVE_GROWTH = 32
# Stops floating-point error from pushing a product such as 0.8 * 35 above its exact integer value.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class OrderMinHash:
    """Computes ``sketches`` hashes per text, each over ``picks`` shingles of ``words`` words.

    With the defaults, a pair that shares 80% of its shingles in the same order has less than a
    one-in-a-million chance of sharing no bucket.
    """

    words: int = 5
    threshold: float = 0.8
    sketches: int = 32
    picks: int = 4

    def sequences(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingles in order: one if it has too few words, none if it is blank."""
        tokens, hashes = tokenize_and_hash(pc.utf8_lower(texts), NON_SPACE_CLASSES)
        return [
            shingles(doc, min(self.words, len(doc)) or 1)
            for doc in tokens.by_text(hashes)
        ]

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the ``text`` column with its MinHash ``buckets``."""
        seeds = mix64(np.arange(1, self.sketches + 1, dtype=np.uint64))
        for chunk in split_batches(batches):
            buckets = [
                self._buckets(sequence, seeds)
                for sequence in self.sequences(chunk["text"])
            ]
            yield chunk.drop_columns("text").append_column(
                "buckets", to_list_array(buckets)
            )

    def spell_out(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the ``text`` column with its distinct ``shingles``."""
        for chunk in split_batches(batches):
            sorted_shingles = map(np.sort, self.sequences(chunk["text"]))
            distinct_shingles = to_list_array(
                [doc[find_run_starts(doc)] for doc in sorted_shingles]
            )
            yield chunk.drop_columns("text").append_column(
                "shingles", distinct_shingles
            )

    def verify(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the id pairs whose ``text`` and ``other_text`` meet the similarity threshold."""
        for chunk in split_batches(split_batches(batches), "other_text"):
            pairs = zip(
                self.sequences(chunk["text"]), self.sequences(chunk["other_text"])
            )
            is_similar = [self._similar(left, right) for left, right in pairs]
            yield chunk.select(["doc_id", "other_id"]).filter(pa.array(is_similar))

    def _similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        left_set = set(left.tolist())
        right_set = set(right.tolist())
        if (
            len(left_set & right_set)
            < self.threshold * len(left_set | right_set) - _ROUNDING_TOLERANCE
        ):
            return False
        max_length = max(len(left), len(right))
        max_distance = max_length - math.ceil(
            self.threshold * max_length - _ROUNDING_TOLERANCE
        )
        return edit_distance(left, right, max_distance) is not None

    def _buckets(self, sequence: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        if not len(sequence):
            return sequence
        hashes = np.outer(
            seeds.astype(np.uint32) | 1,
            hash_with_occurrence(sequence).astype(np.uint32),
        )
        positions = np.empty((min(self.picks, len(sequence)), len(seeds)), np.intp)
        for min_positions in positions:
            min_positions[:] = hashes.argmin(axis=1)
            hashes[np.arange(len(seeds)), min_positions] = 0xFFFFFFFF
        buckets = seeds
        for selected_shingles in sequence[np.sort(positions, axis=0)]:
            buckets = mix64(buckets + selected_shingles)
        return buckets


def hash_with_occurrence(sequence: np.ndarray) -> np.ndarray:
    """Hash each element with its occurrence index, the number of equal elements before it."""
    order = np.argsort(sequence, kind="stable")
    sorted_values = sequence[order]
    occurrence_index = np.empty(len(sequence), np.uint64)
    occurrence_index[order] = np.arange(len(sequence)) - np.searchsorted(
        sorted_values, sorted_values
    )
    return mix64(sequence + occurrence_index * GOLDEN_RATIO_64)


def cluster_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    lot_rows: int = ROWS_PER_GROUP,
) -> DataFrame:
    """Return one row per document: ``doc_id`` and ``class_id``, the smallest id in its cluster.

    Null texts are treated as empty, and a text with no words matches only identical texts. Rows
    with a null id are dropped, and duplicate ids are deduplicated by keeping the greatest text.
    Hot join keys are salted into groups of ``lot_rows`` rows, which does not affect the result.
    """
    texts = deduplicate_by_key(select_texts(docs))
    spark = docs.sparkSession
    num_partitions = max(
        texts.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    output_path = new_scratch_path(spark, "classes")
    with scratch_scope(spark):
        clusters = _NearDuplicateSearch(method, num_partitions, lot_rows).classes(texts)
        return materialize_step(clusters.coalesce(num_partitions), output_path)


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """The stages of near-duplicate clustering.

    Intermediate tables are smaller than the corpus, so its partition count (``tasks``) is enough.
    """

    method: OrderMinHash
    tasks: int
    lot_rows: int

    def classes(self, texts: DataFrame) -> DataFrame:
        hashed_texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
        schema = "doc_id bigint, digest binary, buckets array<bigint>"
        sketches = self._stored(hashed_texts.mapInArrow(self.method.sketch, schema))
        unique_docs = self._stored(
            sketches.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"),
                F.first("buckets").alias("buckets"),
                F.count("*").alias("count"),
            )
        )
        buckets = self._shared_buckets(unique_docs)
        weights = self._stored(
            buckets.members.groupBy("doc_id").agg(F.sum("count").alias("weight"))
        )
        prefiltered, _ = split_by_keys(texts, weights, ["doc_id"])
        candidates = materialize_step(prefiltered.join(weights, "doc_id", "left_semi"))
        roots = connected_components(
            self._links(buckets.to_centres(weights), candidates)
        )
        unresolved = self._stored(
            candidates.join(buckets.with_other_classes(roots), "doc_id")
        )
        if not unresolved.isEmpty():
            roots = self._link_the_rest(unresolved, roots)
        clusters = _with_roots(unique_docs, roots).select(
            "digest", F.col("root").alias("class_id")
        )
        salting = SaltingPlan.of(unique_docs, ["digest"], self.lot_rows)
        return salting.join(sketches, clusters, ["digest"], ["doc_id"]).select(
            "doc_id", "class_id"
        )

    def _stored(self, df: DataFrame) -> DataFrame:
        return materialize(df.coalesce(self.tasks))

    def _shared_buckets(self, sketches: DataFrame) -> _CandidateBuckets:
        entries = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
        sizes = self._stored(entries.groupBy("bucket").count().filter("count > 1"))
        salting = SaltingPlan.of(sizes, ["bucket"], self.lot_rows)
        return _CandidateBuckets(
            self._stored(salting.join(entries, sizes, ["bucket"], ["doc_id"])), salting
        )

    def _links(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the candidate ``pairs`` (doc_id, other_id) that match, verifying each only once."""
        ordered_pairs = pairs.selectExpr(
            "least(doc_id, other_id) AS doc_id",
            "greatest(doc_id, other_id) AS other_id",
        )
        distinct_pairs = self._stored(ordered_pairs.distinct())
        endpoints = distinct_pairs.selectExpr(
            "explode(array(doc_id, other_id)) AS doc_id"
        )
        salting = SaltingPlan.of(
            endpoints.groupBy("doc_id").count(), ["doc_id"], self.lot_rows
        )
        other_texts = texts.selectExpr("doc_id AS other_id", "text AS other_text")
        with_text = salting.join(
            distinct_pairs, texts.select("doc_id", "text"), ["doc_id"], ["other_id"]
        )
        text_pairs = salting.join(with_text, other_texts, ["other_id"], ["doc_id"])
        schema = "doc_id bigint, other_id bigint"
        return materialize(
            text_pairs.coalesce(self.tasks).mapInArrow(self.method.verify, schema)
        )

    def _link_the_rest(self, texts: DataFrame, roots: DataFrame) -> DataFrame:
        """Update ``roots`` with every cross-cluster match among ``texts`` (doc_id, text, root).

        Matching texts with m and n shingles share at least ``overlap_ratio * (m + n)`` of them, and
        at most the rank (``place``) of their rarest shared shingle in either text (Xiao et al.,
        2008). The shorter text is therefore joined first to the eligible lengths and ranks, then to
        the other clusters that have them, and only then to those clusters' members. When many
        clusters probe the same shingle, a small sample of texts runs first, because the clusters it
        merges need no further pairs. By the end of the last round, every text has been processed.
        """
        overlap_ratio = (
            self.method.threshold / (1 + self.method.threshold) - _ROUNDING_TOLERANCE
        )
        is_probe = F.col("place") >= overlap_ratio * 2 * F.col("length")
        can_match = (F.col("length") <= F.col("other_length")) & (
            F.least("place", "other_place")
            >= overlap_ratio * (F.col("length") + F.col("other_length"))
        )
        prefix_index = self._stored(self._rarest_shingles(texts))
        counts = (
            prefix_index.filter(is_probe)
            .groupBy("shingle")
            .agg(F.count_distinct("root").alias("classes"))
        )
        max_clusters = counts.agg(F.max("classes")).first()[0] or 0
        is_pending = F.lit(True)
        join_keys = ["shingle", "other_length", "other_place"]
        for rounds_left in reversed(
            range(math.ceil(math.log(max_clusters + 1, _WAVE_GROWTH)))
        ):
            candidates = prefix_index.toDF(*join_keys, "other_root", "other_id")
            is_sampled = (
                F.pmod(F.xxhash64("doc_id"), F.lit(_WAVE_GROWTH**rounds_left)) == 0
            )
            pairs = (
                prefix_index.filter(is_probe & is_sampled & is_pending)
                .join(candidates.select(*join_keys).distinct(), "shingle")
                .filter(can_match)
                .join(candidates.drop("other_id").distinct(), join_keys)
                .filter("root != other_root")
                .join(candidates, [*join_keys, "other_root"])
            )
            edges = self._links(pairs, texts)
            if not edges.isEmpty():
                roots = connected_components(roots.union(edges))
                prefix_index = _with_roots(prefix_index.drop("root"), roots).select(
                    *prefix_index.columns
                )
            is_pending = ~is_sampled
        return roots

    def _rarest_shingles(self, texts: DataFrame) -> DataFrame:
        """Build the prefix filter index, in which any cross-cluster match shares a shingle.

        A text with ``length`` shingles shares at least ``threshold * length`` of them with any
        match. With shingles ranked from common to rare, the rarest shared one therefore has at
        least that rank (``place``). Shingles found in only one cluster rank last and are dropped,
        since they cannot connect two clusters.
        """
        schema = "doc_id bigint, root bigint, shingles array<bigint>"
        doc_shingles = texts.select("doc_id", "root", "text").mapInArrow(
            self.method.spell_out, schema
        )
        entries = doc_shingles.selectExpr(
            "doc_id", "root", "size(shingles) AS length", "explode(shingles) AS shingle"
        )
        count_exprs = F.count_distinct("root").alias("classes"), F.count("*").alias(
            "count"
        )
        shingle_counts = self._stored(
            entries.groupBy("shingle").agg(*count_exprs).filter("classes > 1")
        )
        frequency_window = Window.partitionBy("doc_id").orderBy(
            F.desc("classes"), "shingle"
        )
        return (
            SaltingPlan.of(shingle_counts, ["shingle"], self.lot_rows)
            .join(entries, shingle_counts.drop("count"), ["shingle"], ["doc_id"])
            .withColumn("place", F.row_number().over(frequency_window))
            .filter(
                F.col("place")
                >= F.col("length") * self.method.threshold - _ROUNDING_TOLERANCE
            )
            .select("shingle", "length", "place", "root", "doc_id")
        )


@dataclass(frozen=True)
class _CandidateBuckets:
    """The ``members`` (bucket, doc_id, count) of the buckets that contain more than one text."""

    members: DataFrame
    salting: SaltingPlan

    def to_centres(self, weights: DataFrame) -> DataFrame:
        """Pair each bucket's members with its centre, the member with the most bucket collisions."""
        centres = (
            self.members.join(weights, "doc_id")
            .groupBy("bucket")
            .agg(F.max(F.struct("weight", "doc_id"))["doc_id"].alias("other_id"))
        )
        pairs = self.salting.join(self.members, centres, ["bucket"], ["doc_id"])
        return pairs.filter("doc_id != other_id")

    def with_other_classes(self, roots: DataFrame) -> DataFrame:
        """Return (doc_id, root) for the texts that share a bucket with a text from another cluster."""
        entries = _with_roots(self.members, roots)
        mixed_buckets = (
            entries.groupBy("bucket")
            .agg(F.expr("min(root) < max(root) AS mixed"))
            .filter("mixed")
        )
        mixed_members = self.salting.join(
            entries, mixed_buckets, ["bucket"], ["doc_id"], "left_semi"
        )
        return mixed_members.select("doc_id", "root").distinct()


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("root", F.coalesce("root", "doc_id"))
