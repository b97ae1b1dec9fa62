"""Exact k-nearest-neighbour search using a block matrix join on int8-quantised vectors.

Queries and corpus vectors are hash-partitioned into blocks, and each task compares one query block
with one corpus block. It multiplies their int8 codes tile by tile, which gives every distance to
within the two vectors' quantisation errors. Only pairs whose lower bound does not exceed the query's
k-th smallest upper bound are rescored in double precision. The bounds always hold, so no true
neighbour is missed. The per-block results are merged with one heap per query.

The cost is queries times corpus rows, spread evenly: blocks are assigned by id, so duplicate vectors
do not cause skew.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.llm.corpus import deduplicate_by_key

BLOCK_VALUES = 1 << 22

_TILE_PAIRS = 1 << 20
_BATCH_ROWS = 10_000
_CANDIDATE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "score": pa.float64(), "vec_id": pa.int64()}
)
_RANKED_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class QuantisedVectors:
    """Vectors approximated as ``scales * codes``, with quantisation error bounded by ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    squares: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        scales = np.abs(vectors).max(axis=1) / 127
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        dequantised = codes * scales[:, None]
        squared_norms = np.square(dequantised).sum(axis=1)
        # The second term covers the rounding error of computing distances from dot products.
        errors = np.linalg.norm(vectors - dequantised, axis=1) + 1e-6 * np.sqrt(
            squared_norms
        )
        # NumPy matmul is fast only for floats, so use one that holds int8 dot products exactly.
        float_dtype = np.float32 if vectors.shape[1] * 127**2 < 2**24 else np.float64
        return cls(codes.astype(float_dtype), scales, squared_norms, errors)

    def distance_bounds(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the true pairwise distances to the ``other`` vectors."""
        dot_products = (
            (self.codes @ other.codes.T) * self.scales[:, None] * other.scales
        )
        distances = np.sqrt(
            np.maximum(self.squares[:, None] + other.squares - 2 * dot_products, 0)
        )
        errors = self.errors[:, None] + other.errors
        return distances - errors, distances + errors


def nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int = 10, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Find the ``k`` nearest ``corpus`` vectors for each query, excluding the query's own id.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``, the Euclidean distance. Ties are broken by the smaller id. A block holds
    about ``block_values`` vector elements, and each input is shuffled once per block of the other.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null
    or non-finite value. Vectors of different dimensions are never compared. Duplicate ids are
    deduplicated by keeping the greatest vector.
    """
    queries = _select_valid_vectors(queries)
    corpus = _select_valid_vectors(corpus)
    num_query_blocks = _count_blocks(queries, block_values)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_corpus_blocks = max(
        _count_blocks(corpus, block_values), math.ceil(parallelism / num_query_blocks)
    )

    def search_block_pair(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        batches = (
            _search_block(query_block, corpus_block, k)
            if len(query_block) and len(corpus_block)
            else ()
        )
        return pa.Table.from_batches(batches, _CANDIDATE_SCHEMA).combine_chunks()

    def merge_top_k(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        ranked = (
            (query_id, rank, vec_id, score)
            for _, group in groupby(candidates, itemgetter(0))
            for rank, (query_id, score, vec_id) in enumerate(
                heapq.nsmallest(k, group), 1
            )
        )
        while batch_rows := list(islice(ranked, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*batch_rows)), _RANKED_SCHEMA)

    group_keys = ["width", "query_block", "row_block"]
    query_blocks = _assign_block_pairs(
        queries, "query_block", num_query_blocks, "row_block", num_corpus_blocks
    )
    corpus_blocks = _assign_block_pairs(
        corpus, "row_block", num_corpus_blocks, "query_block", num_query_blocks
    )
    return (
        query_blocks.groupBy(*group_keys)
        .cogroup(corpus_blocks.groupBy(*group_keys))
        .applyInArrow(search_block_pair, "query_id bigint, score double, vec_id bigint")
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            merge_top_k, "query_id bigint, rank int, vec_id bigint, score double"
        )
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(F.col("vec_id").cast("bigint"), "embedding").filter(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    return deduplicate_by_key(vectors, "vec_id")


def _count_blocks(vectors: DataFrame, block_values: int) -> int:
    total_values = vectors.agg(F.sum(F.size("embedding"))).first()[0] or 1
    return math.ceil(total_values / block_values)


def _assign_block_pairs(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    other_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each vector into a ``block_col`` block and replicate it for every ``other_col`` block."""
    return vectors.selectExpr(
        "vec_id",
        "embedding",
        "size(embedding) AS width",
        f"int(pmod(xxhash64(vec_id), {num_blocks})) AS {block_col}",
        f"explode(sequence(0, {num_other_blocks - 1})) AS {other_col}",
    )


def _search_block(
    query_block: pa.Table, corpus_block: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``k`` nearest neighbours within one corpus block."""
    (query_ids, queries), (ids, vectors) = _to_ids_and_matrix(
        query_block
    ), _to_ids_and_matrix(corpus_block)
    quantised = QuantisedVectors.of(vectors)
    tile_size = max(_TILE_PAIRS // len(ids), 1)
    kth = min(k, len(ids)) - 1
    for start in range(0, len(queries), tile_size):
        tile_ids = query_ids[start : start + tile_size]
        tile = queries[start : start + tile_size]
        lower, upper = QuantisedVectors.of(tile).distance_bounds(quantised)
        is_self_match = tile_ids[:, None] == ids
        upper[is_self_match] = np.inf
        is_pruned = lower > np.partition(upper, kth, axis=1)[:, kth, None]
        for query_id, query, is_candidate in zip(
            tile_ids, tile, ~(is_pruned | is_self_match)
        ):
            candidates = np.flatnonzero(is_candidate)
            scores = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
            top_k = np.lexsort((ids[candidates], scores))[:k]
            yield pa.record_batch(
                [np.full(len(top_k), query_id), scores[top_k], ids[candidates[top_k]]],
                _CANDIDATE_SCHEMA,
            )


def _to_ids_and_matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = block["embedding"].combine_chunks().flatten().to_numpy()
    return block["vec_id"].to_numpy(), values.astype(np.float64).reshape(len(block), -1)
