"""Tests that the nearest-neighbour block join matches a brute-force search."""

import numpy as np
import pytest

from rainledger.llm import queries, queries_sql
from rainledger.llm.neighbours import QuantisedVectors, nearest_neighbours
from tests.compare import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.llm.samples import with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


@pytest.mark.parametrize("width", [1, 64, 2000])
def test_bounds_contain_exact_distance(width):
    rng = np.random.default_rng(width)
    vectors = rng.standard_cauchy((60, width)) * 10.0 ** rng.integers(-20, 20, (60, 1))
    lower, upper = QuantisedVectors.of(vectors).distance_bounds(
        QuantisedVectors.of(vectors)
    )
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (lower <= distances).all() and (distances <= upper).all()


def test_bounds_prune_most_candidate_pairs():
    quantised = QuantisedVectors.of(np.random.default_rng(0).normal(size=(1500, 64)))
    lower, upper = quantised.distance_bounds(quantised)
    assert (lower <= np.sort(upper)[:, 10:11]).mean() < 0.03


@pytest.mark.parametrize("block_values", [1 << 22, 200])
def test_matches_brute_force_with_ties_and_near_ties(spark, block_values):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[:100] = vectors[0]
    vectors[100:150] = vectors[100] + rng.normal(0, 1e-5, (50, 8))
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    )
    expected = []
    for query_id in range(0, 300, 5):
        distances = np.linalg.norm(
            vectors.astype(float) - vectors[query_id], axis=1
        ).tolist()
        nearest = sorted((d, n) for n, d in enumerate(distances) if n != query_id)[:10]
        expected += [(query_id, rank, n, d) for rank, (d, n) in enumerate(nearest, 1)]
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, block_values=block_values
    )
    assert_rows_equal(result_df, expected)
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "Broadcast" not in get_physical_plan(result_df)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [-float("inf"), 1.0],
    ]
    valid_vector_rows = [
        (10, [1.0, 0.0]),
        (11, [4.0, 4.0]),
        (11, [4.0, 4.0]),
        (12, [1.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*enumerate(invalid_vectors), *valid_vector_rows], VECTOR_SCHEMA
    )
    assert_rows_equal(
        nearest_neighbours(vectors_df, vectors_df), [(10, 1, 11, 5.0), (11, 1, 10, 5.0)]
    )
    assert nearest_neighbours(vectors_df.limit(0), vectors_df.limit(0)).isEmpty()


def test_query_matches_reference_sql(spark, generated_dir):
    result_df = queries.nearest_embeddings(spark, generated_dir)
    assert_matches_sql(result_df, queries_sql.NEAREST_EMBEDDINGS, generated_dir)
