"""Tests for connected components."""

import random

from rainledger.operators.components import connected_components


def test_finds_components_of_long_shuffled_path(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    path = random.Random(0).sample(range(60), 60)
    edges = [*zip(path, path[1:]), (100, 101), (101, 100), (7, 7)]
    components_df = connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint")
    )
    assert sorted(components_df.collect()) == [
        *((node, 0) for node in range(1, 60)),
        (101, 100),
    ]
