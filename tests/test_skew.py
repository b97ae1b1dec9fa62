"""Test that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rainledger.operators.orders import with_stock
from rainledger.operators.skew import (
    SLICE_COLUMN,
    SaltingPlan,
    broadcast_if_small,
    with_running_totals,
    skew_join,
    slice_by_range,
    skew_join_with_duplicates,
)
from tests.compare import assert_rows_equal, get_physical_plan, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")

ROWS = 24_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 50."""
    return spark.range(ROWS, numPartitions=12).selectExpr(
        "IF(id % 2 = 0, 50, id % 101) AS key",
        "md5(string(id)) AS turn",
        "nullif(id % 7, 3) AS amount",
    )


def get_max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_running_totals_match_plain_window_without_large_partitions(skewed):
    sliced_df = slice_by_range(skewed, "key", "turn")
    assert (
        sliced_df.groupBy("key", SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        < ROWS / 5
    )
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("turn").rowsBetween(
        Window.unboundedPreceding, -1
    )
    total = F.sum("amount")
    expected_df = skewed.select(
        "*", F.zeroifnull(total.over(preceding_window)), total.over(key_window)
    )
    assert_rows_equal(
        with_running_totals(sliced_df, ["key"], ["turn"], ["amount"]).drop(
            SLICE_COLUMN
        ),
        to_sorted_tuples(expected_df),
    )


def test_skew_join_splits_hot_key_when_joined_to_aggregate(skewed, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    counts_df = skewed.groupBy("key").agg(F.count("*").alias("size"))

    def prevent_column_pruning(joined_df):
        return joined_df.filter("length(turn) + size > 0")

    assert (
        get_max_partition_size(prevent_column_pruning(skewed.join(counts_df, "key")))
        > ROWS / 2
    )
    assert (
        get_max_partition_size(
            prevent_column_pruning(skew_join(skewed, counts_df, ["key"]))
        )
        < ROWS / 5
    )


@pytest.mark.parametrize("partitions", [32, 64])
def test_stock_join_splits_hot_product_across_partitions(spark, settings, partitions):
    settings(
        {
            "spark.sql.shuffle.partitions": str(partitions),
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    lines_df = spark.range(ROWS, numPartitions=12).selectExpr(
        "concat(id, '.csv') AS file_name",
        "'north' AS site",
        "IF(id % 3 = 0, 1, id % 1000) AS product_id",
    )
    inventory_df = spark.range(1000).selectExpr(
        "'north' AS site", "id AS product_id", "int(id) AS inventory"
    )
    joined_df = with_stock(lines_df, inventory_df).filter(
        "length(file_name) + nvl(stock, 0) > 0"
    )
    assert get_max_partition_size(joined_df) < ROWS / 10


def test_duplicate_rows_below_aqe_skew_threshold_stay_distributed(skewed):
    duplicates_df = skewed.select("key")
    counts_df = skewed.groupBy("key").count()
    assert (
        get_max_partition_size(
            skew_join(duplicates_df, counts_df, ["key"], "left_semi")
        )
        > ROWS / 2
    )
    assert (
        get_max_partition_size(
            skew_join_with_duplicates(
                duplicates_df, counts_df, ["key"], "left_semi", 1_000
            )
        )
        < ROWS / 3
    )


def test_salting_splits_hot_key_without_aqe(skewed, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    counts_df = skewed.groupBy("key").count()
    salting_plan = SaltingPlan.of(counts_df, ["key"], lot_rows=200)
    assert salting_plan.hot.count() == 1
    assert (
        get_max_partition_size(salting_plan.join(skewed, counts_df, ["key"], ["turn"]))
        < ROWS / 4
    )


def test_join_without_hot_keys_is_not_salted(skewed):
    counts_df = skewed.groupBy("key").count()
    assert "_salt" not in get_physical_plan(
        SaltingPlan.of(counts_df, ["key"]).join(skewed, counts_df, ["key"], ["turn"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_joins_match_plain_join(spark, how):
    df = spark.range(22).selectExpr("int(nullif(id % 5, 0)) AS key", "id")
    lookup_df = spark.range(3).selectExpr("nullif(id, 0) AS key", "-id AS found")
    expected = to_sorted_tuples(df.join(lookup_df, "key", how))
    assert_rows_equal(skew_join(df, lookup_df, ["key"], how), expected)
    assert_rows_equal(
        skew_join_with_duplicates(df, lookup_df, ["key"], how, hot_rows=5), expected
    )
    salting_plan = SaltingPlan.of(df.groupBy("key").count(), ["key"], lot_rows=4)
    assert_rows_equal(salting_plan.join(df, lookup_df, ["key"], ["id"], how), expected)


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_lookup_is_broadcast_only_within_row_limit(spark, max_rows, is_broadcast):
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(10), max_rows), "id"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 10
