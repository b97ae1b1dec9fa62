"""Test that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from rainledger.operators import sketches
from rainledger.plans import feed, feed_sql
from rainledger.tables import MESSAGES
from tests.compare import run_sql, to_sorted_tuples
from tests.odd_tables import messages, payload


def collect_values_by_group(data_dir, column, condition):
    sql = f"""
        SELECT country, obs_year, list({column} ORDER BY {column})
        FROM ({feed_sql.PRECIP_CLEAN_READINGS}) WHERE {condition} GROUP BY ALL
    """
    return {row[:2]: row[2] for row in to_sorted_tuples(run_sql(sql, data_dir))}


def assert_ranks_are_close(row, sorted_values):
    assert row.wet_readings == len(sorted_values)
    rank_tolerance = len(sorted_values) / sketches.QUANTILE_ACCURACY + 1
    for column, quantile in sketches.QUANTILES.items():
        assert row[column] in sorted_values
        assert (
            bisect_left(sorted_values, row[column])
            <= quantile * len(sorted_values) + rank_tolerance
        )
        assert (
            bisect_right(sorted_values, row[column])
            >= quantile * len(sorted_values) - rank_tolerance
        )


def test_station_estimates_are_close_to_exact_counts(spark, data_dir):
    station_ids_by_group = collect_values_by_group(
        data_dir, "station_id", "station_id IS NOT NULL"
    )
    rows = feed.approx_reporting_stations(spark, data_dir).collect()
    assert len(rows) == len(station_ids_by_group)
    for country, year, reading_count, estimated_stations in rows:
        station_ids = station_ids_by_group[country, year]
        assert reading_count == len(station_ids)
        assert estimated_stations >= 1
        assert abs(estimated_stations - len(set(station_ids))) <= max(
            0.05 * len(set(station_ids)), 2
        )


def test_high_cardinality_station_sketch_is_compact_and_accurate(spark):
    readings_df = spark.range(300_000).selectExpr(
        "'CA' AS country", "2020 AS obs_year", "string(id % 100000) AS station_id"
    )
    sketches_df = sketches.station_sketches(readings_df)
    assert len(sketches_df.first().sketch) < 17_000
    assert (
        abs(sketches.estimate_distinct_stations(sketches_df).first().stations - 100_000)
        < 3_000
    )


def test_quantiles_are_close_to_exact_ranks(spark, data_dir):
    values_by_group = collect_values_by_group(data_dir, "obs_value", "obs_value > 0")
    rows = feed.approx_precip_quantiles(spark, data_dir).collect()
    assert len(rows) == len(values_by_group)
    for row in rows:
        assert_ranks_are_close(row, values_by_group[row.country, row.obs_year])


def test_large_group_quantiles_are_accurate_when_merged_across_partitions(spark):
    readings_df = spark.range(0, 200_000, numPartitions=40).selectExpr(
        "'CA' AS country",
        "2020 AS obs_year",
        "int(id * 7919 % 200000 + 1) AS obs_value",
    )
    assert_ranks_are_close(
        sketches.compute_wet_day_quantiles(readings_df).first(), range(1, 200_001)
    )
