"""Tests for rollups, analyses and the jobs that publish them, using hand-calculated results."""

import pytest

from rainledger.jobs import weather
from rainledger.operators import analysis, rollups
from rainledger.operators.observations import get_clean_readings
from rainledger.plans import feed
from rainledger.tables import (
    COUNTRY_BATCHES,
    COUNTRY_TOTALS,
    MESSAGES,
    STATION_BATCHES,
    STATION_TOTALS,
)
from tests.compare import assert_rows_equal, to_sorted_tuples
from tests.odd_tables import create_dataframe, messages, payload


@pytest.fixture
def published(odd):
    store = odd.new_store(STATION_BATCHES, COUNTRY_BATCHES)
    weather.publish_totals(store)
    return store


def test_publish_totals_weights_by_reading_count_and_is_idempotent(published):
    expected = [
        ("CA", 2020, 90, 3, 30.0),
        ("CA", 1989, 5, 1, 5.0),
        ("CA", 1990, None, 0, None),
        ("TZ", 2020, 20, 2, 10.0),
        ("tz", 2020, 7, 0, None),
        (None, 2020, 2, 1, 2.0),
        (None, None, 4, 2, 2.0),
    ]
    assert_rows_equal(published.read(COUNTRY_TOTALS).drop("change_kind"), expected)
    first_run_rows = to_sorted_tuples(weather.read_published_totals(published))
    weather.publish_totals(published)
    assert_rows_equal(weather.read_published_totals(published), first_run_rows)


def test_enrich_with_stations_counts_reading_once_per_matching_station_row(spark, odd):
    station_ids = ["CA000000002", "TZ000000001", "CA000000009", None]
    messages_df = create_dataframe(
        spark, MESSAGES, messages(payload(station, value=5) for station in station_ids)
    )
    partials_df = rollups.aggregate_station_year_partials(
        get_clean_readings(messages_df)
    )
    enriched_df = rollups.enrich_with_stations(partials_df, odd.stations())
    assert_rows_equal(
        enriched_df.select("station_id", "elevation", "prcp_sum", "prcp_count"),
        [
            ("CA000000002", " 200.0", 10, 2),
            ("TZ000000001", "-150.0", 5, 1),
            ("TZ000000001", "-250.0", 5, 1),
        ],
    )


def test_elevation_profile_truncates_bands_toward_zero_and_averages_means(spark):
    rows = [
        ("199.9", 30.0),
        ("-150.0", 10.0),
        ("0", None),
        (" 200.0", 1.0),
        ("1000", 2.0),
        ("-250.0", 3.0),
        ("", 4.0),
        ("9e99", 6.0),
    ]
    profile_df = analysis.elevation_profile(
        create_dataframe(spark, "elevation string, avg_prcp double", rows)
    )
    assert [
        tuple(row) for row in profile_df.drop("band_from", "band_to").collect()
    ] == [
        (None, 2, 5.0, 1),
        ("-200-0", 1, 3.0, 2),
        ("0-200", 3, 20.0, 3),
        ("200-400", 1, 1.0, 4),
        ("1000-1200", 1, 2.0, 5),
    ]


def test_analyse_totals_applies_parameters_and_sorts_each_series(published):
    result = weather.analyse_totals(
        published, band_width=100, countries=["tz", "CA"], since=1989
    )
    assert [row.band for row in result.elevation.collect()] == [
        None,
        "-200--100",
        "100-200",
    ]
    assert [tuple(row) for row in result.year.collect()] == [
        (None, 1, 2.0, 1),
        (1989, 1, 5.0, 2),
        (1990, 0, None, 3),
        (2020, 3, 14.0, 4),
    ]
    assert [row[:2] for row in result.country.collect()] == [
        ("CA", 1989),
        ("CA", 1990),
        ("CA", 2020),
        ("tz", 2020),
    ]


def test_late_readings_are_upserted_once_per_run_id(spark, odd, published):
    late_payloads = [
        payload(value=10),
        payload(date=20210230, value=3),
        payload(date=20220101, value=4),
    ]
    messages_df = create_dataframe(spark, MESSAGES, messages(late_payloads))
    assert weather.upsert_readings(
        published, messages_df, odd.stations(), run_id="march"
    )
    assert not weather.upsert_readings(
        published, messages_df, odd.stations(), run_id="march"
    )
    changed_df = published.read(STATION_TOTALS).filter("change_kind != 'none'")
    assert_rows_equal(
        changed_df.select(
            "obs_year", "total_sum", "total_count", "avg_prcp", "change_kind"
        ),
        [
            (2020, 100, 4, 25.0, "update"),
            (None, 3, 1, 3.0, "update"),
            (2022, 4, 1, 4.0, "insert"),
        ],
    )
    assert weather.upsert_readings(
        published, messages_df, odd.stations(), run_id="april"
    )
    assert (
        published.read(COUNTRY_TOTALS).filter("obs_year = 2022").first().total_sum == 8
    )


def test_republishing_preserves_upserted_readings(odd, published):
    weather.upsert_readings(published, odd.read(MESSAGES), odd.stations())
    upserted_rows = to_sorted_tuples(
        weather.read_published_totals(published).drop("change_kind")
    )
    weather.publish_totals(published)
    assert_rows_equal(
        weather.read_published_totals(published).drop("change_kind"), upserted_rows
    )


@pytest.mark.usefixtures("as_if_large")
def test_station_year_is_written_to_single_file_despite_max_records_per_file(
    spark, odd_dir, settings
):
    settings({"spark.sql.files.maxRecordsPerFile": "1"})
    groups = feed.precip_clustered_store(spark, odd_dir).collect()
    assert max(group.readings for group in groups) > 1
    assert {group.file_count for group in groups} == {1}
