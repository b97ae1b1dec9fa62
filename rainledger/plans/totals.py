"""Queries on the yearly precipitation totals, from raw messages or from stored batch tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainledger.jobs.weather import (
    analyse_totals,
    publish_totals,
    read_published_totals,
    upsert_readings,
)
from rainledger.operators import analysis, rollups
from rainledger.operators.observations import get_clean_readings
from rainledger.sources.exports import Exports
from rainledger.sources.folder_store import FolderStore
from rainledger.tables import COUNTRY_BATCHES, MESSAGES, STATION_BATCHES


def station_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each listed station's yearly totals and means from all messages."""
    exports = Exports(spark, data_dir)
    partials_df = rollups.aggregate_station_year_partials(
        get_clean_readings(exports.read(MESSAGES))
    )
    return rollups.finalize_totals(
        rollups.enrich_with_stations(partials_df, exports.stations())
    )


def country_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each country's yearly totals and means from all messages."""
    readings_df = get_clean_readings(Exports(spark, data_dir).read(MESSAGES))
    return rollups.finalize_totals(rollups.aggregate_country_year_partials(readings_df))


def variable_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute country-year totals for every measured variable in one pass over the messages."""
    readings_df = get_clean_readings(
        Exports(spark, data_dir).read(MESSAGES), variable=None
    )
    return rollups.compute_variable_year_totals(readings_df)


def elevation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean precipitation per 200-metre elevation band from the raw messages."""
    return analysis.elevation_profile(station_year_totals(spark, data_dir)).select(
        "sort_no", "band_from", "band_to", "band", "station_years", "avg_prcp"
    )


def yearly_precip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean precipitation per year across countries from the raw messages."""
    return analysis.yearly_trend(country_year_totals(spark, data_dir))


def country_precip_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly time series for Canada and Tanzania since 1990 from the raw messages."""
    return analysis.country_series(country_year_totals(spark, data_dir))


def precip_publish_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an ingest run's batch tables and return both final tables."""
    return read_published_totals(
        _create_published_store(Exports(spark, data_dir))
    ).drop("change_kind")


def precip_late_data_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the messages into the published totals and return each row with its change type."""
    exports = Exports(spark, data_dir)
    store = _create_published_store(exports)
    upsert_readings(
        store, exports.read(MESSAGES), exports.stations(), run_id=MESSAGES.name
    )
    return read_published_totals(store)


def precip_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis job on the published totals and return the union of its three series."""
    return analyse_totals(_create_published_store(Exports(spark, data_dir))).stacked()


def elevation_band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations and years with sufficient coverage per country and elevation band."""
    return analysis.band_coverage(merged_station_years(spark, data_dir))


def station_precip_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's linear precipitation trend over years with sufficient coverage."""
    return analysis.station_trends(merged_station_years(spark, data_dir))


def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile an ingest run's country and station batches and report the differences."""
    exports = Exports(spark, data_dir)
    return rollups.reconcile_rollups(
        exports.read(STATION_BATCHES), exports.read(COUNTRY_BATCHES)
    )


def merged_station_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the station batches into station-year totals without publishing them."""
    return rollups.compute_station_year_totals(
        Exports(spark, data_dir).read(STATION_BATCHES)
    )


def _create_published_store(exports: Exports) -> FolderStore:
    store = exports.new_store(STATION_BATCHES, COUNTRY_BATCHES)
    publish_totals(store)
    return store
